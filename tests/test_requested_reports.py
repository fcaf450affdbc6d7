"""Reports written for requests on the golden ledger; the odd supplier names are made up."""

import datetime as dt
import glob
import os

import pytest

from ledgerspark.operators import prepare

from .golden import STAGED_SCHEMA, staged_rows

ODD_NAMES = ['  "Aço; Forte" ', "duas\nlinhas\r\ne três", '"', "a\\", '";"\n', "#não é nota", "\ttab "]


def odd_ledger(spark):
    """The golden ledger, and invoices of suppliers whose names are hard to write."""
    rows = staged_rows()
    one = next(r for r in rows if r[7] == "NF-9")
    for i, name in enumerate(ODD_NAMES):
        rows.append((one[0], 100 - i, one[2], "01/02/2023", "2.1.2.01.009", "109", "Compra", f"X{i}", "1 - Normal", "C", f"{i + 1},25", name))
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def asked(spark):
    when = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([(1, " alfa", None, when), (2, "ALFA", "Ano atual", when), (3, "Alfa", "Todos os anos", when),
                                  (4, "", None, when), (5, "Beta", None, when), (6, "Alfa", "ontem", when), (7, "vazia", None, when)],
                                 "request_id bigint, company_text string, interval_label string, requested_at timestamp")


def test_unreadable_amounts_are_kept_apart_or_fail(spark):
    rows = staged_rows()
    rows.append((*rows[1][:1], 99, *rows[1][2:10], "1.234,56", rows[1][11]))
    staged = spark.createDataFrame(rows, STAGED_SCHEMA)
    prep = prepare.prepare(staged, keep=True)
    assert [tuple(r) for r in prepare.unreadable_lines(prep.lines).collect()] == [(rows[1][0], 99, "Alfa", "2.1.2.01.001", "1.234,56")]
    with pytest.raises(Exception, match="unreadable supplier-account amount"):
        prepare.prepare(staged, keep=True, strict=True)
