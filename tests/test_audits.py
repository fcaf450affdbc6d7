"""Audits of export files and yearly balances on a few lines invented for the tests, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from ledgerspark.operators import analysis, prepare

from .golden import STAGED_SCHEMA

LOADED = dt.datetime(2024, 1, 10)


def staged(spark, *rows):
    """Lines of (file, line, date, account, entry type, amount), all credits."""
    return spark.createDataFrame(
        [(f"/in/{file}.csv", line, LOADED, date, "2.1.2.01.001", account, None, "7", kind, "C", amount, None)
         for file, line, date, account, kind, amount in rows], STAGED_SCHEMA)


def test_carried_balances_are_held_against_the_years_before(spark):
    lines = staged(spark, ("Alfa - a", 2, "01/01/2022", "101", "2", "500,00"), ("Alfa - a", 3, "03/03/2022", "101", "1", "100,00"),
                   ("Alfa - a", 4, "01/01/2023", "101", "2", "600,00"), ("Alfa - a", 5, "04/04/2022", "102", "1", "50,00"),
                   ("Alfa - a", 6, "01/01/2023", "103", "2", "7,00"), ("Alfa - a", 7, "31/02/2023", "104", "2", "9,00"))
    found = analysis.opening_balance_rollforward(prepare.prepare(lines)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("Alfa", account, 2023, Decimal(carried), Decimal(expected), Decimal(carried - expected))
        for account, carried, expected in (("101", 600, 600), ("102", 0, 50), ("103", 7, 0))]
