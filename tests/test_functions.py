from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.functions import (
    canonical_key,
    company_label,
    company_raw,
    fill_placeholder,
    fold_accents,
    format_brl,
    parse_amount,
    parse_entry_date,
)


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_fold_accents(spark):
    got = one_column(spark, ["Construção", "1º Ofício", "Straße", "ﬁm", None], fold_accents)
    assert got == ["construcao", "1o oficio", "strae", "fim", None]


def test_company_label(spark):
    got = one_column(spark, ["CONSTRUÇÃO  SUL", "d'ávila s.a.", "  alfa\tnorte "], company_label)
    assert got == ["Construção Sul", "D'ávila S.a.", "Alfa Norte"]
    assert one_column(spark, got, company_label) == got


def test_company_raw(spark):
    names = ["Alfa - 2022.csv", "ALFA-2023.CSV", "Alfabeto.csv", "Sul-Norte - 2023.csv",
             "- lead.csv", "Serra – 2020 - x.csv"]
    got = one_column(spark, names, company_raw)
    assert got == ["Alfa", "ALFA", None, "Sul", None, "Serra – 2020"]


def test_parse_amount(spark):
    values = ["1234,56", "-5,5", "1.234", " 10,00 ", "1.234,56", "Valor", "12D", "", None,
              "- 164,99 "]
    got = one_column(spark, values, parse_amount)
    expected = [Decimal("1234.56"), Decimal("-5.5"), Decimal("1.234"), Decimal("10"), None,
                None, None, Decimal("0"), Decimal("0"), None]
    assert got == [None if e is None else e.quantize(Decimal("0.0001")) for e in expected]


def test_canonical_key(spark):
    values = ["000123", "123.0", "+123", "000", "100", "1.10", "NF-09", "-5", "1e3",
              "35229832793884479800000000000000000001199079", None, " 7 ", "123."]
    got = one_column(spark, values, canonical_key)
    assert got == ["123", "123", "123", "0", "100", "1.1", "NF-09", "-5", "1e3",
                   "35229832793884479800000000000000000001199079", None, "7", "123"]
    assert one_column(spark, got, canonical_key) == got


def test_parse_entry_date(spark):
    values = ["2/2/2023", "02/02/2023", "31/02/2023", "01/02/23", "01/02/2023 10:00",
              "2023-02-01", "05/03/9019", "0", None, "13/13/2020"]
    got = [None if d is None else d.isoformat() for d in one_column(spark, values, parse_entry_date)]
    assert got == ["2023-02-02", "2023-02-02"] + [None] * 8


def test_fill_placeholder(spark):
    got = one_column(spark, [None, "", "Documento", "documento", " Documento", "x "],
                     fill_placeholder)
    assert got == ["0", "0", "0", "documento", " Documento", "x "]


def test_format_brl(spark):
    values = ["-1234567.891", "0.125", "-0.001", "0", "1800.019", "0.135"]
    got = one_column(spark, values, lambda c: format_brl(c.cast("decimal(30,4)")))
    assert got == ["-1.234.567,89", "0,12", "-0,00", "0,00", "1.800,02", "0,14"]
