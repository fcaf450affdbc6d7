"""Statements and audits on a few entries invented for the tests, with results worked out by hand."""

from decimal import Decimal

from ledgerspark.operators import numbering, statements

ENTRIES = ("company string, source_file string, line_no int, account_key string, document string, entry_type string, "
           "date_raw string, supplier string, signed decimal(20,4)")


def entries(spark, *rows):
    return spark.createDataFrame([("Alfa", file, line, "101", document, "1", date, "Brita", None if amount is None else Decimal(amount))
                                  for file, line, document, date, amount in rows], ENTRIES)


def test_running_balance_carries_over_blocks(spark):
    given = entries(spark, ("b", 2, "7", "01/01/2022", "5"), ("a", 9, "7", "01/01/2022", "10"), ("a", 10, "7", "01/01/2022", None),
                    ("b", 1, "7", "01/01/2022", "-3"), ("b", 3, "7", "01/01/2022", "-12"), ("a", 1, "8", "01/01/2022", None))
    expected = [("7", 1, 10), ("7", 2, 10), ("7", 3, 7), ("7", 4, 12), ("7", 5, 0), ("8", 1, 0)]
    for block_rows in (2, 100):
        rows = statements.supplier_statement(given, block_rows).orderBy("document", "position").collect()
        assert [(r.document, r.position, r.running_balance) for r in rows] == expected


def test_repeats_across_files_count_once_and_inside_a_file_all(spark):
    given = entries(spark, ("a", 1, "7", "01/01/2022", "5"), ("a", 2, "7", "1/1/2022", "5"), ("b", 1, "7", "01/01/2022", "5"),
                    ("b", 2, "7", "02/01/2022", "5"), ("b", 3, "8", "01/01/2022", "5"))
    assert [tuple(r) for r in statements.reexport_impact(given).collect()] == [("Alfa", "101", "7", 20, 15, 5, 1)]


def test_payment_days_are_weighted_by_size(spark):
    given = entries(spark, ("a", 1, "7", "01/01/2022", "30"), ("a", 2, "7", "11/01/2022", "-30"), ("a", 3, "8", "03/01/2022", "10"),
                    ("a", 4, "8", "01/01/2022", "-10"), ("a", 5, "9", "01/01/2022", "10"))
    assert [tuple(r) for r in statements.supplier_payment_days(given).collect()] == [("Alfa", "101", 2, 40, 7.0, 10)]


def test_invoices_written_in_two_ways_are_joined(spark):
    rows = [("Alfa", "101", document, Decimal(balance)) for document, balance in
            [("NF-0123", "50"), ("123", "-50"), ("0", "1"), ("12/3", "2"), ("NF 5", "3"), ("5", "1")]]
    found = statements.split_invoices(spark.createDataFrame(rows, "company string, account_key string, document string, balance decimal(30,4)"))
    assert {(r.document, r.invoice_number, r.joined_balance, r.cleared) for r in found.collect()} == {
        ("NF-0123", "123", 0, True), ("123", "123", 0, True), ("NF 5", "5", 4, False), ("5", "5", 4, False)}


def test_sums_before_carry_over_blocks(spark):
    rows = spark.createDataFrame([("a", n, n * n) for n in range(50)] + [("b", 3, 5)], "g string, n int, v int")
    found = numbering.sum_before(rows, ["g"], ["n"], "v", "earlier", block_rows=7).collect()
    assert {(r.g, r.n): r.earlier for r in found} == {**{("a", n): sum(m * m for m in range(n)) for n in range(50)}, ("b", 3): 0}
