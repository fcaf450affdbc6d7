from pyspark.sql import functions as F

from ledgerspark.operators import prepare, reconcile

from .golden import EXPECTED, STAGED_SCHEMA, TOTALS, staged_rows


def golden_prep(spark):
    staged = spark.createDataFrame(staged_rows(), STAGED_SCHEMA)
    return staged, prepare.prepare(staged)


def test_composition_all_intervals(spark):
    _, prep = golden_prep(spark)
    rows = reconcile.supplier_composition(prep).collect()
    got = {}
    for r in rows:
        assert r.company == "Alfa"
        got.setdefault(r.interval_label, {})[(r.account_key, r.document)] = (
            r.supplier, r.date_raw, r.balance)
    assert got == EXPECTED


def test_balance_check(spark):
    _, prep = golden_prep(spark)
    got = {r.interval_label: (r.total, r.total_brl)
           for r in reconcile.balance_check(prep).collect()}
    assert got == TOTALS


def test_report_order_follows_first_line(spark):
    _, prep = golden_prep(spark)
    rows = (reconcile.report_order(prep).where(F.col("interval_label") == "Todos os anos")
            .orderBy("position").collect())
    assert [(r.account_key, r.document) for r in rows] == [
        ("101", "0"), ("101", "123"), ("103", "NF-9"), ("103", "301")]


def test_swapping_sides_negates_balances(spark):
    staged = spark.createDataFrame(staged_rows(), STAGED_SCHEMA)
    swapped = staged.withColumn(
        "side", F.when(F.col("side") == "C", "D").when(F.col("side") == "D", "C")
        .otherwise(F.col("side")))
    # A lower-case 'c' counts as a debit either way, so compare only lines
    # with an exact side.
    exact = F.col("side").isin("C", "D")
    a = prepare.prepare(staged.where(exact))
    b = prepare.prepare(swapped.where(exact))
    ta = {r.interval_label: r.total for r in reconcile.control_total(a).collect()}
    tb = {r.interval_label: r.total for r in reconcile.control_total(b).collect()}
    assert ta == {k: -v for k, v in tb.items()}


def test_repartitioning_changes_nothing(spark):
    staged, prep = golden_prep(spark)
    shuffled = prepare.prepare(staged.repartition(7, "line_no"))
    a = sorted(reconcile.supplier_composition(prep).collect())
    b = sorted(reconcile.supplier_composition(shuffled).collect())
    assert a == b


def test_clamped_cutoff_keeps_opening_balance(spark):
    staged = spark.createDataFrame(staged_rows(), STAGED_SCHEMA)
    prep = prepare.prepare(staged, clamp_cutoff=True)
    got = {r.interval_label: r.total for r in reconcile.control_total(prep).collect()}
    # The three-year interval starts in 2021, which has no lines; clamped to
    # 2022 it equals the all-years total.
    assert got["3 últimos anos"] == got["Todos os anos"]
