"""Properties that tie the analyses to the reports, on the smallest tables."""

import math

from pyspark.sql import functions as F

from ledgerspark.operators import analysis, prepare, reconcile
from ledgerspark.plans import reports


def test_year_end_history_ends_at_the_composition(spark, small_tables):
    staged, prep = reports.prepared(spark, small_tables)
    history = analysis.open_items_by_year_end(prep)
    last = history.join(prep.bounds.select("company", F.col("max_year").alias("as_of_year")),
                        ["company", "as_of_year"]).drop("as_of_year")
    comp = (reconcile.supplier_composition(prep).where(F.col("interval_label") == "Todos os anos")
            .drop("interval_label"))
    cols = ["company", "account_key", "supplier", "document", "date_raw", "balance"]
    assert sorted(last.select(cols).collect()) == sorted(comp.select(cols).collect())


def test_open_document_entries_sum_to_balances(spark, small_tables):
    _, prep = reports.prepared(spark, small_tables)
    entries = analysis.open_document_entries(prep).groupBy(
        "interval_label", "company", "account_key", "document").agg(F.sum("signed").alias("s"))
    comp = reconcile.supplier_composition(prep)
    joined = comp.join(entries, ["interval_label", "company", "account_key", "document"], "left")
    assert joined.where(F.col("s").isNull() | (F.col("s") != F.col("balance"))).count() == 0


def test_approximate_distinct_documents_are_close(spark, small_tables):
    _, prep = reports.prepared(spark, small_tables)
    approx = analysis.approx_distinct_documents(prep)
    exact = prep.lines.groupBy("company", "account_key").agg(
        F.countDistinct("document").alias("exact"))
    for r in approx.join(exact, ["company", "account_key"]).collect():
        assert r.documents >= 0
        if r.exact >= 100:
            assert abs(r.documents - r.exact) <= 0.05 * r.exact
        else:
            assert abs(r.documents - r.exact) <= 5


def test_approximate_quantiles_are_close_in_rank(spark, small_tables):
    _, prep = reports.prepared(spark, small_tables)
    q = {r.company: r for r in analysis.approx_balance_quantiles(prep).collect()}
    comp = reconcile.supplier_composition(prep).where(F.col("interval_label") == "Todos os anos")
    by_company = {}
    for r in comp.select("company", "balance").collect():
        by_company.setdefault(r.company, []).append(r.balance)
    for company, values in by_company.items():
        values.sort()
        n = len(values)
        row = q[company]
        assert row.open_documents == n
        for p, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            target = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (company, p, got)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_rollover_matches_consecutive_year_ends(spark, small_tables):
    _, prep = reports.prepared(spark, small_tables)
    history = analysis.open_items_by_year_end(prep).collect()
    roll = analysis.open_items_rollover(prep).collect()
    state = {}
    for r in history:
        state[(r.company, r.as_of_year, r.account_key, r.document)] = r.balance
    for r in roll:
        before = state.get((r.company, r.as_of_year - 1, r.account_key, r.document))
        after = state.get((r.company, r.as_of_year, r.account_key, r.document))
        assert (before, after) == (r.balance_before, r.balance_after)
        assert r.status == ("new" if before is None else "settled" if after is None else "changed")


def test_control_total_includes_every_company(spark, small_tables):
    staged, prep = reports.prepared(spark, small_tables)
    names = prepare.company_names(staged).select("company").distinct().count()
    assert reconcile.control_total(prep).count() == 4 * names
