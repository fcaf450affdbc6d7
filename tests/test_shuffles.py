"""Steps shared by the reports touch each staged line no more often than needed."""

import tempfile

from ledgerspark import tables
from ledgerspark.operators import analysis, prepare, reconcile, statements

from .golden import STAGED_SCHEMA, staged_rows


def test_company_names_are_read_from_files_not_lines(spark):
    path = tempfile.mkdtemp(prefix="ledgerspark-names-") + "/staged"
    spark.createDataFrame(staged_rows(), STAGED_SCHEMA).write.parquet(path)
    assert not [f for f in prepare.company_names(spark.read.parquet(path)).inputFiles() if path in f]


def test_documents_are_summed_per_interval_and_year_end_without_a_shuffle(spark):
    prep = prepare.prepare(spark.createDataFrame(staged_rows(), STAGED_SCHEMA))
    documents = reconcile.interval_documents(prep)
    assert documents.count() and "hashpartitioning" not in documents._jdf.queryExecution().executedPlan().toString()
    # Only the account totals and the join with them are left.
    plan = analysis.open_items_by_year_end(prep)._jdf.queryExecution().executedPlan().toString()
    assert "document" not in "".join(line.split("hashpartitioning")[1].split("),")[0] for line in plan.splitlines() if "hashpartitioning" in line)


def test_lines_are_spread_by_their_number(spark, monkeypatch):
    """Many small partitions are not joined again into ones that would not fit in memory."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 2)
    staged = spark.createDataFrame(staged_rows(), STAGED_SCHEMA)
    wanted = -(-staged.count() // 2)
    assert wanted > spark.sparkContext.defaultParallelism
    assert prepare.count_lines(staged) == staged.count()
    met = tables.spread(staged, prepare.count_lines(staged), "source_file", "line_no")
    assert met.rdd.getNumPartitions() == wanted


def test_only_lines_staged_again_are_moved(spark):
    staged = tables.materialize(spark.createDataFrame(staged_rows(), STAGED_SCHEMA).dropDuplicates(["source_file", "line_no"]))
    lines = prepare.supplier_lines(staged)
    assert lines.count() and "hashpartitioning(source_file" not in lines._jdf.queryExecution().executedPlan().toString()
    twice = staged.union(staged.limit(3))
    assert sorted(prepare.supplier_lines(twice).collect()) == sorted(lines.collect())


def test_a_statement_does_not_store_its_entries_first(spark):
    entries = prepare.prepared_entries(prepare.prepare(spark.createDataFrame(staged_rows(), STAGED_SCHEMA), summed=False))
    plan = statements.supplier_statement(entries)._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" in plan or "LocalTableScan" in plan


def test_entries_meet_their_accounts_and_invoices_once_for_all_intervals(spark):
    prep = prepare.prepare(spark.createDataFrame(staged_rows(), STAGED_SCHEMA), keep=True)
    for entries in (reconcile.entries_of_open_accounts(prep), analysis.open_document_entries(prep)):
        joins = [line for line in entries._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
        # The cutoffs, which repeat a line for its intervals, are joined after everything else.
        assert "(company" in joins[0] and "account_key" not in joins[0]


def test_accounts_are_summed_before_they_meet_the_intervals(spark):
    """No document is moved or gone through to find the open accounts."""
    prep = prepare.prepare(spark.createDataFrame(staged_rows(), STAGED_SCHEMA), keep=True, summed=False)
    plan = reconcile.account_balances(prep)._jdf.queryExecution().executedPlan().toString()
    moved = [line.split("hashpartitioning")[1].split("),")[0] for line in plan.splitlines() if "hashpartitioning" in line]
    assert moved and "document" not in "".join(moved) and "filter(years" not in plan
