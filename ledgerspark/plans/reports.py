"""Jobs over the staged ledger folder: each takes a SparkSession and the
folder holding the Parquet tables and returns the result DataFrame.

Jobs whose result is a table for later steps (cleaned ledger, quarantined
lines, de-duplicated staging) also write it under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (
    canonical_key,
    fill_placeholder,
    fold_accents,
    format_brl,
    amount_readable,
    parse_amount,
    parse_entry_date,
)
from ..operators import analysis, catalog, history, payments, prepare, quality, reconcile, requests, statements
from ..operators.prepare import (
    KEY_COLUMNS,
    STAGED_COLUMNS,
    SUPPLIER_PREFIX,
    TEXT_COLUMNS,
    PreparedLedger,
    distinct_lines,
)
from ..streaming import upsert
from ..tables import join_small, read_table, shared_dir, write_table

LEDGER = "ledger_rows"
REQUESTS = "report_requests"


def staged_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEDGER).select(*STAGED_COLUMNS)


def prepared(spark: SparkSession, folder: str) -> tuple[DataFrame, PreparedLedger]:
    staged = staged_ledger(spark, folder)
    return staged, prepare.prepare(staged)


def prepared_with_errors(spark: SparkSession, folder: str, strict: bool, keep: bool = False) -> PreparedLedger:
    """The preparation, with the lines whose supplier-account amount cannot be
    read written as the table ``unreadable_amounts`` beside the result.  With
    ``strict`` such a line fails the job.  ``keep`` stores the typed lines for
    jobs that return them; sums alone do without."""
    prep = prepare.prepare(staged_ledger(spark, folder), keep=keep, strict=strict)
    write_table(prepare.unreadable_lines(prep.lines), "unreadable_amounts")
    return prep


# Scalar cleaning, one row per distinct staged line.

def parse_amount_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = distinct_lines(staged_ledger(spark, folder).select("source_file", "line_no", "amount"))
    return lines.select("source_file", "line_no", parse_amount(F.col("amount")).alias("amount"),
                        amount_readable(F.col("amount")).alias("ok"))


def canonical_key_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = distinct_lines(staged_ledger(spark, folder).select("source_file", "line_no",
                                                               *KEY_COLUMNS))
    return lines.select("source_file", "line_no",
                        *[canonical_key(F.col(c)).alias(c) for c in KEY_COLUMNS])


def parse_entry_date_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = distinct_lines(staged_ledger(spark, folder).select("source_file", "line_no", "date_raw"))
    d = parse_entry_date(F.col("date_raw"))
    return lines.select("source_file", "line_no", "date_raw", d.alias("entry_date"),
                        F.year(d).alias("year"))


def fill_placeholders_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = distinct_lines(staged_ledger(spark, folder).select("source_file", "line_no",
                                                               *TEXT_COLUMNS))
    return lines.select("source_file", "line_no",
                        *[fill_placeholder(F.col(c)).alias(c) for c in TEXT_COLUMNS])


def filter_account_prefix_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = distinct_lines(staged_ledger(spark, folder).select("source_file", "line_no", "account"))
    return lines.where(fill_placeholder(F.col("account")).startswith(SUPPLIER_PREFIX))


def fold_accents_job(spark: SparkSession, folder: str) -> DataFrame:
    names = staged_ledger(spark, folder).select("supplier").where(
        F.col("supplier").isNotNull()).distinct()
    return names.select("supplier", fold_accents(F.col("supplier")).alias("folded"))


def company_label_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.company_labels(staged_ledger(spark, folder))


def format_brl_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    totals = reconcile.control_total(prep)
    return totals.withColumn("total_brl", format_brl(F.col("total")))


# Preparation.

def clean_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_ledger(spark, folder)
    return write_table(prepare.clean_ledger(staged), "clean_ledger")


def year_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return prep.bounds.select("company", "min_year", "max_year", "rows")


def filter_year_interval_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    valid = prep.lines.where(F.col("year").isNotNull())
    joined = join_small(valid, prep.cutoffs, "company")
    return joined.where(F.col("year") >= F.col("cutoff")).select(
        "interval_label", "company", "source_file", "line_no", "year", "cutoff")


def opening_balance_once_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return prepare.prepared_entries(prep).select(
        "interval_label", "company", "source_file", "line_no", "year", "entry_type")


def signed_amount_job(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Signed amounts; unreadable ones are null and also written as a table,
    or fail the job with ``strict``."""
    staged = staged_ledger(spark, folder)
    kept = prepare.keep_lines(prepare.typed_lines(staged, prepare.company_names(staged), SUPPLIER_PREFIX))
    unreadable = write_table(prepare.unreadable_lines(kept), "unreadable_amounts")
    if strict and (line := unreadable.first()):
        raise ValueError(f"unreadable amount {line.amount_text!r} in line {line.line_no} of {line.source_file}")
    return kept.select("source_file", "line_no", "side", "signed")


def prepared_entries_job(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """The entries of both reports, kept as a table."""
    return write_table(prepare.prepared_entries(prepared_with_errors(spark, folder, strict, keep=True)), "prepared_entries")


# Reconciliation.

def account_balances_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return reconcile.account_balances(prep)


def open_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return reconcile.open_accounts(reconcile.account_balances(prep))


def entries_of_open_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    prep = prepare.prepare(staged_ledger(spark, folder), keep=True, summed=False)
    return reconcile.entries_of_open_accounts(prep)


def document_balances_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return reconcile.document_balances(prep)


def first_entry_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return reconcile.first_entry(prep)


def attach_metadata_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    documents = reconcile.interval_documents(prep)
    return reconcile.attach_metadata(reconcile.document_balances(prep, documents),
                                     reconcile.first_entry(prep, documents))


def filter_open_items_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return reconcile.filter_open_items(reconcile.document_balances(prep))


def control_total_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return reconcile.control_total(prep)


def report_order_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return reconcile.report_order(prep)


def supplier_composition_job(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return reconcile.supplier_composition(prepared_with_errors(spark, folder, strict))


def report_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the open-invoice reports showed at any moment, kept as a table."""
    staged = staged_ledger(spark, folder)
    lines = prepare.supplier_lines(staged, copies=True)
    return write_table(history.report_history(lines, prepare.count_lines(staged)), "report_history")


def balance_check_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return reconcile.balance_check(prep)


# Analyses.

def composition_control_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.composition_control_gap(prep)


def settled_accounts_with_open_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.settled_accounts_with_open_documents(prep)


def opening_balance_rollforward_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.opening_balance_rollforward(prep)


def cutoff_year_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.cutoff_year_gaps(prep)


def supplier_open_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.supplier_open_totals(prep)


def top_open_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.top_open_accounts(prep)


def open_items_by_year_end_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.open_items_by_year_end(prep)


def open_items_rollover_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.open_items_rollover(prep)


def company_year_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.company_year_summary(prep)


def monthly_supplier_movement_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.monthly_supplier_movement(prep)


def open_invoice_aging_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.open_invoice_aging(prep)


def open_document_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    prep = prepare.prepare(staged_ledger(spark, folder), keep=True)
    return analysis.open_document_entries(prep)


def approx_distinct_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.approx_distinct_documents(prep)


def approx_balance_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.approx_balance_quantiles(prep)


def supplier_name_resolution_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return analysis.supplier_name_resolution(prep)


# Data quality.

def staging_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines staged more than once; also rewrites the staged table with one
    row per file line under the shared folder."""
    staged = staged_ledger(spark, folder)
    write_table(distinct_lines(staged), "ledger_rows_distinct")
    return quality.staging_duplicates(staged)


def malformed_amounts_job(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_ledger(spark, folder)
    names = prepare.company_names(staged)
    return write_table(quality.malformed_amounts(staged, names), "malformed_amounts")


def invalid_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    staged, prep = prepared(spark, folder)
    return write_table(quality.invalid_dates(prep, staged), "invalid_dates")


def supplier_name_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    _, prep = prepared(spark, folder)
    return quality.supplier_name_variants(prep)


def overlapping_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_ledger(spark, folder)
    return quality.overlapping_exports(staged, prepare.company_names(staged))


def repeated_postings_job(spark: SparkSession, folder: str) -> DataFrame:
    prep = prepare.prepare(staged_ledger(spark, folder), summed=False)
    return quality.repeated_postings(prep)


def late_files_job(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_ledger(spark, folder)
    return quality.late_files(staged, prepare.prepare(staged, summed=False))


def file_quality_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_ledger(spark, folder)
    return quality.file_quality_summary(staged, prepare.company_names(staged))


# Catalog and report requests.

def distinct_companies_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.distinct_companies(staged_ledger(spark, folder))


def list_companies_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.list_companies(staged_ledger(spark, folder))


def select_company_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.select_company_files(staged_ledger(spark, folder),
                                        read_table(spark, folder, REQUESTS))


def prefix_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_ledger(spark, folder)
    return catalog.prefix_collisions(staged, read_table(spark, folder, REQUESTS),
                                     prepare.company_names(staged))


def requested_compositions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compositions per request; failed requests and their reasons are
    written as a table beside the result."""
    staged = staged_ledger(spark, folder)
    reqs = read_table(spark, folder, REQUESTS)
    status = requests.request_status(staged, reqs)
    write_table(status.where(F.col("status") != "ok")
                .select("request_id", F.col("status").alias("reason")), "failed_requests")
    return requests.requested_compositions(staged, reqs)


def requested_balance_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_ledger(spark, folder)
    return requests.requested_balance_checks(staged, read_table(spark, folder, REQUESTS))


# Incremental maintenance.

def composition_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the staged ledger into a stored composition one load day at a
    time; the store lives under the shared folder."""
    store = f"{shared_dir(spark)}/stores/composition-{uuid.uuid4().hex}"
    return upsert.upsert_by_day(spark, staged_ledger(spark, folder), store)


# Statements and audits over all years.

def _all_years(spark: SparkSession, folder: str) -> PreparedLedger:
    return prepare.prepare(staged_ledger(spark, folder), intervals=prepare.INTERVALS[:1])


def _all_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared entries of all years, from typed lines that are stored once."""
    return prepare.prepared_entries(prepare.prepare(staged_ledger(spark, folder), intervals=prepare.INTERVALS[:1], keep=True, summed=False))


def supplier_statement_job(spark: SparkSession, folder: str) -> DataFrame:
    return statements.supplier_statement(_all_entries(spark, folder))


def trial_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return statements.trial_balance(prepare.clean_ledger(staged_ledger(spark, folder)))


def split_invoices_job(spark: SparkSession, folder: str) -> DataFrame:
    return statements.split_invoices(reconcile.supplier_composition(_all_years(spark, folder)))


def supplier_payment_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return statements.supplier_payment_days(_all_entries(spark, folder))


def reexport_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return statements.reexport_impact(_all_entries(spark, folder))


def payments_without_invoice_job(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payments_without_invoice(_all_entries(spark, folder))


def payment_allocation_job(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_allocation(reconcile.supplier_composition(_all_years(spark, folder)))
