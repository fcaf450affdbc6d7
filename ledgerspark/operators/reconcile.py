"""Netting of credits against debits: account and document balances, the
open-invoice composition and the control total.

The composition is computed in fused form: the prepared document-year groups
are nested by document and summed per interval within the row, together with
the document's first line (the least (file, line) struct), and
accounts that net to zero are removed with a semi-join against the account
totals.  That join, not a window, is where a hot account meets the per-account
totals, so adaptive execution can split its partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import BALANCE_TYPE, format_brl
from ..tables import join_small
from .numbering import number_rows
from .prepare import (
    INTERVALS,
    PREPARED_ENTRIES_CTES,
    TOLERANCE,
    PreparedLedger,
    entries_within,
    in_interval,
    interval_partials,
    nest_years,
)

ACCOUNT_KEYS = ["interval_label", "company", "account_key"]
DOCUMENT_KEYS = ACCOUNT_KEYS + ["document"]


def is_open(balance) -> F.Column:
    """Not settled: a non-null balance whose absolute value exceeds the tolerance."""
    return balance.isNotNull() & (F.abs(balance) > F.lit(TOLERANCE))


def interval_documents(prep: PreparedLedger) -> DataFrame:
    """Per interval, company, account and document: the exact balance, the
    line count and the first line (file, line, supplier, date text).

    A document's few years stand in one row, so each interval is summed there
    and nothing is shuffled once per interval."""
    documents = nest_years(prep.partials) if prep.documents is None else prep.documents
    return sum_years(join_small(documents, prep.cutoffs, "company"),
                     lambda group: in_interval(group["year"], F.col("cutoff"), group["movement"])).select(
        *DOCUMENT_KEYS, "balance", "entries", "first")


def sum_years(documents: DataFrame, wanted: Callable[[Column], Column]) -> DataFrame:
    """Add balance, line count and first line over the ``wanted`` groups of each row's ``years``; rows without any are dropped.

    Most documents have a single group, which is taken as it stands: lists are only gone through where there are more."""
    def add(total: Column, group: Column) -> Column:
        return F.coalesce(total + group["signed"], total, group["signed"]).cast(BALANCE_TYPE)

    single, only = F.size("years") == 1, F.get("years", F.lit(0))
    kept = documents.where(F.when(single, wanted(only)).otherwise(F.exists("years", wanted))).withColumn(
        "years", F.when(single, F.col("years")).otherwise(F.filter("years", wanted)))
    return kept.withColumns({
        "balance": F.when(single, only["signed"].cast(BALANCE_TYPE)).otherwise(F.aggregate("years", F.lit(None).cast(BALANCE_TYPE), add)),
        "entries": F.when(single, only["entries"]).otherwise(
            F.aggregate("years", F.lit(0).cast("bigint"), lambda total, group: total + group["entries"])),
        "first": F.when(single, only["first"]).otherwise(F.array_min("years.first")),
    })


def account_balances(prep: PreparedLedger) -> DataFrame:
    """Net balance and entry count of every supplier account per company and interval.

    Accounts are summed by year first, so that only a few rows of each are moved and meet the intervals."""
    years = prep.partials.where(F.col("year").isNotNull()).groupBy("company", "account_key", "year", "movement").agg(
        F.sum("signed").alias("balance"), F.sum("entries").alias("entries"))
    kept = join_small(years, prep.cutoffs, "company").where(in_interval(F.col("year"), F.col("cutoff"), F.col("movement")))
    return kept.groupBy(*ACCOUNT_KEYS).agg(
        F.sum("balance").cast(BALANCE_TYPE).alias("balance"),
        F.sum("entries").alias("entries"),
    )


def open_accounts(balances: DataFrame) -> DataFrame:
    """Accounts whose absolute net balance exceeds the tolerance."""
    return balances.where(is_open(F.col("balance"))).select(*ACCOUNT_KEYS, "balance")


def entries_of_open_accounts(prep: PreparedLedger, accounts: DataFrame | None = None) -> DataFrame:
    """Prepared entries of open accounts only; settled accounts drop whole."""
    accounts = open_accounts(account_balances(prep)) if accounts is None else accounts
    return entries_within(prep, accounts, ["company", "account_key"]).select(
        "interval_label", "company", "source_file", "line_no", "account_key", "document", "signed")


def document_balances(prep: PreparedLedger, documents: DataFrame | None = None) -> DataFrame:
    """Balance per account and document, within open accounts, zeros included."""
    documents = interval_documents(prep) if documents is None else documents
    accounts = open_accounts(account_balances(prep))
    kept = documents.join(accounts.select(*ACCOUNT_KEYS), ACCOUNT_KEYS, "left_semi")
    return kept.select(*DOCUMENT_KEYS, "balance")


def first_entry(prep: PreparedLedger, documents: DataFrame | None = None) -> DataFrame:
    """Supplier and date text of each document's first entry in file and line
    order, over all prepared entries (settled accounts included)."""
    documents = interval_documents(prep) if documents is None else documents
    return documents.select(
        *DOCUMENT_KEYS,
        F.col("first.supplier").alias("supplier"),
        F.col("first.date_raw").alias("date_raw"),
        F.col("first.source_file").alias("source_file"),
        F.col("first.line_no").alias("line_no"),
    )


def attach_metadata(balances: DataFrame, firsts: DataFrame) -> DataFrame:
    """Left join of document balances with their first entries."""
    return balances.join(firsts.select(*DOCUMENT_KEYS, "supplier", "date_raw"),
                         DOCUMENT_KEYS, "left").select(
        *DOCUMENT_KEYS, "supplier", "date_raw", "balance")


def filter_open_items(balances: DataFrame) -> DataFrame:
    """Document balances above the tolerance in absolute value; overpayments stay."""
    return balances.where(is_open(F.col("balance")))


def open_documents(prep: PreparedLedger, documents: DataFrame | None = None) -> DataFrame:
    """Fused composition: open documents of open accounts, with first line."""
    documents = interval_documents(prep) if documents is None else documents
    accounts = open_accounts(account_balances(prep))
    return (documents.where(is_open(F.col("balance")))
            .join(accounts.select(*ACCOUNT_KEYS), ACCOUNT_KEYS, "left_semi"))


COMPOSITION_COLUMNS = ("company", "interval_label", "account_key", "supplier",
                       "document", "date_raw", "balance")


def supplier_composition(prep: PreparedLedger) -> DataFrame:
    """Open invoices per supplier account, company and interval."""
    return open_documents(prep).select(
        "company", "interval_label", "account_key",
        F.col("first.supplier").alias("supplier"), "document",
        F.col("first.date_raw").alias("date_raw"), "balance",
    )


def report_order(prep: PreparedLedger) -> DataFrame:
    """Position of each composition line: invoices numbered per company and
    interval by their first (file, line) among open-account entries.

    Numbering runs over the composition (one row per open invoice), not the
    raw lines, and splits a company with many open invoices over several
    tasks.
    """
    rows = open_documents(prep).select(
        *DOCUMENT_KEYS, F.col("first.source_file").alias("first_file"),
        F.col("first.line_no").alias("first_line"))
    numbered = number_rows(rows, ["company", "interval_label"], ["first_file", "first_line"])
    return numbered.select(*DOCUMENT_KEYS, "position")


def interval_companies(prep: PreparedLedger, intervals=INTERVALS) -> DataFrame:
    """Every company named by a file, once per interval."""
    labels = F.array(*[F.lit(label) for label, _ in intervals])
    return prep.companies.select(F.explode(labels).alias("interval_label"), "company")


def control_total(prep: PreparedLedger, intervals=INTERVALS) -> DataFrame:
    """Sum of every signed prepared entry per company and interval, without
    tolerance; companies without entries total 0."""
    totals = interval_partials(prep).groupBy("interval_label", "company").agg(
        F.sum("signed").alias("total"))
    base = interval_companies(prep, intervals)
    return join_small(base, totals, ["interval_label", "company"], "left").select(
        "interval_label", "company",
        F.coalesce(F.col("total"), F.lit(0)).cast(BALANCE_TYPE).alias("total"))


def balance_check(prep: PreparedLedger, intervals=INTERVALS) -> DataFrame:
    """Control totals with their Brazilian money text."""
    totals = control_total(prep, intervals)
    return totals.select("company", "interval_label", "total",
                         format_brl(F.col("total")).alias("total_brl"))


# Reference SQL (DuckDB) in unfused form: settled accounts are removed from the
# entries before the per-document sum, and the first entry is a row_number.
COMPOSITION_CTES = PREPARED_ENTRIES_CTES + """
, account_totals AS (
  SELECT interval_label, company, account_key, sum(signed) AS balance, count(*) AS entries
  FROM entries GROUP BY ALL
), open_accts AS (
  SELECT * FROM account_totals WHERE abs(balance) > 0.009
), doc_balances AS (
  SELECT interval_label, company, account_key, document, sum(signed) AS balance
  FROM entries SEMI JOIN open_accts USING (interval_label, company, account_key)
  GROUP BY ALL
), firsts AS (
  SELECT interval_label, company, account_key, document, supplier, date_raw, source_file, line_no
  FROM entries
  QUALIFY row_number() OVER (PARTITION BY interval_label, company, account_key, document
                             ORDER BY source_file, line_no) = 1
), composition AS (
  SELECT company, interval_label, account_key, supplier, document, date_raw,
         CAST(balance AS DECIMAL(30,4)) AS balance
  FROM doc_balances LEFT JOIN firsts USING (interval_label, company, account_key, document)
  WHERE abs(balance) > 0.009
), companies AS (
  SELECT DISTINCT company FROM typed WHERE company IS NOT NULL
), totals AS (
  SELECT i.interval_label, c.company,
         CAST(coalesce((SELECT sum(signed) FROM entries e
                        WHERE e.company = c.company AND e.interval_label = i.interval_label), 0)
              AS DECIMAL(30,4)) AS total
  FROM companies c CROSS JOIN intervals i
)
"""

SUPPLIER_COMPOSITION_SQL = COMPOSITION_CTES + """
SELECT * FROM composition
"""

CONTROL_TOTAL_SQL = COMPOSITION_CTES + """
SELECT interval_label, company, total FROM totals
"""

ACCOUNT_BALANCES_SQL = COMPOSITION_CTES + """
SELECT interval_label, company, account_key, CAST(balance AS DECIMAL(30,4)) AS balance, entries
FROM account_totals
"""

OPEN_ACCOUNTS_SQL = COMPOSITION_CTES + """
SELECT interval_label, company, account_key, CAST(balance AS DECIMAL(30,4)) AS balance
FROM open_accts
"""

ENTRIES_OF_OPEN_ACCOUNTS_SQL = COMPOSITION_CTES + """
SELECT interval_label, company, source_file, line_no, account_key, document, signed
FROM entries SEMI JOIN open_accts USING (interval_label, company, account_key)
"""

DOCUMENT_BALANCES_SQL = COMPOSITION_CTES + """
SELECT interval_label, company, account_key, document, CAST(balance AS DECIMAL(30,4)) AS balance
FROM doc_balances
"""

FILTER_OPEN_ITEMS_SQL = COMPOSITION_CTES + """
SELECT interval_label, company, account_key, document, CAST(balance AS DECIMAL(30,4)) AS balance
FROM doc_balances WHERE abs(balance) > 0.009
"""

FIRST_ENTRY_SQL = COMPOSITION_CTES + """
SELECT interval_label, company, account_key, document, supplier, date_raw, source_file, line_no
FROM firsts
"""

ATTACH_METADATA_SQL = COMPOSITION_CTES + """
SELECT interval_label, company, account_key, document, supplier, date_raw,
       CAST(balance AS DECIMAL(30,4)) AS balance
FROM doc_balances LEFT JOIN firsts USING (interval_label, company, account_key, document)
"""

REPORT_ORDER_SQL = COMPOSITION_CTES + """
SELECT interval_label, company, account_key, document,
       row_number() OVER (PARTITION BY company, interval_label ORDER BY f.source_file, f.line_no)
         AS position
FROM composition c JOIN firsts f USING (interval_label, company, account_key, document)
"""

BALANCE_CHECK_SQL = COMPOSITION_CTES + """
SELECT company, interval_label, total,
       CASE WHEN total < 0 THEN '-' ELSE '' END
         || translate(format('{:,.2f}', CAST(round_even(abs(total), 2) AS DOUBLE)), ',.', '.,')
         AS total_brl
FROM totals
"""

# Brazilian money text of a DECIMAL column in DuckDB: cents rounded half to
# even, '.' between thousands, ',' before the cents, '-' for any negative value.
def brl_text_sql(col: str) -> str:
    low = f"CAST(floor({col} * 100) AS HUGEINT)"
    frac = f"({col} * 100 - floor({col} * 100))"
    units = (f"abs(CASE WHEN {frac} > 0.5 OR ({frac} = 0.5 AND {low} % 2 <> 0) "
             f"THEN {low} + 1 ELSE {low} END)")
    return (f"(CASE WHEN {col} < 0 THEN '-' ELSE '' END"
            f" || replace(format('{{:,}}', {units} // 100), ',', '.') || ','"
            f" || lpad(CAST({units} % 100 AS VARCHAR), 2, '0'))")


FORMAT_BRL_SQL = COMPOSITION_CTES + f"""
SELECT interval_label, company, total, {brl_text_sql("total")} AS total_brl
FROM totals
"""
