"""Account statements and audits over the prepared supplier entries, and the trial balance.

All entries here are those of the interval with all years.  Amounts that
cannot be read count as nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import BALANCE_TYPE, parse_entry_date
from ..tables import bounded
from .prepare import CLEAN_LEDGER_CTES, PREPARED_ENTRIES_CTES, TOLERANCE
from .reconcile import COMPOSITION_CTES

INVOICE = ["company", "account_key", "document"]
# Entries summed in one window; an invoice with more has several.
BLOCK_ROWS = 100_000
# A document with a single run of digits that is not all zeros.
INVOICE_NUMBER = r"^[^0-9]*0*([1-9][0-9]*)[^0-9]*$"


def _total(column) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(BALANCE_TYPE)


def supplier_statement(entries: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every entry of each invoice in file and line order, with the balance after it.

    The entries of an invoice meet in one shuffle.  Undocumented entries of a
    large supplier form one long invoice: it is summed in blocks of lines that
    follow each other in a file, and each block starts from those before.
    """
    # Sorting by a number first spares most comparisons of the keys' texts.
    invoice = F.xxhash64(*INVOICE)
    long = bounded(entries.groupBy(invoice.alias("invoice")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows).select(
        "invoice", F.lit(True).alias("long")))
    block = F.when(F.col("long"), F.struct("source_file", F.floor(F.col("line_no") / block_rows).alias("part")))
    placed = entries.withColumn("invoice", invoice).join(long, "invoice", "left").withColumn("block", block)
    amount = F.coalesce("signed", F.lit(0))
    keys = ["invoice", *INVOICE, "block"]
    inside = Window.partitionBy(*keys).orderBy("source_file", "line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.withColumns({"position": F.count(F.lit(1)).over(inside), "running": F.sum(amount).over(inside)})
    totals = placed.where("long").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("total"))
    earlier = Window.partitionBy("invoice", *INVOICE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = bounded(totals.select(*keys, F.sum("n").over(earlier).alias("skipped"), F.sum("total").over(earlier).alias("carried")))
    return running.join(carried, keys, "left").select(
        *INVOICE, (F.col("position") + F.coalesce("skipped", F.lit(0))).alias("position"), "source_file", "line_no", "date_raw",
        "entry_type", "supplier", "signed",
        (F.col("running") + F.coalesce("carried", F.lit(0))).cast(BALANCE_TYPE).alias("running_balance"))


def trial_balance(ledger: DataFrame) -> DataFrame:
    """Opening, credits, debits and closing per company, year and level of the chart of accounts.

    ``ledger`` holds cleaned entries.  They are summed per account first; only
    those sums are repeated for the levels above.
    """
    opening = ~F.substring("entry_type", 1, 1).isin("0", "1")
    signed = F.when(F.col("credit"), F.col("amount")).otherwise(-F.col("amount"))
    accounts = ledger.where("company is not null and year is not null").groupBy("company", "year", "account").agg(
        F.count(F.lit(1)).alias("lines"), _total(F.when(opening, signed)).alias("opening"),
        _total(F.when(~opening & F.col("credit"), F.col("amount"))).alias("credits"),
        _total(F.when(~opening & ~F.col("credit"), F.col("amount"))).alias("debits"))
    parts = F.split("account", r"\.")
    levels = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(
        F.array_join(F.slice(parts, 1, n), ".").alias("node"), n.alias("level")))
    sums = accounts.withColumn("at", F.explode(levels)).groupBy("company", "year", "at.node", "at.level").agg(
        F.sum("lines").alias("lines"), *[F.sum(c).cast(BALANCE_TYPE).alias(c) for c in ("opening", "credits", "debits")])
    return sums.withColumn("closing", (F.col("opening") + F.col("credits") - F.col("debits")).cast(BALANCE_TYPE))


def split_invoices(composition: DataFrame) -> DataFrame:
    """Open invoices of one account whose documents differ only around the number, with what they sum to."""
    group = ["company", "account_key", "invoice_number"]
    numbered = composition.select(*INVOICE, F.regexp_extract("document", INVOICE_NUMBER, 1).alias("invoice_number"), "balance").where(
        "invoice_number != ''")
    joined = numbered.groupBy(*group).agg(F.count("document").alias("n"), F.sum("balance").cast(BALANCE_TYPE).alias("joined_balance"))
    return numbered.join(joined.where("n > 1"), group).select(
        *INVOICE, "invoice_number", "balance", "joined_balance", (F.abs("joined_balance") <= F.lit(TOLERANCE)).alias("cleared"))


def supplier_payment_days(entries: DataFrame) -> DataFrame:
    """Days from the first credit to the last debit of fully paid invoices, per supplier account, weighted by size."""
    credit, debit = F.col("signed") > 0, F.col("signed") < 0
    date = parse_entry_date(F.col("date_raw"))
    invoices = entries.where("signed is not null and document != '0'").groupBy(*INVOICE).agg(
        F.sum("signed").alias("balance"), F.sum(F.when(credit, F.col("signed"))).alias("size"),
        F.datediff(F.max(F.when(debit, date)), F.min(F.when(credit, date))).alias("days"))
    paid = invoices.where((F.abs("balance") <= F.lit(TOLERANCE)) & F.col("days").isNotNull())
    return paid.groupBy("company", "account_key").agg(
        F.count("days").alias("invoices"), F.sum("size").cast(BALANCE_TYPE).alias("paid"),
        (F.sum(F.col("size") * F.col("days")).cast("double") / F.sum("size").cast("double")).alias("average_days"),
        F.max("days").alias("longest_days"))


def reexport_impact(entries: DataFrame) -> DataFrame:
    """Invoices whose balance counts postings again that several export files repeat.

    Equal postings count as often as in the file that holds most of them.
    """
    posting = [*INVOICE, "entry_date", "signed"]
    dated = entries.where("signed is not null").select(*INVOICE, parse_entry_date(F.col("date_raw")).alias("entry_date"), "signed", "source_file")
    # Equal postings meet once, and are counted by file and in all where they are.
    per_file = dated.repartition(*posting).groupBy(*posting, "source_file").agg(F.count(F.lit(1)).alias("n"))
    postings = per_file.groupBy(*posting).agg(F.sum("n").alias("n"), F.max("n").alias("once"))
    found = postings.groupBy(*INVOICE).agg(
        F.sum(F.col("signed") * F.col("n")).cast(BALANCE_TYPE).alias("reported"),
        F.sum(F.col("signed") * F.col("once")).cast(BALANCE_TYPE).alias("corrected"), F.sum(F.col("n") - F.col("once")).alias("surplus"))
    return found.where("surplus > 0").select(*INVOICE, "reported", "corrected",
                                             (F.col("reported") - F.col("corrected")).cast(BALANCE_TYPE).alias("difference"), "surplus")


# Reference SQL (DuckDB dialect).
SUPPLIER_STATEMENT_SQL = PREPARED_ENTRIES_CTES + """
SELECT company, account_key, document, row_number() OVER w AS position, source_file, line_no, date_raw, entry_type,
       supplier, signed, sum(coalesce(signed, 0)) OVER w AS running_balance
FROM entries WHERE interval_label = 'Todos os anos'
WINDOW w AS (PARTITION BY company, account_key, document ORDER BY source_file, line_no)
"""

TRIAL_BALANCE_SQL = CLEAN_LEDGER_CTES + """
, nodes AS (
  SELECT *, unnest(range(1, len(string_split(account, '.')) + 1)) AS level
  FROM typed WHERE company IS NOT NULL AND year IS NOT NULL
), sums AS (
  SELECT company, year, array_to_string(string_split(account, '.')[1:level], '.') AS node, CAST(level AS INTEGER) AS level,
         count(*) AS lines, coalesce(sum(signed) FILTER (NOT movement), 0) AS opening,
         coalesce(sum(amount) FILTER (movement AND credit), 0) AS credits,
         coalesce(sum(amount) FILTER (movement AND NOT credit), 0) AS debits
  FROM nodes GROUP BY ALL
)
SELECT *, opening + credits - debits AS closing FROM sums
"""

SPLIT_INVOICES_SQL = COMPOSITION_CTES + """
, runs AS (
  SELECT *, regexp_extract_all(document, '[0-9]+') AS digits FROM composition WHERE interval_label = 'Todos os anos'
), numbered AS (
  SELECT *, ltrim(digits[1], '0') AS invoice_number FROM runs WHERE len(digits) = 1 AND ltrim(digits[1], '0') != ''
)
SELECT company, account_key, document, invoice_number, balance, sum(balance) OVER w AS joined_balance,
       abs(sum(balance) OVER w) <= 0.009 AS cleared
FROM numbered
WINDOW w AS (PARTITION BY company, account_key, invoice_number)
QUALIFY count(*) OVER w > 1
"""

SUPPLIER_PAYMENT_DAYS_SQL = PREPARED_ENTRIES_CTES + """
, invoices AS (
  SELECT company, account_key, document, sum(signed) AS balance, sum(signed) FILTER (signed > 0) AS size,
         max(entry_date) FILTER (signed < 0) - min(entry_date) FILTER (signed > 0) AS days
  FROM entries WHERE interval_label = 'Todos os anos' AND signed IS NOT NULL AND document != '0' GROUP BY ALL
)
SELECT company, account_key, count(*) AS invoices, sum(size) AS paid,
       CAST(sum(size * days) AS DOUBLE) / CAST(sum(size) AS DOUBLE) AS average_days, max(days) AS longest_days
FROM invoices WHERE abs(balance) <= 0.009 AND days IS NOT NULL GROUP BY ALL
"""

REEXPORT_IMPACT_SQL = PREPARED_ENTRIES_CTES + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company, account_key, document, entry_date, signed, source_file ORDER BY line_no) AS nth
  FROM entries WHERE interval_label = 'Todos os anos' AND signed IS NOT NULL
), marked AS (
  SELECT *, row_number() OVER (PARTITION BY company, account_key, document, entry_date, signed, nth ORDER BY source_file) = 1 AS counts
  FROM ranked
)
SELECT company, account_key, document, sum(signed) AS reported, coalesce(sum(signed) FILTER (counts), 0) AS corrected,
       sum(signed) - coalesce(sum(signed) FILTER (counts), 0) AS difference, count(*) FILTER (NOT counts) AS surplus
FROM marked GROUP BY ALL HAVING count(*) FILTER (NOT counts) > 0
"""
