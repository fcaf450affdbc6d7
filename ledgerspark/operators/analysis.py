"""Analyses built on the prepared ledger: movement summaries, roll-forward
checks, aging, history of the composition and supplier-level views.

Each works from the document-year aggregate or the typed supplier lines with
grouped aggregation; windows only run over already aggregated rows whose
partitions are bounded by the number of years or kept to a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import BALANCE_TYPE, fold_accents, parse_entry_date
from ..tables import join_small
from .prepare import ALL_YEARS, PreparedLedger, entries_within, in_interval, nest_years
from .reconcile import (
    ACCOUNT_KEYS,
    COMPOSITION_CTES,
    account_balances,
    control_total,
    interval_documents,
    is_open,
    open_documents,
    sum_years,
    supplier_composition,
)

SUM_TYPE = "decimal(38,4)"


def _sum_if(cond, value) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast(SUM_TYPE)


def company_year_summary(prep: PreparedLedger) -> DataFrame:
    """Per company and entry year: lines, unreadable lines, credits, debits,
    opening balances and net change of the supplier accounts."""
    lines = prep.lines.where(F.col("year").isNotNull())
    amount, signed = F.col("amount"), F.col("signed")
    return lines.groupBy("company", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(amount.isNull(), 1).otherwise(0)).cast("bigint").alias("unreadable_lines"),
        _sum_if(F.col("credit"), amount).alias("credits"),
        _sum_if(~F.col("credit"), amount).alias("debits"),
        _sum_if(~F.col("movement"), signed).alias("opening"),
        _sum_if(F.lit(True), signed).alias("net"),
    )


def monthly_supplier_movement(prep: PreparedLedger) -> DataFrame:
    """Monthly credits, debits and net movement per supplier account."""
    lines = prep.lines.where(F.col("year").isNotNull() & F.col("amount").isNotNull())
    amount = F.col("amount")
    grouped = lines.groupBy("company", "account_key",
                            F.trunc("entry_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_if(F.col("credit"), amount).alias("credits"),
        _sum_if(~F.col("credit"), amount).alias("debits"),
    )
    return grouped.withColumn("net", (F.col("credits") - F.col("debits")).cast(SUM_TYPE))


def cutoff_year_gaps(prep: PreparedLedger) -> DataFrame:
    """Whether each interval's cutoff year has data, and the opening
    balances after the cutoff that the interval never counts."""
    per_year = prep.partials.where(F.col("year").isNotNull()).groupBy("company", "year").agg(
        F.coalesce(F.sum(F.when(~F.col("movement"), F.col("signed"))), F.lit(0)).alias("opening"))
    cutoffs = prep.cutoffs.join(prep.bounds.where(F.col("min_year").isNotNull())
                                .select("company"), "company", "left_semi")
    joined = cutoffs.join(per_year, "company", "left")
    return joined.groupBy("company", "interval_label", "cutoff").agg(
        F.coalesce(F.max(F.col("year") == F.col("cutoff")), F.lit(False)).alias("has_rows"),
        _sum_if(F.col("year") > F.col("cutoff"), F.col("opening")).cast(BALANCE_TYPE)
        .alias("dropped"),
    ).select("company", "interval_label", "cutoff", "has_rows", "dropped")


def opening_balance_rollforward(prep: PreparedLedger) -> DataFrame:
    """Carried-forward balance of each account and year against the closing
    balance of the years before it, counted from the company's first year."""
    valid = prep.partials.where(F.col("year").isNotNull())
    acct_year = valid.groupBy("company", "account_key", "year").agg(
        F.coalesce(F.sum("signed"), F.lit(0)).alias("all_signed"),
        F.coalesce(F.sum(F.when(F.col("movement"), F.col("signed"))), F.lit(0)).alias("moves"),
        F.coalesce(F.sum(F.when(~F.col("movement"), F.col("signed"))), F.lit(0)).alias("carried"),
    )
    company_years = valid.select("company", "year").distinct()
    accounts = valid.select("company", "account_key").distinct()
    grid = join_small(accounts, company_years, "company")
    full = join_small(grid.join(acct_year, ["company", "account_key", "year"], "left"),
                      prep.bounds.select("company", "min_year"), "company")
    contribution = F.when(F.col("year") == F.col("min_year"), F.col("all_signed")) \
        .otherwise(F.col("moves"))
    w = (Window.partitionBy("company", "account_key").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, -1))
    with_expected = full.withColumn(
        "expected", F.coalesce(F.sum(F.coalesce(contribution, F.lit(0))).over(w), F.lit(0)))
    out = with_expected.where(F.col("year") > F.col("min_year")).select(
        "company", "account_key", "year",
        F.coalesce(F.col("carried"), F.lit(0)).cast(BALANCE_TYPE).alias("carried"),
        F.col("expected").cast(BALANCE_TYPE).alias("expected"),
    )
    return (out.where((F.col("carried") != 0) | (F.col("expected") != 0))
            .withColumn("difference", (F.col("carried") - F.col("expected")).cast(BALANCE_TYPE)))


def settled_accounts_with_open_documents(prep: PreparedLedger) -> DataFrame:
    """Accounts netting to zero although some of their documents are open."""
    documents = interval_documents(prep)
    balances = account_balances(prep)
    settled = balances.where(~is_open(F.col("balance")))
    open_docs = documents.where(is_open(F.col("balance")))
    per_account = open_docs.groupBy(*ACCOUNT_KEYS).agg(
        F.count(F.lit(1)).alias("open_documents"),
        F.max(F.abs("balance")).cast(BALANCE_TYPE).alias("largest"))
    return settled.join(per_account, ACCOUNT_KEYS).select(
        *ACCOUNT_KEYS, F.col("balance").alias("account_balance"), "open_documents", "largest")


def supplier_open_totals(prep: PreparedLedger, composition: DataFrame | None = None) -> DataFrame:
    """Amount still owed per supplier account over its open invoices, named
    by the supplier of its first-appearing invoice."""
    rows = open_documents(prep) if composition is None else composition
    return rows.groupBy("company", "interval_label", "account_key").agg(
        F.min(F.struct(F.col("first.source_file"), F.col("first.line_no"),
                       F.col("first.supplier").alias("supplier"))).alias("head"),
        F.count(F.lit(1)).alias("open_documents"),
        F.sum("balance").cast(SUM_TYPE).alias("open_total"),
    ).select("company", "interval_label", "account_key", F.col("head.supplier").alias("supplier"),
             "open_documents", "open_total")


def top_open_accounts(prep: PreparedLedger, k: int = 10) -> DataFrame:
    """The ``k`` supplier accounts owed the most per company, all years.

    The rank filter lets Spark keep only the top rows of each company per
    partition before the shuffle (window group limit).
    """
    totals = supplier_open_totals(prep).where(F.col("interval_label") == ALL_YEARS)
    w = Window.partitionBy("company").orderBy(F.col("open_total").desc(), F.col("account_key"))
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("company", "rank", "account_key", "supplier", "open_documents", "open_total"))


def composition_control_gap(prep: PreparedLedger) -> DataFrame:
    """Control total against the open-invoice report per company and interval."""
    totals = control_total(prep)
    comp = supplier_composition(prep).groupBy("company", "interval_label").agg(
        F.sum("balance").alias("composition"), F.count(F.lit(1)).alias("open_documents"))
    joined = totals.join(comp, ["company", "interval_label"], "left")
    composition = F.coalesce(F.col("composition"), F.lit(0)).cast(BALANCE_TYPE)
    return joined.select(
        "company", "interval_label", "total", composition.alias("composition"),
        (F.col("total") - composition).cast(BALANCE_TYPE).alias("gap"),
        F.coalesce(F.col("open_documents"), F.lit(0)).cast("bigint").alias("open_documents"))


def open_document_entries(prep: PreparedLedger) -> DataFrame:
    """The prepared lines behind every open invoice of the composition."""
    return entries_within(prep, open_documents(prep), ["company", "account_key", "document"]).select(
        "interval_label", "company", "account_key", "document", "source_file", "line_no",
        "year", "date_raw", "entry_type", "supplier", "signed")


def open_invoice_aging(prep: PreparedLedger) -> DataFrame:
    """Age in days of every open invoice of the all-years composition, at the
    company's latest valid supplier-account entry date."""
    as_of = prep.lines.groupBy("company").agg(F.max("entry_date").alias("as_of"))
    comp = supplier_composition(prep).where(F.col("interval_label") == ALL_YEARS)
    dated = comp.withColumn("invoice_date", parse_entry_date(F.col("date_raw")))
    return join_small(dated, as_of, "company").select(
        "company", "account_key", "document", "supplier", "date_raw", "balance",
        "invoice_date", "as_of",
        F.datediff("as_of", "invoice_date").alias("age_days"))


def open_items_by_year_end(prep: PreparedLedger) -> DataFrame:
    """The all-years composition as it stood at the end of every year.

    Each document, with its few years in one row, is repeated for every year
    end of its company and summed up to it there, and then netted exactly as
    the composition is.
    """
    bounds = prep.bounds.where(F.col("min_year").isNotNull()).select(
        "company", "min_year", "max_year")
    year_ends = bounds.withColumn("as_of_year", F.explode(F.sequence("min_year", "max_year")))
    documents = nest_years(prep.partials) if prep.documents is None else prep.documents
    keys = ["company", "as_of_year", "account_key"]
    docs = sum_years(join_small(documents, year_ends, "company"), lambda group: (group["year"] <= F.col("as_of_year"))
                     & in_interval(group["year"], F.col("min_year"), group["movement"]))
    accounts = docs.groupBy(*keys).agg(F.sum("balance").alias("account_balance")).where(
        is_open(F.col("account_balance")))
    return (docs.where(is_open(F.col("balance"))).join(accounts.select(*keys), keys, "left_semi")
            .select("company", "as_of_year", "account_key",
                    F.col("first.supplier").alias("supplier"), "document",
                    F.col("first.date_raw").alias("date_raw"), "balance"))


def open_items_rollover(prep: PreparedLedger) -> DataFrame:
    """Invoices newly open, settled or changed from one year end to the next."""
    items = open_items_by_year_end(prep)
    bounds = prep.bounds.select("company", "min_year", "max_year")
    keys = ["company", "as_of_year", "account_key", "document"]
    after = items.select(*keys, F.col("supplier").alias("supplier_after"),
                         F.col("balance").alias("balance_after"))
    before = items.select("company", (F.col("as_of_year") + 1).alias("as_of_year"),
                          "account_key", "document",
                          F.col("supplier").alias("supplier_before"),
                          F.col("balance").alias("balance_before"))
    joined = join_small(after.join(before, keys, "full"), bounds, "company")
    joined = joined.where((F.col("as_of_year") > F.col("min_year"))
                          & (F.col("as_of_year") <= F.col("max_year")))
    status = (F.when(F.col("balance_before").isNull(), F.lit("new"))
              .when(F.col("balance_after").isNull(), F.lit("settled"))
              .when(F.col("balance_before") != F.col("balance_after"), F.lit("changed")))
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *keys, F.coalesce("supplier_after", "supplier_before").alias("supplier"), "status",
        "balance_before", "balance_after")


def approx_distinct_documents(prep: PreparedLedger, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct invoices and exact line count per supplier account
    (HyperLogLog++ sketches merged across partitions)."""
    return prep.lines.groupBy("company", "account_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("document", rsd).cast("bigint").alias("documents"))


def approx_balance_quantiles(prep: PreparedLedger, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of open invoice balances of
    the all-years composition, per company."""
    comp = supplier_composition(prep).where(F.col("interval_label") == ALL_YEARS)
    q = F.percentile_approx("balance", [0.25, 0.5, 0.75, 0.99], accuracy)
    return comp.groupBy("company").agg(F.count(F.lit(1)).alias("open_documents"),
                                       q.alias("q")).select(
        "company", "open_documents",
        *[F.col("q")[i].cast(BALANCE_TYPE).alias(n)
          for i, n in enumerate(["p25", "p50", "p75", "p99"])])


# Spellings of words in supplier names that mean the same.
SAME_WORDS = {"s a": "sa", "limitada": "ltda", "companhia": "cia"}


def supplier_name_key(folded) -> F.Column:
    """Matching key of a folded supplier name: '&' read as 'e', punctuation
    removed, legal forms spelled one way, white space collapsed."""
    text = F.regexp_replace(F.regexp_replace(folded, "&", " e "), r"[^a-z0-9]+", " ")
    text = F.concat(F.lit(" "), F.trim(text), F.lit(" "))
    for spelling, word in SAME_WORDS.items():
        text = F.regexp_replace(text, f" {spelling} ", f" {word} ")
    return F.trim(text)


def supplier_name_resolution(prep: PreparedLedger) -> DataFrame:
    """Group supplier spellings into real-world suppliers.

    Spellings that agree after accent folding, case folding, punctuation
    removal and writing legal forms one way ('S.A.' = 'S/A', 'Limitada' =
    'Ltda.') are one supplier, named by its most used spelling.  Firms of
    different legal forms are different suppliers.  One row per
    spelling with the supplier it resolves to and where it is used.
    """
    spellings = (prep.lines.where(F.col("supplier") != "0")
                 .groupBy("supplier").agg(
                     F.count(F.lit(1)).alias("lines"),
                     F.countDistinct("company", "account_key").alias("accounts"),
                     F.countDistinct("company").alias("companies")))
    keyed = spellings.withColumn("supplier_key", supplier_name_key(fold_accents(F.col("supplier"))))
    named = keyed.groupBy("supplier_key").agg(
        F.max(F.struct("lines", F.col("supplier"))).alias("top"),
        F.count(F.lit(1)).alias("spellings"))
    return keyed.join(named, "supplier_key").select(
        "supplier", "supplier_key", F.col("top.supplier").alias("resolved_name"),
        "spellings", "lines", "accounts", "companies")


# Reference SQL (DuckDB) for the analyses that have an exact result.
SUPPLIER_OPEN_TOTALS_SQL = COMPOSITION_CTES + """
, open_totals AS (
  SELECT c.company, c.interval_label, c.account_key,
         arg_min(c.supplier, f.source_file || chr(0) || lpad(CAST(f.line_no AS VARCHAR), 10, '0'))
           AS supplier,
         count(*) AS open_documents, CAST(sum(c.balance) AS DECIMAL(38,4)) AS open_total
  FROM composition c JOIN firsts f USING (interval_label, company, account_key, document)
  GROUP BY ALL
)
"""

SUPPLIER_OPEN_TOTALS_QUERY_SQL = SUPPLIER_OPEN_TOTALS_SQL + "SELECT * FROM open_totals"

TOP_OPEN_ACCOUNTS_SQL = SUPPLIER_OPEN_TOTALS_SQL + """
SELECT company, rank, account_key, supplier, open_documents, open_total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY company ORDER BY open_total DESC, account_key)
                 AS INTEGER) AS rank
  FROM open_totals WHERE interval_label = 'Todos os anos'
) WHERE rank <= 10
"""

COMPOSITION_CONTROL_GAP_SQL = COMPOSITION_CTES + """
SELECT t.company, t.interval_label, t.total,
       CAST(coalesce(c.composition, 0) AS DECIMAL(30,4)) AS composition,
       CAST(t.total - coalesce(c.composition, 0) AS DECIMAL(30,4)) AS gap,
       coalesce(c.open_documents, 0) AS open_documents
FROM totals t LEFT JOIN (
  SELECT company, interval_label, sum(balance) AS composition, count(*) AS open_documents
  FROM composition GROUP BY ALL
) c USING (company, interval_label)
"""

SETTLED_ACCOUNTS_WITH_OPEN_DOCUMENTS_SQL = COMPOSITION_CTES + """
SELECT a.interval_label, a.company, a.account_key, CAST(a.balance AS DECIMAL(30,4)) AS account_balance,
       count(*) AS open_documents, CAST(max(abs(d.balance)) AS DECIMAL(30,4)) AS largest
FROM account_totals a
JOIN (SELECT interval_label, company, account_key, document, sum(signed) AS balance
      FROM entries GROUP BY ALL) d USING (interval_label, company, account_key)
WHERE abs(a.balance) <= 0.009 AND abs(d.balance) > 0.009
GROUP BY a.interval_label, a.company, a.account_key, a.balance
"""

COMPANY_YEAR_SUMMARY_SQL = COMPOSITION_CTES + """
SELECT company, year, count(*) AS lines,
       count(*) FILTER (WHERE amount IS NULL) AS unreadable_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE credit), 0) AS DECIMAL(38,4)) AS credits,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT credit), 0) AS DECIMAL(38,4)) AS debits,
       CAST(coalesce(sum(signed) FILTER (WHERE NOT movement), 0) AS DECIMAL(38,4)) AS opening,
       CAST(coalesce(sum(signed), 0) AS DECIMAL(38,4)) AS net
FROM sup WHERE year IS NOT NULL GROUP BY company, year
"""

MONTHLY_SUPPLIER_MOVEMENT_SQL = COMPOSITION_CTES + """
SELECT company, account_key, CAST(date_trunc('month', entry_date) AS DATE) AS month,
       count(*) AS lines,
       CAST(coalesce(sum(amount) FILTER (WHERE credit), 0) AS DECIMAL(38,4)) AS credits,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT credit), 0) AS DECIMAL(38,4)) AS debits,
       CAST(coalesce(sum(amount) FILTER (WHERE credit), 0)
            - coalesce(sum(amount) FILTER (WHERE NOT credit), 0) AS DECIMAL(38,4)) AS net
FROM sup WHERE year IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
"""

CUTOFF_YEAR_GAPS_SQL = COMPOSITION_CTES + """
SELECT c.company, c.interval_label, c.cutoff,
       coalesce(bool_or(s.year = c.cutoff), false) AS has_rows,
       CAST(coalesce(sum(s.signed) FILTER (WHERE s.year > c.cutoff AND NOT s.movement), 0)
            AS DECIMAL(30,4)) AS dropped
FROM cutoffs c JOIN bounds b USING (company)
LEFT JOIN sup s ON s.company = c.company AND s.year IS NOT NULL
WHERE b.min_year IS NOT NULL
GROUP BY c.company, c.interval_label, c.cutoff
"""

OPEN_INVOICE_AGING_SQL = COMPOSITION_CTES + """
SELECT c.company, c.account_key, c.document, c.supplier, c.date_raw, c.balance,
       CAST(try_strptime(c.date_raw, '%d/%m/%Y') AS DATE) AS invoice_date, a.as_of,
       CAST(datediff('day', CAST(try_strptime(c.date_raw, '%d/%m/%Y') AS DATE), a.as_of) AS INTEGER)
         AS age_days
FROM composition c JOIN (SELECT company, max(entry_date) AS as_of FROM sup GROUP BY company) a
  USING (company)
WHERE c.interval_label = 'Todos os anos'
"""

OPEN_DOCUMENT_ENTRIES_SQL = COMPOSITION_CTES + """
SELECT interval_label, company, account_key, document, source_file, line_no, year, date_raw,
       entry_type, supplier, signed
FROM entries SEMI JOIN composition USING (interval_label, company, account_key, document)
"""

OPEN_ITEMS_BY_YEAR_END_SQL = COMPOSITION_CTES + """
, years AS (
  SELECT company, CAST(unnest(generate_series(min_year, max_year)) AS INTEGER) AS as_of_year
  FROM bounds WHERE min_year IS NOT NULL
), as_of_entries AS (
  SELECT y.as_of_year, e.*
  FROM entries e JOIN years y ON e.company = y.company AND e.year <= y.as_of_year
  WHERE e.interval_label = 'Todos os anos'
), asof_accts AS (
  SELECT company, as_of_year, account_key FROM as_of_entries GROUP BY ALL HAVING abs(sum(signed)) > 0.009
), asof_docs AS (
  SELECT company, as_of_year, account_key, document, sum(signed) AS balance
  FROM as_of_entries SEMI JOIN asof_accts USING (company, as_of_year, account_key)
  GROUP BY ALL
), asof_firsts AS (
  SELECT company, as_of_year, account_key, document, supplier, date_raw FROM as_of_entries
  QUALIFY row_number() OVER (PARTITION BY company, as_of_year, account_key, document
                             ORDER BY source_file, line_no) = 1
)
SELECT company, as_of_year, account_key, supplier, document, date_raw,
       CAST(balance AS DECIMAL(30,4)) AS balance
FROM asof_docs JOIN asof_firsts USING (company, as_of_year, account_key, document)
WHERE abs(balance) > 0.009
"""
