"""Payments that were not booked against their invoice, and what is really owed once they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import AMOUNT_TYPE, BALANCE_TYPE, is_movement, parse_entry_date
from .numbering import sum_before
from .prepare import ALL_YEARS, PREPARED_ENTRIES_CTES
from .reconcile import COMPOSITION_CTES

ACCOUNT = ["company", "account_key"]


def payments_without_invoice(entries: DataFrame) -> DataFrame:
    """Payments without an invoice number, or under one that no credit was ever
    booked to, and the open invoices of the same supplier account and exact
    amount they may have paid.

    ``entries`` are the prepared entries of all years.  Invoices of one amount
    are gathered before the payments are joined, so equal amounts on a busy
    account do not multiply rows.
    """
    dated = entries.withColumn("entry_date", parse_entry_date(F.col("date_raw")))
    invoices = dated.groupBy(*ACCOUNT, "document").agg(
        F.coalesce(F.sum("signed"), F.lit(0)).cast(BALANCE_TYPE).alias("amount"),
        F.min(F.when(F.col("signed") > 0, F.col("entry_date"))).alias("since"))
    unbilled = invoices.where("since is null and document != '0'").select(*ACCOUNT, "document", F.lit(True).alias("unbilled"))
    paid = dated.where((F.col("signed") < 0) & is_movement(F.col("entry_type"))).join(unbilled, [*ACCOUNT, "document"], "left").where(
        "document = '0' or unbilled").withColumn("amount", (-F.col("signed")).cast(BALANCE_TYPE))
    offers = invoices.where("since is not null and document != '0' and amount > 0").groupBy(*ACCOUNT, "amount").agg(
        F.sort_array(F.collect_list(F.struct("document", "since"))).alias("offers"))
    fitting = F.expr("transform(filter(coalesce(offers, array()), o -> o.since <= entry_date), o -> o.document)")
    return paid.join(offers, [*ACCOUNT, "amount"], "left").select(
        "source_file", "line_no", *ACCOUNT, "document", "entry_date", F.col("amount").cast(AMOUNT_TYPE).alias("amount"), fitting.alias("candidates"))


def payment_allocation(composition: DataFrame) -> DataFrame:
    """Open invoices with the part that the supplier's unassigned payments and
    overpayments cover, oldest invoice first, and what remains."""
    rows = composition.where(F.col("interval_label") == ALL_YEARS).withColumn("invoice_date", parse_entry_date(F.col("date_raw")))
    paid = rows.where("balance < 0").groupBy(*ACCOUNT).agg((-F.sum("balance")).cast(BALANCE_TYPE).alias("paid"))
    owed = sum_before(rows.where("balance > 0").select(*ACCOUNT, "document", "supplier", "invoice_date", "balance"),
                      ACCOUNT, ["invoice_date", "document"], "balance", "older")
    left = F.coalesce("paid", F.lit(0)) - F.col("older")
    applied = F.least(F.greatest(left, F.lit(0)), F.col("balance")).cast(BALANCE_TYPE)
    return owed.join(paid, ACCOUNT, "left").select(
        *ACCOUNT, "document", "supplier", "invoice_date", "balance", applied.alias("applied"),
        (F.col("balance") - applied).cast(BALANCE_TYPE).alias("remaining"))


# Reference SQL (DuckDB).
PAYMENTS_WITHOUT_INVOICE_SQL = PREPARED_ENTRIES_CTES + """
, every AS (
  SELECT * FROM entries WHERE interval_label = 'Todos os anos'
), invoices AS (
  SELECT company, account_key, document, coalesce(sum(signed), 0) AS balance,
         min(entry_date) FILTER (signed > 0) AS since
  FROM every GROUP BY ALL
), paid AS (
  SELECT e.*, -e.signed AS paid FROM every e JOIN invoices i USING (company, account_key, document)
  WHERE e.signed < 0 AND e.movement AND (document = '0' OR i.since IS NULL)
)
SELECT p.source_file, p.line_no, p.company, p.account_key, p.document, p.entry_date,
       CAST(p.paid AS DECIMAL(20,4)) AS amount,
       coalesce(list(i.document ORDER BY i.document) FILTER (i.document IS NOT NULL), []) AS candidates
FROM paid p LEFT JOIN invoices i ON i.company = p.company AND i.account_key = p.account_key
  AND i.document <> '0' AND i.balance = p.paid AND i.since <= p.entry_date
GROUP BY ALL
"""

PAYMENT_ALLOCATION_SQL = COMPOSITION_CTES + """
, open_rows AS (
  SELECT *, CAST(try_strptime(date_raw, '%d/%m/%Y') AS DATE) AS invoice_date
  FROM composition WHERE interval_label = 'Todos os anos'
), covered AS (
  SELECT *, sum(balance) OVER (PARTITION BY company, account_key ORDER BY invoice_date, document) - balance AS older,
         (SELECT coalesce(-sum(n.balance), 0) FROM open_rows n
          WHERE n.balance < 0 AND n.company = o.company AND n.account_key = o.account_key) AS paid
  FROM open_rows o WHERE balance > 0
)
SELECT company, account_key, document, supplier, invoice_date, balance,
       CAST(least(greatest(paid - older, 0), balance) AS DECIMAL(30,4)) AS applied,
       CAST(balance - least(greatest(paid - older, 0), balance) AS DECIMAL(30,4)) AS remaining
FROM covered
"""
