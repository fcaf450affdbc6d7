"""Spark-native accounts-payable reconciliation over general-ledger exports.

Reads ledger CSV exports (raw landing bytes or staged lines), cleans their
Brazilian-format amounts, dates and invoice numbers, counts opening balances
once over a chosen range of years, and nets credits against debits to report
each supplier's open invoices and a control total, for every company in one
Spark job.
"""

__version__ = "0.1.0"
