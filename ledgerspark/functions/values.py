"""Column expressions that clean the text cells of a ledger export.

Every function here maps Column -> Column and compiles to built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(20,4)"
BALANCE_TYPE = "decimal(30,4)"

# Cells that an export uses for "no value": empty text and the literal header
# word of the invoice column. Both become the placeholder '0'.
PLACEHOLDER_TEXTS = ("", "Documento")

# A numeric-looking key: optional spaces, optional '+', digits, an optional
# fraction, optional spaces.  Group 1 is the integer part without leading
# zeros, group 2 the fraction without trailing zeros.
NUMERIC_KEY_PATTERN = r"^\s*\+?0*([0-9]+?)(?:\.0*|(\.[0-9]*[1-9])0*)?\s*$"

# An amount after decimal commas became points: optional sign, digits with at
# most one point.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# day/month/year with one or two digit day and month and a four digit year.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
MIN_DATE_YEAR = "1677"
MAX_DATE_YEAR = "2262"

# Digits that are canonical as they stand, as most keys are.
PLAIN_KEY_PATTERN = r"^[1-9][0-9]*\z"


def fill_placeholder(c: Column) -> Column:
    """Null, '' and exactly 'Documento' become '0'; everything else is copied."""
    return F.when(c.isNull() | c.isin(*PLACEHOLDER_TEXTS), F.lit("0")).otherwise(c)


def canonical_key(c: Column) -> Column:
    """Numeric spellings of one key agree: '000123', '123.0', '+123' -> '123'.

    Non-numeric text ('NF-09', '-5', '1e3') is unchanged and long digit strings
    keep all their digits, so the result is exact text, never a float.
    """
    return F.when(c.rlike(PLAIN_KEY_PATTERN), c).otherwise(F.regexp_replace(c, NUMERIC_KEY_PATTERN, "$1$2"))


def amount_text(c: Column) -> Column:
    """Decimal commas become points and surrounding spaces go."""
    return F.trim(F.replace(c, F.lit(","), F.lit(".")))


def amount_readable(c: Column) -> Column:
    """True when the amount text can be read; null and empty read as 0."""
    t = amount_text(c)
    return F.coalesce(t.rlike(AMOUNT_PATTERN) | (t == ""), F.lit(True))


def parse_amount(c: Column) -> Column:
    """Exact decimal value of an amount text, null when it cannot be read."""
    t = amount_text(c)
    return (
        F.when(c.isNull() | (t == ""), F.lit(0).cast(AMOUNT_TYPE))
        .when(t.rlike(AMOUNT_PATTERN), t.try_cast(AMOUNT_TYPE))
    )


def parse_entry_date(c: Column) -> Column:
    """Posting date from day/month/year text; null unless it is a real date
    in years 1677 to 2262 ('31/02/2023', '01/02/23' and ISO text are null)."""
    year, month = F.substring_index(c, "/", -1), F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    ok = c.rlike(DATE_PATTERN) & year.between(MIN_DATE_YEAR, MAX_DATE_YEAR)
    return F.when(ok, F.concat_ws("-", year, month, F.substring_index(c, "/", 1)).try_cast("date"))


def is_credit(side: Column) -> Column:
    """Only an exact 'C' is a credit; 'c', ' C' and blanks are debits."""
    return F.coalesce(side == "C", F.lit(False))


def signed(amount: Column, credit: Column) -> Column:
    """Credits count positive, everything else negative."""
    return F.when(credit, amount).otherwise(-amount)


def is_movement(entry_type: Column) -> Column:
    """Movement entries have a type beginning with '0' or '1'; others (such
    as opening balances '2 - Abertura') carry balances forward."""
    return F.coalesce(F.substring(entry_type, 1, 1).isin("0", "1"), F.lit(False))


def format_brl(total: Column) -> Column:
    """Brazilian money text: half-to-even cents, '.' thousands, ',' decimals,
    and '-' whenever the unrounded value is below zero ('-0,00')."""
    digits = F.format_number(F.bround(F.abs(total), 2), 2)
    text = F.translate(digits, ",.", ".,")
    return F.when(total.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(total < 0, F.lit("-")).otherwise(F.lit("")), text)
    )
