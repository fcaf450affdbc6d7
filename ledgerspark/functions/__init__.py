"""Scalar column functions: cleaning of amounts, keys, dates and names."""

from .text import base_name, company_label, company_raw, fold_accents, fold_text
from .values import (
    AMOUNT_TYPE,
    BALANCE_TYPE,
    amount_readable,
    canonical_key,
    fill_placeholder,
    format_brl,
    is_credit,
    is_movement,
    parse_amount,
    parse_entry_date,
    signed,
)

__all__ = [
    "AMOUNT_TYPE",
    "BALANCE_TYPE",
    "amount_readable",
    "base_name",
    "canonical_key",
    "company_label",
    "company_raw",
    "fill_placeholder",
    "fold_accents",
    "fold_text",
    "format_brl",
    "is_credit",
    "is_movement",
    "parse_amount",
    "parse_entry_date",
    "signed",
]
