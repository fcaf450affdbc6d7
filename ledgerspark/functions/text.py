"""Column expressions over names: file names, company labels, folding."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's Python helpers to the workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def company_raw(file_name: Column) -> Column:
    """Shortest leading part of a file name followed by optional white space
    and an ASCII '-', with that white space removed.  Null when the name has
    no '-' or nothing before it.  An en dash is not a hyphen."""
    return F.nullif(F.regexp_extract(file_name, r"^(.*?)\s*-", 1), F.lit(""))


def company_label(c: Column) -> Column:
    """Display label: trimmed, white space runs made one space, each word's
    first letter upper case and the rest lower case.  Accents stay."""
    return F.initcap(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def fold_text(s: str | None) -> str | None:
    """What :func:`fold_accents` makes of one text."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    return decomposed.encode("ascii", "ignore").decode("ascii").lower()


@F.pandas_udf(StringType())
def _fold_udf(s: pd.Series) -> pd.Series:
    return s.map(fold_text, na_action="ignore")


def fold_accents(c: Column) -> Column:
    """NFKD form with every non-ASCII character removed, lower-cased.

    Spark has no Unicode normalisation function, so this runs as an Arrow
    batched pandas UDF.  Callers apply it to distinct names (files, labels,
    suppliers), never to every ledger line.
    """
    return _fold_udf(c)
