"""N-grams that occur often in a corpus.

Operators use them to order work, never to leave any out: a common passage
must not pull all documents that hold it into one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import find_words, map_texts, ngram_hashes, text_slices

# The list is broadcast: 8 bytes an entry.
MOST_LISTED = 100_000


def frequent_ngrams(docs: DataFrame, n: int, text_col: str = "text", lower_ascii: bool = False,
                    least: int = 50) -> np.ndarray:
    """Sorted hashes of up to MOST_LISTED n-grams that occur about ``least`` times or more.

    Each slice of texts reports what it holds at least three times, so the
    counts are lower bounds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                found, counts = np.unique(ngram_hashes(find_words(part.column(text_col), lower_ascii).hashes(), n), return_counts=True)
                often = counts >= 3
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["ngram", "n"])

    totals = map_texts(docs.select(docs[text_col]), count, "ngram bigint, n bigint").groupBy("ngram").agg(F.sum("n").alias("n"))
    rows = totals.where(F.col("n") >= least).orderBy(F.desc("n"), "ngram").limit(MOST_LISTED).select("ngram").collect()
    return np.sort(np.array([r.ngram for r in rows], np.int64).view(np.uint64))


def is_listed(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    if not len(listed):
        return np.zeros(len(values), bool)
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values
