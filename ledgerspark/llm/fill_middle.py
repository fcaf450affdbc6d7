"""Texts rearranged so that a model learns to fill in their middle.

A text is cut twice between units (a run of letters, or one other character)
into prefix, middle and suffix, which are written in another order with marks
between them.  Everything is done on whole Arrow batches: the units of all
texts are one list array, which is flattened, numbered within each text,
filtered once for each part and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import map_texts, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"

# A unit in UTF-8: letters A-Z and a-z, or a first byte with those that continue its character.
_UNIT = rb"([A-Za-z]+|[^A-Za-z\x80-\xBF][\x80-\xBF]*)"
# This byte never occurs in UTF-8.
_BREAK = b"\xff"


def cut_units(texts: pa.Array) -> pa.ListArray:
    """The units of each text, after one empty entry; a null text has none."""
    marked = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.binary()), pattern=_UNIT, replacement=_BREAK + rb"\1")
    return pc.split_pattern(marked, pattern=_BREAK)


def cut_parts(units: pa.ListArray, begin: np.ndarray, end: np.ndarray) -> list[pa.Array]:
    """Each text's first ``begin`` units, those up to ``end``, and the rest, joined to texts."""
    flat, owner = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    sizes = pc.list_value_length(units).to_numpy()
    ordinal = np.arange(len(flat)) - (np.cumsum(sizes) - sizes)[owner]
    parts = []
    for low, high in ((np.zeros_like(begin), begin), (begin, end), (end, sizes - 1)):
        inside = (ordinal > low[owner]) & (ordinal <= high[owner])
        offsets = pa.array(np.concatenate([[0], np.cumsum(high - low)]).astype(np.int32))
        chosen = pa.ListArray.from_arrays(offsets, flat.filter(pa.array(inside)))
        parts.append(pc.binary_join(chosen, b"").cast(pa.string()))
    return parts


def rearrange(texts: pa.Array, draws: list[np.ndarray], plain_percent: int, spm_percent: int) -> dict[str, pa.Array]:
    """What becomes of each text by its four ``draws``: two cuts, whether it stays plain, and its order."""
    texts = pc.fill_null(texts, "")
    units = cut_units(texts)
    n = pc.list_value_length(units).to_numpy().astype(np.int64) - 1
    cuts = [draw % (n + 1) for draw in draws[:2]]
    prefix, middle, suffix = cut_parts(units, np.minimum(*cuts), np.maximum(*cuts))
    plain = pc.or_(pc.match_substring_regex(texts, ANY_MARK), pa.array((n == 0) | (draws[2] % 100 >= 100 - plain_percent)))
    suffix_first = pa.array(draws[3] % 100 < spm_percent)
    moved = pc.if_else(suffix_first,
                       pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
                       pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""))
    nothing = pa.scalar(None, pa.int64())
    return {
        "n_units": pa.array(n),
        "form": pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        "prefix_chars": pc.if_else(plain, nothing, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, nothing, pc.utf8_length(middle).cast(pa.int64())),
        "output": pc.if_else(plain, texts, moved),
    }


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """For every row: its id, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    The form is ``psm`` (prefix, suffix, middle), for ``spm_percent`` of the
    others ``spm`` (suffix, prefix, middle), and ``plain`` for texts that stay
    as they are: empty and null ones, those that hold a mark, and about
    ``plain_percent`` of the rest.  All follows from the seed and the id, so
    rows that repeat an id are cut by the same draws, as are all rows without
    an id.  Lengths count code points and are null for plain texts.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_col].cast("string"), F.lit(""))), 256)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), digest.alias("digest")).select(
        "id", "text", *(F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("bigint").alias(f"draw{i}") for i in range(4)))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                made = rearrange(part.column("text"), [part.column(f"draw{i}").to_numpy() for i in range(4)], plain_percent, spm_percent)
                yield pa.RecordBatch.from_arrays([part.column("id"), *made.values()], ["id", *made])

    schema = (f"id {dict(rows.dtypes)['id']}, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    return map_texts(rows, move, schema).withColumnRenamed("id", id_col)


def restored(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``; the parts of a rearranged text hold no marks."""
    parts = F.split(output, ANY_MARK, -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
