"""Removing passages that repeat an earlier one, word for word.

Every window of consecutive words has a minimiser: the least hash among its
short word runs.  Neighbouring windows mostly share it, so they travel
together as one packed string to the bucket of their minimiser.  Equal windows
have equal minimisers and meet in one bucket, where sorting finds the first of
each.  The buckets report first windows, of which there are no more than
distinct ones, rather than repeats, which may all belong to one passage.

Word runs that are frequent in the corpus are minimisers only where a window
has no others.  A common passage then sends its surroundings to many buckets,
and its inside, the same string everywhere, once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frequent import frequent_ngrams, is_listed
from .words import Words, find_words, map_texts, ngram_hashes, spans, text_slices, window_starts

MINIMISER_WORDS = 3
# Packed text that a bucket should hold, before compression.
BUCKET_BYTES = 16 << 20
# Frequent strings that a task remembers having sent.
REMEMBERED = 100_000
_LAST_ID = np.iinfo(np.int64).max

# A run of windows: whose they are, where the first starts and how many follow.
RUN = np.dtype([("id", "<i8"), ("tie", "<i8"), ("start", "<i8"), ("windows", "<i8")])


def _pack(runs: np.ndarray, text: bytes = b"") -> bytes:
    """Column by column, as equal fields compress best."""
    fields = b"".join(np.ascontiguousarray(runs[name]).tobytes() for name in RUN.names)
    return zstandard.compress(len(runs).to_bytes(8, "little") + fields + text, 6)


def _unpack(blob: bytes) -> tuple[np.ndarray, bytes]:
    data = zstandard.decompress(blob)
    runs = np.zeros(int.from_bytes(data[:8], "little"), RUN)
    for i, name in enumerate(RUN.names):
        runs[name] = np.frombuffer(data, np.int64, len(runs), 8 + 8 * i * len(runs))
    return runs, data[8 + RUN.itemsize * len(runs):]


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def single_spaced(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen words each followed by one space, and where each begins, with the end."""
    lengths = words.ends[chosen] - words.starts[chosen]
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
    data = np.full(offsets[-1], 32, np.uint8)
    data[spans(offsets[:-1], lengths)] = words.data[spans(words.starts[chosen], lengths)]
    return data, offsets


def _runs_of(words: Words, width: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows and minimiser of each run of windows sharing one."""
    starts, counts = window_starts(words.first, width)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    grams = ngram_hashes(words.hashes(), MINIMISER_WORDS)
    ranks = grams >> np.uint64(1) | is_listed(grams, frequent).astype(np.uint64) << np.uint64(63)
    least = _least_of(ranks, width - MINIMISER_WORDS + 1)[starts]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = least[1:] != least[:-1]
    fresh[(np.cumsum(counts) - counts)[counts > 0]] = True
    begins = np.flatnonzero(fresh)
    return starts[begins], np.diff(np.append(begins, len(starts))), least[begins]


def _equal_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the bytes at ``a`` and ``b`` are equal, eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    same, left = np.ones(len(a), bool), np.arange(len(a))
    for done in range(0, int(lengths.max(initial=0)), 8):
        left = left[lengths[left] > done]
        bits = (8 * np.minimum(lengths[left] - done, 8)).astype(np.uint64)
        differ = (eights[a[left] + done] ^ eights[b[left] + done]) << (np.uint64(64) - bits)
        same[left[differ != 0]] = False
        left = left[differ == 0]
    return same


def first_windows(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which windows, given in order, hold bytes that no earlier window holds.

    Equal windows are neighbours once sorted by hash.  Their bytes are
    compared too; should different windows share a hash, those are told apart
    one by one.
    """
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    repeats = np.zeros(len(order), bool)
    repeats[1:] = ordered[1:] == ordered[:-1]
    at = np.flatnonzero(repeats)
    one, other = order[at - 1], order[at]
    lengths = ends[other] - begins[other]
    same = (ends[one] - begins[one]) == lengths
    same[same] = _equal_spans(data, begins[one][same], begins[other][same], lengths[same])
    first = np.ones(len(order), bool)
    first[order[at]] = False
    for value in set(ordered[at[~same]].tolist()):
        seen: set[bytes] = set()
        for i in order[np.searchsorted(ordered, value):np.searchsorted(ordered, value, "right")].tolist():
            text = data[begins[i]:ends[i]].tobytes()
            first[i] = text not in seen
            seen.add(text)
    return first


def _buckets(total: int) -> int:
    return max(32, -(-3 * total // BUCKET_BYTES))


def _send_windows(docs: DataFrame, width: int, buckets: int, frequent: np.ndarray) -> DataFrame:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, tuple] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = find_words(part.column("text"))
                begins, windows, minimisers = _runs_of(words, width, frequent)
                owner = np.searchsorted(words.first, begins, "right") - 1
                runs = np.zeros(len(begins), RUN)
                runs["id"], runs["tie"] = part.column("id").to_numpy()[owner], part.column("tie").to_numpy()[owner]
                runs["start"], runs["windows"] = begins - words.first[owner], windows
                data, offsets = single_spaced(words, np.arange(len(words.starts)))
                stops = begins + windows + width - 1
                new = np.ones(len(runs), bool)
                for i in np.flatnonzero(minimisers >> np.uint64(63)).tolist():
                    text, place = data[offsets[begins[i]]:offsets[stops[i]]].tobytes(), runs[i].item()
                    if text in sent and sent[text] < place:
                        new[i] = False
                    elif text in sent or len(sent) < REMEMBERED:
                        sent[text] = place
                runs, begins, stops, home = runs[new], begins[new], stops[new], (minimisers[new] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(home, kind="stable")
                edges = np.flatnonzero(np.diff(home[order], prepend=-1, append=buckets))
                blobs, homes = [], []
                for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    chosen = order[low:high]
                    text = data[spans(offsets[begins[chosen]], offsets[stops[chosen]] - offsets[begins[chosen]])]
                    blobs.append(_pack(runs[chosen], text.tobytes()))
                    homes.append(int(home[order[low]]))
                yield pa.RecordBatch.from_arrays([pa.array(homes, pa.int64()), pa.array(blobs, pa.binary())], ["bucket", "packed"])

    return map_texts(docs, send, "bucket bigint, packed binary")


def _home(runs: np.ndarray, buckets: int) -> np.ndarray:
    return (runs["id"] ^ runs["tie"]) % buckets


def _find_first(width: int, buckets: int):
    def find(table: pa.Table) -> pa.Table:
        parts = [_unpack(blob) for blob in table.column("packed").to_pylist()]
        runs, data = np.concatenate([p[0] for p in parts]), np.frombuffer(b"".join(p[1] for p in parts), np.uint8)
        spaces = np.flatnonzero(data == 32)
        starts = np.concatenate([[0], spaces[:-1] + 1])
        counts = runs["windows"] + width - 1
        first = np.cumsum(counts) - counts
        hashes = ngram_hashes(Words(data, starts, spaces, first).hashes(), width)
        order = np.lexsort((runs["start"], runs["tie"], runs["id"]))
        runs = runs[order]
        begin = spans(first[order], runs["windows"])
        new = first_windows(data, starts[begin], spaces[begin + width - 1], hashes[begin])
        # Neighbouring first windows of a run are reported together.
        owner = np.repeat(np.arange(len(runs)), runs["windows"])
        place = spans(runs["start"], runs["windows"])
        chosen = np.flatnonzero(new)
        heads = np.flatnonzero((np.diff(chosen, prepend=-2) != 1) | (np.diff(owner[chosen], prepend=-1) != 0))
        found = runs[owner[chosen[heads]]]
        found["start"], found["windows"] = place[chosen[heads]], np.diff(np.append(heads, len(chosen)))
        home = _home(found, buckets)
        homes = np.unique(home)
        return pa.table({"home": pa.array(homes, pa.int64()), "runs": pa.array([_pack(found[home == h]) for h in homes], pa.binary())})

    return find


def _cut_texts(width: int):
    def cut(docs: pa.Table, firsts: pa.Table) -> pa.Table:
        runs = np.concatenate([np.zeros(0, RUN), *(_unpack(blob)[0] for blob in firsts.column("runs").to_pylist())])
        results = []
        for batch in docs.combine_chunks().to_batches():
            for part in text_slices(batch, "text"):
                results.append(_cut_slice(part, runs, width))
        return pa.Table.from_batches(results)

    return cut


def _cut_slice(part: pa.RecordBatch, runs: np.ndarray, width: int) -> pa.RecordBatch:
    words = find_words(part.column("text"))
    total, counts = len(words.starts), np.diff(words.first)
    ids, ties = part.column("id").to_numpy(), part.column("tie").to_numpy()
    names, rank = np.unique(ids, return_inverse=True)
    ties_of = np.unique(ties)
    key = rank * len(ties_of) + np.searchsorted(ties_of, ties)
    runs = runs[np.isin(runs["id"], names) & np.isin(runs["tie"], ties_of)]
    run_key = np.searchsorted(names, runs["id"]) * len(ties_of) + np.searchsorted(ties_of, runs["tie"])
    order = np.argsort(run_key, kind="stable")
    runs, run_key = runs[order], run_key[order]
    # Repeated rows each take all first windows of their document.
    low, high = np.searchsorted(run_key, key), np.searchsorted(run_key, key, "right")
    taken = runs[spans(low, high - low)]
    begins = np.repeat(words.first[:-1], high - low) + taken["start"]
    repeated = np.zeros(total + 1, bool)
    starts, _ = window_starts(words.first, width)
    repeated[starts] = True
    repeated[spans(begins, taken["windows"])] = False
    at = np.flatnonzero(repeated)
    change = np.bincount(at, minlength=total + width + 1) - np.bincount(at + width, minlength=total + width + 1)
    kept = np.cumsum(change)[:total] == 0
    before = np.concatenate([[0], np.cumsum(kept)])[words.first]
    data, offsets = single_spaced(words, np.flatnonzero(kept))
    text = data.tobytes()
    texts = [text[a:max(a, b - 1)] for a, b in zip(offsets[before[:-1]].tolist(), offsets[before[1:]].tolist())]
    return pa.RecordBatch.from_arrays(
        [part.column("id"), part.column("unnamed"), pa.array(counts), pa.array(counts - np.diff(before)), pa.array(texts, pa.binary()).cast(pa.string())],
        ["id", "unnamed", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its id, ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by one space.

    A word goes if a window of ``width`` words covers it that also starts
    earlier: in a row with a smaller id, or earlier in the same text.  Null
    counts as the empty text.  Rows with a null id come after all others.
    Rows that share an id but not the text are ordered by a hash of the text;
    rows that repeat both are one document and get the same result.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(F.coalesce(docs[id_col].cast("bigint"), F.lit(_LAST_ID)).alias("id"), docs[id_col].isNull().alias("unnamed"),
                       (F.crc32(text)).alias("tie"), text.alias("text"))
    buckets = _buckets(docs.agg(F.sum(F.octet_length(docs[text_col]))).first()[0] or 0)
    packed = _send_windows(rows.select("id", "tie", "text"), width, buckets, frequent_ngrams(docs, MINIMISER_WORDS, text_col))
    firsts = packed.groupBy("bucket").applyInArrow(_find_first(width, buckets), "home bigint, runs binary")
    homes = rows.withColumn("home", F.expr(f"pmod(id ^ tie, {buckets})"))
    cut = homes.groupBy("home").cogroup(firsts.groupBy("home")).applyInArrow(
        _cut_texts(width), "id bigint, unnamed boolean, n_words bigint, n_removed bigint, kept_text string")
    return cut.select(F.when(~F.col("unnamed"), F.col("id")).alias(id_col), "n_words", "n_removed", "kept_text")
