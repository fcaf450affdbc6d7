"""Near-duplicate texts by the Jaccard similarity of their word shingles.

A T-occurrence search: two texts are similar enough only if one occurs in at
least T of the inverted lists of the other's shingles.  As in DivideSkip the
lists are divided.  The L most frequent shingles of a text, common passages
among them, have its long lists, and the others its short ones.  Only short
lists are merged, by the sort of a shuffle, and a candidate must occur in T - L
of them.  Long lists are never expanded: the candidate is looked up in them by
binary search, here in the sorted shingles of the candidate itself.

Of two texts the smaller one is found by its first shingles only, the larger
one by more of them.  Rare shingles come first, and of equally large texts the
one with more rare shingles counts as the smaller.  So a copy of a template with
many changes of its own is found by these changes, not by the template that
thousands of others hold.

Copies with equal shingles are one candidate.  The members of a short list are
first compared with one of them only, a few times over.  Links found so join a
group of near copies, and only members that are still apart are then compared
with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import bounded, materialize
from .components import connected_components
from .frequent import frequent_ngrams, is_listed
from .words import find_words, map_texts, mix, ngram_hashes, spans, text_slices, window_starts

POSTING = np.dtype([("shingle", "<i8"), ("id", "<i8"), ("rank", "<i8")])
# A rank holds the number of shingles above these bits, then how few of them are rare, and
# in the last bit whether the shingle is among the first ones, by which a smaller text is found.
RARE_BITS = 20
# How often each list is compared with one member before all that are apart meet.
PIVOTS = 3
# Postings that a bucket should hold, before compression.
BUCKET_BYTES = 24 << 20


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, in one array, and where each text's begin, with the end.

    A text with fewer than ``width`` words has its whole sequence as its only
    shingle; one without words has none.
    """
    words = find_words(texts, lower_ascii=True)
    hashes = words.hashes()
    starts, counts = window_starts(words.first, width)
    owners = [np.repeat(np.arange(len(texts)), counts)]
    values = [ngram_hashes(hashes, width)[starts]] if len(starts) else [np.zeros(0, np.uint64)]
    for length in range(1, width):
        short = np.flatnonzero(np.diff(words.first) == length)
        if len(short):
            owners.append(short)
            values.append(mix(ngram_hashes(hashes, length)[words.first[short]] + np.uint64(length)))
    owner, value = np.concatenate(owners), np.concatenate(values)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    owner, value = owner[new], value[new]
    return value, np.searchsorted(owner, np.arange(len(texts) + 1))


def required_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a text of ``n`` must share with any similar one."""
    return (n * percent + 99) // 100


def required_short(n: np.ndarray, percent: int) -> np.ndarray:
    """In how many of its short lists a similar text stands at least."""
    return np.minimum(1 + n // 60, required_overlap(n, percent))


def first_shingles(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles of a text suffice to find it from any similar text that is not smaller."""
    return n - -(-2 * percent * n // (100 + percent)) + required_short(n, percent)


def _short_lists(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per text: how many shingles, its rank, a 128-bit key of the whole set, and those with short lists, rare and common.

    The ``first`` of these lists' shingles find it from larger texts."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                values, first = shingle_sets(part.column("text"), width)
                counts = np.diff(first)
                owner = np.repeat(np.arange(len(counts)), counts)
                keys = []
                for seed in (1, 2):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(seed)), dtype=np.uint64)])
                    keys.append(pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)))
                # Sets are sorted by hash already: a stable sort puts the common shingles last.
                listed = is_listed(values, common)
                order = np.lexsort((listed, owner))
                chosen = counts - required_overlap(counts, percent) + required_short(counts, percent)
                unlisted = counts - np.bincount(owner[listed], minlength=len(counts))
                rare = np.minimum(chosen, unlisted)
                most = (1 << RARE_BITS) - 1
                rank = (counts << RARE_BITS | most - np.minimum(unlisted, most)) << 1
                lists = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)),
                                                  pa.array(values[order][spans(begin, size)].view(np.int64)))
                         for begin, size in ((first[:-1], rare), (first[:-1] + rare, chosen - rare))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts), pa.array(rank), pa.array(first_shingles(counts, percent)), *keys, *lists],
                    ["id", "n", "rank", "first", "key1", "key2", "rare", "common"])

    return map_texts(docs, describe, "id bigint, n bigint, rank bigint, first bigint, key1 bigint, key2 bigint, "
                                     "rare array<bigint>, common array<bigint>")


def _members(sets: DataFrame) -> DataFrame:
    """``(shingle, id, rank)`` of all short lists, with the last bit of the rank set."""
    common = sets.select("id", "rank", (F.col("first") - F.size("rare")).alias("left"), F.posexplode("common").alias("pos", "shingle"))
    return _shared_members(sets).union(common.select("shingle", "id", F.col("rank") + (F.col("pos") < F.col("left")).cast("bigint")))


def _shared_members(sets: DataFrame) -> DataFrame:
    """``(shingle, id, rank)`` for every rare shingle that several texts hold.

    Most shingles stand in one text only.  They travel packed, and never
    become rows.  A rare shingle has a list of bounded length.
    """
    total = sets.agg(F.sum(F.size("rare"))).first()[0] or 0
    buckets = max(32, total * POSTING.itemsize // BUCKET_BYTES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("rare")
            sizes = np.array(lists.value_lengths(), np.int64)
            postings = np.zeros(int(sizes.sum()), POSTING)
            postings["shingle"] = np.asarray(lists.flatten())
            postings["id"] = np.repeat(batch.column("id").to_numpy(), sizes)
            place = np.arange(len(postings)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            postings["rank"] = np.repeat(batch.column("rank").to_numpy(), sizes) + (place < np.repeat(batch.column("first").to_numpy(), sizes))
            home = postings["shingle"] % buckets
            order = np.argsort(home, kind="stable")
            postings, home = postings[order], home[order]
            edges = np.searchsorted(home, np.arange(buckets + 1))
            filled = np.flatnonzero(np.diff(edges))
            blobs = [zstandard.compress(b"".join(np.ascontiguousarray(postings[edges[h]:edges[h + 1]][c]).tobytes() for c in POSTING.names), 1)
                     for h in filled.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(blobs, pa.binary())], ["bucket", "packed"])

    def find(table: pa.Table) -> pa.Table:
        columns = [np.frombuffer(zstandard.decompress(blob), np.int64).reshape(3, -1) for blob in table.column("packed").to_pylist()]
        shingle, ids, rank = np.concatenate(columns, axis=1)
        order = np.lexsort((ids, shingle))
        shingle, ids, rank = shingle[order], ids[order], rank[order]
        first = np.searchsorted(shingle, shingle)
        last = np.searchsorted(shingle, shingle, "right") - 1
        shared = ids[first] != ids[last]
        return pa.table({"shingle": shingle[shared], "id": ids[shared], "rank": rank[shared]})

    packed = sets.select("id", "rank", "first", "rare").mapInArrow(send, "bucket bigint, packed binary")
    return packed.groupBy("bucket").applyInArrow(find, "shingle bigint, id bigint, rank bigint")


def enough_shared(one: np.ndarray, other: np.ndarray, percent: int, found: int = 0) -> bool:
    """Whether two sorted sets share ``percent`` of their union.

    The smaller set is looked up in the larger by binary search, a block at a
    time, until too few are left to reach the required overlap.
    """
    small, large = sorted((one, other), key=len)
    needed = -(-percent * (len(small) + len(large)) // (100 + percent))
    for start in range(0, len(small), 256):
        block = small[start:start + 256]
        if found + len(small) - start < needed:
            return False
        found += int((large[np.minimum(np.searchsorted(large, block), len(large) - 1)] == block).sum())
    return found >= needed


def _linked(pairs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar enough."""
    pairs = materialize(pairs)
    named = bounded(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = materialize(rows.join(named, "id", "left_semi"))
    both = pairs.join(texts.toDF("b", "other"), "b").join(texts.toDF("a", "text"), "a").select("a", "b", "text", "other")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in text_slices(batch, "text"):
                for part in text_slices(half, "other"):
                    (one, first), (other, second) = (shingle_sets(part.column(c), width) for c in ("text", "other"))
                    similar = [enough_shared(one[first[i]:first[i + 1]], other[second[i]:second[i + 1]], percent) for i in range(part.num_rows)]
                    yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return map_texts(both, verify, "a bigint, b bigint")


def _meet(one: str, other: str, percent: int) -> str:
    """Whether two members of a list may belong to similar texts: close in size, and the smaller one found by this shingle.

    Texts of one rank are told apart by their ids.
    """
    def smaller(a: str, b: str) -> str:
        size = f"({a}rank >> {RARE_BITS + 1}) * 100 >= ({b}rank >> {RARE_BITS + 1}) * {percent}"
        before = f"({a}rank >> 1) < ({b}rank >> 1) or (({a}rank >> 1) = ({b}rank >> 1) and {a}id < {b}id)"
        return f"({a}rank % 2 = 1 and ({before}) and {size})"

    return f"({smaller(one, other)} or {smaller(other, one)})"


def _candidates(meetings: DataFrame, percent: int) -> DataFrame:
    """Pairs that meet in enough short lists, from ``(shingle, a, b, fewer)``."""
    needed = F.expr(f"least(1 + fewer div 60, (fewer * {percent} + 99) div 100)")  # required_short
    return meetings.distinct().groupBy("a", "b").agg(F.count("shingle").alias("times"), F.min("fewer").alias("fewer")).where(
        F.col("times") >= needed).select("a", "b")


def _pair(one: str, other: str) -> list:
    """The ids of two members in order, and the size of the smaller text."""
    return [F.least(f"{one}id", f"{other}id").alias("a"), F.greatest(f"{one}id", f"{other}id").alias("b"),
            F.expr(f"least({one}rank, {other}rank) >> {RARE_BITS + 1}").alias("fewer")]


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """For every row: its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Texts link when their sets of ``width``-word shingles, A-Z in lower case,
    share at least ``percent`` of their union.  Null and empty texts have no
    shingles and link with nothing.  Rows that repeat an id are one document,
    linked by any of their texts.  A row without an id links with nothing and
    has no component.  Other columns are ignored.  An empty table gives an
    empty result.
    """
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    common = frequent_ngrams(rows, width, lower_ascii=True)
    sets = materialize(_short_lists(rows, width, percent, common))
    named = sets.where("id is not null and n > 0")
    # Equal sets are one: the smallest id stands for all.
    classes = materialize(named.groupBy("key1", "key2").agg(F.min("id").alias("head")))
    copies = named.select("id", "key1", "key2").join(classes, ["key1", "key2"]).select("head", "id").where("id != head")
    members = materialize(_members(named).join(classes.select(F.col("head").alias("id")).distinct(), "id", "left_semi").select(
        "shingle", "id", "rank"))

    links, placed = None, members.withColumn("component", F.col("id"))
    for attempt in range(PIVOTS):
        # The member with the fewest rare shingles is closest to what all share; later ones are drawn at random.
        central = F.expr(f"-((rank >> 1) & {(1 << RARE_BITS) - 1})") if attempt == 0 else F.lit(0)
        pivot = F.min(F.struct(central, F.xxhash64("id", F.lit(attempt)), "id", "rank", "component")).alias("pivot")
        lists = placed.groupBy("shingle").agg(pivot, F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        pivots = lists.select("shingle", *(F.col(f"pivot.{c}").alias(f"pivot_{c}") for c in ("id", "rank", "component")))
        meetings = placed.join(pivots, "shingle").where("component != pivot_component").where(_meet("", "pivot_", percent)).select(
            "shingle", *_pair("", "pivot_"))
        new = materialize(_linked(_candidates(meetings, percent), rows, width, percent))
        if new.isEmpty():
            break
        links = new if links is None else links.union(new)
        joined = connected_components(links).select(F.col("node").alias("id"), "component")
        placed = materialize(members.join(joined, "id", "left").select("shingle", "id", "rank", F.coalesce("component", "id").alias("component")))
    # In each list, those outside its largest component meet all members they are not yet joined with.
    main = placed.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"), F.count("component").alias("parts")).where("parts > 1")
    apart = placed.join(main, "shingle")
    strays = apart.where("component != main").select("shingle", *(F.col(c).alias(f"stray_{c}") for c in ("id", "rank", "component")))
    meetings = apart.join(strays, "shingle").where("component != stray_component").where(_meet("", "stray_", percent)).select(
        "shingle", *_pair("", "stray_"))
    rest = _linked(_candidates(meetings, percent), rows, width, percent).union(copies)
    links = rest if links is None else links.union(rest)
    found = connected_components(links).withColumnRenamed("node", "id")
    return sets.select("id", "n").join(found, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def similar_pairs(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Every pair of ids ``(a, b)``, a < b, whose texts link as in ``near_duplicates``.

    All candidates are verified, also within a group, so a group of n copies
    gives n * (n - 1) / 2 pairs.  Where the groups are enough,
    ``near_duplicates`` finds them with far fewer comparisons.
    """
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    common = frequent_ngrams(rows, width, lower_ascii=True)
    named = materialize(_short_lists(rows, width, percent, common)).where("id is not null and n > 0")
    members = materialize(_members(named))
    others = members.toDF("shingle", "other_id", "other_rank")
    meetings = members.join(others, "shingle").where("id < other_id").where(_meet("", "other_", percent)).select("shingle", *_pair("", "other_"))
    return _linked(_candidates(meetings, percent), rows, width, percent).distinct()
