"""Exact copies, shards and source mixes on small tables."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.exact_dedup import drop_copies, find_copies
from ledgerspark.llm.mixing import mix_sources, take_copies, word_count
from ledgerspark.llm.sharding import assign_shards, schedule

from .rows import ODD_TEXTS, documents, words


def sample_rows():
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choice(["aa", "b", "a a"]) for _ in range(draw.randrange(6))), draw.choice(["x", "y", "é", None]))
            for i in range(200)]
    return rows + [(500 + i, text, "odd") for i, text in enumerate(ODD_TEXTS)]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("digest", [None, lambda text: F.lit(b"same for all")])
def test_copies_equal_brute_force_even_if_hashes_collide(spark, digest):
    rows = sample_rows()
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[normal(text)].append((-len(text or ""), doc_id))
    wanted = [(i, min(groups[normal(t)])[1], len(groups[normal(t)]), min(groups[normal(t)])[1] == i,
               hashlib.sha256(normal(t).encode()).hexdigest()) for i, t, _ in rows]
    options = {} if digest is None else {"digest": digest}
    assert sorted(tuple(r) for r in find_copies(documents(spark, rows), **options).collect()) == sorted(wanted)


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark):
    docs = documents(spark, [(1, "a b", "x"), (1, "a b", "x"), (2, "ab", "y"), (None, "", None), (3, None, "z")])
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]
    assert drop_copies(docs.limit(0)).count() == 0 and find_copies(docs.limit(0)).count() == 0


def test_schedule_takes_the_least_loaded_shard():
    assert schedule({"a": 5, "b": 4, "c": 3, "d": 3, "e": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = sample_rows()
    rows += [(1000 + i, "word " * (i % 37) + str(i), "x") for i in range(1500)] + [rows[0]]
    got = assign_shards(documents(spark, rows), shards=6).collect()
    text_of = {i: t or "" for i, t, _ in rows}
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    loads, shard_of, slots = Counter(), {}, defaultdict(list)
    for r in got:
        assert (r.size, r.text_crc32) == (len(text_of[r.doc_id].encode()) + 8, zlib.crc32(text_of[r.doc_id].encode()))
        assert shard_of.setdefault(text_of[r.doc_id], r.shard) == r.shard
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(loads.values()) < 1.05 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(documents(spark, [])).count() == 0


def test_mix_comes_near_its_targets(spark):
    rows = sample_rows()
    docs = documents(spark, rows)
    mixed = mix_sources(docs, word_count(docs["text"])).select("row.doc_id", "row.source", "size", "source_size", "target", "copies")
    got = [tuple(r) for r in mixed.collect()]
    assert sorted(got, key=repr) == sorted((tuple(r) for r in mixed.collect()), key=repr)
    size_of = {i: len(words(t)) for i, t, _ in rows}
    assert {(r[0], r[2]) for r in got} == set(size_of.items())
    total, targets = sum(size_of.values()), {r[1]: (r[3], r[4]) for r in got}
    assert sum(target for _, target in targets.values()) == pytest.approx(total)
    for source, (size, target) in targets.items():
        assert target <= 3 * size * (1 + 1e-9)
        taken = sum(r[2] * r[5] for r in got if r[1] == source)
        assert abs(taken - target) <= 2 * max(r[2] for r in got if r[1] == source)
    assert max(r[5] for r in got) <= 3
    # Below the limit, targets are proportional to the weights 5, 2, 1, 5, 2 in code point order, null last.
    weights = dict(zip(["odd", "x", "y", "é", None], [5, 2, 1, 5, 2]))
    levels = {round(target / weights[s], 6) for s, (size, target) in targets.items() if target < 2.999 * size}
    assert len(levels) == 1


def test_taking_copies_keeps_columns(spark):
    docs = documents(spark, [(i, "w " * i, "x") for i in range(20)])
    taken = take_copies(mix_sources(docs, word_count(docs["text"])))
    assert taken.columns == docs.columns and taken.count() == 20
    assert take_copies(mix_sources(docs.limit(0), word_count(docs["text"]))).count() == 0
