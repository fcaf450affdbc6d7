"""Merkle proofs against a tree that is built whole."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.manifest import dataset_proofs, fold_path, leaf_digest, siblings_text


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def whole_tree(leaves):
    """The root, and for each leaf its siblings from the lowest level up."""
    proofs, covered, nodes = [""] * len(leaves), [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        starts = range(0, len(nodes), 16)
        for start in starts:
            for i in range(start, min(start + 16, len(nodes))):
                for leaf in covered[i]:
                    proofs[leaf] += "".join(nodes[start:i] + nodes[i + 1:start + 16])
        covered = [sum(covered[i:i + 16], []) for i in starts]
        nodes = [digest("".join(nodes[i:i + 16])) for i in starts]
    return nodes[0], proofs


@pytest.mark.parametrize("every", [1, 2, 3])
def test_proofs_equal_those_of_the_whole_tree(spark, every):
    sizes = {None: 17, "": 1, "a": 300, "b": 16, "é": 257, "z": 2, **{f"s{i:02}": 1 for i in range(15)}}
    rows = [(i * 7 - 50, source, digest(f"{source}{i}")) for source, n in sizes.items() for i in range(n)]
    rows += [(-50, "a", digest("again")), (None, "a", digest("nameless"))]
    groups, wanted = {}, {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        members = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        groups[source] = members, *whole_tree([r[2] for r in members])
    root, tops = whole_tree([subroot for _, subroot, _ in groups.values()])
    for (members, subroot, proofs), top in zip(groups.values(), tops):
        wanted |= {member: (subroot, root, proof + top) for member, proof in zip(members, proofs)}
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string").withColumns(
        {name: F.lit("other") for name in ("group", "digest", "id", "place", "rest", "block", "others")})
    found = dataset_proofs(frame, every=every).withColumns({
        "siblings": siblings_text(F.col("path")), "folded": fold_path(F.col("leaf"), F.col("path")),
        "changed": fold_path(F.sha2("leaf", 256), F.col("path"))}).collect()
    assert {(r.doc_id, r.source, r.leaf): (r.subroot, r.root, r.siblings) for r in found} == wanted
    assert len(found) == len(rows)
    assert all(r.folded == root != r.changed and r.group == r.digest == "other" for r in found)


def test_few_rows(spark):
    one = spark.createDataFrame([(1, None, "ab")], "doc_id bigint, source string, leaf string")
    assert [tuple(r) for r in dataset_proofs(one).collect()] == [(1, None, "ab", "ab", "ab", [])]
    assert dataset_proofs(one.limit(0)).count() == 0


def test_digest_of_a_row(spark):
    frame = spark.createDataFrame([(5, None, "é"), (None, "", None)], "a int, b string, c string")
    assert [r[0] for r in frame.select(leaf_digest(*(F.col(c) for c in "abc"))).collect()] == [digest("1:5-2:é"), digest("-0:-")]
