"""Small text tables, all made up for the tests, and plain-Python helpers to check results."""

import re

from pyspark.sql import functions as F

# Names that operators might give to columns of their own.
CLASHING = ["row", "id", "key", "hash", "size", "label", "n", "component", "home", "tie", "bucket", "common"]

ODD_TEXTS = [None, "", " \t\n", "one", "ONE", "dois  três\x0bquatro", "é ü 漢字 🙂 x\x1cy\x85z", "x" * 3000, "a b " * 2000]


def documents(spark, rows):
    """``(doc_id, text, source)`` with further columns whose names may clash."""
    made = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    return made.withColumns({name: F.lit("other") for name in CLASHING})


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(nodes, links):
    """The smallest node that each node reaches."""
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in nodes}
