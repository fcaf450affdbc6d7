"""The best matches against scores of all pairs."""

import math
import random

from pyspark.sql import functions as F

from ledgerspark.llm.vector_search import LARGEST, top_matches


def all_pairs(rows, k):
    found = []
    usable = [(i, [int(min(max(256 * x, -1e308), 1e308) // 1) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for query, asked in usable:
        if query % 5 == 0:
            scores = [(-min(max(sum(a * b for a, b in zip(asked, v)), -LARGEST), LARGEST), i) for i, v in usable
                      if i != query and len(v) == len(asked)]
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def matches(spark, rows, k=5):
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumns(
        {name: F.lit("other") for name in ("id", "vector", "query", "size", "need", "bin", "slot")})
    return sorted(tuple(r) for r in top_matches(frame, F.col("vec_id") % 5 == 0, k).select("query_id", "rank", "vec_id", "score").collect())


def test_matches_equal_all_pairs(spark):
    draw = random.Random(4)
    vectors = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(150)]
    # Ties: coarse vectors, and one that is repeated often.
    vectors += [[float(draw.randrange(-1, 2)) for _ in range(6)] for _ in range(100)] + [[1.0] * 6] * 60
    vectors += [None, [math.nan] * 6, [None] + [1.0] * 5, [math.inf] + [0.0] * 5, [0.0] * 6, [1.0, 2.0], [2.0, 1.0], [3.0], []]
    draw.shuffle(vectors)
    rows = [(i - 40, v) for i, v in enumerate(vectors)] + [(None, [1.0] * 6)]
    assert matches(spark, rows) == all_pairs(rows, 5)
    assert matches(spark, rows[:4], 9) == all_pairs(rows[:4], 9)


def test_scores_beyond_double_precision(spark):
    draw = random.Random(5)
    sizes = [1.0, 1e5, 3e6, 1e9, 1e200, 1e307]
    rows = [(i, [draw.gauss(0, 1) * draw.choice(sizes) for _ in range(3)]) for i in range(60)] + [(60, [0.0] * 3)]
    assert matches(spark, rows) == all_pairs(rows, 5)


def test_rows_that_repeat_an_id(spark):
    rows = [(5, [1.0]), (5, [3.0]), (6, [2.0]), (6, [2.0]), (7, [1.0])]
    assert matches(spark, rows) == [(5, 1, 6, 3 * 2 * 256 ** 2), (5, 2, 6, 3 * 2 * 256 ** 2), (5, 3, 7, 3 * 256 ** 2)]
    assert matches(spark, []) == []


def test_copies_of_the_queries_are_not_broadcast(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id bigint, embedding array<double>")
    found = top_matches(rows, F.col("vec_id") % 5 == 0)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().sparkPlan().toString()
