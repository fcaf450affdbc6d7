"""Sort-based row numbering against row_number() over a window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerspark.operators.numbering import number_rows


def _frame(spark):
    # One hot group holds half of the rows; a null group key and a null order
    # key are included on purpose.
    rows = [("hot", i % 7 if i % 5 else None, i) for i in range(3000)]
    rows += [(f"g{i % 40}", i, i) for i in range(3000)]
    rows += [(None, 3, 1), (None, 1, 2), ("odd", None, 5)]
    return spark.createDataFrame(rows, "grp string, k int, tie int").repartition(5)


def test_matches_window_row_number(spark):
    df = _frame(spark)
    ours = number_rows(df, ["grp"], ["k", "tie"])
    w = Window.partitionBy("grp").orderBy("k", "tie")
    expected = df.select("*", F.row_number().over(w).cast("bigint").alias("position"))
    # Stored tables read back as nullable columns, so nullability is not compared.
    assert [(f.name, f.dataType) for f in ours.schema] == \
        [(f.name, f.dataType) for f in expected.schema]
    assert ours.exceptAll(expected).count() == 0
    assert expected.exceptAll(ours).count() == 0


def test_hot_group_spans_several_tasks(spark):
    # Adaptive execution would merge this small input into one partition; at
    # scale the partitions are full and stay apart, as they do here.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = _frame(spark)
        parts = (df.orderBy("grp", "k", "tie").where(F.col("grp") == "hot")
                 .select(F.spark_partition_id().alias("p")).distinct().count())
        assert parts > 1
        ours = number_rows(df, ["grp"], ["k", "tie"])
        w = Window.partitionBy("grp").orderBy("k", "tie")
        expected = df.select("*", F.row_number().over(w).cast("bigint").alias("position"))
        assert ours.exceptAll(expected).count() == 0
        assert expected.exceptAll(ours).count() == 0
    finally:
        spark.conf.set(key, before)


def test_without_groups_numbers_everything(spark):
    df = _frame(spark).select("tie").distinct()
    ours = number_rows(df, [], ["tie"])
    got = [(r.tie, r.position) for r in ours.orderBy("tie").collect()]
    assert got == [(t, i + 1) for i, (t, _) in enumerate(got)]
