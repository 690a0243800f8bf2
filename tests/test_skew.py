"""Joins that deal the rows of a heavy key over several tasks."""

from pyspark.sql import functions as F

from citeweave.operators.skew import heavy_keys, spread_left_join
from frames import normalized


def test_a_heavy_key_is_spread_and_no_row_is_lost(spark):
    rows = [("hot", k) for k in range(900)] + [(f"k{k % 40}", k) for k in range(200)] + [(None, k) for k in range(300)]
    left = spark.createDataFrame([*rows, ("hot", 1)], "acc string, n int")
    right = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c"), ("k99", "d"), (None, "e")], "acc string, place string")
    assert [tuple(r) for r in heavy_keys(left, "acc", 100).collect()] == [("hot", 10)]
    joined = spread_left_join(left, right, "acc", rows_per_task=100)
    assert joined.columns == ["acc", "n", "place"]
    assert normalized(joined.collect()) == normalized(left.join(right, "acc", "left").collect())
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = (spread_left_join(left, right, "acc", rows_per_task=100).where("acc = 'hot' or acc is null")
                 .groupBy("acc", F.spark_partition_id()).count().collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for key, total in (("hot", 1802), (None, 300)):
        counts = [row["count"] for row in tasks if row.acc == key]
        assert sum(counts) == total and max(counts) < total * 0.6


def test_no_heavy_key(spark):
    left = spark.createDataFrame([("a", 1)], "acc string, n int")
    assert spread_left_join(left, left.select("acc", F.lit(2).alias("m")), "acc").collect() == [("a", 1, 2)]
    assert spread_left_join(left.where("false"), left.select("acc"), "acc").count() == 0
