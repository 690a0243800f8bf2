"""Joins in which a single key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def heavy_keys(rows: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with more rows than one task should take, and in how many ``parts`` to cut each.

    Counts are combined before the shuffle.  At most one key per
    ``rows_per_task`` rows can be heavy, so the result is small.
    """
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") > rows_per_task).select(key, F.ceil(F.col("n") / rows_per_task).alias("parts"))


def spread_left_join(left: DataFrame, right: DataFrame, key: str, counted: DataFrame | None = None,
                     rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``left.join(right, key, "left")`` in which no task gets all rows of a heavy key.

    Rows of a heavy key are dealt over several parts by a hash of their other
    columns, and the matching rows of ``right`` are copied to each part.  The
    hash makes a repeated task deal the same way.  ``counted`` may name a
    cheaper table with the same keys to find the heavy ones in.
    """
    heavy = F.broadcast(heavy_keys(left if counted is None else counted, key, rows_per_task)
                        .withColumnRenamed("parts", "__parts"))
    parts = F.coalesce("__parts", F.lit(1))
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in left.columns if c != key])
    dealt = (left.join(heavy, on=key, how="left")
             .withColumn("__part", F.when(F.col(key).isNull(), spread).otherwise(F.pmod(spread, parts))).drop("__parts"))
    copied = (right.join(heavy, on=key, how="left")
              .withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("__parts"))
    return dealt.join(copied, on=[key, "__part"], how="left").drop("__part")
