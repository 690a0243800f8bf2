"""Connected components of a link table, with Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): the component is the smallest node reachable.

    Every round hangs each node, and then each smaller neighbour, on the
    smallest node it sees, until all links point at their smallest node.  The
    number of rounds grows with the logarithm of the longest chain.  The
    minima are taken map-side, so a node with a large share of the links is no
    hot key there, and each round is written to shared storage.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = materialize(large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
            .select("l.*").where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct())
        state = now
