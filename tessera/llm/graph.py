"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize, run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every round links the neighbours of each node to the smallest of them,
    first those above the node, then those below. Components shrink to stars
    around their smallest node in a few rounds, and the number of links never
    grows. Each half round is stored, so a lost executor repeats little, and
    the joins read stored tables, which lets Spark split a node with very many links.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    pairs = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("v > u").distinct()
    pairs = materialize(pairs, f"{folder}/links")
    before, n = None, 0
    while (now := tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())) != before:
        before, n = now, n + 1
        both = pairs.unionByName(pairs.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("low"))
        least = materialize(least.withColumn("low", F.least("low", "node")), f"{folder}/above-{n}")
        above = both.where("u > v").join(least, F.col("v") == F.col("node")).select(F.col("u").alias("v"), F.col("low").alias("u"))
        above = materialize(above.where("v > u").distinct(), f"{folder}/large-{n}")
        least = materialize(above.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("low")), f"{folder}/below-{n}")
        below = above.join(least, F.col("v") == F.col("node")).select(F.col("u").alias("v"), F.col("low").alias("u"))
        pairs = materialize(
            below.unionByName(least.select(F.col("node").alias("v"), F.col("low").alias("u"))).where("v > u").distinct(), f"{folder}/small-{n}"
        )
    stars = pairs.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return stars.unionByName(pairs.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
