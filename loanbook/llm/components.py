"""Connected components of a graph held in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.skew import join_by_key
from loanbook.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for edges ``a``, ``b``.

    Alternates two steps that hang neighbours on the smallest node they know,
    first larger neighbours, then smaller ones. Each step is one aggregation and
    one join; the number of steps grows with the logarithm of the graph's size.
    Nodes on which a large part of all links meet are joined without moving
    their links.
    Every round is written to the shared folder, so a lost executor does not
    repeat earlier rounds."""
    def settled(links: DataFrame) -> tuple[DataFrame, tuple]:
        links = materialize(links.distinct(), "components")
        return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links, state = settled(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("times")).withColumn("m", F.least("a", "m"))
        larger = join_by_key(both, least, "a", "times", 2 * state[0]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links, new = settled(smaller.unionByName(least.select("a", F.col("m").alias("b"))))
        if new == state:
            break
        state = new
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(roots.withColumn("component", F.col("node")))
