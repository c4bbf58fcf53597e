"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.workspace import checkpointed


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``u``, or itself."""
    return links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for the two columns of ``links``.

    Alternates two steps until nothing changes: every node passes its
    smallest neighbour to its larger neighbours, then to its smaller ones.
    The number of links never grows and the number of rounds is logarithmic.
    A node with very many links is a group with partial sums and a join
    whose large side Spark can split, never a list in one task.
    """
    a, b = links.columns
    links = checkpointed(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    before = None
    while (now := _signature(links)) != before:
        before = now
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # To the larger neighbours.
        passed = both.join(_nearest(both), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        passed = passed.where(F.col("u") != F.col("v")).distinct()
        # To the smaller neighbours and itself; each link is stored with the larger node first.
        low = passed.join(passed.groupBy("u").agg(F.min("v").alias("m")), "u")
        low = low.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("x"))
        links = checkpointed(low.select("x.u", F.col("x.m").alias("v")).where(F.col("u") != F.col("v")).distinct())
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct()
    )
