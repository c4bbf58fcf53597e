"""Uniform shuffle of rows into shards of exact sizes.

A uniform random assignment with fixed shard sizes sends a random number of
rows from each partition to each shard, and the matrix of these numbers has
a multivariate hypergeometric distribution.  So the matrix is drawn first.
Then each partition permutes its rows and sends the next rows of its order
to each shard as the matrix says, and each shard permutes what it got.  The
shards have exactly the sizes asked for, and every assignment is equally
likely.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task permutes at most, about.
PARTITION_ROWS = 1_000_000
#: The largest pool for exact draws; from a larger one, a partition's draws are as good as independent.
_EXACT_POOL = 900_000_000


def shard_sizes(rows: int, shards: int) -> list[int]:
    """``rows`` dealt to ``shards`` as evenly as possible."""
    return [rows * (i + 1) // shards - rows * i // shards for i in range(shards)]


def communication_matrix(parts: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; its sums are ``parts`` and ``shards``."""
    rng, room = np.random.default_rng(seed), np.array(shards, np.int64)
    matrix = np.zeros((len(parts), len(shards)), np.int64)
    for sent, rows in zip(matrix, parts, strict=True):
        rest = int(room.sum())
        for shard, free in enumerate(room.tolist()):
            rest -= free
            if free + rest < _EXACT_POOL:
                sent[shard] = rng.hypergeometric(free, rest, rows) if rows else 0
            else:
                sent[shard] = min(max(rng.binomial(rows, free / (free + rest)), rows - rest), free)
            rows -= int(sent[shard])
        room -= sent
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, keys: list[str], seed: int = 0) -> DataFrame:
    """``df``, all columns, with ``shard`` (from 0) and ``slot`` (from 0, gapless in each shard).

    Old columns of these two names are replaced.
    Shard sizes differ by one row at most.  The random orders are hashes of
    ``keys`` and the seed, so a task that runs again gives the same result;
    rows that are equal in all keys are interchangeable.  A shard's slots are
    numbered in ranges of its random order, many tasks to a shard.
    """
    spark = df.sparkSession
    total = df.count()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // PARTITION_ROWS))
    ranges = -(-parts // shards)
    key = F.xxhash64(F.lit(seed), *keys)
    part = F.pmod(key, F.lit(parts)).cast("int")
    by_part = {r["part"]: r["count"] for r in df.groupBy(part.alias("part")).count().collect()}
    matrix = communication_matrix([by_part.get(p, 0) for p in range(parts)], shard_sizes(total, shards), seed)
    bounds = spark.createDataFrame(list(enumerate(matrix.cumsum(axis=1).tolist())), "_part int, _bounds array<bigint>")

    def dealt(rows: DataFrame) -> DataFrame:
        """Permute each partition and give its rows to the shards."""
        order = Window.partitionBy("_part").orderBy(F.xxhash64(F.lit(1), "_key"), "_key")
        ranked = rows.withColumn("_rank", F.row_number().over(order)).join(F.broadcast(bounds), "_part")
        second = F.xxhash64(F.lit(2), "_key")
        return ranked.withColumns(
            {
                "shard": F.size(F.filter("_bounds", lambda b: b < F.col("_rank"))),
                "_second": second,
                "_range": F.shiftright(F.shiftrightunsigned(second, 32) * ranges, 32).cast("int"),
            }
        ).drop("_bounds", "_rank", "_part", "_key")

    # Which range a row falls into follows from its key alone, so ranges are counted without the other columns.
    counted = dealt(df.select(key.alias("_key"), part.alias("_part"))).groupBy("shard", "_range").count()
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("shard", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))

    rows = dealt(df.select(F.struct("*").alias("_row"), key.alias("_key"), part.alias("_part")))
    order = Window.partitionBy("shard", "_range").orderBy("_second")
    placed = rows.withColumn("_place", F.row_number().over(order)).join(F.broadcast(starts), ["shard", "_range"])
    return placed.select(
        *[F.col("_row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")], "shard", (F.col("_start") + F.col("_place") - 1).alias("slot")
    )
