"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import fs

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless already chosen.

    Unless the session says otherwise, each batch's commit uploads only the
    changes of the batch (changelog checkpointing) instead of a full
    snapshot of the state files, so commit time follows the batch, not the
    state, which keeps growing with the distinct lines seen.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    if spark.conf.get(CHANGELOG, None) in (None, ""):
        spark.conf.set(CHANGELOG, "true")


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch_id={batch_id:012d}"


def write_batch(df: DataFrame, root: str, table: str, batch_id: int, partition_by=()) -> None:
    """Write one micro-batch's rows; a replay of the same batch replaces them."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, table, batch_id))


def read_batches(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """All batches written to ``table`` (empty with ``schema`` when there are none)."""
    path = f"{root.rstrip('/')}/{table}"
    if not fs.exists(spark, path) or not fs.list_children(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
