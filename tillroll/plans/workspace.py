"""Where jobs keep their runs: the shared folder named by ``spark.checkpoint.dir``.

On a cluster that folder is on shared storage every executor can reach.  The
setting is read from the session; only when it is unset (a local session,
as in tests) is a private folder created and set as the checkpoint folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

_local_fallback: dict[int, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for run data and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark appends a per-application folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    key = id(sc)
    if key not in _local_fallback:
        folder = tempfile.mkdtemp(prefix="tillroll-")
        sc.setCheckpointDir(folder)
        _local_fallback[key] = folder
    return _local_fallback[key]


def job_root(spark: SparkSession, *parts: str) -> str:
    """A folder for one kind of job's runs, under the shared folder."""
    return "/".join([shared_folder(spark), "tillroll", *parts])


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared folder, with its lineage cut.

    Later jobs over the result read the saved copy instead of recomputing
    it, and a lost executor does not send them back to the inputs.
    """
    spark = df.sparkSession
    folder = shared_folder(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
