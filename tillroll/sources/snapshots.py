"""Run folders and cleaned snapshots.

Every run writes into a new folder named by a run id that sorts by time.
A run is complete only once its marker file exists; the marker is written
last, after every table of the run.  Readers take the newest complete run
and never see a run that stopped part way.  Earlier runs are never touched.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import CLEAN_SCHEMA, conform
from tillroll.sources import fs

COMPLETE = "_COMPLETE"


def new_run_id() -> str:
    """A run id that sorts by creation time: UTC time stamp plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{run_id}"


def mark_complete(spark: SparkSession, root: str, run_id: str) -> None:
    fs.write_marker(spark, f"{run_path(root, run_id)}/{COMPLETE}", run_id)


def complete_runs(spark: SparkSession, root: str) -> list[str]:
    """Complete run ids under ``root``, newest first."""
    runs = sorted(fs.list_children(spark, root), reverse=True)
    return [r for r in runs if fs.exists(spark, f"{run_path(root, r)}/{COMPLETE}")]


def latest_complete_run(spark: SparkSession, root: str) -> str:
    runs = complete_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no complete run under {root}")
    return runs[0]


#: Stands for a missing value in CSV snapshots; Unicode keeps this code free of text.
NO_VALUE = "\uffff"
#: Every field is quoted, so that line breaks, padding and empty texts come back as they were.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": NO_VALUE,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
#: A file with line breaks inside fields can't be split, so files are kept small enough for one task.
CSV_FILE_ROWS = 2_000_000


def write_snapshot(df: DataFrame, root: str, run_id: str, name: str = "cleaned", fmt: str = "parquet") -> str:
    """Write ``df`` as table ``name`` of run ``run_id``; fails if it already exists."""
    path = f"{run_path(root, run_id)}/{name}"
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)
    else:
        writer.parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str, run_id: str, name: str = "cleaned", fmt: str = "parquet") -> DataFrame:
    path = f"{run_path(root, run_id)}/{name}"
    if fmt == "csv":
        df = spark.read.schema(CLEAN_SCHEMA).options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(path)
        return conform(df, CLEAN_SCHEMA)
    return conform(spark.read.parquet(path), CLEAN_SCHEMA)


def read_latest_snapshot(spark: SparkSession, root: str, name: str = "cleaned") -> DataFrame:
    """The cleaned lines of the newest complete run under ``root``.

    Fails when no run is complete.
    """
    return read_snapshot(spark, root, latest_complete_run(spark, root), name)
