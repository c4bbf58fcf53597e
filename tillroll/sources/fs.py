"""Small file-system operations through Hadoop's FileSystem API.

Run folders may live on HDFS or object storage, so markers and listings go
through the same file system Spark writes to, not through the local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def file_stamps(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of each file under ``path``, sorted."""
    p, fs = _path(spark, path)
    stamps, it = [], fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        stamps.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return sorted(stamps)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create the file ``path`` holding ``text``; fails if it exists."""
    p, fs = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def remove_stage(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job wrote itself earlier in the same run."""
    p, fs = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
