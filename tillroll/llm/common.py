"""Helpers shared by the corpus jobs."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans.workspace import job_root
from tillroll.sources.fs import remove_stage

#: Rows of a saved two- or three-column table that may be broadcast: some tens of MB.
BROADCAST_ROWS = 1_000_000

#: White space that separates words, as a pattern.
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    An array that is read inside a lambda would otherwise be built anew for
    every element, which makes long texts quadratic.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of ``text``: runs of anything but white space."""
    return F.array_remove(F.split(text, SPACE), "")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that saves a table under the shared folder and gives it back; all go at the end.

    Columns are compressed, which a checkpoint's rows are not.
    """
    folder, number = job_root(spark, "scratch", uuid.uuid4().hex), count()

    def save(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(number)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    try:
        yield save
    finally:
        remove_stage(spark, folder)


#: Rows whose results a task holds at once.
SLICE_ROWS = 250


def map_texts(df: DataFrame, text: str, fields: str, make: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """``df`` with the columns ``fields``, computed from ``text``; they replace old ones of these names.

    ``make`` runs once in each task and gives the function from texts to new
    columns.  Batches are cut into slices, so large results don't pile up.
    """
    new = df.sparkSession.createDataFrame([], fields).schema
    kept = df.select(*[c for c in df.columns if c not in new.names], F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                columns = [*part.columns[:-1], *compute(part.columns[-1])]
                yield pa.record_batch(columns, [*part.schema.names[:-1], *new.names])
        del compute
        pa.default_memory_pool().release_unused()

    schema = T.StructType([*kept.schema.fields[:-1], *new.fields])
    return kept.mapInArrow(run, schema)


def broadcast_if_small(saved: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``saved`` marked for broadcast if it has at most ``rows`` narrow rows, else left to a shuffle join.

    Call it on a table that is already saved, so that counting it is cheap.
    """
    return F.broadcast(saved) if saved.count() <= rows else saved


def bounded_sample(df: DataFrame, by: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` with different values in ``by``, or all if it has fewer.

    Rows are chosen by a hash of ``by``, so the choice doesn't depend on how
    the input is partitioned, and repeated values count once.
    """
    total = df.count()
    if total > rows:
        df = df.where(F.pmod(F.xxhash64(F.lit(7), by), F.lit(1 << 40)) < int((1 << 40) * rows / total))
    return df.dropDuplicates([by])


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(other)) for b in range(256)]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
