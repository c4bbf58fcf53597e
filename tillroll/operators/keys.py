"""Dense surrogate keys and global ranks without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task.  Both helpers here cut the ordering value into buckets first:

1. cut points are found once, on a bounded summary (approximate quantiles
   for numbers, a bounded sample for text), and come to the driver as a
   short list of literals;
2. every row's bucket is a pure function of its value (a binary search in
   an array literal of the cut points), so rows are numbered or ranked
   inside their bucket by an ordinary partitioned window;
3. the row counts of earlier buckets, one small row per bucket, are added.

Because the bucket is a function of the value, equal values share a
bucket, every bucket holds a contiguous range of the order, and recomputing
any part of the plan after a lost executor gives the same numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans.workspace import checkpointed

ROWS_PER_BUCKET = 2_000_000
MIN_ROWS_PER_BUCKET = 5_000
_MAX_SAMPLE = 1_000_000


#: Rows that a task of ``in_small_tasks`` takes.
ROWS_PER_TASK = 200_000


def in_small_tasks(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has so many ``rows``, dealt by ``keys`` over tasks of about ``ROWS_PER_TASK`` rows each.

    For steps that keep much more in memory than they read.  Spark sizes its
    own tasks by what they read alone; a number that is asked for stays.
    """
    return df.repartition(max(1, math.ceil(rows / ROWS_PER_TASK)), *keys)


def _bucket_count(df: DataFrame, n: int, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    by_size = math.ceil(n / ROWS_PER_BUCKET)
    by_parallelism = min(parts, math.ceil(n / MIN_ROWS_PER_BUCKET))
    return max(1, by_size, by_parallelism)


_PROBES = 1_024


def cut_points(values: DataFrame, column: str, buckets: int | None = None) -> list:
    """Sorted distinct values splitting ``column`` into about ``buckets`` equal parts.

    Numbers take the count and ``percentile_approx`` at fixed probes in one
    aggregation, and keep the probes the bucket count needs; more buckets
    than probes (billions of rows) take a second pass with one probe per
    bucket.  Other types count first, then take a seeded sample bounded by
    the bucket count.  Only the cut points reach the driver, as values of
    the column's type.
    """
    col = values.select(column).where(F.col(column).isNotNull())
    dtype = col.schema[column].dataType
    if isinstance(dtype, T.NumericType):
        probes = [i / _PROBES for i in range(1, _PROBES)]
        row = col.agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(column, probes, 10 * _PROBES).alias("q"),
        ).first()
        n = row["n"]
        nb = _bucket_count(values, n, buckets)
        if nb <= 1 or n == 0 or row["q"] is None:
            return []
        if nb >= _PROBES:
            fine = [i / nb for i in range(1, nb)]
            return sorted(set(col.agg(F.percentile_approx(column, fine, 4 * nb)).first()[0]))
        qs = row["q"]
        picks = [qs[min(len(qs) - 1, max(0, round(i * _PROBES / nb) - 1))] for i in range(1, nb)]
        return sorted(set(picks))
    n = col.count()
    nb = _bucket_count(values, n, buckets)
    if nb <= 1 or n == 0:
        return []
    per_bucket = max(8, min(64, _MAX_SAMPLE // nb))
    fraction = min(1.0, nb * per_bucket / n)
    sample = sorted(r[0] for r in col.sample(fraction=fraction, seed=17).collect())
    if not sample:
        return []
    step = len(sample) / nb
    return sorted({sample[int(i * step)] for i in range(1, nb) if int(i * step) < len(sample)})


def _literal(value, dtype: T.DataType) -> Column:
    """``value`` as a constant of type ``dtype``; a Row becomes a struct."""
    if isinstance(dtype, T.StructType):
        return F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(value, dtype)])
    return F.lit(value).cast(dtype)


def with_bucket(df: DataFrame, column: str, cuts: list, name: str = "_bucket", descending: bool = False) -> DataFrame:
    """Add ``name``: the bucket of ``column`` among sorted ``cuts``; nulls get a last bucket.

    The bucket is the number of cut points <= the value, found by a binary
    search over one array literal: about log2(len(cuts)) small projections,
    each one comparison, so even tens of thousands of cut points stay inside
    generated code.  Buckets count up with the value, or down when
    ``descending``.
    """
    m = len(cuts)
    v = F.col(column)
    pos = "_pos_" + name
    if m == 0:
        out = df.withColumn(pos, F.lit(0))
    else:
        arr = "_cuts_" + name
        dtype = df.schema[column].dataType
        out = df.withColumns({arr: F.array(*[_literal(c, dtype) for c in cuts]), pos: F.lit(0)})
        step = 1 << (m.bit_length() - 1)
        while step:
            cand = F.col(pos) + F.lit(step)
            above = F.coalesce(v >= F.try_element_at(F.col(arr), cand), F.lit(False))
            out = out.withColumn(pos, F.when((cand <= F.lit(m)) & above, cand).otherwise(F.col(pos)))
            step >>= 1
        out = out.drop(arr)
    ordered = (F.lit(m) - F.col(pos)) if descending else F.col(pos)
    return out.withColumn(name, F.when(v.isNull(), F.lit(m + 1)).otherwise(ordered)).drop(pos)


def _offsets(sizes: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows in earlier buckets of the same group: a window over one row per bucket."""
    w = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        *partition_by, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )


def _join_offsets(local: DataFrame, offsets: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    keys = [*partition_by, "_bucket"]
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"o.{k}"))
        cond = c if cond is None else cond & c
    return local.alias("l").join(offsets.alias("o"), cond, "left")


def with_order_bucket(
    df: DataFrame, order: Sequence[str], buckets: int | None = None, cuts_from: DataFrame | None = None
) -> DataFrame:
    """Add ``_bucket``: ranges of about equal size that follow ``order`` (ascending, nulls last).

    Several columns are cut as one value, so rows that share the first
    column still spread over buckets.
    """
    if len(order) == 1:
        return with_bucket(df, order[0], cut_points(df if cuts_from is None else cuts_from, order[0], buckets))
    whole = F.struct(
        *[x for i, c in enumerate(order) for x in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))]
    )
    source = (df if cuts_from is None else cuts_from).select(whole.alias("_order"))
    return with_bucket(df.withColumn("_order", whole), "_order", cut_points(source, "_order", buckets)).drop("_order")


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    buckets: int | None = None,
    cuts_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (ascending, nulls last).

    ``order`` must identify rows uniquely.  ``cuts_from`` may supply a
    cheaper frame holding the same values (for instance the stored lines a
    fact is built from).
    """
    keyed = with_order_bucket(df, order, buckets, cuts_from)
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    local = keyed.withColumn("_local", F.row_number().over(w))
    # Rows are unique in ``order``, so a bucket's last number is its row
    # count: a map-side-combined count over the bucket column alone.
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    out = _join_offsets(local, F.broadcast(_offsets(sizes, [])), [])
    return out.select(
        "l.*", (F.col("o._offset") + F.col("l._local")).cast("bigint").alias(name)
    ).drop("_bucket", "_local")


def rank_rows(
    df: DataFrame,
    value: str,
    name: str,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` = SQL ``RANK()`` of ``value`` within ``partition_by``.

    Larger values rank first when ``descending``; equal values share a rank
    and leave a gap; nulls rank last.
    """
    cuts = cut_points(df, value, buckets)
    keyed = with_bucket(df, value, cuts, descending=descending)
    sort = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = Window.partitionBy(*partition_by, "_bucket").orderBy(sort)
    local = keyed.withColumn("_local", F.rank().over(w))
    sizes = keyed.groupBy(*partition_by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    out = _join_offsets(local, _offsets(sizes, partition_by), partition_by)
    return out.select(
        "l.*", (F.col("o._offset") + F.col("l._local")).cast("bigint").alias(name)
    ).drop("_bucket", "_local")


def quantiles(df: DataFrame, column: str, shares: Sequence[float]) -> list[float | None]:
    """Exact quantiles of a numeric column, interpolated at position share * (count - 1).

    Values are counted first and the counts summed in range buckets, so no
    task holds all distinct values.  Only the values beside each position
    reach the driver.  Nulls are left out; without values all are None.
    """
    counts = checkpointed(df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0]
    if not total:
        return [None] * len(shares)
    places = [share * (total - 1) for share in shares]
    wanted = sorted({near(p) for p in places for near in (math.floor, math.ceil)})
    keyed = with_bucket(counts, column, cut_points(counts, column))
    sizes = keyed.groupBy("_bucket").agg(F.sum("_n").alias("_n"))
    so_far = Window.partitionBy("_bucket").orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.withColumn("_upto", F.sum("_n").over(so_far))
    spans = _join_offsets(local, F.broadcast(_offsets(sizes, [])), []).select(
        F.col(f"l.{column}").cast("double").alias("value"),
        (F.col("_offset") + F.col("_upto") - F.col("_n")).alias("first"),
        (F.col("_offset") + F.col("_upto")).alias("end"),
    )
    places_column = F.array(*[F.lit(w) for w in wanted])
    beside = spans.where(F.exists(places_column, lambda w: (w >= F.col("first")) & (w < F.col("end")))).collect()

    def value(place: int) -> float:
        return next(r["value"] for r in beside if r["first"] <= place < r["end"])

    out = []
    for p in places:
        low, high = value(math.floor(p)), value(math.ceil(p))
        out.append(low if low == high else (math.ceil(p) - p) * low + (p - math.floor(p)) * high)
    return out
