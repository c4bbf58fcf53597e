"""Clusters of customers by how recently, how often and how much they buy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reports import sales
from tillroll.operators.star import Star
from tillroll.plans.workspace import checkpointed

CLUSTERS = 4
#: Customers from which the first centres are found, chosen by a hash of their id; all are clustered.
SAMPLE = 20_000
STARTS = 20
FEATURES = ["days_since_order", "orders", "revenue"]
#: Sums of such decimals are exact, so no order of rows changes a centre.
EXACT = "decimal(28,10)"


def customer_features(star: Star) -> DataFrame:
    """Orders, revenue and days since the last order of each customer, and the three as standard scores."""
    lines = sales(star).join(star.dim_date.select("date_key", "full_date"), "date_key")
    known = lines.groupBy("customer_key").agg(
        F.count_distinct("invoice_no").alias("orders"),
        F.sum("total_amount").cast("decimal(38,2)").alias("revenue"),
        F.max("full_date").alias("last"),
    )
    known = checkpointed(known.join(star.dim_customer.select("customer_key", "customer_id"), "customer_key"))
    latest = known.agg(F.max("last").cast("string")).first()[0]
    found = known.withColumn("days_since_order", F.datediff(F.lit(latest).cast("date"), "last"))
    logs = {f"log_{c}": F.log1p(F.col(c).cast("double")).cast(EXACT) for c in FEATURES}
    found = checkpointed(found.select("customer_id", "orders", "revenue", "days_since_order").withColumns(logs))
    n, *sums = found.agg(
        F.count(F.lit(1)), *[F.sum(c) for c in logs], *[F.sum((F.col(c) * F.col(c)).cast(EXACT)) for c in logs]
    ).first()
    scores = {}
    for i, name in enumerate(logs):
        mean = float(sums[i]) / n if n else 0.0
        spread = max(float(sums[i + 3]) / n - mean * mean, 0.0) ** 0.5 if n else 0.0
        score = (F.col(name).cast("double") - mean) / spread if spread > 1e-6 else F.lit(0.0)
        scores[f"score_{FEATURES[i]}"] = score.cast(EXACT)
    return found.withColumns(scores).drop(*logs)


def _first_centres(points: np.ndarray, clusters: int) -> np.ndarray:
    """The best centres of several runs of Lloyd's method from spread-out starts."""
    rng, best = np.random.default_rng(1), (np.inf, points[:0])
    if len(different := np.unique(points, axis=0)) <= clusters:
        return different
    for _ in range(STARTS):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < clusters:
            far = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        for _ in range(50):
            far = ((points[:, None] - centres) ** 2).sum(axis=2)
            own = far.argmin(axis=1)
            centres = np.array([points[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(clusters)])
        best = min(best, (((points - centres[own]) ** 2).sum(), centres), key=lambda x: x[0])
    return best[1]


def customer_clusters(star: Star, clusters: int = CLUSTERS) -> DataFrame:
    """Each customer with sales in one of ``clusters`` clusters, numbered from 1 by falling mean revenue.

    First centres come from a sample, then all customers are assigned and
    the centres moved until no customer changes sides.  Only sums reach
    the driver, four rows for each step.
    """
    found = checkpointed(customer_features(star))
    scores = [f"score_{c}" for c in FEATURES]
    total = found.count()
    share = F.pmod(F.xxhash64("customer_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / max(total, 1)))
    sample = found.where(share | F.lit(total <= SAMPLE)).select("customer_id", *scores).collect()
    if not sample:
        return found.select("customer_id", "orders", "revenue", "days_since_order", F.lit(None).cast("int").alias("cluster"))
    centres = _first_centres(np.array([r[1:] for r in sorted(sample)], float), clusters)

    def nearest(centres: np.ndarray) -> Column:
        def far(centre: np.ndarray) -> Column:
            return sum((F.col(s).cast("double") - float(x)) ** 2 for s, x in zip(scores, centre, strict=True))

        return F.array_min(F.array(*[F.struct(far(c).alias("far"), F.lit(i).alias("i")) for i, c in enumerate(centres)]))["i"]

    before = None
    while True:
        assigned = found.withColumn("_own", nearest(centres))
        sums = [F.sum(s) for s in scores]
        rows = assigned.groupBy("_own").agg(F.count(F.lit(1)), F.sum("revenue"), *sums, F.bit_xor(F.xxhash64("customer_id"))).collect()
        rows = sorted(tuple(r) for r in rows)
        if rows == before:
            break
        before = rows
        for own, n, _, *moved in rows:
            centres[own] = [float(x) / n for x in moved[:3]]
    ranked = sorted(rows, key=lambda r: (-r[2] / r[1], r[0]))
    numbers = F.create_map(*[F.lit(x) for i, r in enumerate(ranked, 1) for x in (r[0], i)])
    return assigned.select("customer_id", "orders", "revenue", "days_since_order", numbers[F.col("_own")].alias("cluster"))
