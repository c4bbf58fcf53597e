"""Quality rules for documents and for the hosts they come from.

Each document is tested by two base rules: too few words, or too many words
inside repeated passages.  Hosts are then judged as a whole.  The failure
rate of a host with few documents says little, so rates are shrunk towards
the corpus: a beta distribution is fitted to the hosts' rates by the method
of moments and serves as the prior of each host.  Documents of a host whose
shrunk rate exceeds a limit go as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small
from tillroll.llm.text_statistics import text_statistics
from tillroll.plans.workspace import checkpointed

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A host goes when more than this share of its documents is expected to fail.
MAX_HOST_RATE = 0.6


def document_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``stats`` and ``base_failed``."""
    stats = docs.withColumn("stats", text_statistics(F.col(text)))
    n, repeated = F.col("stats.n_words"), F.col("stats.n_repeat_words")
    return stats.withColumn("base_failed", (n < MIN_WORDS) | (repeated * 100 > n * MAX_REPEATED_PERCENT))


def host_rates(judged: DataFrame, host: str = "source") -> DataFrame:
    """One row for each host: documents, failures and the shrunk failure rate.

    The prior Beta(a, b) has the mean m of all documents and the strength
    a + b = m (1 - m) / v - 1, where v is the variance of the hosts' rates
    beyond what chance gives hosts of their size.  If they differ no more
    than chance explains, the prior weighs as much as the whole corpus.
    """
    hosts = (
        judged.where(F.col(host).isNotNull())
        .groupBy(host)
        .agg(F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    )
    n, k = F.col("documents").cast("double"), F.col("failures").cast("double")
    sums = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.coalesce(F.sum(n), F.lit(0.0)).alias("n"),
        F.coalesce(F.sum(k), F.lit(0.0)).alias("k"),
        F.sum(n * n).alias("nn"),
        F.sum(k * k / n).alias("kk_n"),
    ).first()
    mean, strength = 0.0, 1.0
    if sums["n"]:
        mean = sums["k"] / sums["n"]
        chance = mean * (1 - mean)
        weight = sums["n"] - sums["nn"] / sums["n"]
        excess = sums["kk_n"] - mean**2 * sums["n"] - (sums["hosts"] - 1) * chance
        strength = max(chance * weight / excess - 1, 0.0) if excess > 0 and weight > 0 else sums["n"]
    return hosts.select(host, "documents", "failures", ((k + mean * strength) / (n + strength)).alias("rate"))


def judge_documents(
    docs: DataFrame, text: str = "text", host: str = "source", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The columns ``keep`` of each document with ``stats``, ``base_failed``, ``host_rate`` and ``kept``.

    A document is kept if it passes the base rules and its host's shrunk
    failure rate is at most ``MAX_HOST_RATE``.  A null text has no words and
    fails.  Documents without a host have no host verdict.  Repeated rows are
    judged one by one.  The texts are read once; what is saved are a few
    numbers for each row.
    """
    columns = [F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)]
    judged = checkpointed(
        document_rules(docs.select(*columns, F.col(host).alias("_host"), F.col(text).alias("_text")), "_text").drop(
            "_text"
        )
    )
    rates = host_rates(judged, "_host").select(F.col("_host").alias("_h"), F.col("rate").alias("host_rate"))
    return judged.join(rates, F.col("_host") == F.col("_h"), "left").select(
        *[F.col(f"_k{i}").alias(c) for i, c in enumerate(keep)],
        "stats",
        "base_failed",
        "host_rate",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= MAX_HOST_RATE)).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """``docs``, all columns, without the documents that the rules reject.

    Only the ids of rejected documents travel.  Rows with the same id and
    the same text share their verdict.
    """
    mark = F.xxhash64(F.col(text))
    judged = judge_documents(docs.withColumn("_mark", mark), text, host, (doc_id, "_mark"))
    rejected = checkpointed(judged.where(~F.col("kept")).select(F.col(doc_id).alias("_id"), "_mark").distinct())
    return docs.alias("d").join(
        broadcast_if_small(rejected).alias("r"),
        F.col(f"d.{doc_id}").eqNullSafe(F.col("r._id")) & (F.xxhash64(F.col(f"d.{text}")) == F.col("r._mark")),
        "left_anti",
    )
