"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the session, the documents that the stage before it kept,
and the folder of the input tables.  ``run`` applies all of them and saves
the documents between stages under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import benchmark_overlap, bpe_automaton, host_quality, line_dedup, simhash_groups
from tillroll.llm.common import tokenizer_path
from tillroll.plans.workspace import job_root
from tillroll.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as its text now has it."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, as does their host."""
    return host_quality.keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat or nearly repeat an earlier one."""
    return _measured(line_dedup.remove_repeated_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_groups.keep_one_of_each_group(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _measured(benchmark_overlap.remove_benchmark_text(docs, read_table(spark, folder, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, and the text that these decode to."""
    return bpe_automaton.encode_and_decode(docs, tokenizer_path("word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("benchmarks", benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    root = job_root(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
