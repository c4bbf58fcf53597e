"""Corpus jobs over a folder of Parquet tables, each with one row for each document.

Every function takes the session and the folder.  The columns are digests
and verdicts that let two runs, or two implementations, be compared; the
texts, spans and files come from the operators that are called here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    benchmark_overlap,
    bpe_automaton,
    host_quality,
    language_vectors,
    line_dedup,
    page_text,
    quality_rules,
    secret_tags,
    shuffled_shards,
    simhash_groups,
    token_alignment,
    token_files,
    word_runs,
)
from tillroll.llm.common import tokenizer_path
from tillroll.plans.workspace import checkpointed, job_root
from tillroll.sources.tables import read_table

END_OF_TEXT = 2
SHARDS = 24


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text", *columns)


def _fold(doc_id: str, folds: int) -> Column:
    """A fold from 0 for each document, by a checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as token files and read the documents back: place, length and checksum of their ids."""
    target = job_root(spark, "token-files", uuid.uuid4().hex)
    token_files.write_token_files(
        _documents(spark, folder), target, tokenizer_path("byte_bpe_50k.json"), END_OF_TEXT
    )
    return token_files.read_documents(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all texts by the merge automaton: token counts and checksums of both results."""
    coded = bpe_automaton.encode_and_decode(_documents(spark, folder), tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, base rules and the verdict that takes the document's host into account."""
    judged = host_quality.judge_documents(_documents(spark, folder, "source"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[f"stats.{n}" for n in names], "base_failed", "kept", "host_rate")


def near_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that keep some text once repeated and nearly repeated lines are gone, with that text."""
    return line_dedup.remove_repeated_lines(_documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each text: how many the patterns find, a checksum of those, and all spans."""
    docs = _documents(spark, folder)
    found = secret_tags.scan_secrets(docs, secret_tags.learn_tagger(docs)).select("doc_id", "secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select(
        "doc_id",
        *[count(k) for k in ("assign", "access", "hex")],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and which items they come from."""
    items = read_table(spark, folder, "benchmark").select("item_id", "text")
    found = benchmark_overlap.mark_benchmark_words(_documents(spark, folder), items)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text; a quarter of the documents is held out from learning."""
    docs = _documents(spark, folder, "lang").withColumn("held_out", _fold("doc_id", 4) == 2)
    prototypes = language_vectors.learn_prototypes(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_vectors.predict_language(F.col("text"), prototypes).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each text; a third of the documents is held out from learning."""
    docs = _documents(spark, folder)
    features = checkpointed(
        docs.select(
            "doc_id",
            (_fold("doc_id", 3) == 1).alias("held_out"),
            quality_rules.quality_features(F.col("text")).alias("features"),
        )
    )
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("_id"), F.col("quality").alias("label"))
    labelled = features.where(~F.col("held_out")).join(labels, F.col("doc_id") == F.col("_id"))
    ensemble = quality_rules.learn_rules(labelled)
    score = ensemble.score("features")
    return features.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each text and the smallest id among its near duplicates."""
    groups = simhash_groups.near_duplicate_groups(_documents(spark, folder))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of equal row counts, in a random order."""
    placed = shuffled_shards.shuffle_into_shards(_documents(spark, folder), SHARDS, ["doc_id", "text"])
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text in ``docs``: how many, the longest, and checksums of all and of what they leave."""
    marked = word_runs.mark_runs(docs.select("doc_id", "text"))
    # The longest run, then the earliest, then the one of the smallest period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = marked.withColumn("longest", longest)
    length, period = -F.col("longest.col1"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = page_text.extract_main_text(pages)
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each text, and how usual its links are in the corpus."""
    files = [tokenizer_path(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(_documents(spark, folder), *files).drop("text", "groups")
    return token_alignment.count_links(aligned).select(
        "doc_id",
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
