"""Text statistics, host verdicts, learned rules and languages."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from tillroll.llm import host_quality, language_vectors, queries, quality_rules
from tillroll.llm.text_statistics import text_statistics


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), len(set(words))


def test_statistics_match_plain_python(spark, docs):
    more = ["a b c d e f g h " * 3 + "x y z", "p q r s t u v w x a b p q r s t u v w x # $$", "\n\nA\n B\nA\n"]
    texts = ODD_TEXTS + more
    rows = docs(list(enumerate(texts))).select("doc_id", text_statistics(F.col("text")).alias("s")).collect()
    for row in rows:
        assert tuple(row["s"]) == plain_statistics(texts[row["doc_id"]]), row["doc_id"]


def test_statistics_match_plain_python_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in queries.quality_verdicts(spark, folder).collect():
        expected = plain_statistics(texts[row["doc_id"]])
        assert tuple(row)[1:6] == expected[:5]
        assert row["base_failed"] == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])


def good(i: int) -> str:
    return " ".join(f"word{i}n{k}" for k in range(30))


def test_bad_host_takes_its_documents_with_it_and_a_small_one_does_not(spark, docs):
    rows = [(i, good(i), f"fine{i % 20}") for i in range(2000)]
    rows += [(5000 + i, "short" if i % 20 else good(i), "bad") for i in range(400)]
    rows += [(7000, "short", "small"), (7001, good(1), "small"), (7002, good(2), None), (7003, None, None)]
    found = {r["doc_id"]: r for r in host_quality.judge_documents(docs(rows)).collect()}
    assert all(found[i]["kept"] for i in range(2000))
    assert not any(found[5000 + i]["kept"] for i in range(400))
    assert [found[i]["kept"] for i in (7000, 7001, 7002, 7003)] == [False, True, True, False]
    table = docs(rows)
    kept = host_quality.keep_good_documents(table)
    assert kept.columns == table.columns and kept.count() == 2002


def test_host_rules_accept_an_empty_table(spark, docs):
    assert host_quality.keep_good_documents(docs([])).count() == 0


def test_language_and_quality_hold_on_unseen_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, folder).where("held_out").join(documents, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_language_of_odd_texts(spark, docs):
    learned = docs([(i, t, lang) for i, (t, lang) in enumerate([("the then that", "en"), ("der die das", "de"), (None, "fr"), ("12", "xx")])])
    prototypes = language_vectors.learn_prototypes(learned, lang="source")
    assert list(prototypes) == ["de", "en"]
    texts = [*ODD_TEXTS, "that", "1234 ..."]
    rows = docs(list(enumerate(texts))).select("doc_id", language_vectors.predict_language(F.col("text"), prototypes).alias("p"))
    for row in rows.collect():
        letters = any(c.isalpha() for c in texts[row["doc_id"]] or "")
        assert (row["p"]["lang"] == "und") != letters and 0 <= row["p"]["score"] <= 1
    assert language_vectors.learn_prototypes(docs([]), lang="source") == {}


def test_rules_without_two_kinds_of_labels(spark, docs):
    features = docs(list(enumerate(ODD_TEXTS))).select("doc_id", quality_rules.quality_features(F.col("text")).alias("features"))
    only = quality_rules.learn_rules(features.withColumn("label", F.lit(1)))
    assert features.select(only.score("features").alias("s")).where("s > 0.99").count() == len(ODD_TEXTS)
    assert quality_rules.learn_rules(features.limit(0).withColumn("label", F.lit(1))).rules == ()
