"""The corpus jobs over a folder of tables: columns, digests, and the pipeline from start to end."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import queries
from tillroll.llm.common import tokenizer_path
from tillroll.sources.tables import read_table

ID = "doc_id bigint, "
COLUMNS = {
    "token_file_documents": ID + "start bigint, n_tokens bigint, ids_crc32 bigint",
    "bpe_round_trip": ID + "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "quality_verdicts": ID + "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    "secret_spans": ID + "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    "benchmark_hits": ID + "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    "languages": ID + "held_out boolean, lang_pred string, score double",
    "quality_scores": ID + "held_out boolean, score double, predicted int",
    "simhash_components": ID + "fingerprint string, component_id bigint",
    "shuffled_documents": ID + "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "token_links": ID + "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string",
}


@pytest.fixture(scope="module")
def texts(spark, data_root):
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, f"{data_root}/sf0.001", "documents").collect()}


@pytest.mark.parametrize("name", COLUMNS)
def test_query_has_one_row_for_each_input_row(spark, data_root, name):
    found = getattr(queries, name)(spark, f"{data_root}/sf0.001")
    types = ", ".join(f"{c} {t}" for c, t in found.dtypes)
    assert types.startswith(COLUMNS[name])
    table = "pages" if name == "page_texts" else "documents"
    assert found.count() == read_table(spark, f"{data_root}/sf0.001", table).count()


def test_digests_are_those_of_the_texts(spark, data_root, texts):
    folder = f"{data_root}/sf0.001"
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    for r in queries.bpe_round_trip(spark, folder).collect():
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        decoded = library.decode(ids, skip_special_tokens=False)
        sums = [hashlib.sha256(x).hexdigest() for x in (packed, decoded.encode())]
        assert [r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]] == [len(ids), *sums]
    shards = queries.shuffled_documents(spark, folder).collect()
    for r in shards:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 8, zlib.crc32(data), "rows")
    sizes = Counter(r["shard"] for r in shards)
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in shards} == {(s, i) for s, n in sizes.items() for i in range(n)}
    for r in queries.secret_spans(spark, folder).collect():
        spans = [s for s in r["spans"].split(",") if s]
        base = [s for s in spans if not s.startswith("tagged")]
        assert r["n_assign"] + r["n_access"] + r["n_hex"] == len(base)
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        keys = [(int(a), int(b)) for kind, a, b in (s.split(":") for s in base) if kind == "hex"]
        assert keys == [m.span() for m in re.finditer("[0-9a-f]{24,}", texts[r["doc_id"]])]


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    rng = random.Random(7)
    # Made-up words, so that no two documents have a passage in common by chance.
    known = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(4000)]
    clean = [" ".join(rng.choices(known, k=120)) for _ in range(30)]
    item = " ".join(rng.choices(known, k=25))
    repeated = " ".join(rng.choices(known, k=30))
    rows = dict(enumerate(clean))
    rows |= {100: clean[0], 101: "too short", 102: "again and again " * 60, 103: f"{clean[20]} {item} {clean[21]}"}
    rows |= {104: repeated + "\n" + " ".join(rng.choices(known, k=90)), 105: " ".join(rng.choices(known, k=90)) + "\n" + repeated}
    rows |= {106: None, 107: ""}
    documents = spark.createDataFrame([(i, t, "en", f"host{i % 3}", len(t or "")) for i, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i: found.get(i) for i in range(30)} == {i: clean[i] for i in range(30)}
    assert not found.keys() & {100, 101, 102, 106, 107}
    assert item not in found.get(103, "") and repeated in found[104] and repeated not in found[105]
