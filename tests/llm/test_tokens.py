"""Token files and the merge automaton against the tokenizers library."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tillroll.llm.bpe_automaton import AutomatonTokenizer, encode_and_decode
from tillroll.llm.common import tokenizer_path
from tillroll.llm.token_files import open_stream, read_documents, write_token_files

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def test_token_files_give_back_all_documents_in_order(spark, docs, tmp_path):
    rows = [(i * 7 % 11, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id")]
    folder = str(tmp_path / "tokens")
    index = write_token_files(docs(rows).repartition(3), folder, tokenizer_path(BYTES), end_id=2, length=64)
    found = read_documents(spark, folder).orderBy("start").collect()
    library, start = Tokenizer.from_file(tokenizer_path(BYTES)), 0
    assert [r["doc_id"] for r in found] == [None, *sorted(r[0] for r in rows[:-1])]
    texts = dict(rows)
    for row in found:
        ids = np.array([*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(row["tokens"]) == zlib.crc32(ids.tobytes())
        start += len(ids)
    assert sum(r["tokens"] for r in index.collect()) == start


def test_sequences_have_one_length_and_masks_count_the_tokens(spark, docs, tmp_path):
    from pyarrow import fs

    folder = str(tmp_path / "tokens")
    index = write_token_files(docs([(1, "a b c " * 100)]), folder, tokenizer_path(BYTES), end_id=2, length=50)
    (row,) = index.collect()
    table = open_stream(fs.LocalFileSystem(), f"{folder}/{row['file']}.arrow")
    assert table.schema.field("tokens").type.list_size == table.schema.field("mask").type.list_size == 50
    mask = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column("mask").chunks])
    assert mask.sum() == row["tokens"] and mask[: row["tokens"]].all() and len(mask) % 50 == 0


def test_empty_table_gives_empty_files(spark, docs, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(docs([]), folder, tokenizer_path(BYTES), end_id=2)
    assert read_documents(spark, folder).count() == 0


def test_automaton_encodes_like_the_library():
    ours, library = AutomatonTokenizer(tokenizer_path(WORDS)), Tokenizer.from_file(tokenizer_path(WORDS))
    rng = random.Random(1)
    letters = "aaabbthein srxo0123.'ßÉéñ中²ª_İ\x7f\x1c"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(3000)]
    for text in [*texts, *filter(None, ODD_TEXTS)]:
        ids = library.encode(text, add_special_tokens=False).ids
        coded = ours.encode(text)
        assert np.frombuffer(coded, "<u4").tolist() == ids, text[:50]
        assert ours.decode(coded) == library.decode(ids, skip_special_tokens=False)


def test_encoding_keeps_rows_and_columns(spark, docs):
    table = docs(list(enumerate(ODD_TEXTS)))
    coded = encode_and_decode(table, tokenizer_path(WORDS))
    assert coded.columns == [*table.columns, "token_ids", "decoded"]
    rows = {r["doc_id"]: r for r in coded.collect()}
    assert rows[0]["token_ids"] == b"" and rows[0]["decoded"] == "" and len(rows) == len(ODD_TEXTS)
    assert encode_and_decode(docs([]), tokenizer_path(WORDS)).count() == 0
