"""Aligned tokens against a comparison of all pairs of byte ranges."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.conftest import ODD_TEXTS
from tillroll.llm.common import tokenizer_path
from tillroll.llm.token_alignment import SECOND, TokenAligner, align_tokens, count_links

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def aligner():
    return TokenAligner(*map(tokenizer_path, FILES))


def compared(aligner, text):
    """Counts, groups and links from the whole text's tokens and all pairs of them."""
    if not text:
        return 0, 0, 0, "", []
    ids = aligner.tokenizer.encode(" " + text, add_special_tokens=False).ids
    others = aligner.pieces.encode(text)
    first, second = [aligner.first_bytes[i] for i in ids], [aligner.second_bytes[i] for i in others]
    if not b"".join(first) == b"".join(second) == (" " + text).encode():
        return 0, 0, 0, "", []
    a, b = (list(accumulate(map(len, x))) for x in (first, second))
    groups, last = [], 0
    for end in sorted({*a} & {*b}):
        sides = [[i for i, e in zip(x, ends, strict=True) if last < e <= end] for x, ends in ((ids, a), (others, b))]
        groups.append("|".join(",".join(map(str, side)) for side in sides))
        last = end
    links = [
        i * SECOND + j
        for i, x, n in zip(ids, a, first, strict=True)
        for j, y, m in zip(others, b, second, strict=True)
        if max(x - len(n), y - len(m)) < min(x, y)
    ]
    return len(ids), len(others), len(groups), ";".join(groups), sorted(links)


def test_pieces_give_what_whole_texts_give(aligner):
    rng = random.Random(2)
    parts = "a,b,th,e ,  ,\n,\t,é,中,\U0001f600,<s>,<|endoftext|>,'s,12,\r, ,▁,\x00,\x1c,\xa0,., ing,the ,ﬁ,<0x41>,я,²".split(",")
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(2000)]
    for text in [*texts, *(t for t in ODD_TEXTS if len(t or "") < 1000)]:
        *counts, links = aligner.align(text)
        assert (*counts, sorted(links.tolist())) == compared(aligner, text), text


def test_links_are_weighed_by_the_corpus(spark, docs, aligner):
    texts = [t for t in ODD_TEXTS if len(t or "") < 1000] + ["the cat sat", "the catalogue ▁", "the cat sat"]
    table = docs([(i % 7, t) for i, t in enumerate(texts)])
    found = count_links(align_tokens(table, *map(tokenizer_path, FILES)))
    assert found.count() == len(texts) and {*table.columns} < {*found.columns}
    links = [compared(aligner, t)[4] for t in texts]
    count = Counter(x for one in links for x in one)
    most = Counter()
    for link, n in count.items():
        most[link % SECOND] = max(most[link % SECOND], n)
    expected = [(sum(count[x] == most[x % SECOND] for x in one), sum(count[x] for x in one)) for one in links]
    assert sorted((r["n_best"], r["count_sum"]) for r in found.collect()) == sorted(expected)
    assert count_links(align_tokens(docs([]), *map(tokenizer_path, FILES))).count() == 0
