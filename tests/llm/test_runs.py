"""Periodic runs against a search through all periods."""

from __future__ import annotations

import random

from tests.llm.conftest import ODD_TEXTS
from tillroll.llm.word_runs import collapse, find_runs, mark_runs


def all_runs(words, min_length=12):
    """Runs by trying every period from the smallest up."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(min_length, 2 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_are_those_of_a_full_search():
    rng = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = rng.choices("abcde"[: rng.randint(1, 5)], k=rng.choice([0, 1, 12, 13, 40, 90]))
            if words and rng.random() < 0.6:
                start, period = rng.randrange(len(words)), rng.randint(1, 20)
                for i in range(start + period, len(words)):
                    words[i] = words[i - period]
            texts.append(words)
        for least in (4, 5, 12):
            assert find_runs(texts, least) == [all_runs(t, least) for t in texts]


def test_long_repetitions_and_a_passage_with_many_neighbours_end_soon():
    assert find_runs([["a"] * 50_000]) == [[(0, 50_000, 1)]]
    passage = "one two three four five six seven eight".split()
    assert find_runs([[w for i in range(5_000) for w in (str(i), *passage)]]) == [[]]


def test_table_keeps_rows_and_columns(spark, docs):
    table = docs(list(enumerate(ODD_TEXTS)), spans="kept")
    marked = mark_runs(table)
    assert marked.columns == [*table.columns, "n_words", "runs", "collapsed"]
    rows = {r["doc_id"]: r for r in marked.collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[0]["spans"] == "kept"
    for i, text in enumerate(ODD_TEXTS):
        words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
        runs = [tuple(r) for r in rows[i]["runs"]]
        assert rows[i]["n_words"] == len(words) and rows[i]["collapsed"] == collapse(words, runs)
        assert runs == (all_runs(words) if len(words) < 1000 else [(0, 5000, 1)])
    assert mark_runs(docs([])).count() == 0
