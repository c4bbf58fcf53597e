"""Runs: stretches of a text that repeat the same words with a fixed period.

A piece of text that occurs again ``p`` words later, and that is at least ``p``
words long, makes a stretch of period ``p``.  If the two copies differ in the
word before and in the word after, they are a maximal pair and the stretch is
as long as it gets.  So the runs are the maximal pairs whose distance is at
most their length; nothing has to be extended.

Sorted suffixes and the lengths of their common prefixes form a tree of
intervals.  It is gone through from the longest prefixes up.  Each interval
keeps the places of its suffixes in order, classed by the word to their left.
When two intervals meet, every place of the smaller one looks for partners in
the larger one: their next words differ, so only the classes have to.  Copies
that lie closer than their length are evenly spaced, which leaves one partner
at most on either side.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.common import map_texts

#: Words of the shortest run.
MIN_LENGTH = 12
#: Words whose suffixes are sorted together; a longer text is a block of its own.
BLOCK_WORDS = 100_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _repeats(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``least`` words occur again, sorted by all that follows, and common prefixes.

    The second array has the number of words that each place shares with the
    one before it.  Places are ranked by one word, then by two, four and so
    on, as the rank of twice as many words follows from two ranks.
    """
    n, size = len(words), 1
    rank = np.append(np.searchsorted(np.sort(words), words) + 1, 0)  # 0 is the end
    ranks, tied, wanted = [rank], np.arange(n), None
    while len(tied):
        order = np.lexsort((rank[np.minimum(tied + size, n)], rank[tied]))
        tied = tied[order]
        old, next_rank = rank[tied], rank[np.minimum(tied + size, n)]
        group = np.diff(old, prepend=-1) != 0
        new = group | (np.diff(next_rank, prepend=-1) != 0)
        number = np.arange(len(tied))
        first = [np.maximum.accumulate(np.where(x, number, 0)) for x in (new, group)]
        rank = rank.copy()
        rank[tied] = old + first[0] - first[1]
        ranks.append(rank)
        tied = tied[~(new & np.append(new[1:], True))]
        size *= 2
        if wanted is None and size * 2 > least:
            wanted = tied
    places = wanted[np.argsort(rank[wanted])] if wanted is not None else tied
    shared = np.zeros(len(places), np.int64)
    before, after = places[:-1], places[1:]
    for level in reversed(range(len(ranks))):
        a, b = (np.minimum(x + shared[1:], n) for x in (before, after))
        shared[1:] += (ranks[level][a] == ranks[level][b]) << level
    return places, shared


def _maximal_pairs(words: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs that are no further apart than they are long: both places and the length."""
    places, shared = _repeats(words, least)
    left = [None, *words.tolist()]
    open_intervals: list[tuple[list[int], int]] = []  # places, and words shared with the interval before

    def join(length: int) -> Iterator[tuple[int, int, int]]:
        (more, _), (some, depth) = open_intervals.pop(), open_intervals.pop()
        few, many = sorted((more, some), key=len)
        for place in few:
            at = bisect_left(many, place - length)
            if at < len(many) and many[at] < place and left[many[at]] != left[place]:
                yield many[at], place, length
            at = bisect_right(many, place)
            if at < len(many) and many[at] <= place + length and left[many[at]] != left[place]:
                yield place, many[at], length
        for place in few:
            insort(many, place)
        open_intervals.append((many, depth))

    for place, length in zip([*places.tolist(), -1], [*shared.tolist(), 0], strict=True):
        length = length if length >= least else 0
        while open_intervals and open_intervals[-1][1] > length:
            yield from join(open_intervals[-1][1])
        if not length:
            open_intervals.clear()
        open_intervals.append(([place], length))


def find_runs(texts: list[list[str]], min_length: int = MIN_LENGTH) -> list[list[tuple[int, int, int]]]:
    """Start, length and smallest period of every run of each text, sorted.

    A run is at least ``min_length`` words and two periods long.
    """
    known: dict[str, int] = {}
    starts = np.cumsum([0, *map(len, texts)])
    words = np.fromiter((known.setdefault(w, len(known)) for t in texts for w in t), np.int64, starts[-1])
    words += np.repeat(np.arange(len(texts)) * len(known), np.diff(starts))  # texts have no word in common
    periods: dict[tuple[int, int], int] = {}
    for a, b, length in _maximal_pairs(words, -(-min_length // 2)):
        if b - a + length >= min_length:
            stretch = a, b + length
            periods[stretch] = min(b - a, periods.get(stretch, b - a))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (a, end), period in sorted(periods.items()):
        text = int(np.searchsorted(starts, a, "right")) - 1
        found[text].append((a - int(starts[text]), end - a, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """``words`` with single spaces, without those that a run repeats after its first period."""
    if not runs:
        return " ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return " ".join(w for w, inside in zip(words, np.cumsum(change)[:-1].tolist(), strict=True) if not inside)


def _blocks(texts: pa.Array) -> Iterator[list[list[str]]]:
    block, size = [], 0
    for value in texts:
        words = _WORD.findall(value.as_py() or "")
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def mark_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the runs of ``text`` and what is left without their repetitions.

    ``runs`` lists start (word number from 0), length and period, in this
    order; ``collapsed`` has the words that stay, with single spaces.  Null
    and empty texts have no runs and an empty ``collapsed``.  Old columns of
    these names are replaced.
    """
    fields = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    run = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        counts, listed, left = [], [], []
        for block in _blocks(texts):
            for words, runs in zip(block, find_runs(block), strict=True):
                counts.append(len(words))
                listed.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs])
                left.append(collapse(words, runs))
        return [pa.array(counts, pa.int64()), pa.array(listed, run), pa.array(left, pa.string())]

    return map_texts(docs, text, fields, lambda: compute)
