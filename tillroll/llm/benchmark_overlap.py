"""Removal of benchmark text from training documents.

The words of all test items go into one generalised suffix automaton.  The
words of a document are then streamed through it, which gives at each word
the length of the longest match that ends there, whatever item it comes
from.  A match of ``WINDOW`` words, or of a whole item that is shorter, marks
its words.  Marked spans are cut out of the document; a document of which
too large a share is marked goes.

Documents are read once for each block of items.  A block has a bounded
number of words, so its automaton has a bounded size on every executor.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
#: Documents with a larger share of marked words are dropped, not cut.
MAX_COVERAGE = 0.5
#: Words of items in one automaton: some 100 MB in each task.
BLOCK_WORDS = 200_000

#: A-Z to small letters, and every ASCII character but letters and digits to a space.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_WORD = re.compile(rb"[^\x20]+")


_FOUND = "struct<n_words: bigint, spans: array<struct<first: int, end: int>>, items: array<string>>"
_SPAN_ARROW = pa.struct([("first", pa.int32()), ("end", pa.int32())])
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN_ARROW)), ("items", pa.list_(pa.string()))])


def item_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return (text or b"").translate(_PLAIN).split()


class SuffixAutomaton:
    """Suffix automaton of word sequences that also knows which items a match comes from."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = []
        for item, tokens in items:
            if tokens:
                coded.append((item, [self.numbers.setdefault(w, len(self.numbers)) for w in tokens]))
        for _, sequence in coded:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        #: Shortest sequence of words that can count as a match.
        self.least = min([window, *(len(s) for _, s in coded)])
        #: For a state, the items with a window or a whole short item there, by its length.
        self.items: dict[int, dict[int, set[str]]] = defaultdict(dict)
        for item, sequence in coded:
            size = min(window, len(sequence))
            for state in self._windows(sequence, size):
                self.items[state].setdefault(size, set()).add(item)
        #: The nearest state along the suffix links, itself included, that has items.
        self.marked = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            above = self.link[state]
            self.marked[state] = state if state in self.items else self.marked[above] if above >= 0 else -1

    def _add(self, arcs: dict[int, int], link: int, length: int) -> int:
        self.next.append(arcs)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` for the shorter matches that reach it from ``state``."""
        copy = self._add(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:  # another item has this sequence
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._add({}, 0, self.length[last] + 1)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _windows(self, sequence: list[int], size: int) -> Iterator[int]:
        """The state of each run of ``size`` words in an item."""
        state = 0
        for i, word in enumerate(sequence):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if i + 1 >= size:
                yield state

    def matches(self, tokens: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Position, state and match length for each word of a document where a match may count.

        Words that no item has end every match, so only runs of known words
        that are long enough pass through the automaton.
        """
        coded = np.fromiter((self.numbers.get(w, -1) for w in tokens), np.int64, len(tokens))
        stops = np.concatenate([[-1], np.flatnonzero(coded < 0), [len(coded)]])
        for k in np.flatnonzero(np.diff(stops) > self.least):
            state = length = 0
            begin = int(stops[k]) + 1
            for i, word in enumerate(coded[begin : stops[k + 1]].tolist(), begin):
                while word not in self.next[state] and state:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state = self.next[state][word]
                    length += 1
                if length >= self.least:
                    yield i, state, length

    def find(self, tokens: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of matched words as (first, end), merged, and the items that match."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for i, state, length in self.matches(tokens):
            longest, at = 0, self.marked[state]
            while at >= 0:
                for size, items in self.items[at].items():
                    if size <= length:
                        longest = max(longest, size)
                        found |= items
                at = self.marked[self.link[at]] if self.link[at] >= 0 else -1
            if longest:
                first = i + 1 - longest
                while spans and first <= spans[-1][1]:
                    first = min(first, spans.pop()[0])
                spans.append((first, i + 1))
        return spans, found


def _blocks(items: DataFrame, item_id: str, text: str, words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of about ``words`` words; only one block is on the driver at a time."""
    block, size = [], 0
    chosen = items.select(F.col(item_id).cast("string"), F.col(text).cast("binary"))
    for item, value in chosen.toLocalIterator():
        tokens = item_words(value)
        if block and size + len(tokens) > words:
            yield block
            block, size = [], 0
        block.append((item or "", tokens))
        size += len(tokens)
    yield block


def mark_benchmark_words(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (marked word ranges, end exclusive) and ``items`` (sorted ids).

    A null text has no words; neither have null items, which match nothing.
    Items with equal text are all named.
    """
    marked = docs.withColumn("_found", F.lit(None).cast(_FOUND))
    context = docs.sparkSession.sparkContext
    for block in _blocks(items, item_id, item_text, block_words):
        scan = _scanner(context.broadcast(SuffixAutomaton(block, window)))
        marked = marked.withColumn("_found", scan(F.col(text).cast("binary"), "_found"))
    return marked.withColumns({c: F.col(f"_found.{c}") for c in ("n_words", "spans", "items")}).drop("_found")


def _merge(automaton: SuffixAutomaton, text: bytes | None, before: dict | None) -> dict:
    """What one block finds in a text, joined with what the earlier blocks found."""
    tokens = item_words(text)
    spans, items = automaton.find(tokens)
    if before:
        items |= set(before["items"])
        joined: list[tuple[int, int]] = []
        for first, end in sorted([*spans, *((s["first"], s["end"]) for s in before["spans"])]):
            if joined and first <= joined[-1][1]:
                joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
            else:
                joined.append((first, end))
        spans = joined
    return {
        "n_words": len(tokens),
        "spans": [{"first": a, "end": b} for a, b in spans],
        "items": sorted(items),
    }


def _scanner(automaton: Broadcast) -> Callable[..., Column]:
    """A function of text and earlier finds that adds what the items of ``automaton`` match."""

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        pairs = zip(texts, before.to_pylist(), strict=True)
        return pa.array([_merge(automaton.value, t.as_py(), old) for t, old in pairs], _FOUND_ARROW)

    return scan


def cut_words(text: bytes, spans: list[dict]) -> bytes:
    """``text`` without the characters of the words in ``spans`` and what lies between them."""
    if not spans:
        return text
    words = [m.span() for m in _WORD.finditer(text.translate(_PLAIN))]
    out, at = [], 0
    for span in spans:
        out.append(text[at : words[span["first"]][0]])
        at = words[span["end"] - 1][1]
    return b"".join([*out, text[at:]])


def remove_benchmark_text(
    docs: DataFrame, items: DataFrame, text: str = "text", max_coverage: float = MAX_COVERAGE
) -> DataFrame:
    """``docs``, all columns, with marked spans cut out of ``text``; documents mostly marked are dropped."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans, strict=True)
        return pa.array([None if not t.is_valid else cut_words(t.as_py(), s.as_py()).decode() for t, s in pairs], pa.string())

    found = mark_benchmark_words(docs.select(F.struct("*").alias("_doc"), F.col(text).alias("_text")), items, "_text")
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["first"])
    rest = found.where(hit <= F.col("n_words") * max_coverage)
    cleaned = F.when(F.size("spans") > 0, cut(F.col("_text").cast("binary"), F.col("spans"))).otherwise(F.col("_text"))
    return rest.select("_doc", cleaned.alias("_clean")).select(
        *[(F.col("_clean") if c == text else F.col("_doc")[c]).alias(c) for c in docs.columns]
    )
