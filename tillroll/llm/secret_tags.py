"""Secret scan: fixed patterns, and a tagger that learns from what they find.

Patterns know keys by their form or by the word before them.  A linear-chain
conditional random field generalises them.  It tags tokens as beginning a
secret, inside one or outside, from their shape, the neighbouring words and
marks, and features of the whole text, and the best tags are found by Viterbi.

Every token can be tagged, whatever its length and characters.  Most are far
from any secret: a bound on what a stretch of tagged tokens could gain at best
shows that they are outside.  An outside token separates what lies before it
from what follows, so the remaining runs are decoded one by one, with the same
result as decoding the whole text.
"""

from __future__ import annotations

import re
import struct
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bounded_sample

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")

#: Texts from which the tagger learns, tokens that it learns as one sequence,
#: and sequences without a secret that it takes from one text.
TRAINING_TEXTS = 5_000
STRETCH = 16
PLAIN_STRETCHES = 20
_TOKEN = re.compile(r"([\w+/-]+)")
_HEXADECIMAL = frozenset("0123456789abcdef")
OUTSIDE, BEGIN, INSIDE = range(3)
_FEATURES = 1 << 16
#: The features of longer tokens, which are rare, are not kept between texts.
_KEPT_CHARACTERS = 64

Span = tuple[int, int, str]


def pattern_spans(text: str, values: bool = False) -> list[Span]:
    """Matches of the fixed patterns as (start, end, kind) in code points, by start, then kind.

    With ``values``, an assignment's span is that of the assigned value alone.
    """
    found = [(*m.span(), "hex") for m in HEX.finditer(text)]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if "=" in text or ":" in text:
        found += [(*m.span(2 if values else 0), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def cover_finder(spans: list[Span]) -> Callable[[int, int], Span | None]:
    """A function that gives a span of ``spans`` (by start) around a range, if there is one.

    Of the spans that start in time, the one that reaches furthest decides,
    so a text with very many secrets takes a binary search for each token.
    """
    starts = [s[0] for s in spans]
    furthest = list(accumulate(spans, lambda a, b: b if b[1] > a[1] else a))

    def cover(start: int, end: int) -> Span | None:
        n = bisect_right(starts, start)
        return furthest[n - 1] if n and furthest[n - 1][1] >= end else None

    return cover


def _numbers(names: list[str]) -> list[int]:
    return [zlib.crc32(n.encode()) % _FEATURES for n in names]


@lru_cache(1 << 12)
def _sign(c: str) -> str:
    return "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-"


@lru_cache(1 << 12)
def _of_form(signs: frozenset[str], length: int, hexadecimal: bool, different: int) -> list[int]:
    shape = "".join(sorted(signs))
    return _numbers(
        ["any", f"shape {shape}", f"shape {shape}, length {length}", f"hexadecimal {hexadecimal}, different {different}"]
    )


def token_features(text: str, start: int, end: int, about: list[str]) -> list[int]:
    """Numbers of the features of the token there; ``about`` names further ones."""
    letters = set(text[start:end])
    form = _of_form(
        frozenset(map(_sign, letters)), min((end - start) // 8, 8), letters <= _HEXADECIMAL, min(len(letters), 16)
    )
    return form + _numbers(about)


def _packed(numbers: list[int]) -> bytes:
    return struct.pack(f"{len(numbers)}H", *numbers)


@lru_cache(1 << 18)
def _of_token(token: str) -> bytes:
    """Features of a token, the one that it gives to the next token, and the one it gives to the token before."""
    word = token.lower()
    return _packed(token_features(token, 0, len(token), [f"word before {word}", f"word after {word}"]))


@lru_cache(1 << 12)
def _of_marks(between: str) -> bytes:
    """Features that the marks between two tokens give to the token after them, and to the one before."""
    marks = between.strip()
    return _packed(_numbers([f"after {marks[-1:]}", f"before {marks[:1]}"]))


def text_features(text: str) -> list[str]:
    signs = sum(map(text.count, "={};"))
    return [f"code signs {min(signs.bit_length(), 6)}", f"size {len(text).bit_length() // 3}"]


_NO_WORD = _numbers(["word before ", "word after "])
_NO_TOKEN = _numbers(["no token"] * 10)


def text_tokens(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every token of ``text``, and the numbers of its features, a row for each."""
    parts = _TOKEN.split(text)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    places = sizes.cumsum()[:-1].reshape(-1, 2)
    short = sizes.max() <= _KEPT_CHARACTERS

    def rows(known: Callable[[str], bytes], parts: list[str], width: int) -> np.ndarray:
        found = map(known, parts) if short else [(known if len(p) <= _KEPT_CHARACTERS else known.__wrapped__)(p) for p in parts]
        return np.frombuffer(b"".join(found), np.uint16).reshape(-1, width)

    own, marks = rows(_of_token, parts[1::2], 6), rows(_of_marks, parts[::2], 2)
    features = np.empty((len(own), 10), np.uint16)
    features[:, :4] = own[:, :4]
    features[:1, 4], features[1:, 4] = _NO_WORD[0], own[:-1, 4]
    features[-1:, 5], features[:-1, 5] = _NO_WORD[1], own[1:, 5]
    features[:, 6], features[:, 7] = marks[:-1, 0], marks[1:, 1]
    features[:, 8:] = _numbers(text_features(text))
    return places, features


class ChainTagger:
    """A conditional random field over the three tags."""

    def __init__(self) -> None:
        self.weights = np.zeros((_FEATURES, 3))
        self.moves = np.zeros((3, 3))
        self.moves[OUTSIDE, INSIDE] = -30.0  # nothing is inside a secret that hasn't begun

    def _sums(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-sums over all tags before and after each token of each stretch; what lies around it is left open."""
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for i in range(1, scores.shape[1]):
            ahead[:, i] += np.logaddexp.reduce(ahead[:, i - 1, :, None] + self.moves, axis=1)
        for i in range(scores.shape[1] - 2, -1, -1):
            behind[:, i] = np.logaddexp.reduce(self.moves + (scores + behind)[:, i + 1, None], axis=2)
        return ahead, behind

    def learn(self, features: np.ndarray, tags: np.ndarray, passes: int = 5, rate: float = 0.5, size: int = 500) -> None:
        """Gradient steps on the likelihood of ``tags``; each row of both is a stretch of tokens."""
        order = np.random.default_rng(3)
        seen, seen_moves = np.ones_like(self.weights), np.ones_like(self.moves)
        for _ in range(passes):
            for chosen in np.array_split(order.permutation(len(tags)), -(-len(tags) // size) or 1):
                f, tag = features[chosen], np.eye(3)[tags[chosen]]
                scores = self.weights[f].sum(axis=2)
                ahead, behind = self._sums(scores)
                total = np.logaddexp.reduce(ahead[:, -1:], axis=2, keepdims=True)
                missed = np.repeat((tag - np.exp(ahead + behind - total)).reshape(-1, 3), f.shape[2], axis=0)
                step = np.stack([np.bincount(f.ravel(), m, _FEATURES) for m in missed.T], axis=1)
                pairs = ahead[:, :-1, :, None] + self.moves + (scores + behind)[:, 1:, None] - total[..., None]
                step_moves = np.einsum("nia,nib->ab", tag[:, :-1], tag[:, 1:]) - np.exp(pairs).sum(axis=(0, 1))
                # Steps shrink as a weight's steps add up, so frequent and rare features both settle.
                seen += step**2
                seen_moves += step_moves**2
                self.weights += rate * step / np.sqrt(seen)
                self.moves += rate * step_moves / np.sqrt(seen_moves)

    def _best(self, scores: np.ndarray) -> list[int]:
        """The best tags between two outside tokens, by Viterbi; ties go to the tag listed first."""
        best, back = self.moves[OUTSIDE] + scores[0], []
        for s in scores[1:]:
            options = best[:, None] + self.moves
            back.append(options.argmax(axis=0))
            best = options.max(axis=0) + s
        tags = [int((best + self.moves[:, OUTSIDE]).argmax())]
        for came in reversed(back):
            tags.append(int(came[tags[-1]]))
        return tags[::-1]

    def _possible(self, scores: np.ndarray) -> np.ndarray:
        """Whether each token may be part of a secret in the best tagging.

        A stretch of tagged tokens loses at least the sum of ``loss`` and
        ``ends`` against outside tokens.  A token is outside if all stretches
        around it lose; running extremes of the sums give the best of them.
        """
        stay, inner = self.moves[OUTSIDE, OUTSIDE], self.moves[BEGIN:, BEGIN:].max()
        loss = scores[:, OUTSIDE] - np.maximum(scores[:, BEGIN], scores[:, INSIDE]) + stay - inner
        ends = stay + inner - self.moves[OUTSIDE, BEGIN:].max() - self.moves[BEGIN:, OUTSIDE].max()
        sums = np.concatenate([[0.0], np.cumsum(loss)])
        least = np.minimum.accumulate(sums[:0:-1])[::-1] - np.maximum.accumulate(sums[:-1])
        return least + ends < 1e-6

    def tag(self, features: np.ndarray | list[list[int]]) -> list[int]:
        """The best tags of a whole text."""
        tags = [OUTSIDE] * len(features)
        if tags:
            scores = sum(self.weights.take(column, axis=0) for column in np.asarray(features).T)
            edges = np.flatnonzero(np.diff(self._possible(scores), prepend=False, append=False))
            for start, end in edges.reshape(-1, 2).tolist():
                tags[start:end] = self._best(scores[start:end])
        return tags


def tagged_stretches(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags of stretches of a text, with the tags that the patterns' matches give.

    All stretches with a secret are taken, and up to ``PLAIN_STRETCHES``
    others, evenly from the whole text.  Outside tokens stand around the text.
    """
    cover_of = cover_finder(pattern_spans(text, values=True))
    places, found = text_tokens(text)
    size = -(-(len(found) + 2) // STRETCH) * STRETCH
    features, tags = np.tile(np.array(_NO_TOKEN, np.uint16), (size, 1)), np.zeros(size, np.uint8)
    features[1 : len(found) + 1] = found
    held = None
    for i, (start, end) in enumerate(places.tolist(), 1):
        cover = cover_of(start, end)
        tags[i] = OUTSIDE if cover is None else INSIDE if cover == held else BEGIN
        held = cover
    features, tags = features.reshape(-1, STRETCH, 10), tags.reshape(-1, STRETCH)
    plain = np.flatnonzero(~tags.any(axis=1))
    chosen = np.concatenate([np.flatnonzero(tags.any(axis=1)), plain[:: -(-len(plain) // PLAIN_STRETCHES) or 1]])
    return features[chosen], tags[chosen]


def may_match(text: Column) -> Column:
    """Whether ``text`` holds a sign that all matches of the patterns have: most texts take one quick look."""
    assigned = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
    return (
        text.rlike("[0-9]")
        | text.contains("AKIA")
        | ((text.contains("=") | text.contains(":")) & text.rlike(assigned))
        | text.rlike("[a-f]{24}")
    )


def learn_tagger(docs: DataFrame, text: str = "text", texts: int = TRAINING_TEXTS) -> ChainTagger:
    """A tagger trained on about ``texts`` different texts that may hold a secret; their stretches come to the driver."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(f.tobytes(), t.tobytes()) for f, t in (tagged_stretches(x.as_py()) for x in batch.column(0))]
            yield pa.record_batch({n: pa.array([r[i] for r in rows], pa.binary()) for i, n in enumerate(("features", "tags"))})

    sample = bounded_sample(docs.where(may_match(F.col(text))).select(F.col(text).alias("text")), "text", texts)
    rows = sorted((bytes(r[0]), bytes(r[1])) for r in sample.mapInArrow(describe, "features binary, tags binary").toLocalIterator())
    tagger = ChainTagger()
    if rows:
        features, tags = (b"".join(r[i] for r in rows) for i in (0, 1))
        tagger.learn(
            np.frombuffer(features, np.uint16).reshape(-1, STRETCH, 10), np.frombuffer(tags, np.uint8).reshape(-1, STRETCH)
        )
    return tagger


def find_secrets(text: str, tagger: ChainTagger) -> list[Span]:
    """All secrets of ``text``: the patterns' matches, and tagged tokens that none of them covers."""
    spans = pattern_spans(text)
    added: list[Span] = []
    places, features = text_tokens(text)
    tags = tagger.tag(features)
    for i in np.flatnonzero(tags).tolist() if any(tags) else ():
        start, end = places[i].tolist()
        if tags[i] == INSIDE and i and tags[i - 1] != OUTSIDE:
            added[-1] = (added[-1][0], end, "tagged")
        else:
            added.append((start, end, "tagged"))
    cover_of = cover_finder(spans)
    added = [a for a in added if cover_of(a[0], a[1]) is None]
    return sorted(spans + added, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, tagger: ChainTagger, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: start, end and kind of each; none in a null or empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    @F.arrow_udf("array<struct<start: bigint, end: bigint, kind: string>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [find_secrets(t.as_py() or "", shared.value) for t in texts]
        return pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in f] for f in found], pa.list_(span))

    return docs.withColumn("secrets", scan(F.col(text)))
