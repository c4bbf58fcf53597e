"""Language identification by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A three-letter sequence is
the product of its letters' vectors, rotated by their place in it, so that
"the" and "het" differ.  The sum of a text's sequences is its profile.  The
sum over all texts of a language is the language's prototype.  A text gets
the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
#: Letters share this many vectors; 0 stands for anything that isn't a letter.
LETTERS = 64
UNKNOWN = "und"
_GRAMS = LETTERS**3
#: Languages whose counts a task holds at once (2 MB each).
_HELD = 50


@cache
def letter_numbers() -> np.ndarray:
    """For each code point the number of its letter: a-z have their own, others share the rest."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    shared = 27 + points * 2654435761 % (1 << 32) * (LETTERS - 27) // (1 << 32)
    numbers = np.where(letters, shared, 0).astype(np.int32)
    numbers[ord("a") : ord("z") + 1] = range(1, 27)
    return numbers


@cache
def letter_vectors() -> np.ndarray:
    """The vectors of all letters for each of the three places."""
    vectors = np.random.default_rng(1).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return np.stack([np.roll(vectors, place, axis=1) for place in (2, 1, 0)])


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different three-letter sequences of ``text`` and how often each occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    numbers = letter_numbers()[points]
    numbers = numbers[(numbers > 0) | (np.concatenate([[0], numbers[:-1]]) > 0)]  # one gap between words
    numbers = np.concatenate([[0], numbers, [0]]) if numbers.any() else numbers[:0]
    codes = (numbers[:-2] * LETTERS + numbers[1:-1]) * LETTERS + numbers[2:]
    return np.unique(codes, return_counts=True)


def profile(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The weighted sum of the sequences' vectors."""
    places, total = letter_vectors(), np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(grams), 4096):
        part = grams[at : at + 4096]
        bound = places[0][part // LETTERS**2] * places[1][part // LETTERS % LETTERS] * places[2][part % LETTERS]
        total += counts[at : at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """A unit vector for each language of ``docs``, learned from all of its rows.

    Each task sums the profiles of its texts, each text with the same weight;
    the driver gets one sum for each language and dimension.
    """

    def profiles(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
        vectors = [profile(np.flatnonzero(s), s[s > 0]).tolist() for s in sums.values()]
        return pa.record_batch(
            [pa.array(sums, pa.string()), pa.array(vectors, pa.list_(pa.float32()))], ["lang", "profile"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, value in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                grams, counts = gram_counts(value.as_py())
                if len(grams):
                    sums.setdefault(language, np.zeros(_GRAMS))[grams] += counts / counts.sum()
                if len(sums) > _HELD:
                    yield profiles(sums)
                    sums = {}
        if sums:
            yield profiles(sums)

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = rows.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    parts = rows.mapInArrow(count, "lang string, profile array<float>").select("lang", F.posexplode("profile"))
    sums: dict[str, np.ndarray] = {}
    for language, place, value in parts.groupBy("lang", "pos").agg(F.sum("col")).collect():
        sums.setdefault(language, np.zeros(DIMENSIONS))[place] = value
    return {k: v / np.linalg.norm(v) for k, v in sorted(sums.items())}


def predict_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score`` (the cosine, 0 to 1) for whole texts.

    ``und`` with score 0 if the text is null or has no letter, or if nothing
    was learned.  Ties go to the language that sorts first.
    """
    names = list(prototypes)
    matrix = np.array([*prototypes.values()], np.float32).reshape(len(names), DIMENSIONS)

    def one(value: str | None) -> tuple[str, float]:
        grams, counts = gram_counts(value or "")
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        vector = profile(grams, counts)
        cosines = matrix @ vector / max(float(np.linalg.norm(vector)), 1e-9)
        best = int(np.argmax(cosines))
        return names[best], float(np.clip(cosines[best], 0, 1))

    @F.arrow_udf("lang string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [one(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["lang", "score"],
            )

    return predict(text)
