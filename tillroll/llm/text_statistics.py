"""Statistics of whole texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.common import let, words

WINDOW = 8


def _repeated_starts(hashes: Column) -> Column:
    """Positions of values that occur more than once, ascending."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(
        ordered,
        lambda o: F.sort_array(
            F.transform(
                F.filter(
                    o,
                    lambda x, k: x["h"].eqNullSafe(F.get(o, k + 1)["h"])
                    | ((k > 0) & x["h"].eqNullSafe(F.get(o, F.greatest(k - 1, F.lit(0)))["h"])),
                ),
                lambda x: x["i"],
            )
        ),
    )


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that the text has twice or more.

    Windows are compared by 64-bit hashes, sorted rather than paired, so the
    cost of a text is n log n in its words.
    """

    def of_hashes(word_hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(1), F.size(word_hashes) - (window - 1)),
            lambda i: F.xxhash64(F.slice(word_hashes, i, window)),
        )
        return let(
            windows,
            lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
                F.aggregate(
                    _repeated_starts(w),
                    F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
                    lambda acc, s: F.struct(
                        (acc["n"] + F.least(F.lit(window), s - acc["last"])).alias("n"), s.alias("last")
                    ),
                    lambda acc: acc["n"],
                )
            ),
        )

    hashed = let(F.transform(tokens, lambda w: F.xxhash64(w)), of_hashes)
    return F.when(F.size(tokens) < window, F.lit(0)).otherwise(hashed)


def repeated_lines(text: Column) -> Column:
    r"""Number of ``\n``-split lines with a word that equal an earlier line of the text."""
    return let(
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def text_statistics(text: Column) -> Column:
    """A struct of statistics of ``text``; a null text has zeros.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``n_distinct_words``, all long.
    """
    text = F.coalesce(text, F.lit(""))

    def of_words(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.aggregate(tokens, F.lit(0).cast("long"), lambda n, w: n + F.char_length(w)).alias("word_chars"),
            (F.size(F.split(text, r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(tokens)).cast("long").alias("n_distinct_words"),
        )

    return let(words(text), of_words)
