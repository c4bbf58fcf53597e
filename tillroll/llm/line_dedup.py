"""Removal of lines that repeat or nearly repeat an earlier line of the corpus.

Lines are compared as sequences of words.  Equal lines are one row first.
Lines are near copies if few words have to be inserted, deleted or replaced
to turn one into the other: one in every ten of the longer line.

So few edits leave runs of words untouched.  Each edit touches at most
``RUN`` of the runs of ``RUN`` words, so if the runs of all lines are put in
one order, the first run that two near copies share is among the first few of
each.  Only lines that share such a run are compared, and any order will do.
A first search puts long words first, which takes no knowledge of other lines.
Lines that it finds are searched again with their rarest runs first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import BROADCAST_ROWS, SPACE, broadcast_if_small, let, scratch_tables
from tillroll.plans.workspace import checkpointed

#: Shorter lines always stay: lists, headings and code repeat them by nature.
MIN_WORDS = 5
#: Near copies differ by one edit in so many words; shorter lines must be equal.
WORDS_PER_EDIT = 10
#: Words of a run.  Near copies have five in a row in common, or more.
RUN = 4

Save = Callable[[DataFrame], DataFrame]


def _plain(line: Column) -> Column:
    """``line`` with single spaces between its words."""
    uneven = line.contains("  ") | line.rlike(r"[\x09-\x0D]|^\x20|\x20$")
    return F.when(uneven, F.btrim(F.regexp_replace(line, SPACE, " "))).otherwise(line)


def _needed_runs(n: Column) -> Column:
    """How many runs of a line of ``n`` words hold one of any near copy's; that may be longer by a word in ten."""
    return (F.floor(n / (WORDS_PER_EDIT - 1)) * RUN + 1).cast("int")


def _runs(words: Column) -> Column:
    """A number for each different run of ``words``; those of long words are smaller."""

    def number(run: Column) -> Column:
        size = F.least(F.octet_length(run), F.lit(127)).cast("long")
        return F.coalesce(F.shiftrightunsigned(F.xxhash64(run), 8) - F.shiftleft(size, 56), F.lit(0))

    # A slice would copy the whole line for each run.
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - RUN), lambda i: F.concat(*[F.get(words, i + k) for k in range(RUN)]))
    return F.array_distinct(F.transform(runs, number))


def _first_runs(line: Column, n: Column) -> Column:
    """The runs of long words by which a line's near copies are found."""
    runs = F.slice(F.sort_array(let(F.split(line, " "), _runs)), F.lit(1), _needed_runs(n))
    return F.when(n >= WORDS_PER_EDIT - 1, runs).otherwise(F.array().cast("array<bigint>"))


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each line of at least ``MIN_WORDS`` words: its place, a hash of its words, and its first runs."""
    lines = docs.select(F.col(doc_id).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line", "value"))
    plain = lines.select("doc", "line", _plain(F.col("value")).alias("value"))
    spaces = F.octet_length("value") - F.octet_length(F.replace("value", F.lit(" ")))
    counted = plain.select("*", (spaces + 1).alias("n")).where(F.col("n") >= MIN_WORDS)
    return counted.select("doc", "line", F.xxhash64("value").alias("hash"), _first_runs(F.col("value"), F.col("n")).alias("runs"))


def broadcast_lists_if_small(saved: DataFrame, lists: str, entries: int = BROADCAST_ROWS) -> DataFrame:
    """``saved`` marked for broadcast if its ``lists``, none of them empty, have at most ``entries`` entries in all."""
    total = saved.agg(F.sum(F.size(lists))).first()[0] or 0
    return F.broadcast(saved) if total <= entries else saved


def _candidates(docs: DataFrame, lines: DataFrame, first: DataFrame, doc_id: str, text: str, save: Save) -> DataFrame:
    """``hash``, first place (``at``) and ``words`` of lines that share a run with another line."""
    runs = lines.select("hash", F.explode("runs").alias("run"))
    shared = save(runs.groupBy("run").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a < b").select("run"))
    hashes = save(runs.join(broadcast_if_small(shared), "run", "left_semi").select("hash").distinct())
    places = save(
        first.join(broadcast_if_small(hashes), "hash", "left_semi")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("line", "hash")).alias("wanted"))  # lines of one document
    )

    def chosen(lines: Column) -> Column:
        def line(x: Column) -> Column:
            plain = _plain(F.get(lines, x["line"]))
            return F.struct(x["hash"].alias("hash"), x["line"].alias("line"), plain.alias("value"))

        return F.transform("wanted", line)

    found = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text")).join(
        broadcast_lists_if_small(places, "wanted"), F.col("_doc").eqNullSafe(F.col("doc"))
    )
    return save(
        found.select("doc", F.explode(let(F.split("_text", "\n"), chosen)).alias("x"))
        .where(F.xxhash64("x.value") == F.col("x.hash"))  # other rows with the same id have other lines there
        .select("x.hash", F.struct("doc", "x.line").alias("at"), F.split("x.value", " ").alias("words"))
        .dropDuplicates(["hash"])
    )


def _rare_runs(chosen: DataFrame, save: Save) -> DataFrame:
    """``run`` and ``hash``: the rarest runs of each line, as far as other lines have them too."""
    every = chosen.select("hash", _needed_runs(F.size("words")).alias("needed"), let(F.col("words"), _runs).alias("runs"))
    runs = save(every.select("hash", "needed", F.size("runs").alias("all"), F.explode("runs").alias("run")))
    common = save(runs.groupBy("run").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1"))
    # Runs that no other line has come first in the order; they take places without being rows here.
    found = runs.join(broadcast_if_small(common), "run")
    last = F.row_number().over(Window.partitionBy("hash").orderBy(F.desc("lines"), F.desc("run")))  # runs of one line
    return save(found.withColumn("last", last).where(F.col("all") - F.col("last") < F.col("needed")).select("run", "hash"))


def _letters(words: Column, number: Callable[[Column], Column]) -> Column:
    """A text with one letter for each word, so that edits of letters are edits of words."""
    code = F.transform(words, lambda w: F.lpad(F.hex(number(w) + 0x10000), 8, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-32")


def _near(pairs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Hashes of lines whose ``other`` line in ``pairs`` is a near copy."""
    letters = _letters(F.col("words"), lambda w: F.pmod(F.xxhash64(w), F.lit(1 << 20)))
    line = chosen.select("hash", "words", letters.alias("letters"))
    both = pairs.join(line, "hash").join(line.select(*[F.col(c).alias(f"_{c}") for c in line.columns]), F.col("other") == F.col("_hash"))
    edits = F.floor(F.greatest(F.size("words"), F.size("_words")) / WORDS_PER_EDIT).cast("int")

    def within(a: Column, b: Column) -> Column:
        return F.call_function("levenshtein", a, b, edits) >= 0

    def exact(different: Column) -> Column:
        a, b = (_letters(F.col(c), lambda w: F.array_position(different, w)) for c in ("words", "_words"))
        return within(a, b)

    # Words may share a letter by chance, which only hides edits; those few pairs get letters of their own.
    different = F.array_distinct(F.concat("words", "_words"))
    return both.where(F.when(within(F.col("letters"), F.col("_letters")), let(different, exact))).select("hash").distinct()


def _near_copies(chosen: DataFrame, save: Save) -> DataFrame:
    """Hashes of lines that are near copies of an earlier line.

    Each line is compared with the earliest that has one of its runs, which
    settles large groups of copies; only the others are compared with all.
    """
    places = chosen.select("hash", "at", F.size("words").alias("n"))
    runs = save(_rare_runs(chosen, save).join(places, "hash"))
    earliest = runs.groupBy("run").agg(F.min(F.struct("at", "hash")).alias("e"))
    pairs = runs.join(earliest, "run").where("e.at < at").select("hash", F.col("e.hash").alias("other")).distinct()
    settled = save(_near(pairs, chosen))
    rest = runs.join(broadcast_if_small(settled), "hash", "left_anti")
    earlier = runs.select("run", F.col("hash").alias("other"), F.col("at").alias("_at"), F.col("n").alias("_n"))
    close = F.abs(F.col("n") - F.col("_n")) * WORDS_PER_EDIT <= F.greatest("n", "_n")
    pairs = rest.join(earlier, "run").where((F.col("_at") < F.col("at")) & close).select("hash", "other").distinct()
    return save(settled.union(_near(pairs, chosen)))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` and ``removed``: for each document the numbers (from 0) of lines that an earlier line covers.

    Earlier means a smaller id, nulls first, or a smaller line number in the
    same document.  Rows that share an id count as one document.
    """
    with scratch_tables(docs.sparkSession) as save:
        lines = save(_lines(docs, doc_id, text))
        first = save(
            lines.groupBy("hash").agg(F.min(F.struct("doc", "line")).alias("at"), F.count(F.lit(1)).alias("n"))
        )
        chosen = _candidates(docs, lines, first.select("hash", "at.*"), doc_id, text, save)
        near = _near_copies(chosen, save).select("hash", F.lit(True).alias("near"))
        judged = first.join(near, "hash", "left").where("n > 1 or near")
        judged = save(judged.select(F.col("hash").alias("_hash"), "at", "near"))
        gone = lines.join(broadcast_if_small(judged), F.col("hash") == F.col("_hash")).where(
            F.col("near").isNotNull() | ~F.struct("doc", "line").eqNullSafe(F.col("at"))
        )
        return checkpointed(gone.groupBy("doc").agg(F.collect_set("line").alias("removed")))  # lines of one document


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, all columns, without the repeated lines in ``text``.

    Documents of which nothing but white space is left are dropped if they
    lost a line.  Null and empty texts stay as they are.
    """
    removed = repeated_lines(docs, doc_id, text)
    joined = docs.select(F.struct("*").alias("_row"), F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(
        broadcast_lists_if_small(removed, "removed"), F.col("_id").eqNullSafe(F.col("doc")), "left"
    )
    rest = let(
        F.split("_text", "\n"),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed")), lambda i: F.get(lines, i)
            ),
            "\n",
        ),
    )
    cleaned = joined.withColumn("_rest", F.when(F.col("removed").isNull(), F.col("_text")).otherwise(rest))
    return cleaned.where(F.col("removed").isNull() | F.col("_rest").rlike(r"[^\x20\x09-\x0D]")).select(
        *[(F.col("_rest") if c == text else F.col("_row")[c]).alias(c) for c in docs.columns]
    )
