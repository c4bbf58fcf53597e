"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers split a space and the text after it into tokens, one by byte
letters and one by pieces that mark spaces.  The ends of the tokens, counted
in bytes, are the keys of one dictionary for each tokenizer.  The ends that both
have cut the two lists of ids into groups, and inside a group every two tokens
that share a byte are linked.

No token of either kind reaches past the end of a word of Latin letters, or
into white space.  So texts are cut there, and frequent pieces are aligned
once in each task.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, byte_letters, map_texts, scratch_tables
from tillroll.plans.workspace import checkpointed

#: A link is one number: the first tokenizer's id times this, plus the second's.
SECOND = 1 << 32
#: Links that make up this share of all are few enough to broadcast: there are at most so many.
FREQUENT = 100_000
#: Aligned pieces that a task remembers, and the longest that it remembers.
REMEMBERED = 300_000
LONGEST_REMEMBERED = 64

_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
#: White space with a word of Latin letters, or with all that comes before the next white space.
_PIECE = re.compile(rf"\s*[{_LETTERS}]++(?=[\x00-\x7f]|\Z)|\s*\S+|\s+")
#: Tokens that would cross the ends of these pieces.
_CROSSING = re.compile(rf"[{_LETTERS}][\x00-@\[-`{{-\x7f▁]|[^\s▁](?!\r)[\s▁]")
#: White space that tokens join to signs, or that only one library takes for white space; such texts are not cut.
_ODD_SPACE = re.compile("[\r\x1c-\x1f]")
_BYTE = re.compile("<0x([0-9A-F]{2})>")

Slice = tuple[int, int, int, int]


def common_slices(first: list[int], second: list[int]) -> list[Slice]:
    """Slices of two token lists between the ends that both have, from the sizes of their tokens."""
    ends = dict(zip(accumulate(first), range(1, len(first) + 1)))
    others = dict(zip(accumulate(second), range(1, len(second) + 1)))
    slices, a, b = [], 0, 0
    for end in sorted(ends.keys() & others.keys()):
        a_end, b_end = ends[end], others[end]
        slices.append((a, a_end, b, b_end))
        a, b = a_end, b_end
    return slices


def overlaps(first: list[int], second: list[int]) -> list[tuple[int, int]]:
    """Places of tokens that share a byte, for the sizes of two lists that cover the same bytes."""
    pairs, a, b = [], 0, 0
    left, other = first[0], second[0]
    while True:
        pairs.append((a, b))
        step = min(left, other)
        left, other = left - step, other - step
        if not left:
            a += 1
            if a == len(first):
                return pairs
            left = first[a]
        if not other:
            b += 1
            other = second[b]


class TokenAligner:
    """Aligns the tokens of a byte-level tokenizer with those of a piece model."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(byte_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        code = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.first_bytes = {
            i: bytes(code[c] for c in token) if all(c in code for c in token) else token.encode()
            for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()
        }
        self.second_bytes = [self._piece_bytes(self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())]
        self.names = [str(i) for i in range(max(len(self.second_bytes), *self.first_bytes) + 1)]
        self.letters = dict(enumerate(byte_letters()))
        model = self.pieces
        other = (model.is_byte, model.is_control, model.is_unknown)
        plain = [model.id_to_piece(i) for i in range(len(self.second_bytes)) if not any(f(i) for f in other)]
        self.cuts = not any(map(_CROSSING.search, plain))
        self.known: dict[str, tuple | None] = {}

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def _encode(self, piece: str) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids of ``piece``, which is the start of a text if it starts with a space."""
        if piece[0] == " " and piece[1:].isalpha() and piece.isascii():  # one word, so there is nothing to split
            ids = [t.id for t in self.tokenizer.model.tokenize(self.letters[0x20] + piece[1:])]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        if piece == " ":
            return ids, [self.pieces.piece_to_id("▁")]
        # The model puts a space before every text; elsewhere that goes with a letter of its own.
        return ids, self.pieces.encode(piece[1:]) if piece[0] == " " else self.pieces.encode("x" + piece)[1:]

    def _align(self, piece: str) -> tuple | None:
        """Token counts, number of groups, groups and links of ``piece``; none if its bytes are not kept."""
        ids, others = self._encode(piece)
        first, second = [self.first_bytes[i] for i in ids], [self.second_bytes[i] for i in others]
        if not b"".join(first) == b"".join(second) == piece.encode("utf-8", "surrogatepass"):
            return None
        sizes, other_sizes, names = list(map(len, first)), list(map(len, second)), self.names
        slices, groups, links = common_slices(sizes, other_sizes), [], array("q")
        for a, a_end, b, b_end in slices:
            some, more = ids[a:a_end], others[b:b_end]
            groups.append(f"{','.join([names[i] for i in some])}|{','.join([names[i] for i in more])}")
            if len(some) == 1 or len(more) == 1:
                links.extend([i * SECOND + j for i in some for j in more])
            else:
                links.extend([some[i] * SECOND + more[j] for i, j in overlaps(sizes[a:a_end], other_sizes[b:b_end])])
        return len(ids), len(others), len(slices), ";".join(groups), links.tobytes()

    def _pieces_of(self, text: str) -> list[str]:
        return _PIECE.findall(text) if self.cuts and not _ODD_SPACE.search(text) else [text]

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        """Counts of both kinds of tokens and of groups, the groups as text, and all links."""
        found = []
        for piece in self._pieces_of(" " + text) if text else ():
            aligned = self.known.get(piece, 0)
            if aligned == 0:
                aligned = self._align(piece)
                if len(piece) <= LONGEST_REMEMBERED:
                    if len(self.known) >= REMEMBERED:
                        self.known.clear()
                    self.known[piece] = aligned
            if aligned is None:
                found = []
                break
            found.append(aligned)
        if not found:
            return 0, 0, 0, "", np.array([], np.int64)
        n_first, n_second, n_groups, groups, links = zip(*found, strict=True)
        return sum(n_first), sum(n_second), sum(n_groups), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


FIELDS = (
    "n_first long, n_second long, n_groups long, n_links long, groups_sha256 string, "
    "groups string, links array<struct<link: long, times: long>>"
)
_LINKS = pa.list_(pa.struct([("link", pa.int64()), ("times", pa.int64())]))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """``docs`` with both tokenizers' tokens of ``text`` in groups that cover the same bytes.

    ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``; ``groups_sha256`` is its
    checksum.  ``links`` has each pair of ids that share a byte, and how often
    they do in this text.  Texts that are null or empty, or that a tokenizer
    does not keep byte for byte, have no tokens, and their groups are empty
    texts.  Old columns of these names are replaced.
    """

    def make():
        aligner = TokenAligner(byte_file, piece_file)

        def compute(texts: pa.Array) -> list[pa.Array]:
            counts, sums, groups, offsets, links, times = [], [], [], [0], [], []
            for value in texts:
                *n, listed, found = aligner.align(value.as_py())
                counts.append((*n, len(found)))
                sums.append(hashlib.sha256(listed.encode()).hexdigest() if listed else "")
                groups.append(listed)
                different, often = np.unique(found, return_counts=True)
                links.append(different)
                times.append(often)
                offsets.append(offsets[-1] + len(different))
            pairs = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(x).astype(np.int64)) for x in (links, times)], fields=list(_LINKS.value_type)
            )
            numbers = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
            listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)
            return [*numbers, pa.array(sums), pa.array(groups), listed.cast(_LINKS)]

        return compute

    return map_texts(docs, text, FIELDS, make)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned``, a result of ``align_tokens``, with each text's links weighed by the whole corpus.

    The weights take the place of the column ``links``.

    ``count_sum`` adds up, over the links of a text, how often the corpus has
    the same two ids linked.  ``n_best`` counts the links that no other id of
    the first tokenizer beats for the second one's id; ties count too.

    Few links are frequent, since each of these makes up a fixed share of all;
    they are broadcast.  Only the rare ones, none of which is a hot key, are
    shuffled.
    """
    with scratch_tables(aligned.sparkSession) as save:
        rows = save(aligned.withColumn("_row", F.monotonically_increasing_id()))
        links = rows.select("_row", F.explode("links").alias("x")).select("_row", "x.*")
        counts = save(links.groupBy("link").agg(F.sum("times").alias("n")))
        second = F.col("link") % SECOND
        best = counts.groupBy(second.alias("_second")).agg(F.max("n").alias("_most"))  # one row for each id
        judged = save(counts.join(F.broadcast(best), second == F.col("_second")).select("link", "n", (F.col("n") == F.col("_most")).alias("best")))
        total = counts.agg(F.sum("n")).first()[0] or 0
        frequent = F.broadcast(judged.where(F.col("n") * FREQUENT >= total))
        rare = links.join(frequent.select("link"), "link", "left_anti").join(broadcast_if_small(judged), "link")
        scored = links.join(frequent, "link").unionByName(rare)
        sums = scored.groupBy("_row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n")).alias("count_sum"),
        )
        weights = [F.coalesce(f"_sums.{c}", F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
        kept = [f"_rows.{c}" for c in aligned.columns if c not in ("links", "n_best", "count_sum")]
        return checkpointed(rows.alias("_rows").join(sums.alias("_sums"), "_row", "left").select(*kept, *weights))
