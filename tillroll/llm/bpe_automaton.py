"""Byte-pair encoding and decoding by a deterministic automaton.

The automaton reads tokens.  It has one state for each token, "this token
came last", and an arc for each token that may follow.  It starts with the
single characters, each of which may follow any other.  The merges are then
applied in order.  The gadget of a merge a + b -> c changes three things:

* the state of ``a`` loses its arc ``b``;
* every state with an arc ``a`` gets an arc ``c``;
* the state of ``c`` is a copy of what the state of ``b`` was.

A path through the final automaton is exactly a token sequence that merging
would produce.  Written out, the arcs would fill a table of vocabulary size
squared.  Since each gadget only copies and removes, the table is kept as
the list of gadgets, and entries are worked out when they are first used.

To encode a word, its positions are passed from left to right.  Each prefix
has one sequence, hence one last token, that the automaton accepts.
Decoding emits the label of each arc.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.common import byte_letters, map_texts

#: Encoded pieces that a task remembers (some 60 MB), and the longest that it remembers.
REMEMBERED = 300_000
LONGEST_REMEMBERED = 64
#: Worked-out arcs that are remembered.
_ARCS = 500_000

#: Characters that Python takes for white space and the tokenizer doesn't.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
#: Pieces of Latin letters, digits and signs, which need no library to split: composed
#: already, and each capital has one small letter.
_LATIN = re.compile("[!-~\xa1-\xac\xae-\u012f\u0131-\u024f]+").fullmatch
#: Letters and numbers among these characters, for the classes that the tokenizer file names.
_LATIN_CLASSES = (
    (r"[^\s\p{L}\p{N}]", r"(?:[^\s\w]|_)"),
    (r"[\p{L}]", r"[^\W\d_\xb2\xb3\xb9\xbc-\xbe]"),
    (r"[\p{N}]", r"[\d\xb2\xb3\xb9\xbc-\xbe]"),
)


class MergeAutomaton:
    """The automaton of a list of merges over a vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.ids = vocabulary
        self.word_end = word_end
        self.longest = max(len(t.removesuffix(word_end)) if word_end else len(t) for t in vocabulary)
        size = max(vocabulary.values()) + 1
        #: For each token the merge that made it (-1: a character) and its two parts.
        self.born, self.left, self.right = [-1] * size, [0] * size, [0] * size
        #: The arcs removed, with the merge that removed them.
        self.removed: dict[tuple[int, int], int] = {}
        for time, (a, b) in enumerate(merges):
            self._apply_gadget(time, vocabulary[a], vocabulary[b], vocabulary[a + b])
        self.size = size
        self.arcs: dict[int, bool] = {}
        #: Labels as nested tables by letter; "" and "end" hold the token within and at the end of a word.
        self.starts: dict = {}
        for label, token in vocabulary.items():
            ends = bool(word_end) and label.endswith(word_end)
            node = self.starts
            for letter in label.removesuffix(word_end) if ends else label:
                node = node.setdefault(letter, {})
            node["end" if ends else ""] = token
            if not word_end:
                node["end"] = token

    def _apply_gadget(self, time: int, a: int, b: int, c: int) -> None:
        self.removed[a, b] = time
        self.born[c], self.left[c], self.right[c] = time, a, b

    def has_arc(self, state: int, label: int) -> bool:
        """Whether ``label`` may follow the token ``state``."""
        key = state * self.size + label
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) >= _ARCS:
                self.arcs.clear()
            known = self.arcs[key] = self._work_out(state, label)
        return known

    def _work_out(self, state: int, label: int) -> bool:
        time = sys.maxsize  # as the automaton was before this merge
        while self.removed.get((state, label), time) >= time:
            made, came = self.born[state], self.born[label]
            if made < 0 and came < 0:
                return True
            if came > made:  # the arc was copied from the arc of the label's left part
                label, time = self.left[label], came + 1
            elif made > came:  # the state was copied from the state of its right part
                state, time = self.right[state], made
            else:
                state, label, time = self.right[state], self.left[label], made
        return False

    def encode_word(self, letters: str) -> list[int]:
        """Token ids of one word, given as byte letters."""
        n = len(letters)
        last: list[int] = [-1] * (n + 1)  # the last token of each prefix
        back: list[int] = [0] * (n + 1)
        arcs, size, has_arc, longest = self.arcs, self.size, self.has_arc, self.longest
        for start in range(n):
            state = last[start]
            if state < 0 and start:
                raise ValueError("the vocabulary lacks a byte of this word")
            node = self.starts
            for end in range(start, min(n, start + longest)):
                node = node.get(letters[end])
                if node is None:
                    break
                end += 1
                token = node.get("" if end < n else "end", -1)
                if token >= 0 and last[end] < 0:
                    known = not start or arcs.get(state * size + token)
                    if known or known is None and has_arc(state, token):
                        last[end], back[end] = token, start
        out, at = [], n
        while at:
            out.append(last[at])
            at = back[at]
        out.reverse()
        return out


class AutomatonTokenizer:
    """Encodes and decodes whole texts with the vocabulary of a tokenizer file.

    It follows files of this kind: white space dropped, text composed (NFC)
    and lower-cased, words split by a pattern, bytes as letters, a word-end
    mark, no decoder.  Other files are refused.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            described = json.load(f)
        model = described["model"]
        steps = [x["type"] for x in (described["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or described["decoder"] or not model["end_of_word_suffix"]:
            raise ValueError(f"{tokenizer_file} isn't a lower-casing word-end vocabulary")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        library = Tokenizer.from_file(tokenizer_file)
        self.normalizer, self.split = library.normalizer, library.pre_tokenizer
        pattern = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for named, latin in _LATIN_CLASSES:
            pattern = pattern.replace(named, latin)
        self.latin_words = re.compile(pattern).findall
        self.letters = dict(enumerate(byte_letters()))
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.any_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)")
        names = {v: k for k, v in (model["vocab"] | self.special).items()}
        self.labels = [names.get(i, "") for i in range(max(names) + 1)]
        self.known: dict[str, bytes] = {}

    def _encode_plain(self, piece: str) -> list[int]:
        encode_word, ids = self.automaton.encode_word, []
        if _LATIN(piece):
            for word in self.latin_words(piece.lower()):
                ids += encode_word(word if word.isascii() else word.encode().decode("latin-1").translate(self.letters))
        else:  # which characters are letters, and their lower case, as the library's version of Unicode has it
            for word, _ in self.split.pre_tokenize_str(self.normalizer.normalize_str(piece)):
                ids += encode_word(word)
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        if self.any_special.search(piece):
            ids = []
            for part in self.any_special.split(piece):
                ids += [self.special[part]] if part in self.special else self._encode_plain(part)
        else:
            ids = self._encode_plain(piece)
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if _ODD_SPACE.search(text):
            return self._encode_piece(text)
        known, out = self.known, []
        for piece in text.split():
            ids = known.get(piece)
            if ids is None:
                ids = self._encode_piece(piece)
                if len(piece) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of ``ids``; without a decoder in the file they are joined by spaces."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded``.

    A null or empty text has no ids and decodes to an empty string.  New
    columns replace old ones of the same name.
    """

    return map_texts(docs, text, "token_ids binary, decoded string", partial(_coder, tokenizer_file))


def _coder(tokenizer_file: str) -> Callable[[pa.Array], list[pa.Array]]:
    tokenizer = AutomatonTokenizer(tokenizer_file)  # for one task, so that an idle worker holds no tables

    def both(texts: pa.Array) -> list[pa.Array]:
        ids = [tokenizer.encode(t.as_py() or "") for t in texts]
        return [pa.array(ids, pa.binary()), pa.array(map(tokenizer.decode, ids), pa.string())]

    return both
