"""Token ids as Arrow stream files of equal-length sequences.

Documents are encoded in the order of their ids, each followed by an end
token, and their ids are packed back to back into sequences of one length.
A file is an Arrow stream whose batches have two fixed-size-list columns,
``tokens`` and ``mask`` (false where the last sequence of a file is filled
up).  The buffers are uncompressed, so a memory-mapped file gives any
sequence without a copy.  Beside each file lies a second stream with the
offset and length of every document in it.

A task may run twice, so file names are unique for each attempt, and only
files listed in the index, which Spark commits at the end, belong to the set.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import byte_letters

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
#: Encoded pieces that a Python worker remembers (some 150 MB), and the longest that it remembers.
REMEMBERED = 700_000
LONGEST_REMEMBERED = 64

#: White space with the text that follows it.  Byte-level splitting never
#: joins characters across the start of such a piece.
_PIECE = re.compile(r"\s*\S+|\s+")
#: White space other than spaces and newlines.
_OTHER_SPACE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Characters that only one of the two libraries takes for white space.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
#: A word of Latin letters and the signs after it, which are always encoded apart.
_WORD_AND_SIGNS = re.compile("([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+)([!-&(-/:-@[-`{-~]*)")

INDEX_SCHEMA = "part int, file string, documents long, tokens long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64())])


class _Pieces(dict):
    """The ids, as bytes, of pieces that follow ``before``; encoded when first asked for."""

    def __init__(self, tokenizer, code: str, before: str = ""):
        super().__init__()
        self.tokenizer, self.code, self.before = tokenizer, code, before
        self.letters = dict(enumerate(byte_letters()))
        self.signs = self if not before else _Pieces(tokenizer, code)

    def __missing__(self, piece: str) -> bytes:
        known = _WORD_AND_SIGNS.fullmatch(piece)
        if known and known[2]:
            value = self[known[1]] + self.signs[known[2]]
        elif known:  # one word, so there is nothing to split
            word = (self.before + piece).encode().decode("latin-1").translate(self.letters)
            value = array(self.code, [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()
        else:
            ids = self.tokenizer.encode(self.before + piece, add_special_tokens=False).ids
            value = array(self.code, ids).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = value
        return value


class PieceEncoder:
    """Encodes texts piece by piece and remembers frequent pieces; gives ids as bytes of ``dtype``."""

    def __init__(self, tokenizer_file: str, dtype: np.dtype):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.plain, self.spaced = _Pieces(tokenizer, dtype.char), _Pieces(tokenizer, dtype.char, " ")

    def encode(self, text: str) -> bytes:
        if _ODD_SPACE.search(text):
            return self.plain.__missing__(text)
        uneven = "  " in text or "\n\n" in text or " \n" in text or "\n " in text
        if uneven or text[:1].isspace() or text[-1:].isspace() or _OTHER_SPACE.search(text):
            return b"".join(map(self.plain.__getitem__, _PIECE.findall(text)))
        out = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            out += (self.plain[first], *map(self.spaced.__getitem__, rest), self.plain["\n"])
        return b"".join(out[:-1])


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_file: str, dtype: np.dtype) -> PieceEncoder:
    """The encoder of this Python worker: later tasks find the pieces that earlier ones encoded."""
    return PieceEncoder(tokenizer_file, dtype)


def token_type(tokenizer_file: str, end_id: int) -> np.dtype:
    """The smallest unsigned type that holds every id."""
    from tokenizers import Tokenizer

    largest = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(with_added_tokens=True) - 1, end_id)
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


def file_schema(dtype: np.dtype, length: int) -> pa.Schema:
    return pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])


class _SequenceWriter:
    """Packs ids into sequences and writes a batch whenever one is full."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.schema, self.dtype, self.length = file_schema(dtype, length), dtype, length
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.waiting: list[bytes] = []
        self.size = 0
        self.total = 0

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids) // self.dtype.itemsize
        self.total += len(ids) // self.dtype.itemsize
        if self.size >= self.length * SEQUENCES_PER_BATCH:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        tokens = np.frombuffer(b"".join(self.waiting), self.dtype)
        full = self.length * SEQUENCES_PER_BATCH
        while len(tokens) >= full or last and len(tokens):
            part, tokens = tokens[:full], tokens[full:]
            filled = np.zeros(-(-len(part) // self.length) * self.length, self.dtype)
            filled[: len(part)] = part
            mask = np.arange(len(filled)) < len(part)
            columns = [
                pa.FixedSizeListArray.from_arrays(pa.array(x), type=f.type)
                for x, f in zip((filled, mask), self.schema, strict=True)
            ]
            self.stream.write_batch(pa.record_batch(columns, schema=self.schema))
        self.waiting, self.size = [tokens.tobytes()], len(tokens)

    def close(self) -> None:
        self._write(last=True)
        self.stream.close()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode ``docs`` into token files under ``folder`` and return their index.

    ``folder`` is a new folder that all executors reach, as a path or URI.
    The index has one row for each file, in the order of ids.  Documents are
    ordered by id, nulls first, then by a hash of the text; a null text is
    empty and gives the end token alone.
    """
    dtype = token_type(tokenizer_file, end_id)
    end = np.array([end_id], dtype).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        encoder = piece_encoder(tokenizer_file, dtype)
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}"
        count, writer = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store.create_dir(root, recursive=True)
                sinks = [store.open_output_stream(f"{root}/{name}.{x}") for x in ("arrow", "documents.arrow")]
                writer, listing = _SequenceWriter(sinks[0], dtype, length), pa.ipc.new_stream(sinks[1], DOCUMENTS)
            offsets, sizes = [], []
            for value in batch.column("text"):
                ids = encoder.encode(value.as_py() or "") + end
                offsets.append(writer.total)
                sizes.append(len(ids) // dtype.itemsize)
                writer.add(ids)
            listing.write_batch(pa.record_batch([batch.column("doc_id"), offsets, sizes], schema=DOCUMENTS))
            count += batch.num_rows
        if writer is not None:
            writer.close()
            listing.close()
            for sink in sinks:
                sink.close()
            yield pa.record_batch(
                {"part": pa.array([part], pa.int32()), "file": [name], "documents": [count], "tokens": [writer.total]}
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]
    written = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, INDEX_SCHEMA)
    written.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def open_stream(store: fs.FileSystem, path: str) -> pa.Table:
    """The table in an Arrow stream file; a local file is mapped, not read."""
    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    return pa.ipc.open_stream(source).read_all()


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files under ``folder``, read back from them.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``tokens`` (its ids as little-endian unsigned 32-bit
    integers).  Each task reads the files that it is given one at a time.
    """
    index = spark.read.parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = index.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                sequences = open_stream(store, f"{root}/{row['file']}.arrow").column("tokens")
                chunks = [x.flatten().to_numpy() for x in sequences.chunks]
                starts = np.cumsum([0, *map(len, chunks)])
                for listing in open_stream(store, f"{root}/{row['file']}.documents.arrow").to_batches(1000):
                    ids = []
                    for offset, n in zip(
                        listing.column("offset").to_numpy(), listing.column("n_tokens").to_numpy(), strict=True
                    ):
                        first = int(np.searchsorted(starts, offset, "right")) - 1
                        parts, at, left = [], int(offset - starts[first]), int(n)
                        while left:
                            parts.append(chunks[first][at : at + left])
                            left -= len(parts[-1])
                            first, at = first + 1, 0
                        ids.append(np.concatenate(parts).astype("<u4").tobytes())
                    start = listing.column("offset").to_numpy() + row["base"]
                    yield pa.record_batch(
                        {
                            "doc_id": listing.column("doc_id"),
                            "start": pa.array(start, pa.int64()),
                            "n_tokens": listing.column("n_tokens"),
                            "tokens": pa.array(ids, pa.binary()),
                        }
                    )

    count = max(1, index.count())
    return files.repartition(count).mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")


