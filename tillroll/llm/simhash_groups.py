"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's word shingles.  Two texts are linked if their fingerprints differ
in at most ``distance`` bits.

Links are found by deletion variants.  The bits are cut into so few segments
that one of them differs by at most one bit: distance // 2 + 1 segments.  For
each bit of each segment a variant of the segment with that bit left out is
emitted.  Linked fingerprints share a variant, so an equality shuffle brings
them together, and the whole fingerprints are then compared.

Equal fingerprints are one row before this starts, and a set of similar
ones gives the links of a tree instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small
from tillroll.llm.components import connected_components
from tillroll.plans.workspace import checkpointed

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
#: Hashes whose bits are counted at once.
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as an unsigned integer; zero without words."""
    tokens = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(tokens)) - 1
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[: len(starts) - width].tolist(), ends[width:].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` (long, the 64 bits as a signed number); a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            values = [fingerprint(t.as_py() or b"", shingle) for t in batch]
            yield pa.array(np.array(values, np.uint64).view(np.int64), pa.int64())

    return docs.withColumn("fingerprint", of(F.col(text).cast("binary")))


def _tree(members: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is linked within ``members``; each member joins its tree once."""
    waiting = members
    while len(waiting) > 1:
        front, waiting = waiting[:1], waiting[1:]
        while len(front) and len(waiting):
            node, front = front[0], front[1:]
            near = np.bitwise_count(waiting ^ node) <= distance
            found, waiting = waiting[near], waiting[~near]
            if len(found):
                yield np.full(len(found), node), found
                front = np.concatenate([front, found])


def fingerprint_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints that connect all within ``distance`` bits."""
    segments = distance // 2 + 1
    cuts = [64 * i // segments for i in range(segments + 1)]
    bits = F.col("fingerprint")
    variants = [
        F.shiftrightunsigned(bits.bitwiseAND(F.lit(_signed(((1 << high) - (1 << low)) & ~(1 << bit)))), low)
        .bitwiseOR(F.lit(_signed(bit << 58)))
        for low, high in zip(cuts, cuts[1:], strict=False)
        for bit in range(low, high)
    ]
    if max(high - low for low, high in zip(cuts, cuts[1:], strict=False)) > 58:
        raise ValueError("a distance of 2 bits or more is needed")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            edges = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1, append=keys[-1:] + 1))
            shared = np.diff(edges) > 1
            found = []
            for low, high in zip(edges[:-1][shared].tolist(), edges[1:][shared].tolist(), strict=True):
                if high - low == 2:
                    if int(prints[low] ^ prints[low + 1]).bit_count() <= distance:
                        found.append((prints[low : low + 1], prints[low + 1 : high]))
                else:
                    found += _tree(prints[low:high], distance)
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
                yield pa.record_batch({"a": a, "b": b})

        for batch in batches:
            keys = batch.column("key").to_numpy()
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if last or held and held[-1][0][-1] != keys[0]:
                held.append((keys[:last], prints[:last]))
                yield from links(*map(np.concatenate, zip(*held, strict=True)))
                held = []
            held.append((keys[last:], prints[last:]))
        if held:
            yield from links(*map(np.concatenate, zip(*held, strict=True)))

    keyed = distinct.select(F.explode(F.array(*variants)).alias("key"), "fingerprint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def _signed(value: int) -> int:
    value &= (1 << 64) - 1
    return value - (1 << 64) if value >> 63 else value


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group) of each document.

    Texts without words have the fingerprint zero and are linked like any
    other.  Repeated rows give repeated results.  A null id is never the
    smallest unless its group has no other.
    """
    prints = checkpointed(
        fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle).drop("text")
    )
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    components = connected_components(fingerprint_links(distinct, distance))
    rooted = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select(F.col("fingerprint").alias("_print"), "component_id")
    return prints.join(groups, F.col("fingerprint") == F.col("_print")).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, all columns, with the document of the smallest id from each group.

    Rows that share that id stay together.
    """
    groups = near_duplicate_groups(docs, doc_id, text)
    later = checkpointed(groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_later")).distinct())
    return docs.join(broadcast_if_small(later), F.col(doc_id) == F.col("_later"), "left_anti")
