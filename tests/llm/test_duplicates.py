"""Near duplicates of texts and lines, and benchmark passages, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from tillroll.llm import benchmark_overlap, line_dedup, simhash_groups
from tillroll.llm.components import connected_components


def roots(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 300)] + [(400, 401), (401, 400), (5, 5)]
    links += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(250)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots({n for link in links if link[0] != link[1] for n in link}, links)
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark, docs):
    rng = random.Random(3)
    base = [f"w{rng.randrange(3000)}" for _ in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(400)] = f"v{rng.randrange(99)}"
        texts.append(" ".join(copy))
    texts += [" ".join(f"w{rng.randrange(3000)}" for _ in range(50)) for _ in range(50)]
    table = docs(list(enumerate(texts)))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = roots(prints, linked)
    found = simhash_groups.near_duplicate_groups(table).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    kept = simhash_groups.keep_one_of_each_group(table)
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == set(expected.values())
    assert simhash_groups.keep_one_of_each_group(docs([])).count() == 0


def test_links_connect_close_fingerprints_of_every_pattern(spark):
    rng = random.Random(4)
    values = set()
    for _ in range(60):
        value = rng.getrandbits(64)
        values.add(value)
        for _ in range(rng.randrange(6)):
            for bit in rng.sample(range(64), 4):
                value ^= 1 << bit
            values.add(value)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    found = simhash_groups.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert all(((r["a"] ^ r["b"]) % 2**64).bit_count() <= 4 for r in found)
    linked = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4]
    assert roots(signed, [(r["a"], r["b"]) for r in found]) == roots(signed, linked)


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near_copies(a: list[str], b: list[str]) -> bool:
    bound = max(len(a), len(b)) // 10
    return a == b or abs(len(a) - len(b)) <= bound and 0 < bound and edits(a, b) <= bound


def plain_line_dedup(rows):
    seen, out = [], {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            out[i] = None
            continue
        kept, lost = [], False
        for line in text.split("\n"):
            words = line.split()
            near = len(words) >= 5 and any(near_copies(s, words) for s in seen)
            if len(words) >= 5:
                seen.append(words)
            if near:
                lost = True
            else:
                kept.append(line)
        if not lost or "".join(kept).strip():
            out[i] = "\n".join(kept)
    return out


def test_lines_match_all_pairs(spark, docs):
    rng = random.Random(5)
    pool = [[f"t{rng.randrange(40)}" for _ in range(rng.choice([2, 5, 9, 10, 11, 12, 21]))] for _ in range(25)]
    rows = []
    for i in range(80):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            line = list(rng.choice(pool))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(line))
                line[at : at + rng.randrange(2)] = [rng.choice(["new", "t1"])] * rng.randrange(2)
                line = line or ["x"]
            lines.append(rng.choice([" ", "  "]).join(line))
        rows.append((i, "\n".join(lines)))
    rows += [(100 + i, None if t is None else t.replace(" ", " ").replace("\x1c", "").replace("\x1f", "")) for i, t in enumerate(ODD_TEXTS)]
    table = docs(rows)
    found = line_dedup.remove_repeated_lines(table)
    assert found.columns == table.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == plain_line_dedup(rows)
    assert line_dedup.remove_repeated_lines(docs([])).count() == 0


def test_long_lines_may_differ_in_more_words(spark, docs):
    rng = random.Random(7)
    rows = []
    for n in (20, 29, 30, 57, 120, 400):
        base = [f"t{rng.randrange(300)}" for _ in range(n)]
        rows.append((len(rows), " ".join(base)))
        for count in (n // 10 - 1, n // 10, n // 10 + 1, n // 10 + 2):
            for _ in range(3):
                line = list(base)
                for k, at in enumerate(sorted(rng.sample(range(n), count), reverse=True)):
                    line[at : at + rng.randrange(2)] = [f"new{k}"] * rng.randrange(2)
                rows.append((len(rows), " ".join(line)))
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs(rows)).collect()}
    assert found == plain_line_dedup(rows)
    assert 6 < len(found) < len(rows) // 2


def test_few_rows_with_long_lists_are_not_broadcast(spark):
    table = spark.range(2).select("id", F.array_repeat(F.lit(1), 10).alias("lines"))
    assert line_dedup.broadcast_lists_if_small(table, "lines", 19) is table
    assert line_dedup.broadcast_lists_if_small(table, "lines", 20) is not table


def plain_hits(text, items, size=10):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    doc, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        n = min(size, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(doc) - n + 1) if windows else ():
            if tuple(doc[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(doc), hit, sorted(found)


def test_benchmark_hits_match_all_windows(spark, docs):
    rng = random.Random(6)

    def text(n):
        return rng.choice([" ", ", ", "-"]).join(rng.choice(["a", "B", "cé", "7"]) for _ in range(n))

    items = [(i, text(rng.randrange(1, 30) if i % 3 else rng.randrange(8, 14))) for i in range(12, 25)]
    items += [(1, None), (2, "..."), (3, items[0][1]), (4, "solo item")]
    texts = [*ODD_TEXTS, *(text(rng.randrange(60)) for _ in range(40)), "a solo ITEM here", "x " + (items[3][1] or "") + " y"]
    table, tests = docs(list(enumerate(texts))), spark.createDataFrame(items, "item_id long, text string")
    for block_words in (200_000, 20):
        found = benchmark_overlap.mark_benchmark_words(table.select("doc_id", "text"), tests, block_words=block_words)
        for row in found.collect():
            n, hit, named = plain_hits(texts[row["doc_id"]], items)
            marked = {k for s in row["spans"] for k in range(s["first"], s["end"])}
            assert (row["n_words"], marked, row["items"]) == (n, hit, named)


def test_benchmark_passages_are_cut_out(spark, docs):
    passage = " ".join(f"q{i}" for i in range(12))
    own = " ".join(f"own{i}" for i in range(30))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    table = docs([(1, f"{own}. {passage.upper()}! {own}"), (2, passage), (3, own), (4, None), (5, "")])
    found = benchmark_overlap.remove_benchmark_text(table, items)
    assert found.columns == table.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: f"{own}. ! {own}", 3: own, 4: None, 5: ""}
    assert benchmark_overlap.remove_benchmark_text(table, items.limit(0)).count() == 5
    assert benchmark_overlap.remove_benchmark_text(docs([]), items).where(F.lit(True)).count() == 0
