"""Shingle join against a comparison of all pairs in Python."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartrec.llm import shingle_join
from cartrec.llm.components import components
from cartrec.llm.shingle_join import similar_documents
from cartrec.llm.text import stored


def plain(rows, size, num, den):
    """(doc_id, set size, smallest linked doc_id) by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(size, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and den * len(a & sets[j]) >= num * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [r[0] for r in rows]
    return sorted((ids[i], len(sets[i]), min(ids[j] for j in range(len(rows)) if group[j] == group[i])) for i in range(len(rows)))


def found(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    common = " ".join(f"common{i}" for i in range(12))
    texts = [None, "", " \n", "One", "one", "one two", "two one", "é x", "É x", "a\x85b c"]
    for _ in range(40):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([5, 30, 80, 200]))]
        for _ in range(rng.randrange(1, 6)):
            copy = list(words)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
            texts.append(" ".join([*copy, common] if rng.random() < 0.5 else copy))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n string")
    assert found(similar_documents(docs, 4, 85, 100)) == plain(rows, 4, 85, 100)
    assert found(similar_documents(docs)) == plain(rows, 5, 80, 100)
    assert similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2, 512])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    """A chain in which only near members are linked, a pair and copies, also
    when a group is compared in several blocks."""
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block)
    sets = [range(i, i + 40) for i in (*range(0, 24, 2), 4, 4, 500, 501, 900)] + [[], []]
    rows = [(i, " ".join(f"w{x}" for x in s)) for i, s in enumerate(sets)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    close = lambda a, b: bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)
    sets = [set(s) for s in sets]
    want = {i: sum(close(a, b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)}
    assert {r.doc_id: r.links for r in similar_documents(docs, size=1).collect()} == want


def test_links_found_grow_with_the_group(spark, monkeypatch):
    """Near copies of one text, each with other changes: four times the copies
    give about four times the links between groups, not sixteen times."""
    found_links = []
    whole = shingle_join.components
    monkeypatch.setattr(shingle_join, "components", lambda links: found_links.append(links.count()) or whole(links))
    most = []
    for copies in (100, 400):
        rng = random.Random(copies)
        rows = []
        for i in range(copies):
            words = [f"w{x}" for x in range(300)]
            for _ in range(rng.randrange(1, 6)):
                words[rng.randrange(300)] = f"new{rng.randrange(10**6)}"
            rows.append((i, " ".join(words)))
        found_links.clear()
        groups = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85, 100, count_links=False)
        assert len({r.component_id for r in groups.collect()}) < copies / 4
        most.append(max(found_links))
    assert most[1] < 7 * most[0]


def test_table_of_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert found(similar_documents(docs, 4, 85, 100)) == plain(rows, 4, 85, 100)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}
    assert sorted(map(tuple, rows)) == sorted(want.items())


def test_few_entries_can_be_the_smaller_set(spark):
    """Every pair of sizes and places that may match is met from its smaller
    set, and late entries of a list are not copied for it."""
    num, den = 85, 100
    block = lambda n: int(math.log(n) / math.log(den / num) + 1e-9)
    entries = [(n, place, block(n)) for n in range(1, 70) for place in range(n - -(-num * n // den) + 1)]
    rows = spark.createDataFrame(entries, "n long, place long, block long")
    smaller = {tuple(r) for r in shingle_join._smaller(rows, num, den).collect()}
    for m, q, _ in entries:
        for n, p, other in entries:
            if m <= n and m * den >= n * num and min(n - p, m - q) * (num + den) >= (n + m) * num:
                assert (m, q, other) in smaller
    assert len(smaller) < 1.5 * len(entries)


def test_rows_are_found_by_number_without_moving_them(spark):
    """Wide rows stay where they are, also where numbers leave gaps."""
    numbers = [0, 1, 63, 64, 65, 127, (5 << 33) + 62, (5 << 33) + 63, 1 << 40]
    rows = spark.createDataFrame([(i, f"text {i}") for i in numbers], "row long, text string")
    chosen = spark.createDataFrame([(i,) for i in (*numbers[::2], 2, 66)], "row long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = shingle_join._numbered(rows, chosen)
        assert sorted(map(tuple, found.collect())) == [(i, f"text {i}") for i in numbers[::2]]
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_counters_take_few_bytes():
    for most in (3, 255, 256, 70_000, 1 << 33):
        counts = np.arange(shingle_join._CHUNK, dtype=np.int64) % 3
        counts[5] = most
        (batch,) = shingle_join._chunks([(0, counts)])
        assert (shingle_join._counts(batch["counts"][0].as_py()) == counts).all()
        assert len(batch["counts"][0].as_py()) == len(counts) * np.min_scalar_type(most).itemsize


def test_bitmap_comparison_compiles_to_little_code(spark, capsys):
    """Compiling a long condition takes gigabytes beside the heap.  Each set has
    the bitmap of one other set in its list; the bitmaps are made up."""
    half = 500
    own = F.col("id") % half
    code = F.array(*[F.xxhash64(own, F.lit(i)) for i in range(shingle_join.FLIP_BITS // 64)])
    entries = spark.range(2 * half).select(
        (F.col("id") % 10).alias("token"), F.lit(40).cast("long").alias("block"), F.col("id").alias("set_id"),
        (own % 20 + 300).alias("n"), (own % 7).cast("int").alias("place"), F.col("id").alias("component"), code.alias("code"),
    )
    entries = stored(entries, "test-entries")
    pairs = shingle_join._open_pairs(entries.hint("merge"), 80, 100)
    assert sorted(map(tuple, pairs.collect())) == [(i, i + half) for i in range(half)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is not known before the run
    try:
        shingle_join._open_pairs(entries.hint("merge"), 80, 100).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 5000
