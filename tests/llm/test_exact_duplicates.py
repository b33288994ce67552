"""Exact duplicates against a plain grouping in Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cartrec.llm import exact_duplicates, fuse_filter
from cartrec.llm.exact_duplicates import duplicate_groups, newer_half
from cartrec.llm.text import only_rows


def test_filter_keeps_all_keys_and_rejects_most_others():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 10, 1000, 60_000):
        keys = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        stored = fuse_filter.build(keys)
        assert fuse_filter.may_contain(stored, keys).all()
        others = rng.integers(2**63, 2**64, 50_000, dtype=np.uint64)
        assert fuse_filter.may_contain(stored, others).mean() < 0.01
    assert len(stored) < 1.3 * n


def test_groups_match_plain_grouping(spark):
    texts = ["Abc", "aBC", "É", "é", None, "", "one", "x" * 200_000, "X" * 200_000, "abc", "one "]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(9, "abc", "clash"), (None, "only", "clash"), (3, "one", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[(t or "").encode().lower()].append(i)
    for in_batch in (newer_half(docs), F.lit(True), F.lit(False)):
        found = duplicate_groups(docs, in_batch).collect()
        want = sorted(
            (repr(i), repr(max(g, key=lambda x: -1 if x is None else x)), len(g), hashlib.sha256(t).hexdigest())
            for t, g in groups.items() for i in g
        )
        assert sorted((repr(r.doc_id), repr(r.keep_id), r.group_size, r.text_sha256) for r in found) == want
        assert sum(r.kept for r in found) == len(groups)
        assert all(r.doc_id == r.keep_id for r in found if r.kept)
    kept = only_rows(docs, duplicate_groups(docs, F.lit(True)).filter("kept"))
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert duplicate_groups(docs, newer_half(docs)).count() == 0


def test_few_copies_of_a_common_text_leave_a_task(monkeypatch):
    """Equal texts are passed on once, or again after the memory is cleared."""
    texts = ["Same text", "same TEXT", "other", None, ""] * 40
    batches = [pa.record_batch([pa.array(texts[i : i + 30])], names=["text"]) for i in range(0, len(texts), 30)]
    for room, most in ((1 << 20, 3), (10, len(texts))):
        monkeypatch.setattr(exact_duplicates, "SEEN_BYTES", room)
        found = [(r["digest"], r["folded"]) for b in exact_duplicates._folded_texts(iter(batches)) for r in b.to_pylist()]
        assert len(found) <= most
        assert set(found) == {(hashlib.sha256(t).digest(), t) for t in (b"same text", b"other", b"")}
