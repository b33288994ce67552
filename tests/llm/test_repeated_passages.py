"""Repeated passages against a look-up of every 50-byte string in Python."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np

from cartrec.llm import repeated_passages
from cartrec.llm.repeated_passages import common_prefixes, remove_repeated, suffix_array


def plain(rows):
    """(doc_id, bytes, removed bytes, removed runs, digest) by the rule."""
    holder = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - 49) if i is not None else ():
            holder[t[p : p + 50]] = min(i, holder.get(t[p : p + 50], i))
    found = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - 49) if i is not None else ():
            if holder[t[p : p + 50]] < i:
                gone[p : p + 50] = True
        rest = bytes(b for b, g in zip(t, gone) if not g)
        found.append((i, len(t), len(t) - len(rest), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(rest).hexdigest()))
    return sorted(found, key=repr)


def found(df):
    return sorted((tuple(r)[:5] for r in df.collect()), key=repr)


def test_suffixes_and_common_prefixes():
    rng = np.random.default_rng(1)
    for data in (rng.integers(0, 2, 3000), np.zeros(500), np.tile(rng.integers(0, 256, 60), 20), np.zeros(1), np.arange(256)):
        text = data.astype(np.uint8).tobytes()
        order = suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        suffixes = [text[i : i + 50] for i in order]
        shared = [len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
        assert common_prefixes(np.frombuffer(text, np.uint8), order).tolist() == [0, *shared]


def test_parts_removed_equal_the_rule(spark):
    rng = random.Random(2)
    passages = ["".join(rng.choice("abcdé \n") for _ in range(rng.choice([49, 50, 51, 200]))) for _ in range(6)] + ["z" * 120, "ab" * 90]
    rows = [(0, None), (1, ""), (2, "z" * 49), (None, passages[3]), (5, passages[3]), (5, passages[3]), (5, passages[3] + "x")]
    for i in range(10, 120):
        rows.append((i, "".join(rng.choice([*passages, "".join(rng.choice("xyz") for _ in range(30))]) for _ in range(rng.randrange(5)))))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    assert found(remove_repeated(docs)) == plain(rows)
    assert remove_repeated(docs.limit(0)).count() == 0


def test_very_long_runs(spark):
    """One letter for longer than a shard holds."""
    rows = [(1, "y" + "z" * 70), (2, "z" * 3_000_000 + "end"), (3, "x" * 60), (4, "z" * 2_500_000)]
    gone = {r.doc_id: (r.n_removed, r.n_spans) for r in remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert gone == {1: (0, 0), 2: (3_000_000, 1), 3: (0, 0), 4: (2_500_000, 1)}


def test_common_anchors_are_split_by_content():
    rng = random.Random(4)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(60)).encode()
    texts = [bytes(rng.choices(b"abcdefgh ", k=80)) + passage + bytes(rng.choices(b"abcdefgh ", k=80)) for _ in range(50)]
    common = np.unique(np.concatenate([repeated_passages.anchors(t) for t in texts[:25]]))
    anchor_of = {}
    for t in texts:
        plain, split = repeated_passages.anchors(t), repeated_passages.anchors(t, common)
        assert ((plain == split) == ~np.isin(plain, common)).all()
        for i, anchor in enumerate(split.tolist()):
            assert anchor_of.setdefault(t[i : i + 50], anchor) == anchor
    assert len(set(anchor_of.values())) > len(common)


def test_an_anchor_over_many_shards(monkeypatch):
    """One anchor's text spread over many small shards."""
    import pyarrow as pa

    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 400)
    rng = random.Random(3)
    rows = [(7, i, 0, 0, 0, bytes(rng.choice(b"ab") for _ in range(rng.choice([0, 3]))) + b"m" * 55 + bytes([97 + i % 5])) for i in range(200)]
    batch = pa.record_batch([pa.array(c) for c in zip(*rows)], names=["anchor", "doc_id", "text_no", "start", "stop", "part"])
    gone = {i: np.zeros(70, bool) for i in range(200)}
    for out in repeated_passages._repeated_parts(iter([batch])):
        for r in out.to_pylist():
            gone[r["doc_id"]][r["start"] : r["stop"]] = True
    want = plain([(r[1], r[5].decode()) for r in rows])
    assert sorted((i, int(g.sum())) for i, g in gone.items()) == sorted((w[0], w[2]) for w in want)


def test_table_of_documents(spark, sf_small, odd_dir, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COMMON_DOCUMENTS", 5)
    for sf, most in ((sf_small, None), (odd_dir, 150)):
        docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").orderBy("doc_id", "text")
        rows = [tuple(r) for r in (docs.limit(most) if most else docs).collect()]
        assert found(remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"))) == plain(rows)
