"""Ranked search against a plain scorer in Python."""

from __future__ import annotations

import math
import re
from collections import Counter

from cartrec.llm import jobs, text_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return Counter(TERM.findall(lower))


def plain(docs, items, k=10):
    """Every document scored for every item."""
    held = [(i, split(t)) for i, t in docs]
    n = sum(1 for _, c in held if c)
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in split(text)}
        scores = []
        for doc_id, c in held:
            m = 10 + 90 * sum(c.values()) * n // total if total else 0
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item_id, r + 1, s[3], -s[0]) for r, s in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


def test_table_of_documents(spark, sf_mid):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf_mid}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, jobs.ranked_documents_job(spark, sf_mid).collect()), key=str) == plain(docs, items)


def test_ties_repeats_and_odd_rows(spark):
    docs = [(i, f"the cat {'sat ' * (i % 4)}on mat {i % 6}") for i in range(60)]
    docs += [(7, docs[7][1])] * 3 + [(None, "cat sat"), (61, None), (62, ""), (63, " .,- "), (64, "Ünï cat's CAT"), (65, "sat cat " * 60_000), (66, "only this")]
    items = [(0, "The CAT sat"), (1, "only once"), (2, None), (3, "..."), (4, "nowhere"), (0, "Ünï mat 5"), (None, "cat cat cat")]
    as_table = lambda rows, name: spark.createDataFrame([(*r, "x") for r in rows], f"{name} long, text string, score string")
    got = text_search.search(as_table(docs, "doc_id"), as_table(items, "item_id")).collect()
    assert sorted(map(tuple, got), key=str) == plain(docs, items)
    for some_docs, some_items in (([], items), (docs, []), ([], []), ([(1, None)], items), (docs, [(4, "nowhere")])):
        assert text_search.search(as_table(some_docs, "doc_id"), as_table(some_items, "item_id")).count() == 0


def test_queries_in_several_groups(spark, sf_small, monkeypatch):
    docs, items = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "benchmark"))
    whole = sorted(map(tuple, text_search.search(docs, items, 3).collect()))
    monkeypatch.setattr(text_search, "POSTINGS_AT_ONCE", 600)
    assert sorted(map(tuple, text_search.search(docs, items, 3).collect())) == whole
