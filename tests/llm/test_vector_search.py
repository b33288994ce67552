"""Nearest vectors against a plain search in Python."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cartrec.llm import jobs
from cartrec.llm.vector_search import nearest


def plain(rows, k):
    """All queries against all rows, one by one."""
    whole = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for n, (q, a) in enumerate(whole):
        if q % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for m, (i, b) in enumerate(whole) if m != n)
            found += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(found)


def test_odd_vectors(spark):
    rows = [(i, [float(i % 7), -0.3, i / 9]) for i in range(230)]
    rows += [(50, [1.0, 2.0, 3.0]), (100, None), (None, [9.0]), (3, [float("nan"), 1.0, 1.0]), (4, [None, 9.0]), (5, [math.inf]), (150, []), (7, [0.0, 80.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    got = sorted(map(tuple, nearest(df, F.col("vec_id") % 50 == 0).collect()))
    assert got == plain(rows, 5)
    assert nearest(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert nearest(df.filter("vec_id = 50").limit(1), F.col("vec_id") % 50 == 0).count() == 0


def test_table_of_embeddings(spark, sf_mid):
    rows = [tuple(r)[:2] for r in spark.read.parquet(f"{sf_mid}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, jobs.nearest_vectors_job(spark, sf_mid).collect())) == plain(rows, 5)
