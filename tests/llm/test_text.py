"""Parts of batches, in which tasks go through texts."""

from __future__ import annotations

import pyarrow as pa

from cartrec.llm.exact_duplicates import _folded_texts
from cartrec.llm.text import in_parts, keyed, only_rows


def test_parts_keep_all_rows_in_order():
    texts = ["a" * 40, None, "", "b" * 500, "é" * 30, "c", "d" * 99]
    batch = pa.record_batch({"i": range(7), "text": texts, "ids": [[1] * len(t) if t else None for t in texts]})
    for column in ("text", "ids"):
        parts = [*in_parts([batch, batch.slice(2), batch.slice(0, 0)], column, 100)]
        assert [i for p in parts for i in p["i"].to_pylist()] == [*range(7), *range(2, 7)]
        assert all(p.num_rows == 1 or sum(len(t.encode()) for t in p["text"].to_pylist() if t) <= 100 for p in parts) or column == "ids"
        assert max(p.num_rows for p in parts) > 1


def test_large_batches_are_answered_in_small_parts():
    """A task never holds the results of a whole batch of long texts."""
    batch = pa.record_batch({"text": [f"{i} " + "long " * 2_000 for i in range(1_000)]})
    sizes = [b.nbytes for b in _folded_texts(iter([batch]))]
    assert len(sizes) > 5 and max(sizes) < 2 << 20


def test_chosen_rows_are_dealt_out_once(spark):
    """Texts move once to find the chosen rows, and repeated rows and missing
    ids are told apart where they then are."""
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "a"), (0, "a"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    chosen = keyed(docs.filter("doc_id is null or text is null or text = 'b'"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = only_rows(docs, chosen)
        assert found.columns == docs.columns
        assert sorted(map(repr, map(tuple, found.collect()))) == ["(1, 'b')", "(2, None)", "(None, 'a')"]
        plan = only_rows(docs, chosen)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2
