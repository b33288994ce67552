"""Document jobs without a SQL statement, checked against plain Python."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from cartrec.plans import document_jobs
from cartrec.sources import documents as docs

_BARE_KEY = re.compile(r"([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:")


def strict(doc: str) -> dict:
    """Relaxed JSON of the people documents (bare keys, single-quoted
    strings without quotes inside) as a Python dict."""
    return json.loads(_BARE_KEY.sub(r'\1"\2":', doc).replace("'", '"'))


def people(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/doc_collections.parquet").where("collection = 'people'").collect()
    return {r.doc_id: strict(r.doc) for r in rows}


def test_infer_matches_python_json(spark, sf_mid):
    want = people(spark, sf_mid)
    fields = sorted({k for d in want.values() for k in d})
    got = document_jobs.collection_infer_job(spark, sf_mid)
    assert sorted(got.columns) == fields
    as_rows = sorted(json.dumps([d.get(f) for f in fields], ensure_ascii=False) for d in want.values())
    got_rows = sorted(json.dumps([r[f] for f in fields], ensure_ascii=False) for r in got.collect())
    assert got_rows == as_rows


def test_built_documents_parse_back(spark, sf_mid):
    want = people(spark, sf_mid)
    built = document_jobs.document_build_job(spark, sf_mid).collect()
    assert len(built) == len(want)
    for r in built:
        parsed = json.loads(r.doc)
        src = want[r.doc_id]
        expect = {k: src[k] for k in ("name", "age") if src.get(k) is not None}
        assert parsed == expect
        assert list(parsed) == [k for k in ("name", "age") if k in parsed]
        assert ": " not in r.doc and ", " not in r.doc.replace(src.get("name") or "", "")


def test_typed_read_ignores_other_fields(spark, sf_mid):
    typed = document_jobs.collection_typed_read_job(spark, sf_mid)
    assert typed.columns == ["name", "age"]
    assert typed.where(F.col("age").isNull()).count() == sum(
        1 for d in people(spark, sf_mid).values() if d.get("age") is None
    )


def test_loads_into_a_lasting_store_add_up(spark, sf_small, scratch):
    store = docs.open_store(scratch)
    for run in (1, 2):
        counts = {r.collection: (r.docs, r.above) for r in document_jobs.number_collections_load_job(spark, sf_small, store=store).collect()}
        assert counts == {"test": (10 * run, 5 * run), "spark": (0, 0)}


def test_texts_with_breaks_and_leading_space_come_back_as_stored(spark, scratch):
    store = docs.open_store(scratch)
    texts = ['  {"a": 1}', '\n{\n "a": 2,\r\n "_id": "own"}\n', "{ }", " { }"]
    docs.append_collection(spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "doc_id string, doc string"), store, "01")
    assert sorted((r.doc_id, r.doc) for r in docs.read_collection(spark, store, "01").collect()) == [(str(i), t) for i, t in enumerate(texts)]
    assert sorted(r.a or 0 for r in docs.read_collection_typed(spark, store, "01", "a int").collect()) == [0, 0, 1, 2]
    assert [tuple(r) for r in docs.count_documents(spark, store).collect()] == [("01", 4)]
    assert docs.read_collection(spark, store, "absent").count() == 0
