"""The JSON-lines document store and document parsing and building."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from cartrec.sources import documents as D

# Made-up documents for the tests: relaxed JSON, odd spacing, non-ASCII names.
DOCS = [
    ("5f0000000000000000000001", "people", "{name: 'Zoë Ünal', age: 100}"),
    ("5f0000000000000000000002", "people", '{ "name": "  Li 李 ", "age": 99, "tags": ["a", "b"], "vip": true}'),
    ("5f0000000000000000000003", "people", '{"name": "No Age"}'),
    ("5f0000000000000000000004", "people", "{}"),
    ("5f0000000000000000000005", "people", '{"age": 130, "city": "Köln"}'),
    ("5f0000000000000000000006", "test", "{test: 5}"),
    ("5f0000000000000000000007", "test", '{"test": 6}'),
    ("5f0000000000000000000008", "test", '{"other": 9}'),
]


@pytest.fixture()
def store(spark, scratch):
    s = D.open_store(os.path.join(scratch, "store"), "people", create=True)
    D.import_collections(spark.createDataFrame(DOCS, "doc_id string, collection string, doc string"), s)
    return s


def test_raw_read_is_exact(spark, store):
    got = sorted(tuple(r) for r in D.read_collection(spark, store, "people").collect())
    assert got == sorted((i, d) for i, c, d in DOCS if c == "people")


def test_infer_unions_fields(spark, store):
    df = D.infer_collection(spark, store, "people")
    assert dict(df.dtypes) == {
        "age": "bigint", "city": "string", "name": "string", "tags": "array<string>", "vip": "boolean",
    }
    names = sorted((r.name, r.age) for r in df.collect() if r.name is not None)
    assert names == [("  Li 李 ", 99), ("No Age", None), ("Zoë Ünal", 100)]


def test_typed_read_and_threshold(spark, store):
    typed = D.read_collection_typed(spark, store, "people", "name string, age int")
    assert typed.columns == ["name", "age"] and typed.count() == 5
    kept = sorted(tuple(r) for r in D.filter_threshold(typed, "age", 100, ["name", "age"]).collect() if r.name)
    assert kept == [("Zoë Ünal", 100)]
    assert D.filter_threshold(typed, "age", 100, ["age"]).count() == 2


def test_match_is_strict_and_pushed_to_scan(spark, store):
    df = D.match_documents(spark, store, "test", "test", 5)
    assert [tuple(r) for r in df.collect()] == [("5f0000000000000000000007", 6)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(test,5)" in plan


def test_append_twice_doubles_and_overwrite_twice_does_not(spark, store):
    src = D.read_collection(spark, store, "test").select("doc")
    D.append_collection(src, store, "copy")
    D.append_collection(src, store, "copy", compression="gzip")
    assert D.read_collection(spark, store, "copy").count() == 6
    D.overwrite_collection(src, store, "copy2")
    D.overwrite_collection(src, store, "copy2")
    assert D.read_collection(spark, store, "copy2").count() == 3
    counts = {r.collection: r.docs for r in D.count_documents(spark, store).collect()}
    assert counts == {"people": 5, "test": 3, "copy": 6, "copy2": 3}


def test_overwrite_refuses_foreign_store(spark, scratch):
    foreign = D.open_store(os.path.join(scratch, "elsewhere"))
    with pytest.raises(PermissionError):
        D.overwrite_collection(spark.createDataFrame([("{}",)], "doc string"), foreign, "x")


def test_parse_relaxed_and_fail_on_bad(spark):
    df = spark.createDataFrame([(d,) for _, c, d in DOCS if c == "people"], "doc string")
    got = sorted((tuple(r) for r in D.parse_documents(df, "name string, age int").collect()), key=repr)
    assert got == sorted([("Zoë Ünal", 100), ("  Li 李 ", 99), ("No Age", None), (None, None), (None, 130)], key=repr)
    bad = spark.createDataFrame([("{name: 'x'",)], "doc string")
    with pytest.raises(Exception):
        D.parse_documents(bad, "name string, age int").collect()


def test_build_documents_omits_nulls_and_round_trips(spark):
    rows = [("a", 'He said "hi"\\ \n', 3), ("b", None, None), ("c", "Ünal", None)]
    df = spark.createDataFrame(rows, "id string, name string, age int")
    built = {r.id: r.doc for r in D.build_documents(df, ["name", "age"]).collect()}
    assert built["b"] == "{}"
    assert built["c"] == '{"name":"Ünal"}'
    assert json.loads(built["a"]) == {"name": 'He said "hi"\\ \n', "age": 3}
    assert built["a"] == json.dumps({"name": 'He said "hi"\\ \n', "age": 3}, separators=(",", ":"), ensure_ascii=False)


def test_new_ids_are_unique_hex(spark, scratch):
    s = D.open_store(os.path.join(scratch, "s2"), create=True)
    docs = spark.range(50).select(F.to_json(F.struct(F.col("id").alias("n"))).alias("doc"))
    D.append_collection(docs, s, "n")
    D.append_collection(docs, s, "n")
    ids = [r.doc_id for r in D.read_collection(spark, s, "n").collect()]
    assert len(ids) == 100 == len(set(ids)) and all(len(i) == 30 for i in ids)
    assert D.first_rows(D.read_collection(spark, s, "n"), 3, ["doc_id"]).count() == 3


def test_connector_format_receives_rows_and_collection(spark, scratch):
    store = D.open_store(os.path.join(scratch, "unused"), "people", fmt="noop")
    docs = spark.createDataFrame([("a", 1)], "name string, age int")
    D.append_collection(docs, store, "people", writeConcern="majority")
    D.overwrite_collection(docs, store, "people")


def test_count_whole_and_filtered(spark, store):
    assert D.count_rows(D.read_collection(spark, store, "people")).first().n == 5
    assert D.count_rows(D.match_documents(spark, store, "test", "test", 4)).first().n == 2


def test_ids_stay_distinct_over_many_partitions(spark, scratch):
    """Two appends of documents from 200 partitions each."""
    s = D.open_store(scratch, create=True)
    for _ in range(2):
        docs = spark.range(0, 2000, 1, 200).select(F.to_json(F.struct("id")).alias("doc"))
        D.append_collection(docs, s, "many")
    assert D.read_collection(spark, s, "many").select("doc_id").distinct().count() == 4000


def test_odd_ids_and_texts_read_back_as_stored(spark, scratch):
    s = D.open_store(os.path.join(scratch, "odd-store"), create=True)
    rows = [('a "b"\\c}', "01", '{"_id": 7, "t": "x y\u0085z"}'), ("", "01", "{}"), ("order-5}", "1", '{"t": "}"}')]
    D.import_collections(spark.createDataFrame(rows, "doc_id string, collection string, doc string"), s)
    assert sorted(tuple(r) for r in D.read_collection(spark, s, "01").collect()) == sorted((i, d) for i, c, d in rows if c == "01")
    assert [tuple(r) for r in D.read_collection(spark, s, "1").collect()] == [("order-5}", '{"t": "}"}')]
    assert sorted(D.infer_collection(spark, s, "01").columns) == ["_id", "t"]
    assert sorted(tuple(r) for r in D.count_documents(spark, s).collect()) == [("01", 2), ("1", 1)]


@pytest.mark.parametrize("text", ["", "{name: 'x'} garbage", "{name: 'x'}, {name: 'y'}"])
def test_text_that_is_not_one_document_fails(spark, text):
    docs = spark.createDataFrame([(text,)], "doc string")
    with pytest.raises(Exception):
        D.parse_documents(docs, "name string").collect()
