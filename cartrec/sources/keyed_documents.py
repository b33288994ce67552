"""Lasting collections with one document per key, updated by later runs.

Every update writes its documents to a folder of their own and then names that
folder in a one-row commit.  Readers take the committed folders only and, for
each key, the document of the latest one, so an update that stops midway leaves
the collection as it was.  Now and then an update writes all documents again,
and readers start from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrec.session import read_if_present
from cartrec.sources.documents import DocumentStore

COMMIT_SCHEMA = "version bigint, folder string, complete boolean"

# Updates after which all documents are written together.
MERGE_EVERY = 30


def _commits(spark: SparkSession, store: DocumentStore, name: str) -> list:
    """The commits that readers need, oldest first."""
    rows = read_if_present(spark, f"{store.path(name)}/_commits", schema=COMMIT_SCHEMA).orderBy("version").collect()
    start = max((i for i, r in enumerate(rows) if r.complete), default=0)
    return rows[start:]


def read_keyed(spark: SparkSession, store: DocumentStore, name: str, schema: str, key: str) -> DataFrame:
    """The current document of every ``key``, with the fields of ``schema``; no
    rows if the collection does not exist."""
    found = spark.createDataFrame([], f"{schema}, version bigint")
    for commit in _commits(spark, store, name):
        rows = spark.read.schema(schema).json(f"{store.path(name)}/_batches/{commit.folder}")
        found = found.unionByName(rows.withColumn("version", F.lit(commit.version)))
    latest = found.groupBy(key).agg(F.max_by(F.struct(*found.columns), "version").alias("doc"))
    return latest.select("doc.*").drop("version")


def upsert_documents(docs: DataFrame, store: DocumentStore, name: str, schema: str, key: str) -> None:
    """Replace the documents of the keys in ``docs`` (one row each) and keep all
    others; the collection is created if absent.  One run at a time may update
    a collection."""
    spark = docs.sparkSession
    commits = _commits(spark, store, name)
    complete = len(commits) >= MERGE_EVERY
    if complete:
        kept = read_keyed(spark, store, name, schema, key).join(docs.select(key), key, "left_anti")
        docs = docs.unionByName(kept.select(docs.columns))
    version = commits[-1].version + 1 if commits else 1
    folder = f"{version}-{uuid.uuid4().hex[:12]}"
    docs.write.mode("errorifexists").json(f"{store.path(name)}/_batches/{folder}")
    commit = spark.createDataFrame([(version, folder, complete or not commits)], COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{store.path(name)}/_commits")
