"""Exact duplicates between a new batch of documents and a stored snapshot.

Texts are equal when they differ at most in the case of A-Z.  Only digests
move between tasks.  A snapshot never changes, so each range of its digests
has a static filter; digests of the batch that the filter rejects are new
without a lookup, the others are looked up exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartrec.llm import fuse_filter
from cartrec.llm.text import in_parts, keyed, record_batch, stored, utf8

FILTER_KEYS = 100_000
SEEN_BYTES = 32 << 20


def _digests(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, in_batch and the SHA-256 of the text with A-Z
    lower-cased."""
    arrow = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("in_batch", pa.bool_()), ("digest", pa.binary())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "text"):
            hashes = [hashlib.sha256(t.lower()).digest() for t in utf8(batch["text"])]
            yield record_batch(arrow, [*batch.columns[1:], hashes])

    columns = ["text", F.col("doc_id").cast("long"), "text_key", "in_batch"]
    return docs.select(*columns).mapInArrow(digest, "doc_id long, text_key long, in_batch boolean, digest binary")


def _folded_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests with their lower-cased texts.

    A text equal in every byte to one this task has passed on is left out, so
    that few copies of a very common text meet in the task that compares them.
    At most ``SEEN_BYTES`` of texts are remembered at a time.
    """
    arrow = pa.schema([("digest", pa.binary()), ("folded", pa.binary())])
    seen: dict[bytes, bytes] = {}
    size = 0
    for batch in in_parts(batches, "text"):
        rows = []
        for text in utf8(batch["text"]):
            folded = text.lower()
            digest = hashlib.sha256(folded).digest()
            if seen.get(digest) == folded:
                continue
            rows.append((digest, folded))
            if size + len(folded) > SEEN_BYTES:
                seen, size = {}, 0
            seen[digest] = folded
            size += len(folded)
        if rows:
            yield record_batch(arrow, zip(*rows))


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)


def _snapshot_filter(rows: pd.DataFrame) -> pd.DataFrame:
    keys = np.unique(_keys(rows["digest"]))
    return pd.DataFrame({"bucket": rows["bucket"][:1], "filter": [fuse_filter.build(keys)]})


def _screen(batch: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    known = np.zeros(len(batch), bool)
    if len(filters) and len(batch):
        known = fuse_filter.may_contain(filters["filter"][0], _keys(batch["digest"]))
    return batch.assign(maybe_stored=known)


def duplicate_groups(docs: DataFrame, in_batch: Column) -> DataFrame:
    """For each row the group of equal texts it belongs to.

    ``in_batch`` is true for newly arrived rows, false for those of the stored
    snapshot.  Of equal texts the row with the largest doc_id stays; of rows
    that repeat that doc_id too, one stays.  NULL text equals empty text, NULL
    doc_ids rank lowest, and an empty table gives no rows.  Columns: doc_id,
    keep_id, group_size, kept, text_sha256, text_key.
    """
    rows = _digests(keyed(docs.select("doc_id", "text")).withColumn("in_batch", F.coalesce(in_batch, F.lit(True))))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "text-digests")
    buckets = max(1, rows.count() // FILTER_KEYS)
    groups = (
        rows.groupBy("in_batch", "digest")
        .agg(F.count("*").alias("n"), F.max(F.struct("doc_id", "row")).alias("keep"))
        .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
    )
    groups = stored(groups, "digest-groups")
    snapshot, batch = groups.filter(~F.col("in_batch")), groups.filter("in_batch")

    filters = snapshot.groupBy("bucket").applyInPandas(_snapshot_filter, "bucket long, filter binary")
    flat = batch.select("bucket", "digest", "n", F.col("keep.doc_id").alias("doc_id"), F.col("keep.row").alias("row"))
    screened = flat.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(
        _screen, "bucket long, digest binary, n long, doc_id long, row long, maybe_stored boolean"
    )
    found = (
        screened.filter("maybe_stored").select("digest", "n", F.struct("doc_id", "row").alias("keep"))
        .join(snapshot.select("digest", F.col("n").alias("m"), F.col("keep").alias("old")), "digest")
        .select("digest", (F.col("n") + F.col("m")).alias("n"), F.greatest("keep", "old").alias("keep"))
    )
    within = groups.filter("n > 1").select("digest", "n", "keep")
    repeated = found.unionByName(within.join(found.select("digest"), "digest", "left_anti"))
    repeated = stored(repeated, "repeated-digests")

    # Equal digests are confirmed on the bytes themselves.  Repeated digests
    # grow with the table, so this join is a shuffled one at every size.
    folded = docs.select("text").mapInArrow(_folded_texts, "digest binary, folded binary").join(repeated.select("digest").hint("merge"), "digest", "left_semi")
    differing = folded.groupBy("digest").agg((F.min("folded") == F.max("folded")).alias("same")).filter(~F.col("same"))
    if differing.limit(1).count():
        raise ValueError("two different texts share a SHA-256 digest")

    return rows.join(repeated, "digest", "left").select(
        "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def newer_half(docs: DataFrame) -> Column:
    """True for rows in the upper half of the table's range of doc_ids, which
    stand for the latest arrivals where a table does not say which they are."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return F.col("doc_id") > F.lit(((low or 0) + (high or 0)) // 2)
