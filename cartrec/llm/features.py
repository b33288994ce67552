"""Fixed-length n-gram counts of whole texts, for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartrec.llm.text import record_batch
from cartrec.session import join_dimension

LETTER_DIMS = 4096
SHAPE_DIMS = 4096

# Letters keep their identity, all else is one separator.
_LETTER = np.zeros(256, np.uint32)
_LETTER[0x61:0x7B] = np.arange(1, 27)
_LETTER[0x80:] = 27 + np.arange(128) % 64

# Kinds of characters: lower case and non-ASCII, upper case, digit, blank,
# line end, sentence punctuation, bar, other.
_KIND = np.full(256, 7, np.uint32)
for _kind, _bytes in enumerate([[*range(0x61, 0x7B), *range(0x80, 0x100)], range(0x41, 0x5B), range(0x30, 0x3A), [0x20, 0x09], [0x0A, 0x0D], b".,;:'?-", b"|"]):
    _KIND[list(_bytes)] = _kind


def letter_trigrams(text: str) -> np.ndarray:
    """Counts of three-character runs that hold a letter, hashed."""
    codes = _LETTER[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    runs = codes[:-2] << 14 | codes[1:-1] << 7 | codes[2:]
    return np.bincount((runs[runs > 0] * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=LETTER_DIMS)


def shape_fourgrams(text: str) -> np.ndarray:
    """Counts of four-character runs by the kinds of their characters."""
    codes = _KIND[np.frombuffer(f"\n{text}\n\n".encode(), np.uint8)]
    return np.bincount(codes[:-3] << 9 | codes[1:-2] << 6 | codes[2:-1] << 3 | codes[3:], minlength=SHAPE_DIMS)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no classifier learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def label_sample(labels: DataFrame, per_label: int) -> DataFrame:
    """Of each label the ``per_label`` rows (doc_id, label) with the smallest
    hash of doc_id, so the sample does not depend on order or partitions.

    Only rows below a hash bound that leaves a few more than needed are ranked,
    however many carry one label.
    """
    known = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    share = (per_label + 8 * per_label**0.5 + 8) / F.col("size")
    low = join_dimension(known, known.groupBy("label").agg(F.count("*").alias("size")), ["label"]).filter(
        F.xxhash64("doc_id").cast("double") <= (2 * share - 1) * float(1 << 63)
    )
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    return low.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_label).select("doc_id", "label")


def training_counts(
    docs: DataFrame, labels: DataFrame, counts: Callable[[str], np.ndarray], per_label: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count vectors and labels of a bounded training sample.

    ``labels`` (doc_id, label) are the rows that may be learned from; see
    ``label_sample`` for those taken.
    """
    sample = label_sample(labels, per_label)
    arrow = pa.schema([("doc_id", pa.string()), ("label", pa.string()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.minimum(counts(t.as_py() or ""), 65535).astype("<u2").tobytes() for t in batch["text"]]
            yield record_batch(arrow, [batch["doc_id"], batch["label"], rows])

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select(F.col("doc_id").cast("string"), F.col("label").cast("string"), "text")
        .mapInArrow(count, "doc_id string, label string, counts binary")
        .groupBy("doc_id").agg(F.min(F.struct("label", "counts")).alias("row"))
        .select("row.*").toPandas().sort_values(["label", "counts"])
    )
    width = len(rows["counts"].iloc[0]) // 2 if len(rows) else 0
    counted = np.zeros((len(rows), width), np.float32)
    for i, c in enumerate(rows["counts"]):
        counted[i] = np.frombuffer(c, "<u2")
    return counted, rows["label"].to_numpy(object)
