"""Document quality by the votes of similar labelled documents.

The counts of character-kind runs of a bounded labelled sample span a small
latent-semantic space.  Every document is placed in it and compared with every
sample document, block by block; the nearest ones vote with their labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartrec.llm.features import SHAPE_DIMS, held_out, shape_fourgrams, training_counts

SAMPLE_PER_LABEL = 1_000  # labelled documents kept for each of the two labels
LATENT_DIMS = 64
NEIGHBOURS = 15
SHARPNESS = 4  # power of the cosine by which a neighbour's vote counts
BLOCK_ROWS = 256


def _unit_rows(rows: np.ndarray) -> np.ndarray:
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    return rows


@dataclass
class QualityModel:
    """Term weights, the latent space's axes, and the labelled vectors."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    shares: np.ndarray
    prior: float

    def place(self, counts: np.ndarray) -> np.ndarray:
        return _unit_rows((np.log1p(counts) * self.weights) @ self.axes)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest labelled vectors;
        the overall share where nothing is similar, as for empty texts."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        cosines = self.place(counts) @ self.vectors.T
        near = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        votes = np.maximum(np.take_along_axis(cosines, nearest, 1), 0) ** SHARPNESS * self.shares[nearest]
        total = votes.sum(axis=1)
        good = (votes * self.labels[nearest]).sum(axis=1)
        return np.where(total > 1e-6, good / np.maximum(total, 1e-6), self.prior)


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality), leaving out the held-out fifth.

    A document labelled more than once counts with its mean label, rounded.
    The sample holds as many documents of the rarer label as there are up to
    the bound; votes are weighted back to the labels' shares in the table.
    """
    known = (
        labels.filter(~held_out(F.col("doc_id"))).groupBy("doc_id")
        .agg(F.round(F.avg("quality")).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
    )
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    prior = sizes.get(1, 0) / max(1, sum(sizes.values())) if sizes else 0.5
    counts, found = training_counts(docs, known, shape_fourgrams, per_label)
    if not len(found):
        empty = np.zeros(0, np.float32)
        return QualityModel(empty, empty, empty, empty, empty, prior)
    good = (found == "1").astype(np.float32)
    share = np.array([sizes.get(k, 0) / max(1, (good == k).sum()) for k in (0, 1)], np.float32)
    seen = np.count_nonzero(counts, axis=0) / len(counts)
    weights = np.log(1 / np.maximum(seen, 1e-3)).astype(np.float32)
    # The sample's table of terms is the largest thing the driver holds, so it
    # is weighted in place.
    terms = np.log1p(counts, out=counts)
    terms *= weights
    _unit_rows(terms)
    values, vectors = np.linalg.eigh(terms @ terms.T)
    top = np.argsort(values)[::-1][:LATENT_DIMS]
    top = top[values[top] > 1e-6 * max(values.max(), 1e-9)]
    axes = (terms.T @ vectors[:, top]) / np.sqrt(values[top])
    return QualityModel(weights, axes, _unit_rows(terms @ axes), good, share[good.astype(int)], prior)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1; all rows and columns stay.

    NULL text counts as empty; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = pa.schema([("quality_score", pa.float64())])
    columns = [c for c in docs.columns if c != "quality_score"]
    schema = docs.select(*columns).withColumn("quality_score", F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                counts = np.zeros((block.num_rows, SHAPE_DIMS), np.float32)
                for i, t in enumerate(block["text"]):
                    counts[i] = shape_fourgrams(t.as_py() or "")
                found = pa.array(np.clip(shared.value.scores(counts), 0, 1).astype(float), text.field(0).type)
                yield pa.RecordBatch.from_arrays([*block.columns, found], names=[*columns, "quality_score"])

    return docs.select(*columns).mapInArrow(scored, schema)
