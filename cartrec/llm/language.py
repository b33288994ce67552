"""Language of documents by error-correcting output codes.

Each language has a codeword.  One linear n-gram classifier for each position
predicts that bit, and a text gets the language whose codeword loses least,
so single wrong bits are corrected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartrec.llm.features import LETTER_DIMS, held_out, letter_trigrams, training_counts
from cartrec.llm.text import record_batch

SAMPLE_PER_LANGUAGE = 400  # labelled documents learned from for each language
MIN_CODE_BITS = 15
RIDGE = 0.3
SHARPNESS = 6.0
AMBIGUOUS_MARGIN = 0.2  # least lead of the best language's score over the next
BLOCK_ROWS = 256
UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """Rows of +1 and -1, one for each language, far apart from each other.

    Up to five languages get every way to split them in two; more get the best
    of several fixed pseudo-random codes of a length that grows slowly.
    """
    if languages <= 5:
        splits = np.arange(1, max(2, 1 << max(0, languages - 1)))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(11)
    bits = max(MIN_CODE_BITS, int(10 * np.log2(languages)))
    codes = [rng.choice([-1, 1], (languages, bits)) for _ in range(200)]
    return max(codes, key=lambda c: -(c @ c.T - np.eye(languages) * 2 * bits).max())


def _normal(counts: np.ndarray) -> np.ndarray:
    terms = np.sqrt(counts)
    return terms / np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """The learned languages, their codewords, and one classifier per bit."""

    languages: list[str]
    codes: np.ndarray
    classifiers: np.ndarray
    reliability: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """A row for each text with a score for each language, summing to 1."""
        margins = _normal(counts) @ self.classifiers[:-1] + self.classifiers[-1]
        losses = np.maximum(0, 1 - margins[:, None, :] * self.codes) @ self.reliability
        odds = np.exp(-SHARPNESS * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from text and lang of ``docs``, leaving out the held-out fifth."""
    known = docs.filter(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("lang").alias("label"))
    counts, found = training_counts(docs, known, letter_trigrams, per_language)
    languages = sorted(set(found))
    codes = codewords(len(languages))
    if not languages:
        return LanguageModel([], codes, np.zeros((LETTER_DIMS + 1, codes.shape[1]), np.float32), np.zeros(codes.shape[1]))
    target = codes[np.searchsorted(languages, found)].astype(np.float32)
    terms = np.hstack([_normal(counts), np.ones((len(found), 1), np.float32)])
    each = np.array([1 / (found == x).sum() for x in languages], np.float32)[np.searchsorted(languages, found)]
    weight = np.sqrt(each * len(found) / len(languages))[:, None]
    rows = terms * weight
    # Ridge regression through the sample's own products, of bounded size.
    dual = np.linalg.solve(rows @ rows.T + RIDGE * np.eye(len(rows), dtype=np.float32), target * weight)
    classifiers = (rows.T @ dual).astype(np.float32)
    right = ((terms @ classifiers) * target > 0).mean(axis=0)
    return LanguageModel(languages, codes, classifiers, right / right.sum())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every document.

    ``und`` with score 0 for texts that are NULL or hold no letter, or if no
    language was learned.  Columns: doc_id, lang_pred, score (0 to 1) and
    ``ambiguous``, true where the second-best language comes close.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    arrow = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                counts = np.zeros((block.num_rows, LETTER_DIMS), np.float32)
                for i, t in enumerate(block["text"]):
                    counts[i] = letter_trigrams(t.as_py() or "")
                readable = np.array(block["has_letter"].to_pylist(), bool)
                if len(names) == 1:
                    readable[:] = False
                    scores = np.zeros((len(counts), 1))
                else:
                    scores = shared.value.scores(counts)
                best = scores.argmax(axis=1)
                ranked = np.sort(np.pad(scores, ((0, 0), (1, 0))), axis=1)
                lead = ranked[:, -1] - ranked[:, -2]
                yield record_batch(arrow, [
                    block["doc_id"], names[np.where(readable, best, -1)], np.where(readable, ranked[:, -1], 0.0).clip(0, 1),
                    ~readable | (lead < AMBIGUOUS_MARGIN),
                ])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(identified, "doc_id long, lang_pred string, score double, ambiguous boolean")
