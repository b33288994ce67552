"""Exact nearest vectors by inner product, for a set of query rows.

Queries and candidates meet block by block.  In each pair of blocks every
term's postings are scattered, weighted by the queries' terms, into a dense
array of scores; the best of each pair are merged for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartrec.llm.text import record_batch, stored

CANDIDATE_ROWS = 2_048
QUERY_ROWS = 512

_BLOCK = "ids binary, places binary, width int, terms binary"
_BLOCK_ARROW = pa.schema([("ids", pa.binary()), ("places", pa.binary()), ("width", pa.int32()), ("terms", pa.binary())])
_FOUND = "query_place long, query_id long, vec_id long, score long"
_FOUND_ARROW = pa.schema([(n.split()[0], pa.int64()) for n in _FOUND.split(", ")])


def whole_terms(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component, or NULL if the vector or one of its
    components is NULL or not finite."""
    infinity = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < infinity))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(size: int):
    """Packs rows (vec_id, place, terms) into blocks of at most ``size``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                block = batch.slice(start, size)
                terms = block["terms"]
                lengths = np.diff(terms.offsets.to_numpy())
                width = int(lengths.max(initial=0))
                dense = np.zeros((block.num_rows, width), np.int64)
                dense[np.arange(width) < lengths[:, None]] = terms.flatten().to_numpy()
                packed = [np.asarray(block[c]).astype(np.int64).tobytes() for c in ("vec_id", "place")]
                yield record_batch(_BLOCK_ARROW, [[packed[0]], [packed[1]], [width], [dense.tobytes()]])

    return pack


def _block(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, places = (np.frombuffer(row[f"{side}_{c}"], np.int64) for c in ("ids", "places"))
    return ids, places, np.frombuffer(row[f"{side}_terms"], np.int64).reshape(len(ids), row[f"{side}_width"])


def _best(k: int):
    """For each query of a pair of blocks its ``k`` best candidates."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                query_ids, query_places, queries = _block(row, "q")
                ids, places, candidates = _block(row, "c")
                scores = np.zeros((len(query_ids), len(ids)), np.int64)
                for term in range(min(queries.shape[1], candidates.shape[1])):
                    using = np.flatnonzero(queries[:, term])
                    posting = candidates[:, term]
                    if len(using) == len(queries):
                        scores += queries[:, term, None] * posting
                    else:
                        scores[using] += queries[using, term, None] * posting
                found = []
                for place, query_id, row_scores in zip(query_places, query_ids, scores):
                    near = np.flatnonzero(places != place)
                    if len(near) > k:
                        least = np.partition(row_scores[near], len(near) - k)[len(near) - k]
                        near = near[row_scores[near] >= least]
                    near = near[np.lexsort((ids[near], -row_scores[near]))[:k]]
                    found.append((np.full(len(near), place), np.full(len(near), query_id), ids[near], row_scores[near]))
                yield record_batch(_FOUND_ARROW, map(np.concatenate, zip(*found)))

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    ``is_query`` picks the queries among the rows of ``vectors``; every other
    row is a candidate for each, also one that repeats its vec_id.  Shorter
    vectors count as padded with zeros.  Rows whose vec_id or vector is NULL,
    or that hold a component that is NULL or not finite, take no part.  Ties go
    to the smaller vec_id.  Columns: query_id, rank, vec_id, score.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), is_query.alias("is_query"), whole_terms(F.col(vector), scale).alias("terms"))
    rows = stored(rows.filter("vec_id IS NOT NULL AND terms IS NOT NULL").withColumn("place", F.monotonically_increasing_id()), "whole-vectors")
    columns = ["vec_id", "place", "terms"]
    candidates = rows.select(*columns).mapInArrow(_blocks(CANDIDATE_ROWS), _BLOCK)
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    queries = rows.filter("is_query").select(*columns).repartition(n_queries // QUERY_ROWS + 1).mapInArrow(_blocks(QUERY_ROWS), _BLOCK)
    # Every query block visits every lane, every candidate block lies in one.
    lanes = max(1, min(n_rows // CANDIDATE_ROWS, 4 * vectors.sparkSession.sparkContext.defaultParallelism))
    prefixed = lambda df, p: df.select("lane", *[F.col(c).alias(f"{p}_{c}") for c in ("ids", "places", "width", "terms")])
    pairs = prefixed(candidates.withColumn("lane", F.pmod(F.xxhash64("places"), F.lit(lanes))), "c").join(
        prefixed(queries.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long")))), "q"), "lane"
    )
    best = Window.partitionBy("query_place").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.drop("lane").mapInArrow(_best(k), _FOUND)
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
