"""Exact ranked text search over bit-sliced signatures.

Documents of similar vocabulary share a block of Bloom signatures, stored as
one bitmap of documents for each signature bit.  The bitmaps of a term's bits,
combined, name every document that may hold the term; further entries tell
about how often.  Weighted sums over these bitmaps are upper bounds of the
scores.  Documents whose bound reaches the score of the k-th best found so far
are read and scored exactly, so nothing is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartrec.llm.text import keyed, mix, prefix_sums, range_hashes, record_batch, stored, utf8
from cartrec.session import join_dimension

BITS_PER_ENTRY = 12  # at least; signature widths are powers of two
PROBES = 5  # bits that each entry sets
BLOCK_BITS = 1 << 23  # size of a block's bitmaps
BLOCK_DOCS = 8192
QUERY_CELLS = 1 << 20  # cells by which terms that no query asks for are passed over
POSTINGS_AT_ONCE = 1 << 17  # query terms that are searched in one go
_TERMS_AT_ONCE = 512

# A term that occurs at least this often has one more entry: 1, 2, 3, 4, 6, 8, 12...
_STEPS = np.array(sorted({1 << i for i in range(42)} | {3 << i for i in range(40)}), np.int64)
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_INDEX = "width int, keys binary, lengths binary, bits binary, seen binary, counts binary"
_INDEX_ARROW = pa.schema([("width", pa.int32()), *[(c.split()[0], pa.binary()) for c in _INDEX.split(", ")[1:]]])
_PAIR_ARROW = pa.schema([("query", pa.int64()), ("text_key", pa.int64()), ("bound", pa.int64())])


def terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct terms, sorted, and how often each occurs.
    Terms are runs of digits, ASCII letters of either case and other letters."""
    data = np.frombuffer(text.lower(), np.uint8)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = _IN_TERM[data]
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return np.unique(range_hashes(prefix_sums(data), edges[::2], edges[1::2]), return_counts=True)


def _probes(hashes: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """The signature bits of each term's entry for a level, in the last axis."""
    entry = mix(hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    step = (entry >> np.uint64(32)) | np.uint64(1)
    return ((entry[..., None] + step[..., None] * np.arange(PROBES, dtype=np.uint64)) & np.uint64(width - 1)).astype(np.int64)


def _weight(times: np.ndarray, damping: np.ndarray | int) -> np.ndarray:
    """What each unit of a term's weight adds to the score."""
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


class _Blocks:
    """Collects documents by signature width and closes full blocks."""

    def __init__(self, asked: np.ndarray):
        self.asked, self.open = asked, defaultdict(list)

    def add(self, key: int, text: bytes) -> Iterator[pa.RecordBatch]:
        hashes, times = terms(text)
        if len(hashes):
            levels = np.searchsorted(_STEPS, times, "right")
            width = 1 << max(9, int(BITS_PER_ENTRY * levels.sum() - 1).bit_length())
            level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
            bits = np.unique(_probes(np.repeat(hashes, levels), level, width))
            seen = hashes[self.asked[(hashes % np.uint64(QUERY_CELLS)).astype(np.int64)]]
            self.open[width].append((key, times.sum(), bits.astype(np.int32), seen))
            if len(self.open[width]) >= min(BLOCK_DOCS, max(8, BLOCK_BITS // width)):
                yield self.close(width)

    def close(self, width: int) -> pa.RecordBatch:
        keys, lengths, bits, seen = zip(*self.open.pop(width))
        rows = np.zeros((width, -(-len(keys) // 8)), np.uint8)
        for i, own in enumerate(bits):
            rows[own, i // 8] |= 128 >> i % 8
        found, counts = np.unique(np.concatenate(seen), return_counts=True)
        values = [np.array(keys, np.int64), np.array(lengths, np.int64), rows, found, counts.astype(np.int64)]
        return record_batch(_INDEX_ARROW, [[width], *[[v.tobytes()] for v in values]])


def signatures(docs: DataFrame, asked: np.ndarray) -> DataFrame:
    """Blocks of bit-sliced signatures of ``docs`` (text_key, text), with the
    number of documents of each term whose cell is ``asked`` for."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(asked))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _Blocks(np.unpackbits(shared.value).astype(bool))
        for batch in batches:
            for key, text in zip(batch["text_key"].to_pylist(), utf8(batch["text"])):
                yield from blocks.add(key, text)
        for width in list(blocks.open):
            yield blocks.close(width)

    return docs.select("text_key", "text").mapInArrow(build, _INDEX)


@dataclass
class Queries:
    """Some queries' terms, sorted, and each use of one by a query."""

    ids: np.ndarray
    terms: np.ndarray
    term: np.ndarray
    query: np.ndarray
    weight: np.ndarray
    documents: int
    tokens: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much a document's length holds its score back."""
        return 10 + 90 * lengths * self.documents // self.tokens

    def bounds(self, width: int, lengths: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """An upper bound of each query's score for each document of a block."""
        n, damping = len(lengths), self.damping(lengths)
        total = np.zeros((len(self.ids), n), np.int64)
        for start in range(0, len(self.terms), _TERMS_AT_ONCE):
            chunk = self.terms[start : start + _TERMS_AT_ONCE]
            levels = np.zeros((len(chunk), n), np.int8)
            held, rows, level = np.full((len(chunk), bits.shape[1]), 255, np.uint8), np.arange(len(chunk)), 0
            while len(rows):
                for probe in _probes(chunk[rows], level, width).T:
                    held &= bits[probe]
                some = held.any(axis=1)
                held, rows, level = held[some], rows[some], level + 1
                levels[rows] += np.unpackbits(held, axis=1, count=n).astype(np.int8)
            term, doc = np.nonzero(levels)
            value = _weight(_STEPS[levels[term, doc]] - 1, damping[doc])
            ends = np.searchsorted(term, np.arange(len(chunk) + 1))
            first, last = np.searchsorted(self.term, [start, start + len(chunk)])
            for t, q, w in zip(self.term[first:last] - start, self.query[first:last], self.weight[first:last]):
                part = slice(ends[t], ends[t + 1])
                total[q, doc[part]] += w * value[part]
        return total

    def scores(self, text: bytes) -> np.ndarray:
        """The exact score of one text for every query."""
        hashes, times = terms(text)
        place = np.searchsorted(self.terms, hashes)
        known = place < len(self.terms)
        known[known] = self.terms[place[known]] == hashes[known]
        value = np.zeros(len(self.terms), np.int64)
        value[place[known]] = _weight(times[known], self.damping(times.sum()))
        total = np.zeros(len(self.ids), np.int64)
        np.add.at(total, self.query, self.weight * value[self.term])
        return total


def _bounded(index: DataFrame, queries: Queries, k: int, floors: np.ndarray | None = None) -> DataFrame:
    """(query, text_key) of the documents whose bound reaches the query's
    floor, or of each task's ``k`` largest bounds if there are no floors."""
    shared = index.sparkSession.sparkContext.broadcast((queries, floors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, least = shared.value
        best = np.zeros((2, len(asked.ids), 0), np.int64)
        for batch in batches:
            for width, *parts in zip(batch["width"].to_pylist(), *(batch[c] for c in ("keys", "lengths", "bits"))):
                keys, lengths = (np.frombuffer(p.as_buffer(), np.int64) for p in parts[:2])
                bounds = asked.bounds(width, lengths, np.frombuffer(parts[2].as_buffer(), np.uint8).reshape(width, -1))
                if least is not None:
                    query, doc = np.nonzero(bounds >= least[:, None])
                    yield record_batch(_PAIR_ARROW, [asked.ids[query], keys[doc], bounds[query, doc]])
                    continue
                best = np.concatenate([best, [bounds, np.broadcast_to(keys, bounds.shape)]], axis=2)
                if best.shape[2] > k:
                    top = np.argpartition(-best[0], k - 1, axis=1)[:, :k]
                    best = np.take_along_axis(best, top[None], 2)
        query, place = np.nonzero(best[0])
        yield record_batch(_PAIR_ARROW, [asked.ids[query], best[1][query, place], best[0][query, place]])

    return index.select("width", "keys", "lengths", "bits").mapInArrow(search, "query long, text_key long, bound long")


def _scored(docs: DataFrame, pairs: DataFrame, queries: Queries) -> DataFrame:
    """The exact scores above 0 (query, doc_id, score) of the documents named
    in ``pairs``; each row of a repeated document has its own."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)
    arrow = pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        for batch in batches:
            for doc_id, wanted, text in zip(batch["doc_id"].to_pylist(), batch["queries"], utf8(batch["text"])):
                total = asked.scores(text)
                rows = np.searchsorted(asked.ids, wanted.values.to_numpy())
                rows = rows[total[rows] > 0]
                yield record_batch(arrow, [asked.ids[rows], [doc_id] * len(rows), total[rows]])

    wanted = stored(pairs.groupBy("text_key").agg(F.array_sort(F.collect_set("query")).alias("queries")), "search-candidates")
    found = join_dimension(docs, wanted, ["text_key"]).select("doc_id", "queries", "text")
    return found.mapInArrow(score, "query long, doc_id long, score long")


def _ranked(scored: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for the text of each row of ``items``.

    A term's weight is floor(1000 * ln((2N + 2) / (2 df + 1))), with N documents
    that hold a term and df that hold this one.  A term that occurs tf times
    adds weight * (10**9 tf div (1000 tf + 8 m)), where m = 10 + 90 * n * N div L
    grows with the document's n terms against all L.

    Texts that are NULL or hold no term match nothing.  Repeated rows of either
    table are each ranked; equal scores go by doc_id, NULL last; empty tables
    give no rows.  Columns: item_id, rank, doc_id, score.
    """
    spark = docs.sparkSession
    docs = keyed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = pa.schema([("query", pa.int64()), ("item_id", pa.int64()), ("term", pa.int64())])
        for batch in batches:
            for query, item_id, text in zip(batch["query"].to_pylist(), batch["item_id"].to_pylist(), utf8(batch["text"])):
                own = terms(text)[0].astype(np.int64)
                yield record_batch(arrow, [[query] * len(own), [item_id] * len(own), own])

    numbered = items.select(F.monotonically_increasing_id().alias("query"), F.col("item_id").cast("long"), "text")
    asked = stored(numbered.mapInArrow(split, "query long, item_id long, term long"), "query-terms")
    cells = np.zeros(QUERY_CELLS, bool)
    cells[[r["cell"] for r in asked.select((F.col("term").bitwiseAND(QUERY_CELLS - 1)).alias("cell")).distinct().collect()]] = True
    index = stored(signatures(docs, cells), "text-signatures")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = pa.schema([("term", pa.int64()), ("df", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64())])
        for batch in batches:
            for seen, counts, lengths in zip(*(batch[c] for c in ("seen", "counts", "lengths"))):
                seen, counts, lengths = (np.frombuffer(x.as_buffer(), np.int64) for x in (seen, counts, lengths))
                yield record_batch(arrow, [[*seen, None], [*counts, 0], [0] * len(seen) + [len(lengths)], [0] * len(seen) + [lengths.sum()]])

    sums = index.select("seen", "counts", "lengths").mapInArrow(counted, "term long, df long, documents long, tokens long")
    sums = stored(sums.groupBy("term").agg(*[F.sum(c).alias(c) for c in ("df", "documents", "tokens")]), "term-counts")
    size = sums.filter("term IS NULL").first()
    if size is None:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    weight = F.floor(1000 * F.log(F.lit(2.0 * size["documents"] + 2) / (2 * F.col("df") + 1)))
    uses = stored(asked.join(sums.select("term", "df"), "term").select("query", "item_id", "term", weight.alias("weight")), "query-weights")
    groups = -(-uses.count() // POSTINGS_AT_ONCE)
    found = []
    for group in range(groups):
        rows = uses.filter(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).select("query", "term", "weight").toPandas()
        if not len(rows):
            continue
        ids, query = np.unique(rows["query"].to_numpy(), return_inverse=True)
        known, term = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
        order = np.argsort(term, kind="stable")
        queries = Queries(ids, known, term[order], query[order], rows["weight"].to_numpy()[order], size["documents"], size["tokens"])
        top = Window.partitionBy("query").orderBy(F.desc("bound"), "text_key")
        likely = _bounded(index, queries, k).withColumn("place", F.row_number().over(top)).filter(F.col("place") <= k)
        kth = _ranked(_scored(docs, likely, queries), k).filter(F.col("rank") == k).collect()
        floors = np.ones(len(ids), np.int64)
        floors[np.searchsorted(ids, [r["query"] for r in kth])] = [r["score"] for r in kth]
        found.append(stored(_ranked(_scored(docs, _bounded(index, queries, k, floors), queries), k), "search-results"))
    if not found:
        return search(docs.limit(0), items.limit(0), k)
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.join(uses.select("query", "item_id").distinct(), "query").select("item_id", "rank", "doc_id", "score")
