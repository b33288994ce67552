"""Pack tokenised documents into as few fixed-length training sequences as
possible.

Only the number of pieces of each length matters for a packing plan, so the
plan is made from that histogram (one row per length up to the capacity) and
Spark then places every piece by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartrec.llm.text import in_parts, record_batch, stored

# How byte-level BPE vocabularies of this kind split text before merging.
SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# Texts holding a special token, or a character on which white-space classes
# differ between regular-expression libraries, go through the full tokenizer.
UNUSUAL = r"<\|endoftext\|>|[\x1c-\x1f\x85]"
# So do texts with so long a blank run, which the pattern above cannot split.
LONG_RUN = 10_000
RANK_GROUP_ROWS = 2_000


def _byte_symbols() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for:
    printable bytes stand for themselves, the others follow from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids of a text, as the tokenizer in ``tokenizer_json`` gives them.

    Ordinary texts are merged by the vocabulary's ranks alone, several times
    faster than through the full tokenizer and with the same ids.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        symbols = _byte_symbols()
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        ranks = {bytes(symbols[c] for c in t): i for t, i in vocabulary.items() if all(c in symbols for c in t)}
        ranks.pop(b"<|endoftext|>", None)
        self.merge = tiktoken.Encoding("merges", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.unusual = re.compile(UNUSUAL).search
        self.long_run = re.compile(rf"(?<!\s)\s{{{LONG_RUN}}}").search

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The full tokenizer, loaded when the first unusual text needs it."""
        return Tokenizer.from_str(self.tokenizer_json)

    def encode(self, text: str) -> np.ndarray:
        if self.unusual(text) or (len(text) > LONG_RUN and self.long_run(text)):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.merge(text), "<u4")


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids, closed by ``end_id`` and cut into pieces.

    Documents of at most ``capacity`` tokens are one piece; of longer ones the
    first piece is the shorter one.  NULL text counts as empty and gives one
    piece that holds ``end_id`` alone.  Columns: doc_id, piece, start, length,
    ids_crc32 and, with ``keep_ids``, the ids as little-endian uint32 bytes.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    names = [c.split()[0] for c in schema.split(", ")]
    types = dict(zip(names, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]))
    arrow = pa.schema([(n, types[n]) for n in names])
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in in_parts(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "").tobytes() + end
                total = len(ids) // 4
                start, stop = 0, (total - 1) % capacity + 1
                piece = 0
                while start < total:
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), part)[: len(names)])
                    piece, start, stop = piece + 1, stop, stop + capacity
            if rows:
                yield record_batch(arrow, zip(*rows))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def _exact_fill(gap: int, left: np.ndarray, first: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap`` beside a piece
    of length ``first``, the largest lengths first."""
    left[first] -= 1
    try:
        if gap == 0:
            return ()
        if left[gap] > 0:
            return (gap,)
        lengths = np.flatnonzero(left[:gap] > 0)[::-1]

        def pair(total: int, most: int) -> tuple[int, int] | None:
            a = lengths[(lengths < total) & (lengths <= most) & (2 * lengths >= total)]
            b = total - a
            fits = np.flatnonzero((left[a] > 0) & (left[b] > (a == b)))
            return (int(a[fits[0]]), int(b[fits[0]])) if len(fits) else None

        if found := pair(gap, gap):
            return found
        for a in map(int, lengths[3 * lengths >= gap]):
            left[a] -= 1
            rest = pair(gap - a, a)
            left[a] += 1
            if rest:
                return (a, *rest)
        return None
    finally:
        left[first] += 1


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    From the longest length down, combinations of up to four lengths that fill
    a sequence exactly are used as often as their pieces last.  The lengths
    that are left go, longest first, where they leave the smallest gap.  Each
    step handles all sequences of one make-up at once, so the plan's size
    depends on the number of lengths and not on the number of pieces.

    Returns rows (length, first_rank, end_rank, per_sequence, first_sequence,
    offset): the pieces ranked first_rank up to end_rank fill consecutive
    sequences, ``per_sequence`` pieces in each, from ``offset`` on.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    groups: list[tuple[tuple[int, ...], int]] = []
    for length in range(capacity, 0, -1):
        while left[length] and (fill := _exact_fill(capacity - length, left, length)) is not None:
            parts = (length, *fill)
            copies = min(int(left[x]) // parts.count(x) for x in parts)
            for x in parts:
                left[x] -= copies
            groups.append((parts, copies))
    open_groups: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            gap = min((g for g, rows in open_groups.items() if g >= length and rows), default=capacity)
            parts, copies = open_groups[gap].pop() if open_groups[gap] else ((), n)
            each = min(gap // length, n)
            used = min(copies, n // each)
            if parts and copies > used:
                open_groups[gap].append((parts, copies - used))
            open_groups[gap - each * length].append((parts + (length,) * each, used))
            n -= used * each
    groups += [g for rows in open_groups.values() for g in rows]

    plan, rank, sequence = [], defaultdict(int), 0
    for parts, copies in groups:
        offset = 0
        for length in dict.fromkeys(parts):
            each = parts.count(length)
            plan.append((length, rank[length], rank[length] + each * copies, each, sequence, offset))
            rank[length] += each * copies
            offset += each * length
        sequence += copies
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to
    ``capacity``.  ``pieces`` is read three times and should be stored.

    Pieces of one length are ranked in groups of bounded size, so a length
    that most pieces share is spread over many tasks.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    sizes = spark.createDataFrame(
        [(k, -(-n // RANK_GROUP_ROWS)) for k, n in counts.items()] or [(0, 1)], "length long, groups long"
    )
    plan = spark.createDataFrame(
        packing_plan(counts, capacity) or [(0, 0, 0, 1, 0, 0)],
        "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long",
    )
    grouped = pieces.join(F.broadcast(sizes), "length").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece"), F.col("groups"))
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        grouped.groupBy("length", "part").count()
        .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        grouped.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["length", "part"])
        .withColumn("rank", F.col("place") + F.col("earlier"))
        .alias("p")
    )
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(
        F.broadcast(plan.alias("s")),
        (F.col("p.length") == F.col("s.length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")),
    ).select(
        *[F.col(f"p.{c}") for c in pieces.columns],
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + F.pmod(nth, F.col("per_sequence")) * F.col("p.length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Tokenise documents and place their pieces into sequences.

    Repeated rows are packed as often as they occur, a NULL ``doc_id`` stays
    NULL, an empty table gives no rows, and columns other than doc_id and text
    are ignored.  See ``token_pieces`` for the columns.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id, keep_ids), "token-pieces")
    return pack_pieces(pieces, capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed ids of each sequence (pieces packed with ``keep_ids``)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.array_join(F.transform(parts, lambda p: F.hex(p["ids"])), "").alias("h")).select(
        "sequence_id", F.unhex("h").alias("ids")
    )
