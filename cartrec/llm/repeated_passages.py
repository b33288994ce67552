"""Remove passages that already stand in an earlier document.

Every stretch of ``LENGTH`` bytes has an anchor: the smallest hash among its
short runs of bytes.  Equal stretches have equal anchors, so only the text
around anchors that several documents share has to be compared.  That text is
dealt out by anchor, that of very common anchors by a second one too.  In each
shard's suffix array equal stretches are neighbours with a long common prefix;
the earliest document among them keeps its own.  Of equal texts only the
earliest is compared; the others are repeated from end to end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartrec.llm.text import keyed, mix, prefix_sums, range_hashes, record_batch, utf8

LENGTH = 50
ANCHOR = 16
SHARD_BYTES = 1 << 17  # sorts fast, as its arrays stay in the processor's cache
KNOWN_PARTS = 500_000
COMMON_DOCUMENTS = 8_192  # an anchor in more documents is split by a second one
PIECE = 1 << 16
LANE = 16
_INDEX_BITS = 21


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def anchors(text: bytes, common: np.ndarray | None = None) -> np.ndarray:
    """The anchor of the stretch that starts at each position.

    Stretches whose anchor is in ``common`` get another one that also depends
    on the smallest hash in a second order of their runs.
    """
    if len(text) < LENGTH:
        return np.zeros(0, np.int64)
    sums = prefix_sums(np.frombuffer(text, np.uint8))
    runs = range_hashes(sums, slice(0, len(text) - ANCHOR + 1), slice(ANCHOR, None))
    found = (_slide(runs, LENGTH - ANCHOR + 1) >> np.uint64(16)).view(np.int64)
    if common is not None and len(common) and (split := np.isin(found, common)).any():
        second = _slide(mix(runs), LENGTH - ANCHOR + 1)[split]
        found[split] = (mix(second ^ found[split].view(np.uint64)) >> np.uint64(16)).view(np.int64)
    return found


def _differs(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], values[1:] != values[:-1]))


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The start of every suffix of ``data``, in the order of the suffixes.

    Suffixes start sorted by as many bytes as fit into one number.  Each round
    sorts only those that still tie, by the rank of what follows, which doubles
    the compared length (Larsson and Sadakane).  ``data`` must be shorter than
    2^21 - 1 bytes.
    """
    n, mask = len(data), (1 << _INDEX_BITS) - 1
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    base = int(codes[-1]) + 1
    width = int(2 * _INDEX_BITS / np.log2(base + 0.01))
    padded = np.concatenate([codes[data], np.zeros(width, np.int64)])
    first = np.zeros(n, np.int64)
    for i in range(width):
        first = first * base + padded[i : i + n]
    packed = np.sort(first << _INDEX_BITS | np.arange(n))
    tied, keys, group = packed & mask, packed >> _INDEX_BITS, np.zeros(n, np.int64)
    order, ranks = np.zeros(n, np.int64), np.zeros(n + 1, np.int64)
    while len(tied):
        place = np.arange(len(tied))
        new_group = _differs(group)
        new_key = new_group | _differs(keys)
        key_start, group_start = (np.maximum.accumulate(np.where(new, place, 0)) for new in (new_key, new_group))
        order[group + place - group_start] = tied
        ranks[tied] = group + key_start - group_start + 1  # 0 is the end of the data
        tied = tied[~(new_key & np.append(new_key[1:], True))]
        packed = np.sort((ranks[tied] - 1) << 2 * _INDEX_BITS | ranks[np.minimum(tied + width, n)] << _INDEX_BITS | tied)
        tied, keys, group = packed & mask, packed >> _INDEX_BITS & mask, packed >> 2 * _INDEX_BITS
        width *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes, up to ``LENGTH``, each suffix shares with the one before
    it in ``order``.

    A suffix shares at most one byte less than the suffix that starts one byte
    earlier, so comparing goes on from there (Kasai's pass).  Many stretches of
    ``LANE`` bytes take this walk side by side, eight bytes at a time.
    """
    begins = np.arange(0, len(data), LANE)
    before, shared = np.full((2, len(begins) * LANE), len(data))
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(LANE + LENGTH + 16, np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(np.uint64).ravel()
    same = np.zeros(len(begins), np.int64)
    for step in range(LANE):
        here, there = begins + step, before[begins + step]
        same = np.maximum(same - 1, 0)
        going = np.arange(len(begins))
        while len(going):
            unlike = eights[here[going] + same[going]] ^ eights[there[going] + same[going]]
            equal = np.bitwise_count(~unlike & (unlike - np.uint64(1))) >> 3
            same[going] += equal
            going = going[(equal == 8) & (same[going] < LENGTH)]
        same = np.minimum(same, np.minimum(LENGTH, len(data) - np.maximum(here, there)))
        shared[here] = same
    return shared[order]


class _Shard:
    """Text around shared anchors, with the documents it comes from.

    Text arrives by anchor and ascending doc_id.  An anchor whose text does
    not fit into one shard goes on in the next; stretches of the earlier ones
    are then found by binary search.
    """

    def __init__(self) -> None:
        self.rows: list[tuple[int, int, int, bytes]] = []
        self.size = 0
        self.stretches, self.holders = np.zeros(0, f"S{LENGTH}"), np.zeros(0, np.int64)

    def add(self, doc_id: int, text_no: int, start: int, text: bytes) -> None:
        self.rows.append((doc_id, text_no, start, text))
        self.size += len(text)

    def close(self, goes_on: bool) -> Iterator[tuple[int, int, int, int]]:
        """The repeated parts, as (doc_id, text_no, start, stop)."""
        if not self.rows:
            return
        doc_ids, text_nos, starts, texts = zip(*self.rows)
        lengths = np.array([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        begins = np.cumsum(lengths) - lengths
        whole = np.flatnonzero(np.arange(len(data)) + LENGTH <= np.repeat(begins + lengths, lengths))
        owners = np.full(len(data), np.iinfo(np.int64).max)
        owners[whole] = np.repeat(np.array(doc_ids), lengths)[whole]
        # Equal stretches are neighbours in the suffix array.
        order = suffix_array(data)
        first = common_prefixes(data, order) < LENGTH
        earliest = np.minimum.reduceat(owners[order], np.flatnonzero(first))
        holders = np.empty_like(owners)
        holders[order] = earliest[np.cumsum(first) - 1]
        owners = owners[whole]
        repeated = holders[whole] < owners
        if goes_on or len(self.stretches):
            windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[whole].copy().view(f"S{LENGTH}").ravel()
            if len(self.stretches):
                at = np.minimum(np.searchsorted(self.stretches, windows), len(self.stretches) - 1)
                repeated |= (self.stretches[at] == windows) & (self.holders[at] < owners)
            windows, owners = np.concatenate([self.stretches, windows]), np.concatenate([self.holders, owners])
            order = np.lexsort((owners, windows))
            order = order[_differs(windows[order])]
            self.stretches, self.holders = (windows[order], owners[order]) if goes_on else (windows[:0], owners[:0])
        marks = np.zeros(len(data) + 2, bool)
        marks[whole[repeated] + 1] = True
        edges = np.flatnonzero(marks[1:] != marks[:-1])
        rows = np.searchsorted(begins, edges[::2], "right") - 1
        for row, begin, end in zip(rows, edges[::2], edges[1::2]):
            start = starts[row] + int(begin - begins[row])
            yield doc_ids[row], text_nos[row], start, start + int(end - begin) + LENGTH - 1
        self.rows, self.size = [], 0


_PARTS = pa.schema([(c, pa.int64()) for c in ("doc_id", "text_no", "start", "stop")])


def _repeated_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, anchor, known = _Shard(), None, {}
    for batch in batches:
        found = []
        for now, doc_id, text_no, start, stop, text in zip(*[c.to_pylist() for c in batch.columns]):
            if text is None:
                found.append((doc_id, text_no, start, stop))
                continue
            if now != anchor:
                if shard.size >= SHARD_BYTES or len(shard.stretches):
                    found += shard.close(goes_on=False)
                anchor, known = now, {}
            if known.setdefault(text, doc_id) < doc_id:  # an earlier document has all of it
                found.append((doc_id, text_no, start, start + len(text)))
                continue
            if shard.size + len(text) > 12 * SHARD_BYTES:  # one anchor's text stays together longer
                found += shard.close(goes_on=True)
            shard.add(doc_id, text_no, start, text)
        if found:
            yield record_batch(_PARTS, zip(*found))
    if found := list(shard.close(goes_on=False)):
        yield record_batch(_PARTS, zip(*found))


def _anchored(docs: DataFrame) -> DataFrame:
    """(doc_id, anchor) for the distinct anchors of each document."""
    arrow = pa.schema([("doc_id", pa.int64()), ("anchors", pa.list_(pa.int64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(arrow, [batch["doc_id"], [np.unique(anchors(t)) for t in utf8(batch["text"])]])

    rows = docs.select("doc_id", "text").mapInArrow(find, "doc_id long, anchors array<long>")
    return rows.select("doc_id", F.explode("anchors").alias("anchor"))


def _around_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of all stretches that share one of the listed anchors, in
    pieces of bounded length.

    Text that an earlier document of the same task has too is known to be
    repeated; only its place is passed on, from ``start`` to ``stop``.  Places
    are dealt out by doc_id, as nothing has to be compared with them.
    """
    arrow = pa.schema([*[(c, pa.int64()) for c in ("anchor", "doc_id", "text_no", "start", "stop")], ("part", pa.binary())])
    known: dict[bytes, int] = {}
    for batch in batches:
        rows = []
        for doc_id, text_no, text, shared, common in zip(
            batch["doc_id"].to_pylist(), batch["text_no"].to_pylist(), utf8(batch["text"]), batch["anchors"], batch["common"]
        ):
            own = anchors(text)
            if not len(own):
                continue
            dealt = anchors(text, common.values.to_numpy()) if len(common) else own
            begins = np.flatnonzero(_differs(dealt) | (np.arange(len(own)) % PIECE == 0))
            ends = np.append(begins[1:], len(own)) + LENGTH - 1
            kept = np.isin(own[begins], shared.values.to_numpy())
            place = None
            for anchor, begin, end in zip(dealt[begins[kept]].tolist(), begins[kept].tolist(), ends[kept].tolist()):
                part = text[begin:end]
                if known.setdefault(part, doc_id) >= doc_id:
                    known[part] = doc_id
                    rows.append((anchor, doc_id, text_no, begin, 0, part))
                elif place and begin <= place[4]:
                    place[4] = end
                else:
                    place = [doc_id, doc_id, text_no, begin, end, None]
                    rows.append(place)
        if len(known) > KNOWN_PARTS:
            known.clear()
        if rows:
            yield record_batch(arrow, zip(*rows))


def remove_repeated(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Every document without the bytes of stretches of ``LENGTH`` bytes that
    also start in a document with a smaller doc_id.

    Stretches are judged on the texts as given, so they may overlap, and never
    cross documents.  Rows that share a doc_id do not count against each other,
    rows with a NULL doc_id stay whole, NULL text counts as empty, and an empty
    table gives no rows.  Columns: doc_id, n_bytes, n_removed, n_spans,
    kept_sha256, text_key and, with ``keep_text``, the remaining bytes.
    """
    docs = docs.select("doc_id", "text").withColumn("digest", F.sha2(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), 256))
    named = docs.filter("doc_id IS NOT NULL")
    first = named.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.collect_list("digest").alias("first"))
    # Numbers the texts of a doc_id that no smaller doc_id has; 0 for copies.
    text_no = F.coalesce(F.array_position(F.array_sort("first"), F.col("digest")), F.lit(0)).cast("long")
    earliest = named.join(first, "doc_id").withColumn("text_no", text_no).filter("text_no > 0")
    by_anchor = Window.partitionBy("anchor")
    shared = (
        _anchored(earliest).withColumn("low", F.min("doc_id").over(by_anchor)).withColumn("high", F.max("doc_id").over(by_anchor))
        .withColumn("documents", F.count("*").over(by_anchor)).filter("low < high").groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("documents") > COMMON_DOCUMENTS, F.col("anchor"))).alias("common"))
    )
    around = earliest.join(shared, "doc_id").select("doc_id", "text_no", "text", "anchors", "common").mapInArrow(
        _around_anchors, "anchor long, doc_id long, text_no long, start long, stop long, part binary"
    )
    parts = around.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(
        _repeated_parts, "doc_id long, text_no long, start long, stop long"
    )
    removed = parts.groupBy("doc_id").agg(F.collect_list(F.struct("text_no", "start", "stop")).alias("parts"))

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text_key long" + ", kept binary" * keep_text
    arrow = pa.schema([
        *[(c, pa.int64()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")], ("kept_sha256", pa.string()), ("text_key", pa.int64()),
        *[("kept", pa.binary())] * keep_text,
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text_key, text, text_no, parts in zip(
                batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), utf8(batch["text"]), batch["text_no"].to_pylist(), batch["parts"].to_pylist()
            ):
                kept, at, spans = [], 0, 0
                own = [(p["start"], p["stop"]) for p in parts or [] if p["text_no"] == text_no]
                for part in [(0, len(text))] if text_no == 0 and len(text) >= LENGTH else sorted(own):
                    if part[0] > at or not spans:
                        kept.append(text[at : part[0]])
                        spans += 1
                    at = max(at, part[1])
                rest = b"".join([*kept, text[at:]])
                rows.append((doc_id, len(text), len(text) - len(rest), spans, hashlib.sha256(rest).hexdigest(), text_key, rest)[: len(arrow)])
            if rows:
                yield record_batch(arrow, zip(*rows))

    # All joins deal the same columns out by doc_id alone, so Spark does it once.
    rows = named.join(first, "doc_id", "left").join(removed, "doc_id", "left").select("doc_id", "text", text_no.alias("text_no"), "parts")
    unnamed = docs.filter("doc_id IS NULL").select(
        "doc_id", "text", F.lit(None).cast("long").alias("text_no"), F.lit(None).cast(rows.schema["parts"].dataType).alias("parts")
    )
    return keyed(rows.unionByName(unnamed)).mapInArrow(cut, schema)
