"""Byte-level text helpers shared by the corpus operators.

They take one document at a time as UTF-8 bytes and work on whole texts with
NumPy arrays, so a task's memory is bounded by its longest document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartrec.session import new_work_dir, write_and_reread

PART_SIZE = 1 << 20
PART_ROWS = 2_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later
    steps and retries start from files that outlive any executor."""
    return write_and_reread(df, new_work_dir(df.sparkSession, label))


def in_parts(batches: Iterable[pa.RecordBatch], column: str, size: int = PART_SIZE) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that the values of ``column``
    hold about ``size`` bytes or list items a part, or one row if it is longer.
    What a task makes of a part then stays small, however many rows a batch has."""
    for batch in batches:
        values = batch[column]
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = min(max(int(np.searchsorted(ends, before + size, "right")), start + 1), start + PART_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> Iterator[bytes]:
    """Each text of an Arrow string column as bytes; NULL counts as empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factor = _BASE if kind == "base" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, 1 << 15), factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hashes`` reads the hash of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("base", len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of byte ranges; equal bytes hash alike wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power("inverse", len(sums))[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word; words are split at ASCII white space and
    differ by more than the case of A-Z."""
    data = np.frombuffer(text.lower(), np.uint8)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return range_hashes(prefix_sums(data), edges[::2], edges[1::2])


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words; a shorter
    text is one run, a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mix(runs * _STEP + words[i : i + len(runs)])
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def record_batch(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    """An Arrow batch of ``columns`` in the order of ``schema``."""
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_key``, a hash of the text.  With doc_id it names a
    row's content, also where several rows carry one doc_id."""
    return docs.withColumn("text_key", F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def only_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and ``text_key`` are in ``chosen``,
    once each, with the columns of ``docs``.  Texts are dealt out by these keys
    once, both to find the rows and to leave out repeated ones."""
    same = {"no_id": F.isnull("doc_id"), "id_key": F.coalesce("doc_id", F.lit(0))}
    keys = [*same, "text_key"]
    found = keyed(docs).withColumns(same).join(chosen.withColumns(same).select(keys), keys, "left_semi")
    return found.dropDuplicates(keys).select(docs.columns)
