"""Exact join of documents by the Jaccard similarity of their word shingles.

Sets that reach the threshold share a shingle among the first few of both, in
an order that puts frequent shingles last.  An index lists the sets under each
of those shingles by size and position; whole blocks of a list whose sizes
cannot match are skipped.  Within a list each set is first compared with the
one before it, the first one and drawn ones, and takes over what is known of a
set it is similar to, so only pairs that this leaves open are compared afterwards.
Links are then counted by comparing all sets of a group, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartrec.llm.components import components
from cartrec.llm.text import in_parts, keyed, mix, record_batch, shingles, stored, utf8
from cartrec.session import join_dimension

FREQUENCY_CELLS = 1 << 20  # counters of shingle frequencies; more prune better
FLIP_BITS = 1024  # in the smallest bitmaps
DRAWN = 1  # sets of each list that a set is compared with early, whatever their order
_CHUNK = 1 << 14
BLOCK_SETS = 512  # sets of a group, and their members, that are compared with
BLOCK_MEMBERS = 1 << 20  # as many others at once
_COLUMNS = 4096


def _frequency_levels(docs: DataFrame, size: int) -> np.ndarray:
    """For each cell of hashed shingles how far its count over all documents
    exceeds the mean, as a power of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_CELLS, np.int64)
        for batch in batches:
            for text in utf8(batch["text"]):
                np.add.at(counts, (shingles(text, size) % np.uint64(FREQUENCY_CELLS)).astype(np.int64), 1)
        yield from _chunks(enumerate(counts.reshape(-1, _CHUNK)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"]):
                sums[chunk] = sums.get(chunk, np.int64(0)) + _counts(counts.as_py())
        yield from _chunks(sums.items())

    schema = "chunk int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect()
    counts = np.zeros((FREQUENCY_CELLS // _CHUNK, _CHUNK), np.int64)
    for row in rows:
        counts[row["chunk"]] = _counts(row["counts"])
    usual = 4 * (counts.mean() + 1)
    return np.log2(np.maximum(counts.ravel() / usual, 1)).astype(np.uint8)


def _chunks(items) -> Iterator[pa.RecordBatch]:
    """Each chunk of counters in as few bytes as its largest one needs."""
    arrow = pa.schema([("chunk", pa.int32()), ("counts", pa.binary())])
    for chunk, counts in items:
        yield record_batch(arrow, [[chunk], [counts.astype(np.min_scalar_type(counts.max())).tobytes()]])


def _counts(chunk: bytes) -> np.ndarray:
    return np.frombuffer(chunk, f"u{len(chunk) // _CHUNK}").astype(np.int64)


def _fingerprints(docs: DataFrame, size: int, num: int, den: int) -> DataFrame:
    """Each row's set size, a 128-bit key of its set, the tokens among which it
    must share one with every set that reaches the threshold, and a bitmap of
    at least as many bits as members in which each member flips one bit, also
    folded to its smallest size as ``code``."""
    levels = docs.sparkSession.sparkContext.broadcast(_frequency_levels(docs, size))
    schema = "doc_id long, text_key long, n long, set_key binary, tokens array<long>, flips binary, code array<long>"
    arrow = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n", pa.int64()), ("set_key", pa.binary()), ("tokens", pa.list_(pa.int64())), ("flips", pa.binary()), ("code", pa.list_(pa.int64()))])

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "text"):
            rows = []
            for text in utf8(batch["text"]):
                own = shingles(text, size)
                n = len(own)
                key = np.array([mix(own).sum(), mix(~own).sum()], np.uint64).tobytes()
                level = levels.value[(own % np.uint64(FREQUENCY_CELLS)).astype(np.int64)].astype(np.uint64)
                order = (level << np.uint64(57)) | (own >> np.uint64(7))
                order.sort()
                bits = max(FLIP_BITS, 1 << n.bit_length())
                flips = np.packbits(np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) % 2 == 1)
                rows.append((n, key, order[: n + (num * n // -den) + 1 if n else 0].astype(np.int64), flips.tobytes(), np.bitwise_xor.reduce(flips.view(np.int64).reshape(-1, FLIP_BITS // 64))))
            yield record_batch(arrow, [batch["doc_id"], batch["text_key"], *zip(*rows)])

    return docs.select(F.col("doc_id").cast("long"), "text_key", "text").mapInArrow(fingerprint, schema)


def _numbered(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """The ``rows`` whose number ``row`` is in ``numbers`` (row).  These are
    passed on as one bit for each row, in words of 64, so that the wide rows can
    stay where they are."""
    word, bit = F.expr("shiftright(row, 6)").alias("word"), F.expr("shiftleft(1L, cast(row & 63 as int))")
    words = numbers.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    return join_dimension(rows.select("*", word), words, ["word"]).filter(F.col("bits").bitwiseAND(bit) != 0).select(rows.columns)


def _index(sets: DataFrame, num: int, den: int) -> DataFrame:
    """The lists of tokens that several sets share.  Each entry has the set
    before it, the first set of the list, and some drawn from its block of sizes.

    Lists are in order of size, so an entry whose neighbours are too small and
    too large for it matches nothing in the list and is left out.  The drawn sets
    differ from list to list, so the members of a large group of similar sets
    meet enough others to become one group.
    """
    postings = sets.select(F.posexplode("tokens").alias("place", "token"), "set_id", "n")
    block = F.floor(F.log(F.col("n").cast("double")) / float(np.log(den / num)) + 1e-9) if num < den else F.col("n")
    entry = F.struct("set_id", "n", "place")
    order = Window.partitionBy("token").orderBy("n", "set_id")
    drawn = Window.partitionBy("token", "block").orderBy(F.xxhash64("token", "set_id"))
    return (
        postings.withColumn("before", F.lag(entry).over(order)).withColumn("after", F.lead("n").over(order))
        .withColumn("first", F.first(entry).over(order))
        .filter((F.col("before.n") * den >= F.col("n") * num) | (F.col("n") * den >= F.col("after") * num)).drop("after")
        .withColumn("block", block.cast("long")).withColumn("drawn", F.array_compact(F.array(*[F.lag(entry, i).over(drawn) for i in range(1, DRAWN + 1)])))
    )


def _possible(n: Column, place: Column, m: Column, other_place: Column, num: int, den: int) -> Column:
    """False if sizes and positions rule out that the threshold is reached."""
    most = F.least(n - place, m - other_place)
    return (F.least(n, m) * den >= F.greatest(n, m) * num) & (most * (num + den) >= (n + m) * num)


def _smaller(entries: DataFrame, num: int, den: int) -> DataFrame:
    """The entries that can be the smaller set of a pair, once for each block
    that the larger one may be in."""
    early = entries.filter(_possible(F.col("n"), F.col("place"), F.col("n"), F.lit(0), num, den))
    return early.withColumn("block", F.explode(F.array("block", F.col("block") + 1)))


def _open_pairs(entries: DataFrame, num: int, den: int) -> DataFrame:
    """The pairs (a, b) of sets in one list and of two groups that neither
    sizes and positions nor the smallest bitmaps rule out.

    A set can only match larger ones of its own block of sizes and the next, by
    a shingle early in its own order.  Each word of a bitmap is a column of its
    own: compiled for arrays, this condition takes gigabytes beside the heap.
    """
    words = FLIP_BITS // 64
    entries = entries.select("*", *[F.get("code", F.lit(i)).alias(f"code{i}") for i in range(words)]).drop("code")
    apart = sum((F.bit_count(F.col(f"l.code{i}").bitwiseXOR(F.col(f"r.code{i}"))) for i in range(words)), F.lit(0))
    return _smaller(entries, num, den).alias("l").join(entries.alias("r"), ["token", "block"]).filter(
        (F.struct("l.n", "l.set_id") < F.struct("r.n", "r.set_id")) & (F.col("l.component") != F.col("r.component"))
        & _possible(F.col("l.n"), F.col("l.place"), F.col("r.n"), F.col("r.place"), num, den)
        & (apart * (num + den) <= (F.col("l.n") + F.col("r.n")) * (den - num))
    ).select(F.least("l.set_id", "r.set_id").alias("a"), F.greatest("l.set_id", "r.set_id").alias("b")).distinct()


def _plausible(pairs: DataFrame, rows: DataFrame, num: int, den: int) -> DataFrame:
    """The pairs (a, b) whose bitmaps do not rule out the threshold: two sets
    differ in at least as many members as their bitmaps differ in bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, total in zip(batch["x"], batch["y"], batch["n"].to_pylist()):
                short, long = sorted((np.frombuffer(b.as_py(), np.uint64) for b in (x, y)), key=len)
                while len(long) > len(short):  # as if made with half the bits
                    long = long[: len(long) // 2] ^ long[len(long) // 2 :]
                keep.append(int(np.bitwise_count(short ^ long).sum()) * (num + den) <= total * (den - num))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda key, bits, n: rows.select(F.col("row").alias(key), F.col("flips").alias(bits), F.col("n").alias(n))
    both = pairs.join(side("a", "x", "n1"), "a").join(side("b", "y", "n2"), "b")
    return both.select("a", "b", "x", "y", (F.col("n1") + F.col("n2")).alias("n")).mapInArrow(compare, "a long, b long")


def _linked(
    pairs: DataFrame, rows: DataFrame, docs: DataFrame, size: int, num: int, den: int, known: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The pairs (a, b) whose sets reach the threshold, by their members, and
    the members (row, members) of all sets compared, those ``known`` included."""
    pairs = stored(_plausible(pairs, rows, num, den), "plausible-pairs")
    sets = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    if known is not None:
        sets = sets.join(known.select("row"), "row", "left_anti")
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id_key")
    wanted = stored(rows.select("row", id_key, "text_key").join(sets, "row"), "compared-sets")
    texts = docs.select(id_key, "text_key", "text").join(wanted, ["id_key", "text_key"]).dropDuplicates(["id_key", "text_key"])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = pa.schema([("row", pa.int64()), ("members", pa.binary())])
        for batch in in_parts(batches, "text"):
            yield record_batch(arrow, [batch["row"], [shingles(t, size).tobytes() for t in utf8(batch["text"])]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                both = np.frombuffer(x.as_py() + y.as_py(), np.uint64)
                both = np.sort(both, kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(den * common >= num * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = stored(texts.select("row", "text").mapInArrow(members, "row long, members binary"), "shingle-sets")
    if known is not None:
        found = known.unionByName(found)
    both = pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b")
    return stored(both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"), "similar-pairs"), found


def _linked_rows(groups: DataFrame, named: DataFrame, members: DataFrame, num: int, den: int) -> DataFrame:
    """For each set of a group, how many rows have another set that reaches
    the threshold with it (set_id, linked).

    Large groups are dealt into blocks, and each task compares two blocks, so
    what is moved grows with the number of blocks and not with that of pairs.
    """
    sets = groups.withColumnRenamed("node", "set_id").join(named.select("set_id", "copies", "n"), "set_id")
    sizes = stored(sets.groupBy("component").agg(F.count("*").alias("sets"), F.sum("n").alias("total"), F.sum("copies").alias("rows")), "group-sizes")
    sets = stored(sets.join(sizes, "component"), "grouped-sets")
    pairs = sets.filter("sets = 2").select("set_id", (F.col("rows") - F.col("copies")).alias("linked"))

    def count(block: pa.Table) -> pa.Table:
        ids, copies, part = (block[c].to_numpy() for c in ("set_id", "copies", "part"))
        low, high = block["low"][0].as_py(), block["high"][0].as_py()
        own = [np.frombuffer(m.as_buffer(), np.uint64) for m in block["members"]]
        n = np.array([len(x) for x in own])
        _, code, times = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        shared = times[code] > 1
        owner, code = np.repeat(np.arange(len(n)), n)[shared], (np.cumsum(times > 1) - 1)[code[shared]]
        order = np.argsort(code, kind="stable")
        owner, code = owner[order], code[order]
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        common = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, int(code[-1]) + 1 if len(code) else 0, _COLUMNS):
            a, b = np.searchsorted(code, [start, start + _COLUMNS])
            held = np.zeros((len(n), _COLUMNS), np.float32)
            held[owner[a:b], code[a:b] - start] = 1
            common += (held[left] @ held[right].T).astype(np.int64)
        linked = den * common >= num * (n[left][:, None] + n[right] - common)
        if low == high:
            np.fill_diagonal(linked, False)
            return pa.table({"set_id": ids[left], "linked": linked @ copies[right]})
        found = np.concatenate([linked @ copies[right], linked.T @ copies[left]])
        return pa.table({"set_id": np.concatenate([ids[left], ids[right]]), "linked": found})

    parts = F.floor(F.greatest(F.col("sets") / BLOCK_SETS, F.col("total") / BLOCK_MEMBERS)).cast("long") + 1
    dealt = (
        sets.filter("sets > 2").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
        .join(members.withColumnRenamed("row", "set_id"), "set_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "set_id", "copies", "members")
    )
    blocks = dealt.groupBy("component", "low", "high").applyInArrow(count, "set_id long, linked long")
    return pairs.unionByName(blocks.groupBy("set_id").agg(F.sum("linked").alias("linked")))


def similar_documents(docs: DataFrame, size: int = 5, num: int = 80, den: int = 100, count_links: bool = True) -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of
    at least ``num / den``.

    A set holds the distinct runs of ``size`` words, or the whole text if it is
    shorter.  Texts that are NULL or hold no word are linked with nothing.
    Repeated rows stay, rows with a NULL doc_id get the smallest doc_id of
    their group if it has one, an empty table gives no rows.  Columns: doc_id,
    n_shingles, component_id (the group's smallest doc_id), text_key, group_id
    (one number per group, also where doc_ids are missing or repeated) and,
    with ``count_links``, links: how many other rows reach the threshold with it.
    """
    docs = keyed(docs.select("doc_id", "text"))
    rows = stored(_fingerprints(docs, size, num, den).withColumn("row", F.monotonically_increasing_id()), "set-fingerprints")
    named = rows.filter("n > 0").groupBy("set_key").agg(F.min("row").alias("set_id"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("n").alias("n"))
    named = stored(named, "distinct-sets")
    distinct = _numbered(rows, named.select(F.col("set_id").alias("row"))).withColumnRenamed("row", "set_id")
    index = stored(_index(distinct, num, den), "shared-shingles")

    def near(index: DataFrame, other: str) -> DataFrame:
        possible = _possible(F.col("n"), F.col("place"), F.col(f"{other}.n"), F.col(f"{other}.place"), num, den)
        pairs = index.filter((F.col(f"{other}.set_id") != F.col("set_id")) & possible)
        return pairs.select(F.least("set_id", f"{other}.set_id").alias("a"), F.greatest("set_id", f"{other}.set_id").alias("b"))

    drawn = index.select("set_id", "n", "place", F.explode("drawn").alias("other"))
    tried = stored(near(index, "before").union(near(index, "first")).union(near(drawn, "other")).distinct(), "neighbour-pairs")
    links, members = _linked(tried, rows, docs, size, num, den)
    groups = stored(components(links), "similar-groups")

    # What is still open: pairs in one list and of two groups.
    entries = index.select("token", "block", "set_id", "n", "place").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    entries = entries.withColumn("component", F.coalesce("component", "set_id"))
    mixed = entries.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    codes = distinct.select("set_id", "code")
    entries = stored(entries.join(mixed.select("token"), "token", "left_semi").join(codes, "set_id"), "open-lists")
    open_pairs = _open_pairs(entries, num, den).join(tried, ["a", "b"], "left_anti")
    more, members = _linked(open_pairs, rows, docs, size, num, den, members)
    if more.limit(1).count():
        # One link says as much as all those between the same two groups.
        for side in ("a", "b"):
            more = more.join(groups.toDF(side, "group"), side, "left").withColumn(side, F.coalesce("group", side)).drop("group")
        groups = stored(components(links.union(more.select("a", "b").distinct())), "similar-groups")

    grouped = named.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = grouped.join(smallest, "component").select("set_key", "set_id", "component_id", "component", "copies")
    if count_links:
        by_set = by_set.join(_linked_rows(groups, named, members, num, den), "set_id", "left")
        by_set = by_set.withColumn("links", F.col("copies") - 1 + F.coalesce("linked", F.lit(0)))
    links = [F.coalesce("links", F.lit(0).cast("long")).alias("links")] * count_links
    by_set = by_set.drop("set_id", "copies", "linked")
    return rows.select("row", "doc_id", "text_key", "n", F.when(F.col("n") > 0, F.col("set_key")).alias("set_key")).join(by_set, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "text_key", F.coalesce("component", "row").alias("group_id"), *links
    )
