"""Sample several distinct segmentations of each text into subword pieces.

All segmentations of a text form a lattice.  Each whole segmentation carries
its log-probability plus Gumbel noise, and the ones with the largest sums are a
sample without replacement.  They are found best first: whatever branches off
a segmentation already found is one region with a known largest sum, so only
the winning region is ever opened.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartrec.llm.text import in_parts, keyed, record_batch

SPACE = "▁"
PART_CHARACTERS = 500_000  # about as many characters share one lattice
RANK_OFFSET = 10.0  # pieces are as likely as 1 / (rank + RANK_OFFSET)

_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall


def _largest(before: np.ndarray, used: np.ndarray, bound: np.ndarray | float, noise: np.ndarray) -> np.ndarray:
    """The largest sum, below ``bound``, of what leaves at each edge, from
    exponential ``noise``."""
    with np.errstate(divide="ignore", over="ignore"):
        size = before + np.log(np.where(used < 1 - 1e-12, 1 - used, 0))
        return np.where(np.isfinite(size), size - np.log(np.exp(size - bound) + noise), -np.inf)


class Lattice:
    """All segmentations of the words that were read last.

    A node is a character of a word, numbered by its distance from the word's
    end; its edges are the pieces that begin there, the shortest first.
    ``below`` is the share of the node's segmentations that use an edge before
    this one, so a random number leads to an edge.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        pieces = [i for i in range(len(p)) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        ranks = np.argsort(np.argsort([-p.get_score(i) for i in pieces], kind="stable"))
        chances = -np.log(ranks + RANK_OFFSET)
        chances -= np.log(np.exp(chances).sum())
        self.bytes = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.rare = 4 * float(chances.min())
        # Beginnings of pieces are numbered; a beginning and one more character lead to the next.
        names = [p.id_to_piece(i) for i in pieces]
        letters = {c: i + 1 for i, c in enumerate(sorted(set("".join(names))))}
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = [*letters.values()]
        longer: list[dict[int, int]] = [{}]
        ends = []
        for name in names:
            beginning = 0
            for c in name:
                beginning = longer[beginning].setdefault(letters[c], len(longer))
                if beginning == len(longer):
                    longer.append({})
            ends.append(beginning)
        self.whole, self.own = np.full(len(longer), -1, np.int64), np.zeros(len(longer))
        self.whole[ends], self.own[ends] = pieces, chances
        self._arrange(longer, len(letters) + 1)

    def _arrange(self, longer: list[dict[int, int]], letters: int) -> None:
        """Put what follows each beginning into one table, at ``base`` plus the
        letter, where ``before`` names the beginning that a place belongs to."""
        rng, room = np.random.default_rng(0), 8 * len(longer)
        self.base = np.zeros(len(longer), np.int32)
        self.before, self.next = np.full(room + letters, -1, np.int32), np.zeros(room + letters, np.int32)
        for beginning in sorted(range(len(longer)), key=lambda b: -len(longer[b])):
            if not (follow := longer[beginning]):
                break
            places = np.array([*follow])
            while (self.before[(base := int(rng.integers(room))) + places] >= 0).any():
                pass
            self.base[beginning] = base
            self.before[base + places], self.next[base + places] = beginning, [*follow.values()]

    def read(self, words: list[str]) -> None:
        """Replace the lattice by that of distinct ``words``.  A character that
        is no piece becomes its bytes, kept here as the number of pieces plus
        its code point."""
        lengths = np.array([len(w) for w in words], np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
        order = np.argsort(left.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable")
        node = np.full(len(codes) + 1, -1, np.int64)
        node[order] = np.arange(len(codes))
        self.begin = dict(zip(words, node[np.cumsum(lengths) - lengths].tolist()))

        letter = self.letter[codes]
        after = np.where(left > 1, node[1:], -1)
        at, beginning, length, found = np.arange(len(codes)), np.zeros(len(codes), np.int32), 0, []
        alone = np.ones(len(codes), bool)
        while len(at):
            place = self.base[beginning] + letter[at + length]
            known = np.flatnonzero(self.before[place] == beginning)
            at, beginning, length = at[known], self.next[place[known]], length + 1
            piece = self.whole[beginning]
            whole = np.flatnonzero(piece >= 0)
            start = at[whole]
            found.append((node[start], after[start + length - 1], piece[whole], self.own[beginning[whole]]))
            if length == 1:
                alone[start] = False
                start = np.flatnonzero(alone)
                found.append((node[start], after[start], len(self.processor) + codes[start], np.full(len(start), self.rare)))
            more = np.flatnonzero(left[at] > length)
            at, beginning = at[more], beginning[more]
        if not found:
            return
        count = sum(np.bincount(f[0], minlength=len(codes)) for f in found)
        self.first = np.concatenate([[0], np.cumsum(count)])
        self.start = np.repeat(np.arange(len(codes)), count)
        self.target, self.piece, own = np.empty_like(self.start), np.empty_like(self.start), np.empty(len(self.start))
        free = self.first[:-1].copy()
        for start, *edges in found:
            place = free[start]
            self.target[place], self.piece[place], own[place] = edges
            free[start] += 1

        totals, self.chance = np.zeros(len(codes) + 1), np.empty(len(own))
        nodes = np.concatenate([[0], np.cumsum(np.bincount(left)[1:])]).tolist()
        for a, b in zip(nodes, nodes[1:]):
            edges = slice(self.first[a], self.first[b])
            firsts, counts = self.first[a:b] - self.first[a], np.diff(self.first[a : b + 1])
            size = own[edges] + totals[self.target[edges]]
            best = np.maximum.reduceat(size, firsts)
            weight = np.exp(size - np.repeat(best, counts))
            whole = np.add.reduceat(weight, firsts)
            totals[a:b] = best + np.log(whole)
            self.chance[edges] = weight / np.repeat(whole, counts)
        so_far, firsts = np.cumsum(self.chance), self.first[:-1]
        self.below = np.zeros(len(so_far))
        self.below[1:] = (so_far - np.repeat(so_far[firsts] - self.chance[firsts], np.diff(self.first)))[:-1]
        self.below[firsts] = 0

    def follow(self, nodes: np.ndarray, sizes: np.ndarray, rngs: list[np.random.Generator]) -> tuple[np.ndarray, np.ndarray]:
        """A random way from each node to the end of its word: the edges in
        order, and how many each of ``nodes`` has.  ``sizes`` says how many nodes
        in turn draw from each of ``rngs``."""
        text = np.repeat(np.arange(len(sizes)), sizes)
        steps, owner, count = [], np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        while len(nodes):
            draws = np.bincount(text, minlength=len(sizes)).tolist()
            # Most go on by the longest piece, so the search begins there.
            edges, chosen = self.first[nodes + 1] - 1, np.concatenate([rng.random(n) for rng, n in zip(rngs, draws) if n])
            long = np.flatnonzero(self.below[edges] > chosen)
            while len(long):
                edges[long] -= 1
                long = long[self.below[edges[long]] > chosen[long]]
            steps.append((owner, edges))
            count[owner] += 1
            nodes = self.target[edges]
            on = nodes >= 0
            owner, nodes, text = owner[on], nodes[on], text[on]
        found, first = np.empty(count.sum(), np.int64), np.cumsum(count) - count
        for n, (owner, edges) in enumerate(steps):
            found[first[owner] + n] = edges
        return found, count

    def samples_of(self, texts: list[str], k: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
        """For each text up to ``k`` distinct segmentations as (edges,
        log-probability, inclusion score), the largest perturbed ones first."""
        split = [_WORDS(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.read(list(dict.fromkeys(w for words in split for w in words)))
        words = [np.array([self.begin[w] for w in s], np.int64) for s in split]
        rngs = [np.random.default_rng(seed) for seed in seeds]
        bounds = np.full(len(texts), np.nan)
        paths: list[list[tuple]] = [[] for _ in texts]
        taken: list[dict[tuple[int, int], list[int]]] = [{} for _ in texts]
        # Each open text has the beginning of its next segmentation and the nodes from which it goes on.
        going = [(i, np.zeros(0, np.int64), w) for i, w in enumerate(words) if len(w)]
        while going:
            chosen = [i for i, _, _ in going]
            drawing = [rngs[i] for i in chosen]
            sizes = np.array([len(rest) for _, _, rest in going])
            more, count = self.follow(np.concatenate([rest for _, _, rest in going]), sizes, drawing)
            ends = np.concatenate([[0], np.cumsum(count)])[np.concatenate([[0], np.cumsum(sizes)])].tolist()
            edges = [np.concatenate([begun, more[a:b]]) for (_, begun, _), a, b in zip(going, ends, ends[1:])]
            sizes = np.array([len(e) for e in edges])
            used = self.chance[np.concatenate(edges)]
            own, cuts = np.log(used), np.cumsum(sizes)[:-1]
            logs = np.concatenate([np.cumsum(x) for x in np.split(own, cuts)])
            for i in chosen:
                if not paths[i]:
                    bounds[i] = rngs[i].gumbel()
            noise = np.concatenate([rng.exponential(size=n) for rng, n in zip(drawing, sizes.tolist())])
            regions = _largest(logs - own, used, np.repeat(bounds[chosen], sizes), noise)
            again = []
            for (i, begun, _), *path in zip(going, edges, np.split(regions, cuts), np.split(used, cuts), np.split(logs, cuts)):
                path[1][: len(begun)] = -np.inf
                paths[i].append(path)
                tops = [p[1].max() for p in paths[i]]
                top = int(np.argmax(tops))
                bounds[i] = tops[top]
                if len(paths[i]) < k and bounds[i] > -np.inf:
                    again.append((i, *self._branch(words[i], top, paths[i][top], taken[i], bounds[i], rngs[i])))
            going = again
        found = []
        for own_paths, bound in zip(paths, bounds.tolist()):
            sums = [(p[0], float(p[3][-1])) for p in own_paths]
            found.append([(e, s, 1.0 if bound == -np.inf else float(-np.expm1(-np.exp(min(s - bound, 50.0))))) for e, s in sums] or [(np.zeros(0, np.int64), 0.0, 1.0)])
        return found

    def _branch(self, words: np.ndarray, number: int, path: list, taken: dict, bound: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Leave ``path`` where its region is largest, by an edge not taken
        there before: the edges so far, and the nodes from which to go on."""
        edges, region, used, logs = path
        at = int(region.argmax())
        gone = taken.setdefault((number, at), [int(edges[at])])
        node = self.start[edges[at]]
        others = np.array([e for e in range(self.first[node], self.first[node + 1]) if e not in gone])
        edge = int(rng.choice(others, p=self.chance[others] / self.chance[others].sum()))
        gone.append(edge)
        used[at] += self.chance[edge]
        before = logs[at : at + 1] - np.log(self.chance[edges[at]])
        region[at] = _largest(before, used[at : at + 1], bound, rng.exponential(size=1))[0] if len(others) > 1 else -np.inf
        begun = np.append(edges[:at], edge)
        done, follow = np.count_nonzero(self.target[begun] < 0), self.target[edge]
        return begun, words[done:] if follow < 0 else np.concatenate([[follow], words[done + 1 :]])

    def samples(self, text: str, k: int, seed: int) -> list[tuple[np.ndarray, float, float]]:
        """The samples of one text."""
        return self.samples_of([text], k, [seed])[0]

    def ids(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids of a segmentation, with byte pieces for rare characters."""
        if not len(edges):
            return np.zeros(0, np.int32)
        ids, known = self.piece[edges], len(self.processor)
        rare = ids >= known
        if not rare.any():
            return ids.astype(np.int32)
        codes = ids[rare] - known
        sizes = np.ones(len(ids), np.int64)
        sizes[rare] += (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        spelled = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
        found = np.repeat(ids, sizes).astype(np.int32)
        found[np.repeat(rare, sizes)] = self.bytes[np.frombuffer(spelled, np.uint8)]
        return found


@lru_cache(maxsize=1)
def _lattice(model: bytes) -> Lattice:
    return Lattice(model)


def sample_segmentations(docs: DataFrame, model_path: str, k: int = 2, seed: int = 0) -> DataFrame:
    """``k`` distinct segmentations of every text, or all if it has fewer.

    The same doc_id, text and ``seed`` give the same sample wherever the row
    lies.  NULL and empty texts have one segmentation without pieces; repeated
    rows repeat their samples; an empty table gives no rows.  Columns: doc_id,
    sample (from 1), ids, log_prob of the segmentation among all of its text,
    and ``inclusion``, the chance of being sampled given the first sum left out.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    arrow = pa.schema([("doc_id", pa.int64()), ("sample", pa.int32()), ("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("inclusion", pa.float64())])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model.value)
        for part in in_parts(batches, "text", PART_CHARACTERS):
            texts = [t or "" for t in part["text"].to_pylist()]
            found = lattice.samples_of(texts, k, [s % (1 << 63) for s in part["row_seed"].to_pylist()])
            rows = [
                (doc_id, n + 1, lattice.ids(edges), log_prob, inclusion)
                for doc_id, samples in zip(part["doc_id"].to_pylist(), found)
                for n, (edges, log_prob, inclusion) in enumerate(samples)
            ]
            yield record_batch(arrow, zip(*rows))

    rows = keyed(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    rows = rows.select("doc_id", F.xxhash64("doc_id", "text_key", F.lit(seed)).alias("row_seed"), "text")
    return rows.mapInArrow(sample, "doc_id long, sample int, ids array<int>, log_prob double, inclusion double")


def texts_of(ids: pa.Array, processor: sentencepiece.SentencePieceProcessor) -> pa.Array:
    """The text of each list of piece ids; NULL gives NULL."""
    return pa.array([processor.decode(i.values.to_numpy().tolist()) if i.is_valid else None for i in ids], pa.string())


def decode(rows: DataFrame, model_path: str, keep_ids: bool = False) -> DataFrame:
    """``rows`` with the ``text`` that their ``ids`` stand for, in place of
    the ids or, with ``keep_ids``, beside them; NULL ids give NULL."""
    with open(model_path, "rb") as f:
        model = rows.sparkSession.sparkContext.broadcast(f.read())
    columns = [c for c in rows.columns if c != "text" and (keep_ids or c != "ids")]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _lattice(model.value).processor
        for batch in in_parts(batches, "ids", PART_CHARACTERS):
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in columns], texts_of(batch["ids"], processor)], names=[*columns, "text"])

    return rows.select(*columns, *["ids"] * (not keep_ids)).mapInArrow(decoded, rows.select(*columns).withColumn("text", F.lit("").cast("string")).schema)
