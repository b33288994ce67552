"""Toxicity by a weighted grammar of clauses.

Words are read as insults, threats, addressed persons, negations and reports of
speech.  Three finite-state transducers, composed into one, follow each clause
and tell insults that are aimed at someone from those that are denied or only
reported.  How much an insult counts is learned from labelled documents, also
for word stems that no list names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartrec.llm.features import label_sample
from cartrec.llm.text import record_batch, stored

SAMPLE_PER_LABEL = 4_000  # labelled documents kept for each of the two labels
STEM_LETTERS = range(3, 9)
MOST_STEMS = 20_000  # considered, the most frequent ones first
SIGNIFICANT = 20.0  # least log-likelihood ratio of a learned stem
LEAST_WEIGHT = 1.5
SETTLED = 2.0  # log odds at which a document needs no further stem
LISTED_WEIGHT = 3.0  # of an insult that is listed and not learned
NEGATION_REACH = 3  # words after a negation that it covers

OTHER, END, INSULT, THREAT, TARGET, NOT, SAYS, AIMED, DENIED, REPORTED, MENACE, NAMED = range(12)
# What a use adds to an insult's own weight; a threat counts only if aimed.
USE_WEIGHT = {INSULT: 0.0, AIMED: 1.0, DENIED: -2.0, REPORTED: -2.0, MENACE: 1.0}

# English, German, French and Spanish words by their part in the grammar.
WORDS = {
    INSULT: "idiot moron imbecile loser scum arschloch dummkopf abschaum connard abruti ordure imbécil escoria",
    THREAT: "kill hurt stab shoot strangle töten umbringen erschießen tuer frapper étrangler matar golpear disparar",
    TARGET: "you your yourself du dich dir euch tu toi vous tú ti usted ustedes",
    NOT: "not never no isn't aren't nicht nie kein keine pas jamais nunca",
    SAYS: "said says wrote writes claimed called sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
_TOKEN = re.compile(r"[^\W\d_]+(?:'t\b)?|[.!?;\n]")


def negation(state: int, symbol: int) -> tuple[int, int]:
    """Insults and threats soon after a negation are denied."""
    if symbol in (NOT, END):
        return NEGATION_REACH if symbol == NOT else 0, symbol
    return max(state - 1, 0), DENIED if state and symbol in (INSULT, THREAT) else symbol


def report(state: int, symbol: int) -> tuple[int, int]:
    """Insults and threats after a verb of saying are someone else's."""
    if symbol in (SAYS, END):
        return int(symbol == SAYS), symbol
    return state, REPORTED if state and symbol in (INSULT, THREAT) else symbol


def address(state: int, symbol: int) -> tuple[int, int]:
    """Insults and threats in a clause that addresses someone are aimed.  The
    state is the person, or the insult or threat that waits for one."""
    if symbol == END:
        return 0, symbol
    if symbol == TARGET:
        return TARGET, NAMED if state in (INSULT, THREAT) else symbol
    if symbol in (INSULT, THREAT):
        return (TARGET, AIMED if symbol == INSULT else MENACE) if state == TARGET else (symbol, symbol)
    return state, symbol


def compose(*steps: Callable[[int, int], tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """One transducer that passes each symbol through all ``steps``: for each
    of its states and each symbol the next state and what comes out."""
    start = (0,) * len(steps)
    numbers, table = {start: 0}, []
    for states in (reached := [start]):
        row = []
        for symbol in range(NAMED + 1):
            after, out = [], symbol
            for step, state in zip(steps, states):
                state, out = step(state, out)
                after.append(state)
            if (after := tuple(after)) not in numbers:
                numbers[after] = len(reached)
                reached.append(after)
            row.append((numbers[after], out))
        table.append(row)
    return table


GRAMMAR = compose(negation, report, address)


@dataclass
class ToxicityModel:
    """Weights of insulting stems and the log odds of a text without any."""

    stems: dict[str, float]
    prior: float
    listed: dict[str, int] = field(default_factory=lambda: {w: s for s, words in WORDS.items() for w in words.split()})

    def read(self, word: str) -> tuple[int, float]:
        """A word's part in the grammar and its weight as an insult."""
        weight = max((self.stems.get(word[:n], 0.0) for n in STEM_LETTERS if n <= len(word)), default=0.0)
        symbol = self.listed.get(word, OTHER)
        if weight:
            return INSULT, weight
        return symbol, LISTED_WEIGHT if symbol in (INSULT, THREAT) else 0.0

    def scorer(self) -> Callable[[str], float]:
        """Scores texts from 0 to 1: the log odds of the strongest use of each
        distinct insult or threat, added up."""
        read = lru_cache(1 << 16)(self.read)

        def score(text: str) -> float:
            state, waiting, found = 0, None, {}
            for match in _TOKEN.finditer(text.lower()):
                word = match.group()
                symbol, weight = (END, 0.0) if word in ".!?;\n" else read(word)
                if symbol == OTHER and not state:
                    continue
                state, use = GRAMMAR[state][symbol]
                if use == NAMED and waiting:
                    word, weight, use = *waiting, AIMED
                if symbol in (INSULT, THREAT):
                    waiting = word, weight
                if use in USE_WEIGHT:
                    found[word] = max(found.get(word, 0.0), weight + USE_WEIGHT[use])
            return float(1 / (1 + np.exp(-np.clip(self.prior + sum(found.values()), -30, 30))))

        return score


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that are not learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def _stems(text: str | None) -> set[str]:
    words = {m.group() for m in _TOKEN.finditer((text or "").lower())}
    return {w[:n] for w in words for n in STEM_LETTERS if n <= len(w)}


def _evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of finding a stem this often in toxic and other
    documents, if ``share`` of all documents were toxic by chance."""
    both = toxic + clean
    part = lambda n, usual: 2 * n * np.log(np.maximum(n, 1) / np.maximum(usual, 1e-9))
    return np.where(toxic > both * share, part(toxic, both * share) + part(clean, both * (1 - share)), 0)


def _chosen(held: list[np.ndarray], toxic: np.ndarray, stems: np.ndarray, prior: float) -> dict[str, float]:
    """The stems that together settle the toxic documents, the most telling one
    first; each is judged by the documents that those before it leave open.

    So a stem that merely occurs in the copies of one toxic text is not chosen.
    """
    doc = np.repeat(np.arange(len(held)), [len(h) for h in held])
    stem = np.concatenate([np.zeros(0, np.int64), *held])
    clean = np.bincount(stem[~toxic[doc]], minlength=len(stems))
    every = np.bincount(stem[toxic[doc]], minlength=len(stems))
    weight = np.log((every + 0.5) / (toxic.sum() + 1)) - np.log((clean + 0.5) / ((~toxic).sum() + 1))
    odds, chosen = np.full(len(held), prior), {}
    while len(stems):
        left = toxic & (odds < SETTLED)
        found = np.bincount(stem[left[doc]], minlength=len(stems))
        value = np.where(weight > LEAST_WEIGHT, _evidence(found, clean, left.sum() / max(1, left.sum() + (~toxic).sum())), 0)
        value[list(chosen)] = 0
        best = int(value.argmax())
        if value[best] < SIGNIFICANT:
            break
        chosen[best] = float(weight[best])
        odds[doc[stem == best]] += weight[best]
    return {str(stems[i]): w for i, w in chosen.items()}


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic), leaving out the held-out third.

    A document labelled more than once counts with its mean label, rounded.
    Word stems are learned from a bounded sample of toxic and other documents.
    """
    known = (
        labels.filter(~held_out(F.col("doc_id"))).groupBy("doc_id")
        .agg(F.round(F.avg("toxic")).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
    )
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    prior = float(np.log((shares.get(1, 0) + 1) / (shares.get(0, 0) + 9)))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = stored(texts.join(F.broadcast(label_sample(known, per_label)), "doc_id").select("label", "text"), "labelled-texts")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = pa.schema([("stem", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])
        seen = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                seen[label].update(_stems(text.as_py()))
        stems = list(seen[1])
        yield record_batch(arrow, [stems, [seen[1][s] for s in stems], [seen[0][s] for s in stems]])

    counts = sample.mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.col("toxic") / (F.col("clean") + 1)
    often = counts.filter(F.col("toxic") >= 3).filter(ratio * (sizes.get(0, 0) + 1) > 2 * sizes.get(1, 0)).orderBy(F.desc("toxic"), "stem").limit(MOST_STEMS)
    # Of stems in the same documents the longest is judged first.
    stems = np.array(sorted((r["stem"] for r in often.select("stem").collect()), reverse=True), object)
    if not len(stems):
        return ToxicityModel({}, prior)
    shared = docs.sparkSession.sparkContext.broadcast({s: i for i, s in enumerate(stems)})

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = pa.schema([("label", pa.int32()), ("stems", pa.list_(pa.int32()))])
        for batch in batches:
            yield record_batch(arrow, [batch["label"], [[shared.value[s] for s in _stems(t.as_py()) if s in shared.value] for t in batch["text"]]])

    rows = sample.mapInArrow(hold, "label int, stems array<int>").toPandas()
    return ToxicityModel(_chosen([np.asarray(s, np.int64) for s in rows["stems"]], rows["label"].to_numpy() == 1, stems, prior), prior)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; all rows and columns stay.

    NULL text counts as empty and scores as a text without any insult; an empty
    table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c != "toxicity"]
    schema = docs.select(*columns).withColumn("toxicity", F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = shared.value.scorer()
        for batch in batches:
            found = pa.array([rate(t.as_py() or "") for t in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*columns, "toxicity"])

    return docs.select(*columns).mapInArrow(scored, schema)
