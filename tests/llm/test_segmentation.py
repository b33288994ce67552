"""Sampled segmentations: round trips, distinctness and frequencies."""

from __future__ import annotations

import hashlib
import os
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartrec.llm import jobs
from cartrec.llm.segmentation import Lattice, decode, sample_segmentations, texts_of

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def lattice():
    with open(PATH, "rb") as f:
        return Lattice(f.read())


def test_samples_follow_the_lattice_without_replacement(lattice):
    """Over many seeds the first sample has the segmentation's own
    probability, and asking for more than there are gives each one once."""
    everything = lattice.samples("the a", 10_000, 1)
    chances = {tuple(lattice.ids(e)): np.exp(log) for e, log, _ in everything}
    assert len(chances) == len(everything) and abs(sum(chances.values()) - 1) < 1e-9
    assert all(lattice.processor.decode([int(i) for i in ids]) == "the a" for ids in chances)
    runs = 6000
    pairs = [[tuple(lattice.ids(e)) for e, _, _ in lattice.samples("the a", 2, seed)] for seed in range(runs)]
    first, second = Counter(p[0] for p in pairs), Counter(p[1] for p in pairs)
    assert all(a != b for a, b in pairs)
    for ids, p in chances.items():
        assert abs(first[ids] / runs - p) < 0.03
        later = sum(q * p / (1 - q) for other, q in chances.items() if other != ids)
        assert abs(second[ids] / runs - later) < 0.03


def test_round_trip_of_whole_texts(spark, sf_small):
    odd = [None, "", " ", "  two  spaces ", "\n\ttab", "\U0001f600 你好 \x00 \x85", "word " * 20_000, "x" * 20_000, "▁ mark"]
    rows = [(i, t, 1) for i, t in enumerate(odd)] + [(None, "no id", 1), (4, "\n\ttab", 1)]
    rows += [(r.doc_id + 100, r.text, 1) for r in spark.read.parquet(f"{sf_small}/documents.parquet").limit(60).collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sample int")
    found = sample_segmentations(docs, PATH).persist()
    texts = {r[0]: (r[1] or "").replace("▁", " ") for r in rows}
    for r in decode(found, PATH).collect():
        assert r.text == texts[r.doc_id] and r.log_prob <= 1e-9 and 0 <= r.inclusion <= 1
    samples = {}
    for r in found.collect():
        samples.setdefault(r.doc_id, set()).add(tuple(r.ids))
    assert set(samples) == set(texts) and all(len(samples[i]) == 2 for i in texts if (i or 0) >= 100)
    again = sample_segmentations(docs.repartition(7), PATH)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, found.collect()))
    assert sample_segmentations(docs.limit(0), PATH).count() == 0


def test_job_decodes_every_sample(spark, sf_small):
    digest = lambda text: hashlib.sha256((text or "").replace("▁", " ").encode()).hexdigest()
    want = {(r.doc_id, digest(r.text)) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = jobs.sampled_segmentations_job(spark, sf_small, PATH).select("doc_id", "text_sha256").collect()
    assert {tuple(r) for r in rows} == want


def test_texts_share_one_lattice(lattice):
    """Texts sampled together give what each gives alone, and thousands of new
    words take seconds; the words are made up for the test."""
    rng = np.random.default_rng(5)
    words = ["".join(chr(97 + c) for c in rng.integers(0, 26, n)) for n in rng.integers(3, 14, 60_000)]
    texts = [" ".join(words[i : i + 300]) for i in range(0, len(words), 300)] + ["", "é\n\U0001f600 \x00", "the a"]
    start = time.process_time()
    together = [[(lattice.ids(e).tolist(), log, inclusion) for e, log, inclusion in s] for s in lattice.samples_of(texts, 2, range(len(texts)))]
    assert time.process_time() - start < 6
    for i in (0, 77, len(texts) - 3, len(texts) - 2, len(texts) - 1):
        assert [(lattice.ids(e).tolist(), log, inclusion) for e, log, inclusion in lattice.samples(texts[i], 2, i)] == together[i]
        assert all(lattice.processor.decode(ids) == texts[i] for ids, _, _ in together[i])


def test_reading_ids_costs_less_than_decoding_them(lattice):
    """Lists of ids reach the decoder without an object for each id in between."""
    ids = lattice.processor.encode("some words and others " * 100)
    lists = [ids, None, [], *[ids] * 1500]
    column = pa.array(lists, pa.list_(pa.int32()))

    def seconds(work):
        start = time.process_time()
        found = work()
        return time.process_time() - start, found

    alone, texts = seconds(lambda: [None if i is None else lattice.processor.decode(i) for i in lists])
    whole, found = seconds(lambda: texts_of(column, lattice.processor))
    assert found.to_pylist() == texts and whole < 3 * alone
