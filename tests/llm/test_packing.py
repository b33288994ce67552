"""Packing: ids equal the tokenizer's, sequences are gapless and few."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartrec.llm.packing import Encoder, pack_documents, packing_plan, sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
with open(PATH, encoding="utf-8") as f:
    ENCODER = Encoder(f.read())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sé9.　\x1c\x85"), st.characters(codec="utf-8")), max_size=60))
def test_merged_ids_equal_the_tokenizers(text):
    want = ENCODER.tokenizer.encode(text, add_special_tokens=False).ids
    assert ENCODER.encode(text).tolist() == want


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), max_size=40))
def test_plan_places_each_piece_once_without_gaps(counts):
    ranks, filled = defaultdict(list), defaultdict(list)
    for length, first, end, each, sequence, offset in packing_plan(counts, 64):
        for r in range(first, end):
            ranks[length].append(r)
            filled[sequence + (r - first) // each].append((offset + (r - first) % each * length, length))
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(k * n for k, n in counts.items())
    assert len(filled) <= 2 * total / 64 + 1


def test_varied_lengths_pack_almost_perfectly():
    rng = np.random.default_rng(7)
    lengths, n = np.unique(np.clip(rng.lognormal(5.5, 1, 20_000).astype(int), 1, 1024), return_counts=True)
    plan = packing_plan(dict(zip(lengths.tolist(), n.tolist())), 1024)
    used = max(s + -(-(end - first) // each) for _, first, end, each, s, _ in plan)
    assert used <= np.ceil((lengths * n).sum() / 1024) * 1.002 + 1


def test_packed_ids_round_trip(spark, tokenizer):
    texts = [None, "", "Hello <|endoftext|> world", "word " * 3000, "x" * 50, "same", "same", "é　 \n\n a"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(5, "same", "clash"), (None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = pack_documents(docs, PATH, capacity=128, keep_ids=True).persist()
    found = packed.collect()
    joined = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in sequences(packed).collect()}
    assert sum(map(len, joined.values())) == sum(r["length"] for r in found)
    by_doc = defaultdict(list)
    for r in found:
        ids = joined[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert zlib.crc32(ids.tobytes()) == r["ids_crc32"] and len(ids) == r["length"] <= 128
        by_doc[r["doc_id"]].append((r["start"], ids.tolist()))
    for doc_id, text, _ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        got = [x for _, part in sorted(by_doc[doc_id]) for x in part]
        assert got == (want * 2 if doc_id == 5 else want)


@pytest.mark.parametrize("blanks", [" " * 3_000_000, "\n" * 1_200_000, " x" + "\t " * 600_000])
def test_long_blank_runs(tokenizer, blanks):
    text = f"a{blanks}b"
    assert ENCODER.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
