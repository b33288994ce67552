"""Column expressions against plain-Python statements of the same rules,
on random text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cartrec.functions import columns as C

INT_RULE = re.compile(r"\s*([+-]?\d+)(\.\d*)?\s*", re.ASCII)
TEXT = st.text(alphabet="0123456789+-. \tab", max_size=14)


def lenient_int_rule(text):
    if text is None:
        return None
    m = INT_RULE.fullmatch(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


def epoch_seconds_rule(text):
    if text is None:
        return None
    head = text[:10]
    m = re.fullmatch(r"\s*([+-]?\d+)\s*", head, re.ASCII)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_lenient_int_follows_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(C.lenient_int("v")).collect()]
    assert got == [lenient_int_rule(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789- .x", max_size=16)), min_size=1, max_size=40))
def test_epoch_seconds_follows_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(C.epoch_seconds("v")).collect()]
    assert got == [epoch_seconds_rule(t) for t in texts]


def padded(text, width=2):
    """Left-pad with zeros to ``width`` characters, cutting longer text to
    its first ``width`` characters (the rule of SQL ``lpad``)."""
    return text[:width] if len(text) >= width else "0" * (width - len(text)) + text


def variants(part: str):
    """Forms of a two-digit date part a log may hold: as is, unpadded,
    padded to three, over-long, or other digits."""
    return st.sampled_from([part, part.lstrip("0") or "0", "0" + part, part + "0", part[::-1], ""]) | st.text(
        alphabet="0123456789", max_size=3
    )


@st.composite
def day_and_rows(draw):
    day = draw(st.sampled_from([20251105, 20251115, 20251101, 20250101, 20241231]))
    text = str(day)
    row = st.tuples(st.sampled_from([text[:4], "2024", "25"]), variants(text[4:6]), variants(text[6:8]))
    return day, draw(st.lists(row, min_size=1, max_size=60))


@settings(max_examples=30, deadline=None)
@given(day_and_rows())
def test_receipt_day_filter_equals_padded_key(spark, case):
    day, parts = case
    df = spark.createDataFrame(parts, "year string, month string, day string")
    got = sorted(tuple(r) for r in df.where(C.receipt_day_filter(day)).collect())
    want = sorted(p for p in parts if p[0] + padded(p[1]) + padded(p[2]) == str(day))
    assert got == want


FLOAT32 = st.floats(width=32, allow_nan=False, allow_infinity=False)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(FLOAT32, min_size=1, max_size=12), min_size=1, max_size=20))
def test_factor_text_reads_back_to_the_same_floats(spark, vectors):
    import numpy as np

    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id int, f array<float>")
    for row in df.select("id", C.format_factors("id", "f").alias("line")).collect():
        head, body = row.line.split(",", 1)
        assert int(head) == row.id and body[0] == "[" and body[-1] == "]"
        back = np.array([float(x) for x in body[1:-1].split(", ")], dtype=np.float32)
        assert np.array_equal(back, np.array(vectors[row.id], dtype=np.float32))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.text(alphabet="ab:.x ", max_size=5)), min_size=1, max_size=5), min_size=1, max_size=20))
def test_join_then_split_gives_the_fields_back(spark, rows):
    width = max(len(r) for r in rows)
    padded_rows = [tuple(r) + (None,) * (width - len(r)) for r in rows]
    cols = [f"c{i}" for i in range(width)]
    df = spark.createDataFrame(padded_rows, ", ".join(f"{c} string" for c in cols))
    got = [r[0] for r in df.select(C.split_fields(C.join_fields(cols, "|"), "|")).collect()]
    assert got == [["" if v is None else v for v in r] for r in padded_rows]
