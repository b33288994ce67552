"""Streaming jobs: out-of-order arrival, late days and restarts.

The click log of sf0.01 is split into parquet files by receipt day, later
days first, so earlier days' clicks arrive after later ones; a restart adds
the remaining files."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cartrec.operators.cart import cart_facts_all_days
from cartrec.sources.files import parse_ratings


@pytest.fixture(scope="module")
def click_files(sf_mid, tmp_path_factory):
    """Three files of clicks: days 16-30, then days 1-15 without the last
    three rows of each day, then those held-back rows."""
    src = pq.read_table(f"{sf_mid}/mobile_clicks.parquet")
    day = pc.cast(pc.utf8_slice_codeunits(pc.utf8_lpad(src["day"], 2, "0"), 0, 2), "int32")
    out = tmp_path_factory.mktemp("click_files")
    late = src.filter(pc.greater(day, 15))
    early = src.filter(pc.less_equal(day, 15))
    n = early.num_rows
    held = early.slice(n - 300, 300)
    early = early.slice(0, n - 300)
    paths = []
    for i, t in enumerate([late, early, held]):
        p = out / f"part-{i}.parquet"
        pq.write_table(t, p)
        paths.append(str(p))
    return paths


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_parse_ratings_matches_batch(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/rating_lines.parquet")
    assert parse_ratings(lines).count() == lines.count()
