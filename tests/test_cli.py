"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from cartrec import __main__ as cli


def test_parse_params():
    assert cli.parse_params(["day=20251115", "share=0.5", "as_of=2025-11-16"]) == {
        "day": 20251115,
        "share": 0.5,
        "as_of": "2025-11-16",
    }
    with pytest.raises(ValueError):
        cli.parse_params(["day"])


def test_runs_a_job_to_a_new_folder(spark, sf_small, scratch):
    out = os.path.join(scratch, "facts")
    assert cli.main(["snapshot_day", sf_small, "day=20251116", "--out", out]) == 0
    got = spark.read.parquet(out)
    want = spark.read.parquet(f"{sf_small}/product_snapshots.parquet").where("date_id = 20251116")
    assert got.count() == want.count()
