"""Attribute ranges, facts of days without a snapshot, repaired facts, device
sketches and published profiles."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartrec.operators import catalogue
from cartrec.plans import cart_jobs, catalogue_jobs, reach_jobs
from cartrec.session import unique_name
from cartrec.sources import documents
from tests.conftest import canon


def test_ranges_rebuild_every_snapshot_day(spark, sf_small, odd_dir):
    for sf in (sf_small, odd_dir):
        products = spark.read.parquet(f"{sf}/product_snapshots.parquet")
        listed = defaultdict(set)
        for r in products.collect():
            listed[r.date_id].add((r.product_skn, r.brand_id, r.sort_three, r.gender))
        ranges = catalogue.attribute_ranges(products).collect()
        for day, want in listed.items():
            found = [tuple(r)[:4] for r in ranges if r.valid_from <= day <= r.valid_to]
            assert len(found) == len(want) and set(found) == want


def test_gap_days_take_the_latest_earlier_snapshot():
    assert catalogue.latest_days([1, 4, 5, 9], [2, 4, 8]) == {4: 4, 5: 4, 9: 8}


def test_gap_facts_leave_other_days_alone(spark, sf_small):
    table = cart_jobs.fact_table_from_history(spark, sf_small)
    before = canon(spark.table(table).collect())
    for _ in range(2):
        gap = catalogue_jobs.snapshot_gap_facts_job(spark, sf_small, table)
        assert gap.count() and {r.date_id for r in gap.collect()} == {20251117}
        assert canon(spark.table(table).where("date_id <> 20251117").collect()) == before


def test_repair_twice_changes_nothing(spark, sf_small):
    table = cart_jobs.fact_table_from_history(spark, sf_small)
    first = canon(catalogue_jobs.cart_fact_attribute_repair_job(spark, sf_small, table).collect())
    assert canon(catalogue_jobs.cart_fact_attribute_repair_job(spark, sf_small, table).collect()) == first
    assert first != canon(cart_jobs.fact_history(spark, sf_small).collect())


@pytest.mark.parametrize("window", [(20251001, 20251031), (20251030, 20251102), (20240101, 20240102)])
def test_reach_is_close_to_exact_counts(spark, odd_dir, window):
    want = defaultdict(set)
    for r in cart_jobs.fact_history(spark, odd_dir).where(F.col("date_id").between(*window)).collect():
        for group in (("all", None), ("brand", r.brand_id), ("category", r.small_sort_id), ("gender", r.gender)):
            want[group] |= {r.browser_uniq_id}
    found = {(r.dimension, r.value): r.devices for r in reach_jobs.cart_reach_by_window_job(spark, odd_dir, *window).collect()}
    assert set(found) == set(want)
    for group, devices in want.items():
        n = len(devices - {None})
        assert abs(found[group] - n) <= (1 if n < 20 else 0.05 * n)


def test_reach_answers_from_stored_days(spark, sf_small):
    table = unique_name("reach")
    reach_jobs.cart_reach_by_window_job(spark, sf_small, table=table)
    facts = cart_jobs.fact_history(spark, sf_small)
    total = lambda day: {r.devices for r in reach_jobs.cart_reach_by_window_job(spark, sf_small, day, day, table).where("dimension = 'all'").collect()}
    other = total(20251006)
    reach_jobs.refresh_reach(spark, facts.where("date_id = 20251005").limit(1), table, [20251005])
    assert total(20251005) == {1} and total(20251006) == other
