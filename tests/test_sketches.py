"""Estimates against exact counts; heavy hitters against their thresholds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartrec.operators.cart import click_date_id
from cartrec.functions.columns import variant_id
from cartrec.plans import cart_reports


DATA = pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])


@DATA
def test_daily_devices_within_five_percent(spark, request, data):
    sf_mid = request.getfixturevalue(data)
    got = {r.date_id: r.devices for r in cart_reports.approx_daily_cart_devices_job(spark, sf_mid).collect()}
    clicks = spark.read.parquet(f"{sf_mid}/mobile_clicks.parquet").where(F.col("oper_id") == "GDS_DT_CART_ADD")
    exact = {r.d: r.n for r in clicks.groupBy(click_date_id().alias("d")).agg(F.countDistinct("udid").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@DATA
def test_product_reach_within_bounds(spark, request, data):
    sf_mid = request.getfixturevalue(data)
    got = {r.product_skn: (r.devices, r.accounts) for r in cart_reports.approx_product_reach_job(spark, sf_mid).collect()}
    facts = spark.read.parquet(f"{sf_mid}/cart_fact_history.parquet")
    exact = {
        r.product_skn: (r.d, r.a)
        for r in facts.groupBy("product_skn").agg(F.countDistinct("browser_uniq_id").alias("d"), F.countDistinct("user_log_acct").alias("a")).collect()
    }
    assert got.keys() == exact.keys()
    for k, (d, a) in exact.items():
        for est, true in zip(got[k], (d, a)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


@DATA
def test_top_variants_thresholds(spark, request, data):
    sf_mid = request.getfixturevalue(data)
    got = {(r.date_id, r.product_skc): r.clicks for r in cart_reports.approx_top_cart_variants_job(spark, sf_mid).collect()}
    clicks = spark.read.parquet(f"{sf_mid}/mobile_clicks.parquet").where(F.col("oper_id") == "GDS_DT_CART_ADD")
    per = clicks.select(click_date_id().alias("d"), variant_id("param").alias("v")).where("v IS NOT NULL")
    counts = {(r.d, r.v): r.n for r in per.groupBy("d", "v").agg(F.count("*").alias("n")).collect()}
    totals = {}
    for (d, _), n in counts.items():
        totals[d] = totals.get(d, 0) + n
    for (d, v), n in counts.items():
        if n >= 0.01 * totals[d]:
            assert (d, v) in got
        if n < 0.005 * totals[d]:
            assert (d, v) not in got
    for key, est in got.items():
        assert counts[key] - 0.001 * totals[key[0]] <= est <= counts[key]
