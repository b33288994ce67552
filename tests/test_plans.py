"""Physical plans: filters reach the scan, dimensions are broadcast behind
a size check, aggregates combine map-side, and no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from cartrec.operators import cart
from cartrec.operators.history import filter_date_window
from cartrec.plans import cart_jobs, cart_reports, document_jobs, rating_jobs
from cartrec.session import has_at_most
from cartrec.sources.tables import append_partitions, create_fact_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_day_filter_and_event_code_pushed_to_scan(spark, sf_mid):
    clicks, variants, products = cart_jobs.cart_inputs(spark, sf_mid)
    p = plan(cart.daily_cart_facts(clicks, variants, products, 20251115))
    assert "EqualTo(oper_id,GDS_DT_CART_ADD)" in p
    assert "EqualTo(year,2025)" in p
    assert "BroadcastHashJoin" in p
    assert "partial_max(user_log_acct" in p and "partial_min(time_stamp_click" in p


def test_snapshot_day_filter_reaches_scan(spark, sf_mid):
    _, _, products = cart_jobs.cart_inputs(spark, sf_mid)
    p = plan(cart.snapshot(products, 20251117))
    assert "EqualTo(date_id,20251117)" in p


def test_scan_reads_only_needed_columns(spark, sf_mid):
    clicks, _, _ = cart_jobs.cart_inputs(spark, sf_mid)
    p = plan(cart.collapse_all_days(clicks))
    read_schema = p[p.index("ReadSchema") :].split("\n")[0]
    assert "month" in read_schema and "udid" in read_schema


def test_window_filter_prunes_partitions(spark, sf_mid, scratch):
    table = create_fact_table(spark, f"{scratch}/t")
    append_partitions(spark, cart_jobs.fact_history(spark, sf_mid), table)
    p = plan(filter_date_window(spark.table(table), 20251024, 20251031))
    assert "PartitionFilters" in p and "20251024" in p


def test_size_check_counts_at_most_bound(spark):
    df = spark.range(100)
    assert has_at_most(df, 100) and not has_at_most(df, 99)


@pytest.mark.parametrize(
    "job",
    [
        cart_reports.cart_click_quality_job,
        cart_reports.daily_cart_adds_by_brand_job,
        cart_reports.snapshot_attribute_changes_job,
        cart_reports.late_cart_clicks_job,
        cart_reports.device_account_links_job,
        rating_jobs.ratings_parse_job,
        document_jobs.relaxed_json_parse_job,
        document_jobs.document_build_job,
    ],
)
def test_no_python_evaluation(spark, sf_mid, job):
    p = plan(job(spark, sf_mid))
    assert "EvalPython" not in p and "PythonUDF" not in p


def _all_jobs():
    from cartrec.__main__ import available_jobs

    return sorted(available_jobs().items())


# Spark ML's top-k pairs user blocks with item blocks (one matrix product
# and a bounded top-k per block pair); exact top-n over all items needs
# every score, and only n rows per user leave the blocks.
BLOCKED_TOP_K = {"implicit_als_recommend", "recommend_all_users"}


@pytest.mark.parametrize("name,job", _all_jobs())
def test_no_cross_products_or_python_in_any_job(spark, sf_small, name, job):
    p = plan(job(spark, sf_small))
    banned = ["EvalPython", "PythonUDF", "BroadcastNestedLoopJoin"]
    if name not in BLOCKED_TOP_K:
        banned.append("CartesianProduct")
    for node in banned:
        assert node not in p, f"{name}: {node}"
