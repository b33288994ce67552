"""Window filters, cart histories and reports on small rows built here."""

from __future__ import annotations

import datetime as dt

from cartrec.operators import history, reports
from cartrec.sources.tables import FACT_SCHEMA


def facts(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_window_drops_begin_keeps_end_and_account_zero(spark):
    df = facts(
        spark,
        [
            ("a", 1, 1, 1, 1, 1, 0, 20251031),
            ("a", 1, 1, 1, 1, 1, 0, 20251101),
            ("a", 0, 1, 1, 1, 1, 0, 20251107),
            ("a", None, 1, 1, 1, 1, 0, 20251105),
            ("b", 0, 2, 1, 1, 1, 0, 20251107),
            ("a", 1, 1, 1, 1, 1, 0, 20251108),
        ],
    )
    got = sorted(tuple(r) for r in history.user_cart_history(df, "2025-11-08", 0, -7).collect())
    assert got == [(0, 20251107), (1, 20251101)]
    window = history.filter_date_window(df, 20251031, 20251107)
    assert window.count() == 4


def test_day_counts(spark):
    df = facts(spark, [("a", 5, 1, 1, 1, 1, 0, d) for d in (20251002, 20251002, 20251015, 20251031, 20251001)])
    got = [tuple(r) for r in history.user_cart_day_counts(df, dt.date(2025, 11, 1), 0, -30).collect()]
    assert got == [(5, 3, 20251002, 20251031)]


def test_snapshot_changes_compare_only_calendar_neighbours(spark):
    rows = [
        (1, 10, 100, 1, 20251115), (1, 10, 100, 1, 20251116), (1, 10, 101, 1, 20251116),
        (1, 11, 100, 1, 20251118),
        (2, None, 5, None, 20251115), (2, None, 5, None, 20251116),
        (3, 7, 7, 7, 20251116), (3, 8, 7, 7, 20251116), (3, 8, 7, 7, 20251117),
    ]
    products = spark.createDataFrame(rows, "product_skn int, brand_id int, sort_three int, gender int, date_id bigint")
    got = sorted(tuple(r) for r in reports.snapshot_attribute_changes(products).collect())
    # product 1 gains a tuple on the 16th; the 18th has no snapshot the day before; NULLs compare equal
    assert got == [(1, 20251116, 1), (3, 20251117, 1)]


def test_late_clicks_hours(spark):
    code = "GDS_DT_CART_ADD"
    day_start = int(dt.datetime(2025, 11, 10, tzinfo=dt.timezone.utc).timestamp())
    rows = [
        ("d", 1, "{}", str((day_start - 1) * 1000), code, "2025", "11", "10"),
        ("d", 1, "{}", str(day_start - 3 * 86400 + 5), code, "2025", "11", "10"),
        ("d", 1, "{}", str(day_start + 60), code, "2025", "11", "10"),
        ("d", 1, "{}", "null", code, "2025", "11", "10"),
        ("d", 1, "{}", str(day_start + 60), code, "2025", "11", "11"),
    ]
    clicks = spark.createDataFrame(
        rows, "udid string, uid bigint, param string, time_stamp string, oper_id string, year string, month string, day string"
    )
    got = {r.date_id: tuple(r)[1:] for r in reports.late_cart_clicks(clicks).collect()}
    # lateness of (3 days - 5 s) rounds down to 71 whole hours
    assert got == {20251110: (4, 3, 2, 71), 20251111: (1, 1, 1, 23)}


def test_device_links_need_two_accounts(spark):
    rows = [("x", 1), ("x", 2), ("x", None), ("x", 2), ("y", 1), ("y", None), ("", 3), ("", 4), (None, 5), (None, 6)]
    clicks = spark.createDataFrame(rows, "udid string, uid bigint")
    got = sorted(tuple(r) for r in reports.device_account_links(clicks).collect())
    assert got == [("", 2, 2, 4, 0), ("x", 2, 4, 2, 1)]


def test_multiset_difference(spark):
    a = facts(spark, [("a", None, 1, 1, 1, 1, 1, 20251101)] * 3 + [("b", 1, 1, 1, 1, 1, 1, 20251101)])
    b = facts(spark, [("a", None, 1, 1, 1, 1, 1, 20251101)] + [("c", 1, 1, 1, 1, 1, 1, 20251101)] * 2)
    got = sorted(tuple(r) for r in reports.multiset_difference_by_day(spark, a, b, [20251101, 20251102]).collect())
    assert got == [(20251101, 4, 3, 3, 2), (20251102, 0, 0, 0, 0)]
