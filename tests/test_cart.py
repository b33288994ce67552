"""Cart events, collapse and joins on small rows built here."""

from __future__ import annotations

import itertools
import os

from pyspark.sql import functions as F

from cartrec.operators import cart

EVENTS = "browser_uniq_id string, user_log_acct bigint, product_skc int, time_stamp_click bigint"


def test_collapse_takes_largest_account_and_earliest_time_in_any_order(spark):
    rows = [("d", None, 1, 10), ("d", 7, 1, 30), ("d", 9, 1, 20)]
    for order in itertools.permutations(rows):
        got = cart.collapse_cart_events(spark.createDataFrame(list(order), EVENTS)).collect()
        assert [(r.user_log_acct, r.time_stamp_click) for r in got] == [(9, 10)]


def test_collapse_nulls_big_accounts_and_null_device(spark):
    big = 2**31 + 5
    rows = [("a", None, 1, 5), ("a", None, 1, 6), ("b", big, 1, 1), ("b", 3, 1, 2), (None, 4, 1, 7), (None, 2, 1, 3)]
    got = {
        (r.browser_uniq_id, r.user_log_acct, r.time_stamp_click)
        for r in cart.collapse_cart_events(spark.createDataFrame(rows, EVENTS)).collect()
    }
    assert got == {("a", None, 5), ("b", big, 1), (None, 4, 3)}


def _clicks(spark, rows):
    return spark.createDataFrame(
        rows, "udid string, uid bigint, param string, time_stamp string, oper_id string, year string, month string, day string"
    )


def _dims(spark):
    variants = spark.createDataFrame(
        # two variants of product 100; variant 3 listed twice on day 20251105; variant 4 only on another day
        [(1, 100, 20251105), (2, 100, 20251105), (3, 300, 20251105), (3, 300, 20251105), (4, 400, 20251104)],
        "product_skc int, product_skn int, date_id bigint",
    )
    products = spark.createDataFrame(
        [(100, 7, 70, 1, 20251105), (300, None, 71, None, 20251105), (400, 9, 72, 2, 20251105), (100, 8, 99, 2, 20251104)],
        "product_skn int, brand_id int, sort_three int, gender int, date_id bigint",
    )
    return variants, products


def test_daily_cart_facts_grain_and_joins(spark):
    code = "GDS_DT_CART_ADD"
    clicks = _clicks(
        spark,
        [
            ("dev", 1, '{"PRD_SKC":"1"}', "1762300000000", code, "2025", "11", "5"),
            ("dev", None, '{"PRD_SKC":"2"}', "1762300001", code, "2025", "11", "05"),
            ("dev", 2, '{"PRD_SKC":"3"}', "1762300002000", code, "2025", "11", "05"),
            ("dev", 2, '{"PRD_SKC":"4"}', "1762300003000", code, "2025", "11", "05"),
            ("dev", 5, '{"PRD_SKC":"1"}', "1762300000000", code.lower(), "2025", "11", "05"),
            ("dev", 6, '{"PRD_SKC":"1"}', "1762300000000", code + " ", "2025", "11", "05"),
            ("dev", 7, '{"PRD_SKC":"1"}', "1762300000000", code, "2025", "11", "06"),
        ],
    )
    variants, products = _dims(spark)
    facts = cart.daily_cart_facts(clicks, variants, products, 20251105).collect()
    got = sorted(((r.product_skn, r.user_log_acct, r.brand_id, r.small_sort_id, r.time_stamp_click, r.date_id) for r in facts), key=repr)
    # variants 1 and 2 give two rows of product 100; variant 3 twice in the snapshot gives two rows;
    # variant 4 is only in another day's snapshot; other codes and days do not count
    assert got == sorted(
        [
            (100, 1, 7, 70, 1762300000, 20251105),
            (100, None, 7, 70, 1762300001, 20251105),
            (300, 2, None, 71, 1762300002, 20251105),
            (300, 2, None, 71, 1762300002, 20251105),
        ],
        key=repr,
    )


def test_all_days_matches_single_days(spark):
    code = "GDS_DT_CART_ADD"
    clicks = _clicks(
        spark,
        [
            ("a", 1, '{"PRD_SKC":"1"}', "1762300000000", code, "2025", "11", "05"),
            ("a", 3, '{"PRD_SKC":"1"}', "1762200000000", code, "2025", "11", "04"),
            ("b", 4, '{"PRD_SKC":"4"}', "1762200000000", code, "2025", "11", "4"),
        ],
    )
    variants, products = _dims(spark)
    many = cart.cart_facts_all_days(clicks, variants, products, days=[20251104, 20251105, 20251106])
    one = cart.daily_cart_facts(clicks, variants, products, 20251105).unionByName(
        cart.daily_cart_facts(clicks, variants, products, 20251104)
    )
    assert sorted(map(tuple, many.collect()), key=repr) == sorted(map(tuple, one.collect()), key=repr)


def test_join_losses_reasons(spark):
    collapsed = spark.createDataFrame(
        [("a", 1, 20251105, 1, 1), ("a", 4, 20251105, 1, 1), ("a", None, 20251105, 1, 1), ("b", 4, 20251104, 1, 1)],
        "browser_uniq_id string, product_skc int, date_id bigint, user_log_acct bigint, time_stamp_click bigint",
    )
    variants, products = _dims(spark)
    got = sorted(
        ((r.product_skc, r.date_id, r.reason) for r in cart.cart_join_losses(collapsed, variants, products).collect()),
        key=repr,
    )
    # variant 4 is unknown on 20251105; on 20251104 it maps to product 400, which that day's snapshot lacks
    assert got == sorted([(None, 20251105, "no_variant"), (4, 20251104, "no_product"), (4, 20251105, "no_variant")], key=repr)


def test_snapshot_never_falls_back(spark):
    _, products = _dims(spark)
    assert cart.snapshot(products, 20251106).count() == 0
    assert cart.snapshot(products, 20251104).count() == 1


def test_filter_days_many_and_few(spark):
    clicks = _clicks(
        spark,
        [("a", 1, "{}", "0", "X", "2025", "11", d) for d in ["1", "01", "02", "3", "30", "31"]],
    )
    assert cart.filter_days(clicks, [20251101]).count() == 2
    assert cart.filter_days(clicks, [20251101, 20251102, 20251103]).count() == 4
    assert cart.filter_days(clicks, []).count() == 0


def test_day_filters_prune_a_log_stored_by_day(spark, scratch):
    import contextlib
    import io

    code = "GDS_DT_CART_ADD"
    rows = [("a", 1, '{"PRD_SKC":"1"}', "0", code, "2025", "11", d) for d in ["04", "05", "05", "06", "5"]]
    path = os.path.join(scratch, "log")
    _clicks(spark, rows).write.partitionBy("year", "month", "day").parquet(path)
    log = spark.read.parquet(path)
    assert dict(log.dtypes)["day"] == "int"
    one = cart.filter_day(log, 20251105)
    assert one.count() == 3
    assert cart.filter_days(log, [20251104, 20251105, 20251107]).count() == 4
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        one.explain("formatted")
    assert "PartitionFilters: [isnotnull(year" in out.getvalue()


def test_project_by_name_rename_and_position(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    assert cart.project(df, {"b": "y", "a": "x"}).dtypes == [("b", "string"), ("a", "int")]
    assert cart.project(df, [2, "x"]).columns == ["z", "x"]


def test_export_from_events_drops_null_keys_and_multiplies_repeats(spark):
    events = spark.createDataFrame(
        [("a", 1, 3, 10), ("a", 2, 3, 5), ("b", None, None, 7), ("c", None, 1, None)], EVENTS
    )
    variants, products = _dims(spark)
    rows = cart.cart_export_from_events(
        events, cart.undated(variants, 20251105), cart.undated(products, 20251105)
    ).collect()
    assert rows[0].__fields__ == cart.EXPORT_COLUMNS
    got = sorted((tuple(r) for r in rows), key=repr)
    # variant 3 is listed twice in the snapshot; variant NULL never joins
    assert got == sorted(
        [("a", 2, 300, 5, None, 71, None), ("a", 2, 300, 5, None, 71, None), ("c", None, 100, None, 7, 70, 1)], key=repr
    )
