"""Read-only cart reports over clicks, snapshots and stored facts.

Each ``*_job`` reads the project tables from ``data_dir`` and returns a lazy
DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrec.functions.columns import CART_ADD_CODE, date_key, epoch_seconds, variant_id
from cartrec.operators import reports, sketches
from cartrec.operators.cart import (
    cart_facts_all_days,
    cart_join_losses,
    collapse_all_days,
    extract_cart_events,
    join_product_attrs,
    join_variant_product,
    snapshot,
)
from cartrec.operators.history import distinct_user_days, filter_date_window, filter_known_user, user_cart_day_counts
from cartrec.plans import sql_parts as q
from cartrec.plans.cart_jobs import (
    DEFAULT_DAY,
    LOG_FIRST_DAY,
    LOG_LAST_DAY,
    cart_inputs,
    day_range,
    fact_history,
)
from cartrec.sources.tables import FACT_COLUMNS, read_table

# --- clicks ------------------------------------------------------------------

CART_CLICK_EXTRACT_SQL = f"""
SELECT udid AS browser_uniq_id, uid AS user_log_acct, {q.CLICK_SKC} AS product_skc, {q.CLICK_TIME} AS time_stamp_click
FROM mobile_clicks WHERE {q.CLICK_DAY_KEY} = '{DEFAULT_DAY}' AND oper_id = {q.CART_CODE}
"""


def cart_click_extract_job(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY, event_code: str = CART_ADD_CODE
) -> DataFrame:
    """One receipt day's add-to-cart clicks as typed cart events."""
    return extract_cart_events(read_table(spark, data_dir, "mobile_clicks"), day, event_code)


CLICK_SKC_PARSE_SQL = f"SELECT param, {q.CLICK_SKC} AS product_skc FROM mobile_clicks"


def click_skc_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's variant id read leniently from its JSON parameters."""
    return read_table(spark, data_dir, "mobile_clicks").select("param", variant_id("param").alias("product_skc"))


CLICK_EPOCH_SECONDS_SQL = f"SELECT time_stamp, {q.CLICK_TIME} AS time_stamp_click FROM mobile_clicks"


def click_epoch_seconds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's time stamp as epoch seconds (its first ten characters)."""
    return read_table(spark, data_dir, "mobile_clicks").select(
        "time_stamp", epoch_seconds("time_stamp").alias("time_stamp_click")
    )


CLICK_DATE_KEY_SQL = f"SELECT {q.CLICK_DAY_KEY} AS date_key, count(*) AS clicks FROM mobile_clicks GROUP BY 1"


def click_date_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per zero-padded receipt-day key."""
    return read_table(spark, data_dir, "mobile_clicks").groupBy(date_key().alias("date_key")).agg(
        F.count("*").alias("clicks")
    )


CART_EVENT_COLLAPSE_SQL = q.COLLAPSED


def cart_event_collapse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart events of every day collapsed per (device, variant, day)."""
    return collapse_all_days(read_table(spark, data_dir, "mobile_clicks"))


VARIANT_PRODUCT_JOIN_SQL = f"""
SELECT c.browser_uniq_id, c.product_skc, c.date_id, c.user_log_acct, c.time_stamp_click, v.product_skn
FROM ({q.COLLAPSED}) c JOIN skc_snapshots v ON c.product_skc = v.product_skc AND c.date_id = v.date_id
"""

EVENT_KEYS = ["browser_uniq_id", "product_skc", "date_id", "user_log_acct", "time_stamp_click"]


def variant_product_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed cart events mapped to products by the same day's variant
    snapshot."""
    clicks, variants, _ = cart_inputs(spark, data_dir)
    return join_variant_product(collapse_all_days(clicks), variants).select(*EVENT_KEYS, "product_skn")


PRODUCT_ATTRS_JOIN_SQL = f"""
SELECT j.*, p.brand_id, p.sort_three, p.gender
FROM ({VARIANT_PRODUCT_JOIN_SQL}) j JOIN product_snapshots p ON j.product_skn = p.product_skn AND j.date_id = p.date_id
"""


def product_attrs_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-level cart events given the same day's brand, category and
    gender."""
    clicks, variants, products = cart_inputs(spark, data_dir)
    joined = join_product_attrs(join_variant_product(collapse_all_days(clicks), variants), products)
    return joined.select(*EVENT_KEYS, "product_skn", "brand_id", "sort_three", "gender")


SNAPSHOT_DAY_DEFAULT = 20251117

SNAPSHOT_DAY_SQL = f"SELECT * FROM product_snapshots WHERE date_id = {SNAPSHOT_DAY_DEFAULT}"


def snapshot_day_job(spark: SparkSession, data_dir: str, day: int = SNAPSHOT_DAY_DEFAULT) -> DataFrame:
    """Exactly one day of the product snapshot, never another day."""
    return snapshot(read_table(spark, data_dir, "product_snapshots"), day)


CART_JOIN_LOSSES_SQL = f"""
WITH c AS (SELECT * FROM ({q.COLLAPSED}) x WHERE date_id BETWEEN {LOG_FIRST_DAY} AND {LOG_LAST_DAY}),
ok_skc AS (SELECT DISTINCT v.product_skc, v.date_id FROM skc_snapshots v
           JOIN product_snapshots p ON v.product_skn = p.product_skn AND v.date_id = p.date_id)
SELECT browser_uniq_id, product_skc, date_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM skc_snapshots v WHERE v.product_skc = c.product_skc AND v.date_id = c.date_id)
            THEN 'no_variant' ELSE 'no_product' END AS reason
FROM c
WHERE NOT EXISTS (SELECT 1 FROM ok_skc o WHERE o.product_skc = c.product_skc AND o.date_id = c.date_id)
"""


def cart_join_losses_job(
    spark: SparkSession, data_dir: str, first_day: int = LOG_FIRST_DAY, last_day: int = LOG_LAST_DAY
) -> DataFrame:
    """Collapsed cart events the day's snapshots cannot resolve, with the
    reason (``no_variant`` or ``no_product``)."""
    clicks, variants, products = cart_inputs(spark, data_dir)
    collapsed = collapse_all_days(clicks, days=day_range(first_day, last_day))
    return cart_join_losses(collapsed, variants, products)


CART_CLICK_QUALITY_SQL = f"""
WITH k AS (SELECT *, {q.CLICK_DAY} AS date_id FROM mobile_clicks WHERE upper(trim(oper_id, ' ')) = {q.CART_CODE}),
e AS (SELECT * FROM k WHERE oper_id = {q.CART_CODE}),
a AS (
  SELECT date_id, count(*) AS clicks,
         count(*) FILTER (WHERE {q.CLICK_SKC} IS NULL) AS bad_variant,
         count(*) FILTER (WHERE ({q.CLICK_TIME}) IS NULL) AS bad_time,
         count(*) FILTER (WHERE uid IS NULL) AS anonymous
  FROM e GROUP BY date_id
),
dd AS (SELECT date_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM e) x GROUP BY date_id),
n AS (SELECT date_id, count(*) AS near FROM k WHERE oper_id <> {q.CART_CODE} GROUP BY date_id)
SELECT a.date_id, a.clicks, a.bad_variant, a.bad_time, a.anonymous, a.clicks - dd.distinct_rows AS repeats,
       coalesce(n.near, 0) AS near_codes
FROM a JOIN dd ON a.date_id = dd.date_id LEFT JOIN n ON a.date_id = n.date_id
"""


def cart_click_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt day: add-to-cart clicks, those without a readable variant
    or time, anonymous ones, exact repeats and near-miss event codes."""
    return reports.cart_click_quality(read_table(spark, data_dir, "mobile_clicks"))


LATE_CART_CLICKS_SQL = f"""
WITH k AS (
  SELECT {q.CLICK_DAY} AS date_id, {q.CLICK_TIME} AS t FROM mobile_clicks WHERE oper_id = {q.CART_CODE}
), f AS (
  SELECT date_id, t,
         t IS NOT NULL AND CAST(strftime(make_date(1970, 1, 1) + CAST(floor(t / 86400) AS INTEGER), '%Y%m%d') AS BIGINT) < date_id AS is_late,
         epoch(strptime(CAST(date_id AS VARCHAR), '%Y%m%d')) AS day_start
  FROM k
)
SELECT date_id, count(*) AS clicks, count(t) AS timed, count(*) FILTER (WHERE is_late) AS late,
       CAST(max(CASE WHEN is_late THEN floor((day_start - t) / 3600) END) AS BIGINT) AS max_late_hours
FROM f GROUP BY date_id
"""


def late_cart_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt day: add-to-cart clicks whose event time is on an earlier
    UTC day, and the worst lateness in hours."""
    return reports.late_cart_clicks(read_table(spark, data_dir, "mobile_clicks"))


DEVICE_ACCOUNT_LINKS_SQL = """
SELECT udid, count(DISTINCT uid) AS accounts, count(*) AS clicks, max(uid) AS max_account,
       count(*) FILTER (WHERE uid IS NULL) AS anonymous_clicks
FROM mobile_clicks WHERE udid IS NOT NULL GROUP BY udid HAVING count(DISTINCT uid) >= 2
"""


def device_account_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices used by two or more accounts."""
    return reports.device_account_links(read_table(spark, data_dir, "mobile_clicks"))


SNAPSHOT_ATTRIBUTE_CHANGES_SQL = """
WITH t AS (SELECT DISTINCT product_skn, date_id, brand_id, sort_three, gender FROM product_snapshots),
prev AS (
  SELECT product_skn, CAST(strftime(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d') AS BIGINT) AS date_id,
         brand_id, sort_three, gender FROM t
),
both_days AS (SELECT DISTINCT product_skn, date_id FROM t INTERSECT SELECT DISTINCT product_skn, date_id FROM prev),
diff AS (
  (SELECT * FROM t EXCEPT SELECT * FROM prev) UNION ALL (SELECT * FROM prev EXCEPT SELECT * FROM t)
)
SELECT d.product_skn, d.date_id, count(*) AS changes
FROM diff d JOIN both_days b ON d.product_skn = b.product_skn AND d.date_id = b.date_id
GROUP BY d.product_skn, d.date_id
"""


def snapshot_attribute_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose attribute tuples differ from the previous calendar
    day's snapshot."""
    return reports.snapshot_attribute_changes(read_table(spark, data_dir, "product_snapshots"))


RECONCILE_FIRST_DAY = 20251101
RECONCILE_LAST_DAY = 20251110

FACT_DAY_RECONCILE_SQL = f"""
WITH s AS (SELECT {q.FACT_COLUMNS}, 1 AS s, 0 AS r FROM cart_fact_history
           WHERE date_id BETWEEN {RECONCILE_FIRST_DAY} AND {RECONCILE_LAST_DAY}),
r AS (SELECT {q.FACT_COLUMNS}, 0 AS s, 1 AS r FROM ({q.rebuilt_facts(RECONCILE_FIRST_DAY, RECONCILE_LAST_DAY)}) x),
g AS (SELECT {q.FACT_COLUMNS}, sum(s) AS ns, sum(r) AS nr FROM (SELECT * FROM s UNION ALL SELECT * FROM r) u
      GROUP BY ALL),
days AS (SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id
         FROM range(DATE '2025-11-01', DATE '2025-11-11', INTERVAL 1 DAY) t(d))
SELECT days.date_id, CAST(coalesce(sum(ns), 0) AS BIGINT) AS stored, CAST(coalesce(sum(nr), 0) AS BIGINT) AS rebuilt,
       CAST(coalesce(sum(greatest(ns - nr, 0)), 0) AS BIGINT) AS only_stored,
       CAST(coalesce(sum(greatest(nr - ns, 0)), 0) AS BIGINT) AS only_rebuilt
FROM days LEFT JOIN g ON days.date_id = g.date_id GROUP BY days.date_id
"""


def fact_day_reconcile_job(
    spark: SparkSession, data_dir: str, first_day: int = RECONCILE_FIRST_DAY, last_day: int = RECONCILE_LAST_DAY
) -> DataFrame:
    """Stored fact days against the same days rebuilt from clicks: row
    counts and rows found on one side only."""
    clicks, variants, products = cart_inputs(spark, data_dir)
    days = day_range(first_day, last_day)
    rebuilt = cart_facts_all_days(clicks, variants, products, CART_ADD_CODE, days)
    return reports.multiset_difference_by_day(spark, fact_history(spark, data_dir), rebuilt, days)


# --- stored facts ------------------------------------------------------------------

WINDOW_BEGIN = 20251024
WINDOW_END = 20251031

FACT_WINDOW_FILTER_SQL = f"""
SELECT {q.FACT_COLUMNS} FROM cart_fact_history WHERE date_id > {WINDOW_BEGIN} AND date_id <= {WINDOW_END}
"""


def fact_window_filter_job(spark: SparkSession, data_dir: str, begin: int = WINDOW_BEGIN, end: int = WINDOW_END) -> DataFrame:
    """Stored facts with ``begin < date_id <= end``."""
    return filter_date_window(fact_history(spark, data_dir), begin, end)


KNOWN_USER_DISTINCT_DAYS_SQL = """
SELECT DISTINCT user_log_acct AS uid, date_id AS view_date FROM cart_fact_history WHERE user_log_acct IS NOT NULL
"""


def known_user_distinct_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (account, day) pairs over all signed-in facts."""
    return distinct_user_days(filter_known_user(fact_history(spark, data_dir)))


USER_CART_DAY_COUNTS_SQL = """
SELECT user_log_acct AS uid, count(DISTINCT date_id) AS days, min(date_id) AS first_day, max(date_id) AS last_day
FROM cart_fact_history WHERE date_id > 20251001 AND date_id <= 20251031 AND user_log_acct IS NOT NULL
GROUP BY user_log_acct
"""


def user_cart_day_counts_job(
    spark: SparkSession, data_dir: str, as_of: str = "2025-11-01", end_offset: int = 0, begin_offset: int = -30
) -> DataFrame:
    """Per signed-in account: distinct cart days in the window, first and
    last."""
    return user_cart_day_counts(fact_history(spark, data_dir), as_of, end_offset, begin_offset)


ANONYMOUS_CART_SHARE_SQL = """
SELECT date_id, count(*) AS facts, count(*) FILTER (WHERE user_log_acct IS NULL) AS anonymous,
       CAST(count(*) FILTER (WHERE user_log_acct IS NULL) AS DOUBLE) / count(*) AS share
FROM cart_fact_history GROUP BY date_id
"""


def anonymous_cart_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: stored facts, facts without an account, and their share."""
    return reports.anonymous_cart_share(fact_history(spark, data_dir))


CATEGORY_BEGIN = 20251010
CATEGORY_END = 20251031

CART_ADDS_BY_CATEGORY_GENDER_SQL = f"""
SELECT small_sort_id, gender, count(*) AS facts, count(DISTINCT product_skn) AS products,
       count(DISTINCT browser_uniq_id) AS devices
FROM cart_fact_history WHERE date_id > {CATEGORY_BEGIN} AND date_id <= {CATEGORY_END}
GROUP BY small_sort_id, gender
"""


def cart_adds_by_category_gender_job(
    spark: SparkSession, data_dir: str, begin: int = CATEGORY_BEGIN, end: int = CATEGORY_END
) -> DataFrame:
    """Facts, products and devices per (category, gender) in a window."""
    return reports.cart_adds_by_category_gender(fact_history(spark, data_dir), begin, end)


def backfilled_facts(spark: SparkSession, data_dir: str, first_day: int = LOG_FIRST_DAY, last_day: int = LOG_LAST_DAY) -> DataFrame:
    """The fact table a backfill of [first_day, last_day] leaves, as one lazy
    plan: stored days outside the range plus the rebuilt days."""
    clicks, variants, products = cart_inputs(spark, data_dir)
    days = day_range(first_day, last_day)
    kept = fact_history(spark, data_dir).where(~F.col("date_id").isin(days))
    return kept.unionByName(cart_facts_all_days(clicks, variants, products, CART_ADD_CODE, days).select(FACT_COLUMNS))


DAILY_CART_ADDS_BY_BRAND_SQL = f"""
SELECT date_id, brand_id, count(*) AS facts, count(DISTINCT browser_uniq_id) AS devices,
       count(DISTINCT user_log_acct) AS accounts
FROM ({q.backfilled_table(LOG_FIRST_DAY, LOG_LAST_DAY)}) t GROUP BY date_id, brand_id
"""


def daily_cart_adds_by_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts, devices and accounts per (day, brand) over the rebuilt fact
    table."""
    return reports.daily_cart_adds_by_brand(backfilled_facts(spark, data_dir))


# --- estimates --------------------------------------------------------------------


def approx_daily_cart_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct add-to-cart devices per receipt day."""
    return sketches.approx_daily_cart_devices(read_table(spark, data_dir, "mobile_clicks"))


def approx_product_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and accounts per product over all stored facts,
    counted exactly (cheaper than per-product sketches, see
    :mod:`cartrec.operators.sketches`)."""
    return sketches.approx_product_reach(fact_history(spark, data_dir))


def approx_top_cart_variants_job(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Per receipt day, variants taking at least ``min_share`` of the
    day's add-to-cart clicks."""
    return sketches.top_cart_variants(read_table(spark, data_dir, "mobile_clicks"), min_share)
