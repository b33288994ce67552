"""DuckDB SQL expressions that restate the column functions, for the
expected-result queries of the jobs.  DuckDB differs from Spark on bad JSON
(raises), on fractional text cast to integers (rounds) and on NULL in
``concat`` (skips), so each expression guards those cases."""

# Variant id of a click: PRD_SKC of valid JSON, lenient integer text.
CLICK_SKC = (
    "TRY_CAST(regexp_extract(CASE WHEN json_valid(param) THEN json_extract_string(param, '$.PRD_SKC') END, "
    "'^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$', 1) AS INTEGER)"
)

# Click time in epoch seconds: first ten characters when they are an integer.
CLICK_TIME = (
    "CASE WHEN regexp_full_match(substr(time_stamp, 1, 10), '\\s*[+-]?\\d+\\s*') "
    "THEN TRY_CAST(substr(time_stamp, 1, 10) AS BIGINT) END"
)

# Receipt-day key of a click, as text and as a number.
CLICK_DAY_KEY = "(year || lpad(month, 2, '0') || lpad(day, 2, '0'))"
CLICK_DAY = f"TRY_CAST({CLICK_DAY_KEY} AS BIGINT)"

CART_CODE = "'GDS_DT_CART_ADD'"

# All add-to-cart clicks as typed events with their receipt day.
CART_EVENTS = f"""
SELECT udid AS browser_uniq_id, uid AS user_log_acct, {CLICK_SKC} AS product_skc,
       {CLICK_TIME} AS time_stamp_click, {CLICK_DAY} AS date_id
FROM mobile_clicks WHERE oper_id = {CART_CODE}
"""

# Cart events collapsed per (device, variant, day).
COLLAPSED = f"""
SELECT browser_uniq_id, product_skc, date_id,
       max(user_log_acct) AS user_log_acct, min(time_stamp_click) AS time_stamp_click
FROM ({CART_EVENTS}) e GROUP BY browser_uniq_id, product_skc, date_id
"""

FACT_COLUMNS = "browser_uniq_id, user_log_acct, product_skn, brand_id, small_sort_id, gender, time_stamp_click, date_id"


def rebuilt_facts(first_day: int, last_day: int) -> str:
    """Facts of every receipt day in [first_day, last_day], each day joined to
    its own snapshots."""
    return f"""
SELECT c.browser_uniq_id, c.user_log_acct, p.product_skn, p.brand_id, p.sort_three AS small_sort_id,
       p.gender, c.time_stamp_click, c.date_id
FROM ({COLLAPSED}) c
JOIN skc_snapshots v ON c.product_skc = v.product_skc AND c.date_id = v.date_id
JOIN product_snapshots p ON v.product_skn = p.product_skn AND v.date_id = p.date_id
WHERE c.date_id BETWEEN {first_day} AND {last_day}
"""


def backfilled_table(first_day: int, last_day: int) -> str:
    """The fact table after rebuilding [first_day, last_day] over the stored
    history."""
    return f"""
SELECT {FACT_COLUMNS} FROM cart_fact_history WHERE date_id NOT BETWEEN {first_day} AND {last_day}
UNION ALL
SELECT {FACT_COLUMNS} FROM ({rebuilt_facts(first_day, last_day)}) r
"""
