"""DuckDB SQL stating what the streaming jobs hold once the whole input has
streamed."""

from cartrec.plans import sql_parts as q

# Facts of every receipt day present in the clicks, each day joined to its
# own snapshots.
STREAMING_CART_FACTS_SQL = f"""
SELECT c.browser_uniq_id, c.user_log_acct, p.product_skn, p.brand_id, p.sort_three AS small_sort_id,
       p.gender, c.time_stamp_click, c.date_id
FROM ({q.COLLAPSED}) c
JOIN skc_snapshots v ON c.product_skc = v.product_skc AND c.date_id = v.date_id
JOIN product_snapshots p ON v.product_skn = p.product_skn AND v.date_id = p.date_id
"""

# Add-to-cart clicks whose variant or time cannot be read, with the reason.
STREAMING_CLICK_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN {q.CLICK_SKC} IS NULL AND ({q.CLICK_TIME}) IS NULL THEN 'both'
               WHEN {q.CLICK_SKC} IS NULL THEN 'variant' ELSE 'time' END AS reason
FROM mobile_clicks
WHERE oper_id = {q.CART_CODE} AND ({q.CLICK_SKC} IS NULL OR ({q.CLICK_TIME}) IS NULL)
"""

# Visits of every device: a pause of more than 1,800 seconds starts a new one.
APP_VISITS_SQL = f"""
WITH c AS (
  SELECT udid, oper_id, {q.CLICK_SKC} AS skc, {q.CLICK_TIME} AS t FROM mobile_clicks WHERE udid IS NOT NULL
), g AS (
  SELECT *, t - lag(t) OVER (PARTITION BY udid ORDER BY t) > 1800 AS starts FROM c WHERE t > 0
), v AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY udid ORDER BY t) AS visit FROM g
)
SELECT udid AS browser_uniq_id, min(t) AS visit_start, max(t) AS visit_end,
       coalesce(list_sort(list(DISTINCT skc) FILTER (skc IS NOT NULL AND oper_id = 'GDS_DT_VIEW')), []) AS viewed,
       coalesce(list_sort(list(DISTINCT skc) FILTER (skc IS NOT NULL AND oper_id = {q.CART_CODE})), []) AS carted,
       coalesce(bool_or(oper_id = 'ORDER_SUBMIT'), false) AS ordered
FROM v GROUP BY udid, visit
"""
