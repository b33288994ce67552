"""Reports on how shoppers move from views to carts to orders, and features
built from what they added to the cart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartrec.operators import shopping
from cartrec.operators.cart import cart_facts_all_days
from cartrec.operators.identities import MOST_LINKS, shopper_identities
from cartrec.operators.searches import search_term_products
from cartrec.plans import sql_parts as q
from cartrec.plans.cart_jobs import cart_inputs, fact_history
from cartrec.sources.tables import read_table

CART_CONVERSION_FUNNEL_SQL = f"""
WITH e AS (SELECT {q.CLICK_DAY} AS date_id, udid, oper_id, {q.CLICK_SKC} AS skc FROM mobile_clicks),
p AS (
  SELECT DISTINCT e.date_id, udid, oper_id, product_skn
  FROM e JOIN skc_snapshots s ON e.skc = s.product_skc AND e.date_id = s.date_id
  WHERE udid IS NOT NULL AND product_skn IS NOT NULL
),
viewed AS (SELECT DISTINCT date_id, udid FROM p WHERE oper_id = 'GDS_DT_VIEW'),
carted AS (
  SELECT DISTINCT v.date_id, v.udid FROM p v JOIN p a USING (date_id, udid, product_skn)
  WHERE v.oper_id = 'GDS_DT_VIEW' AND a.oper_id = {q.CART_CODE}
),
ordered AS (SELECT DISTINCT date_id, udid FROM carted SEMI JOIN (SELECT * FROM e WHERE oper_id = 'ORDER_SUBMIT') o USING (date_id, udid))
SELECT date_id, (SELECT count(*) FROM viewed x WHERE x.date_id = d.date_id) AS viewed,
       (SELECT count(*) FROM carted x WHERE x.date_id = d.date_id) AS carted,
       (SELECT count(*) FROM ordered x WHERE x.date_id = d.date_id) AS ordered
FROM (SELECT DISTINCT date_id FROM e) d
"""


def cart_conversion_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that viewed, carted and ordered, per receipt day."""
    clicks, variants, _ = cart_inputs(spark, data_dir)
    return shopping.conversion_funnel(clicks, variants)


ABANDONED_CARTS_SQL = f"""
WITH a AS (
  SELECT browser_uniq_id, product_skn, max(user_log_acct) AS user_log_acct, max(date_id) AS last_day
  FROM ({q.rebuilt_facts(0, 99999999)}) f WHERE browser_uniq_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM a WHERE NOT EXISTS (
  SELECT 1 FROM mobile_clicks WHERE oper_id = 'ORDER_SUBMIT' AND udid = a.browser_uniq_id AND {q.CLICK_DAY} >= a.last_day
)
"""


def abandoned_carts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in the cart, per device, for reminders."""
    clicks, variants, products = cart_inputs(spark, data_dir)
    return shopping.abandoned_carts(cart_facts_all_days(clicks, variants, products), clicks)


ANONYMOUS_CART_ATTRIBUTION_SQL = f"""
WITH o AS (
  SELECT browser_uniq_id AS device, min(user_log_acct) AS owner FROM cart_fact_history
  WHERE browser_uniq_id <> '' GROUP BY device HAVING count(DISTINCT user_log_acct) = 1
)
SELECT {q.FACT_COLUMNS.replace("user_log_acct", "coalesce(user_log_acct, owner) AS user_log_acct")}
FROM cart_fact_history LEFT JOIN o ON browser_uniq_id = device
"""


def anonymous_cart_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts, the anonymous ones given their device's only account."""
    return shopping.attribute_anonymous(fact_history(spark, data_dir))


ACCOUNT_TASTE_PROFILE_SQL = """
WITH v AS (
  SELECT user_log_acct AS uid, 'brand' AS attribute, brand_id AS value, product_skn, date_id FROM cart_fact_history
  UNION SELECT user_log_acct, 'category', small_sort_id, product_skn, date_id FROM cart_fact_history
  UNION SELECT user_log_acct, 'gender', gender, product_skn, date_id FROM cart_fact_history
), n AS (
  SELECT uid, attribute, value, count(*) AS adds FROM v WHERE uid IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT *, adds / sum(adds) OVER (PARTITION BY uid, attribute) AS share FROM n
"""


def account_taste_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand, category and gender preferences of every signed-in account."""
    return shopping.taste_profile(fact_history(spark, data_dir))


SHOPPER_IDENTITIES_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT udid, uid FROM mobile_clicks WHERE udid <> '' AND uid IS NOT NULL),
k AS (
  SELECT * FROM l WHERE udid IN (SELECT udid FROM l GROUP BY udid HAVING count(*) <= 10)
    AND uid IN (SELECT uid FROM l GROUP BY uid HAVING count(*) <= 10)
),
near AS (SELECT DISTINCT a.udid, b.udid AS other FROM k a JOIN k b USING (uid)),
reached AS (SELECT * FROM near UNION SELECT r.udid, n.other FROM reached r JOIN near n ON n.udid = r.other)
SELECT d.udid AS browser_uniq_id, coalesce(min(other), d.udid) AS shopper
FROM (SELECT DISTINCT udid FROM mobile_clicks WHERE udid <> '') d LEFT JOIN reached r ON r.udid = d.udid GROUP BY d.udid
"""


def shopper_identities_job(spark: SparkSession, data_dir: str, limit: int = MOST_LINKS) -> DataFrame:
    """Every device with the shopper it belongs to."""
    return shopper_identities(read_table(spark, data_dir, "mobile_clicks"), limit)


SEARCH_TERM_PRODUCTS_SQL = f"""
WITH c AS (SELECT *, {q.CLICK_TIME} AS t FROM mobile_clicks WHERE udid IS NOT NULL),
s AS (
  SELECT DISTINCT udid, t, trim(regexp_replace(lower(CASE WHEN json_valid(param) THEN json_extract_string(param, '$.KEYWORD') END),
         '[\\s\\x0b\\x{{85}}\\p{{Z}}]+', ' ', 'g')) AS term
  FROM c WHERE t IS NOT NULL AND oper_id = 'SEARCH_SUBMIT'
),
a AS (
  SELECT DISTINCT udid, t, product_skn FROM (SELECT udid, t, {q.CLICK_SKC} AS skc, {q.CLICK_DAY} AS day FROM c WHERE oper_id = {q.CART_CODE})
  JOIN skc_snapshots ON skc = product_skc AND day = date_id WHERE product_skn IS NOT NULL
),
f AS (
  SELECT a.udid, a.t, product_skn, max(s.t) AS searched FROM a JOIN s ON s.udid = a.udid AND s.t BETWEEN a.t - 1800 AND a.t
  WHERE term <> '' GROUP BY ALL
),
n AS (
  SELECT term, product_skn, count(DISTINCT f.udid) AS devices FROM f JOIN s ON s.udid = f.udid AND s.t = searched
  WHERE term <> '' GROUP BY ALL
)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY devices DESC, product_skn) AS INTEGER) AS rank, product_skn, devices
FROM n QUALIFY rank <= 10
"""


def search_term_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products most often added to the cart after each search term."""
    clicks, variants, _ = cart_inputs(spark, data_dir)
    return search_term_products(clicks, variants)
