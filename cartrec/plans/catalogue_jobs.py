"""Jobs that look product attributes up by day: ranges of unchanged attributes,
facts of days without a snapshot, and repairs of stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrec.operators import catalogue
from cartrec.operators.cart import click_date_id
from cartrec.plans import sql_parts as q
from cartrec.plans.cart_jobs import cart_inputs, maintained_table
from cartrec.session import new_work_dir, write_and_reread
from cartrec.sources.tables import FACT_COLUMNS, read_table, replace_days

PRODUCT_ATTRIBUTE_RANGES_SQL = """
WITH d AS (SELECT date_id, row_number() OVER (ORDER BY date_id) AS number FROM (SELECT DISTINCT date_id FROM product_snapshots) x),
l AS (
  SELECT *, number - row_number() OVER (PARTITION BY product_skn, brand_id, sort_three, gender ORDER BY number) AS run
  FROM (SELECT DISTINCT product_skn, brand_id, sort_three, gender, date_id FROM product_snapshots) s JOIN d USING (date_id)
)
SELECT product_skn, brand_id, sort_three, gender, min(date_id) AS valid_from, max(date_id) AS valid_to
FROM l GROUP BY product_skn, brand_id, sort_three, gender, run
"""


def product_attribute_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of days on which each product's attributes did not change."""
    return catalogue.attribute_ranges(read_table(spark, data_dir, "product_snapshots"))


SNAPSHOT_GAP_FACTS_SQL = f"""
WITH g AS (
  SELECT DISTINCT {q.CLICK_DAY} AS day FROM mobile_clicks
  WHERE {q.CLICK_DAY} NOT IN (SELECT date_id FROM skc_snapshots) OR {q.CLICK_DAY} NOT IN (SELECT date_id FROM product_snapshots)
), s AS (
  SELECT day, (SELECT max(date_id) FROM skc_snapshots WHERE date_id <= day) AS variants,
         (SELECT max(date_id) FROM product_snapshots WHERE date_id <= day) AS products
  FROM g
)
SELECT c.browser_uniq_id, c.user_log_acct, p.product_skn, p.brand_id, p.sort_three AS small_sort_id,
       p.gender, c.time_stamp_click, c.date_id
FROM ({q.COLLAPSED}) c JOIN s ON c.date_id = s.day
JOIN skc_snapshots v ON c.product_skc = v.product_skc AND v.date_id = s.variants
JOIN product_snapshots p ON v.product_skn = p.product_skn AND p.date_id = s.products
"""


def snapshot_gap_facts_job(spark: SparkSession, data_dir: str, table: str | None = None, location: str | None = None) -> DataFrame:
    """Load the click days without a catalogue snapshot with the latest earlier
    one; each becomes a day of the fact table and is returned."""
    clicks, variants, products = cart_inputs(spark, data_dir)
    table = maintained_table(spark, data_dir, table, location)
    days = [r.date_id for r in clicks.select(click_date_id().alias("date_id")).distinct().collect() if r.date_id is not None]
    facts, gaps = catalogue.gap_facts(clicks, variants, products, sorted(days))
    replace_days(spark, facts, table, gaps)
    return spark.table(table).where(F.col("date_id").isin(gaps))


CART_FACT_ATTRIBUTE_REPAIR_SQL = f"""
WITH r AS ({PRODUCT_ATTRIBUTE_RANGES_SQL}),
f AS (SELECT *, CAST(strftime(make_timestamp(time_stamp_click * 1000000), '%Y%m%d') AS BIGINT) AS click_day FROM cart_fact_history),
v AS (
  SELECT k.product_skn, k.click_day, any_value(struct_pack(b := brand_id, s := sort_three, g := gender)) AS valid
  FROM (SELECT DISTINCT product_skn, click_day FROM f) k JOIN r ON k.product_skn = r.product_skn AND click_day BETWEEN valid_from AND valid_to
  GROUP BY ALL HAVING count(*) = 1
)
SELECT browser_uniq_id, user_log_acct, f.product_skn, CASE WHEN valid IS NULL THEN brand_id ELSE valid.b END AS brand_id,
       CASE WHEN valid IS NULL THEN small_sort_id ELSE valid.s END AS small_sort_id,
       CASE WHEN valid IS NULL THEN gender ELSE valid.g END AS gender, time_stamp_click, date_id
FROM f LEFT JOIN v ON f.product_skn = v.product_skn AND f.click_day = v.click_day
"""


def cart_fact_attribute_repair_job(spark: SparkSession, data_dir: str, table: str | None = None, location: str | None = None) -> DataFrame:
    """Correct the attributes of stored facts to those of the day of the click.
    Corrected rows are written aside first and then replace the table's days."""
    table = maintained_table(spark, data_dir, table, location)
    ranges = write_and_reread(product_attribute_ranges_job(spark, data_dir), new_work_dir(spark, "attribute_ranges"))
    repaired = catalogue.repair_attributes(spark.table(table).select(FACT_COLUMNS), ranges)
    repaired = write_and_reread(repaired, new_work_dir(spark, "repaired_facts"))
    replace_days(spark, repaired, table, [r.date_id for r in repaired.select("date_id").distinct().collect()])
    return spark.table(table)
