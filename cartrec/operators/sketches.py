"""Distinct-count estimates and heavy hitters.

A HyperLogLog++ sketch (``approx_count_distinct``) has a fixed size per
group, about 13 KB at a 1% relative error, and every map task ships one per
group it saw.  That pays off for few groups with many rows each (devices per
day).  For many small groups (devices per product) the sketches outweigh
the rows, so those counts are exact: Spark first deduplicates (group, value)
pairs map-side and shuffles them on the full pair, which also spreads a hot
group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartrec.functions.columns import CART_ADD_CODE, variant_id
from cartrec.operators.cart import click_date_id

# Relative standard deviation of the HyperLogLog++ sketches: 1% keeps every
# estimate well inside a 5% error bound.
SKETCH_RSD = 0.01


def approx_daily_cart_devices(clicks: DataFrame, oper_id: str = CART_ADD_CODE, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct devices with add-to-cart clicks per receipt day."""
    return (
        clicks.where(F.col("oper_id") == oper_id)
        .groupBy(click_date_id().alias("date_id"))
        .agg(F.approx_count_distinct("udid", rsd).alias("devices"))
    )


def approx_product_reach(facts: DataFrame) -> DataFrame:
    """Distinct devices and accounts per product over all facts.

    Products are many and each holds few rows per task, so the counts are
    exact (see the module notes): cheaper than per-product sketches here and
    within any error bound."""
    return facts.groupBy("product_skn").agg(
        F.countDistinct("browser_uniq_id").alias("devices"),
        F.countDistinct("user_log_acct").alias("accounts"),
    )


def top_cart_variants(clicks: DataFrame, min_share: float = 0.01, oper_id: str = CART_ADD_CODE) -> DataFrame:
    """Per receipt day, the variants taking at least ``min_share`` of that
    day's add-to-cart clicks that name a variant, with their click counts.

    The counts are exact: a (day, variant) count is combined map-side and the
    number of groups is bounded by the catalogue times the days, so an exact
    count costs no more than a sketch here and never over- or under-states.
    """
    per_variant = (
        clicks.where(F.col("oper_id") == oper_id)
        .select(click_date_id().alias("date_id"), variant_id("param").alias("product_skc"))
        .where(F.col("product_skc").isNotNull())
        .groupBy("date_id", "product_skc")
        .agg(F.count("*").alias("clicks"))
    )
    day_total = F.sum("clicks").over(Window.partitionBy("date_id"))
    return (
        per_variant.withColumn("n", day_total)
        .where(F.col("clicks") >= F.col("n") * F.lit(min_share))
        .select("date_id", "product_skc", "clicks")
    )


# Logarithm of a mergeable sketch's size: under 1% error, exact for small sets.
REACH_SKETCH_SIZE = 14
REACH_SCHEMA = "dimension string, value int, sketch binary, date_id bigint"


def daily_reach(facts: DataFrame) -> DataFrame:
    """Per day, in total and by brand, category and gender, a mergeable sketch
    of the devices that added to the cart.

    Rows are reduced to distinct (group, device) pairs first, so neither a hot
    device nor a hot brand fills a task.
    """
    groups = {"all": F.lit(None).cast("int"), "brand": F.col("brand_id"), "category": F.col("small_sort_id"), "gender": F.col("gender")}
    values = F.inline(F.array(*[F.struct(F.lit(k).alias("dimension"), c.alias("value")) for k, c in groups.items()]))
    # Sketches skip empty text, which is a device here, so they take hashes.
    device = F.when(F.col("browser_uniq_id").isNotNull(), F.xxhash64("browser_uniq_id")).alias("device")
    pairs = facts.select("date_id", device, values).distinct()
    return pairs.groupBy("dimension", "value", "date_id").agg(F.hll_sketch_agg("device", REACH_SKETCH_SIZE).alias("sketch")).select(
        "dimension", "value", "sketch", "date_id"
    )


def reach_in_window(daily: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Estimated distinct devices per group over all days from ``first_day`` to
    ``last_day``, from daily sketches alone."""
    merged = daily.where(F.col("date_id").between(first_day, last_day)).groupBy("dimension", "value").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("dimension", "value", F.hll_sketch_estimate("sketch").alias("devices"))
