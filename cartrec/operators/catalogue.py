"""Attributes of products over time, from daily catalogue snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartrec.operators.cart import cart_facts_all_days
from cartrec.session import join_dimension

LISTING = ["product_skn", "brand_id", "sort_three", "gender"]


def attribute_ranges(products: DataFrame) -> DataFrame:
    """Each distinct listing of a product with the ranges of snapshot days,
    ``valid_from`` to ``valid_to``, on which it stands without a break.

    A day that has no snapshot at all breaks nothing; a snapshot without the
    listing does.  The days are numbered in one small table, so consecutive
    ones differ by one.
    """
    days = products.select("date_id").distinct().withColumn("number", F.row_number().over(Window.orderBy("date_id")))
    listed = join_dimension(products.select(*LISTING, "date_id").distinct(), days, ["date_id"])
    run = F.col("number") - F.row_number().over(Window.partitionBy(*LISTING).orderBy("number"))
    ranges = listed.withColumn("run", run).groupBy(*LISTING, "run").agg(F.min("date_id").alias("valid_from"), F.max("date_id").alias("valid_to"))
    return ranges.drop("run")


def repair_attributes(facts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Facts with the brand, category and gender valid on the day of the click.

    A fact whose product has no or several listings on that day, or that has no
    time, stays as it is.  Each distinct (product, day) is looked up once, by
    product and then by range, so no fact is lost or multiplied.
    """
    utc = F.expr("date_add(DATE '1970-01-01', CAST(floor(time_stamp_click / 86400.0) AS INT))")
    day = F.when(F.col("time_stamp_click").between(0, 253402300799), F.date_format(utc, "yyyyMMdd").cast("bigint"))
    dated = facts.withColumn("click_day", day)
    wanted = dated.select("product_skn", "click_day").where("click_day IS NOT NULL").distinct()
    valid = (
        join_dimension(wanted, ranges, ["product_skn"]).where(F.col("click_day").between(F.col("valid_from"), F.col("valid_to")))
        .groupBy("product_skn", "click_day").agg(F.count("*").alias("n"), F.first(F.struct("brand_id", "sort_three", "gender")).alias("valid"))
        .where("n = 1").drop("n")
    )
    found = dated.join(valid, ["product_skn", "click_day"], "left")
    repaired = {"brand_id": "brand_id", "small_sort_id": "sort_three", "gender": "gender"}
    return found.select([
        F.when(F.col("valid").isNotNull(), F.col(f"valid.{repaired[c]}")).otherwise(F.col(c)).alias(c) if c in repaired else F.col(c)
        for c in facts.columns
    ])


def latest_days(wanted: list[int], stored: list[int]) -> dict[int, int]:
    """For each wanted day the latest stored one that is not after it; days
    before the first stored one are left out."""
    found = {day: max((d for d in stored if d <= day), default=None) for day in wanted}
    return {day: d for day, d in found.items() if d is not None}


def as_of_days(snapshots: DataFrame, source: dict[int, int]) -> DataFrame:
    """The snapshot of day ``source[d]`` as that of each day d."""
    days = snapshots.sparkSession.createDataFrame([(v, k) for k, v in source.items()], "date_id bigint, as_of bigint")
    rows = snapshots.where(F.col("date_id").isin(sorted(set(source.values()))))
    return rows.join(F.broadcast(days), "date_id").drop("date_id").withColumnRenamed("as_of", "date_id")


def gap_facts(clicks: DataFrame, variants: DataFrame, products: DataFrame, click_days: list[int]) -> tuple[DataFrame, list[int]]:
    """Facts of the click days that lack a variant or product snapshot, each
    table read at its latest earlier day, and the list of those days."""
    stored = [sorted(r.date_id for r in t.select("date_id").distinct().collect()) for t in (variants, products)]
    gaps = [d for d in click_days if any(d not in days for days in stored)]
    sources = [latest_days(gaps, days) for days in stored]
    facts = cart_facts_all_days(clicks, as_of_days(variants, sources[0]), as_of_days(products, sources[1]), days=gaps)
    return facts, gaps
