"""Counts and checks over clicks, snapshots, facts and ratings.

Every report is one or two grouped aggregates.  Where a distinct count or a
multiset comparison is needed, rows are first grouped on the full key (so a
hot device, brand or day is spread over many tasks) and only the small
per-key results are grouped again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrec.functions.columns import CART_ADD_CODE, epoch_seconds, variant_id
from cartrec.operators.cart import click_date_id
from cartrec.operators.history import filter_date_window
from cartrec.sources.tables import FACT_COLUMNS

CLICK_COLUMNS = ["udid", "uid", "param", "time_stamp", "oper_id", "year", "month", "day"]


def day_to_date(col: Column | str) -> Column:
    """A ``yyyyMMdd`` number as a date; NULL when it is not a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.try_to_timestamp(c.cast("string"), F.lit("yyyyMMdd")))


def date_to_day(col: Column) -> Column:
    """A date as a ``yyyyMMdd`` bigint."""
    return F.date_format(col, "yyyyMMdd").cast("bigint")


def cart_click_quality(clicks: DataFrame, oper_id: str = CART_ADD_CODE) -> DataFrame:
    """Per receipt day, add-to-cart clicks that are unusable (no variant or
    no time), anonymous or exact repeats, and clicks whose code only matches
    after trimming spaces and ignoring case."""
    near = clicks.where(F.upper(F.trim(F.col("oper_id"))) == oper_id.upper())
    # Identical rows share every flag, so group on all columns first.
    groups = near.groupBy(*CLICK_COLUMNS).agg(F.count("*").alias("n"))
    exact = F.col("oper_id") == oper_id
    n = F.col("n")
    zero = F.lit(0).cast("bigint")
    per_day = groups.groupBy(click_date_id().alias("date_id")).agg(
        F.sum(F.when(exact, n).otherwise(zero)).alias("clicks"),
        F.sum(F.when(exact & variant_id("param").isNull(), n).otherwise(zero)).alias("bad_variant"),
        F.sum(F.when(exact & epoch_seconds("time_stamp").isNull(), n).otherwise(zero)).alias("bad_time"),
        F.sum(F.when(exact & F.col("uid").isNull(), n).otherwise(zero)).alias("anonymous"),
        F.sum(F.when(exact, n - 1).otherwise(zero)).alias("repeats"),
        F.sum(F.when(~exact, n).otherwise(zero)).alias("near_codes"),
    )
    return per_day.where(F.col("clicks") > 0)


def late_cart_clicks(clicks: DataFrame, oper_id: str = CART_ADD_CODE) -> DataFrame:
    """Per receipt day, add-to-cart clicks whose event time (UTC) falls on
    an earlier calendar day, and the largest lateness in whole hours."""
    t = epoch_seconds("time_stamp")
    kept = clicks.where(F.col("oper_id") == oper_id).select(click_date_id().alias("date_id"), t.alias("t"))
    event_day = date_to_day(F.date_from_unix_date(F.floor(F.col("t") / 86400).cast("int")))
    day_start = F.unix_date(day_to_date("date_id")).cast("bigint") * 86400
    is_late = F.col("t").isNotNull() & (event_day < F.col("date_id"))
    return kept.groupBy("date_id").agg(
        F.count("*").alias("clicks"),
        F.count("t").alias("timed"),
        F.count_if(is_late).alias("late"),
        F.max(F.when(is_late, F.floor((day_start - F.col("t")) / 3600))).cast("bigint").alias("max_late_hours"),
    )


def device_account_links(clicks: DataFrame) -> DataFrame:
    """Devices used by two or more accounts, with their click counts and the
    account a collapse would pick (the largest)."""
    return (
        clicks.where(F.col("udid").isNotNull())
        .groupBy("udid")
        .agg(
            F.countDistinct("uid").alias("accounts"),
            F.count("*").alias("clicks"),
            F.max("uid").alias("max_account"),
            F.count_if(F.col("uid").isNull()).alias("anonymous_clicks"),
        )
        .where(F.col("accounts") >= 2)
    )


def snapshot_attribute_changes(products: DataFrame) -> DataFrame:
    """Products whose set of (brand, category, gender) tuples on a day
    differs from the set on the calendar day before; ``changes`` counts the
    tuples in one set only.  Missing days compare with nothing."""
    attrs = ["brand_id", "sort_three", "gender"]
    cur = products.select("product_skn", "date_id", *attrs).distinct()
    # The previous day's tuples, keyed by the day they are compared with.
    nxt = date_to_day(F.date_add(day_to_date("date_id"), 1))
    prev = cur.withColumn("date_id", nxt)
    tagged = cur.withColumn("c", F.lit(1)).withColumn("p", F.lit(0)).unionByName(
        prev.withColumn("c", F.lit(0)).withColumn("p", F.lit(1))
    )
    per_tuple = tagged.groupBy("product_skn", "date_id", *attrs).agg(F.max("c").alias("c"), F.max("p").alias("p"))
    per_day = per_tuple.groupBy("product_skn", "date_id").agg(
        F.max("c").alias("has_cur"),
        F.max("p").alias("has_prev"),
        F.sum(F.when(F.col("c") != F.col("p"), 1).otherwise(0)).cast("bigint").alias("changes"),
    )
    return per_day.where((F.col("has_cur") == 1) & (F.col("has_prev") == 1) & (F.col("changes") > 0)).select(
        "product_skn", "date_id", "changes"
    )


def multiset_difference_by_day(
    spark: SparkSession, stored: DataFrame, rebuilt: DataFrame, days: Iterable[int]
) -> DataFrame:
    """Per day: row counts of two fact sets and the rows left on each side
    after removing matching rows one for one (NULL equal to NULL)."""
    days = sorted({int(d) for d in days})
    s = stored.where(F.col("date_id").isin(days)).select(FACT_COLUMNS)
    r = rebuilt.where(F.col("date_id").isin(days)).select(FACT_COLUMNS)
    tagged = s.withColumn("s", F.lit(1)).withColumn("r", F.lit(0)).unionByName(
        r.withColumn("s", F.lit(0)).withColumn("r", F.lit(1))
    )
    per_row = tagged.groupBy(*FACT_COLUMNS).agg(F.sum("s").alias("ns"), F.sum("r").alias("nr"))
    per_day = per_row.groupBy("date_id").agg(
        F.sum("ns").alias("stored"),
        F.sum("nr").alias("rebuilt"),
        F.sum(F.greatest(F.col("ns") - F.col("nr"), F.lit(0))).alias("only_stored"),
        F.sum(F.greatest(F.col("nr") - F.col("ns"), F.lit(0))).alias("only_rebuilt"),
    )
    all_days = spark.createDataFrame([(d,) for d in days], "date_id bigint")
    counts = ["stored", "rebuilt", "only_stored", "only_rebuilt"]
    return all_days.join(F.broadcast(per_day), "date_id", "left").select(
        "date_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def anonymous_cart_share(facts: DataFrame) -> DataFrame:
    """Per day: facts, facts without an account, and their share."""
    return (
        facts.groupBy("date_id")
        .agg(F.count("*").alias("facts"), F.count_if(F.col("user_log_acct").isNull()).alias("anonymous"))
        .withColumn("share", F.col("anonymous").cast("double") / F.col("facts"))
    )


def cart_adds_by_category_gender(facts: DataFrame, begin: int = 20251010, end: int = 20251031) -> DataFrame:
    """Facts, distinct products and distinct devices per (category, gender)
    over ``begin < date_id <= end``."""
    return (
        filter_date_window(facts, begin, end)
        .groupBy("small_sort_id", "gender")
        .agg(
            F.count("*").alias("facts"),
            F.countDistinct("product_skn").alias("products"),
            F.countDistinct("browser_uniq_id").alias("devices"),
        )
    )


def daily_cart_adds_by_brand(facts: DataFrame) -> DataFrame:
    """Facts, distinct devices and distinct signed-in accounts per (day,
    brand); a NULL brand is its own group."""
    return facts.groupBy("date_id", "brand_id").agg(
        F.count("*").alias("facts"),
        F.countDistinct("browser_uniq_id").alias("devices"),
        F.countDistinct("user_log_acct").alias("accounts"),
    )


def rating_pair_repeats(ratings: DataFrame) -> DataFrame:
    """(user, item) pairs rated on two or more lines, with how many distinct
    values they got and the lowest and highest."""
    return (
        ratings.groupBy("user", "item")
        .agg(
            F.count("*").alias("lines"),
            F.countDistinct("rating").alias("distinct_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("lines") >= 2)
    )
