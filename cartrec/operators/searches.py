"""Products that shoppers add to the cart after a search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartrec.functions.columns import CART_ADD_CODE, epoch_seconds, json_field, variant_id
from cartrec.operators.cart import click_date_id, filter_event
from cartrec.session import join_dimension

SEARCH_CODE = "SEARCH_SUBMIT"

# An add follows a search for this many seconds.
FOLLOWS_WITHIN = 1800


def search_term(param: Column | str = "param") -> Column:
    """The keyword of a search in lower case, with single spaces for any white
    space between words, the ideographic space included."""
    return F.trim(F.regexp_replace(F.lower(json_field(param, "$.KEYWORD")), r"(?U)\s+", " "))


def search_term_products(clicks: DataFrame, variants: DataFrame, top: int = 10) -> DataFrame:
    """For every search term, the ``top`` products that most devices added to
    the cart after searching for it.

    An add follows its device's latest search, at most half an hour old.
    Search times are gathered per device and half-hour, so an add meets at most
    an hour's distinct seconds, whatever the device.
    """
    usable = clicks.where(F.col("udid").isNotNull()).withColumn("time", epoch_seconds("time_stamp")).where("time IS NOT NULL")
    span = F.expr(f"time div {FOLLOWS_WITHIN}")
    searches = filter_event(usable, SEARCH_CODE).select("udid", "time", search_term().alias("term")).where("term <> ''").distinct()
    times = (
        searches.select("udid", "time", F.explode(F.array(span, span + 1)).alias("span"))
        .groupBy("udid", "span")
        .agg(F.collect_set("time").alias("times"))
    )
    added = filter_event(usable, CART_ADD_CODE).select(
        "udid", "time", span.alias("span"), variant_id("param").alias("product_skc"), click_date_id().alias("date_id")
    )
    listed = variants.where("product_skn IS NOT NULL").select("product_skc", "date_id", "product_skn").distinct()
    products = join_dimension(added.where("product_skc IS NOT NULL").distinct(), listed, ["product_skc", "date_id"])
    recent = F.filter("times", lambda t: t.between(F.col("time") - FOLLOWS_WITHIN, F.col("time")))
    followed = products.join(times, ["udid", "span"]).select("udid", F.array_max(recent).alias("time"), "product_skn").distinct()
    devices = (
        followed.join(searches, ["udid", "time"])
        .select("term", "product_skn", "udid")
        .distinct()
        .groupBy("term", "product_skn")
        .agg(F.count("*").alias("devices"))
    )
    best = Window.partitionBy("term").orderBy(F.desc("devices"), "product_skn")
    return devices.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "term", "rank", "product_skn", "devices"
    )
