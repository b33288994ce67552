"""From raw app clicks to add-to-cart facts.

A fact is one collapsed (device, variant) group of a day's add-to-cart
clicks, mapped to its product through that day's variant snapshot and given
the product's brand, category and gender from that day's product snapshot.
The grain is (device, variant), so two variants of one product give two rows.

Scale notes: the collapse is a max/min aggregate, so Spark combines it on the
map side and a device holding a large share of the log (ad tracking off)
ships one row per (variant, day) per task.  The snapshots are catalogue
tables that do not grow with the log; they are broadcast once their size is
proven, otherwise joined with a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartrec.functions.columns import (
    CART_ADD_CODE,
    date_key,
    epoch_seconds,
    receipt_day_filter,
    variant_id,
)
from cartrec.session import join_dimension
from cartrec.sources.tables import FACT_COLUMNS

EVENT_COLUMNS = ["browser_uniq_id", "user_log_acct", "product_skc", "time_stamp_click"]


def click_date_id(year: Column | str = "year", month: Column | str = "month", day: Column | str = "day") -> Column:
    """The receipt day of a click as a ``yyyyMMdd`` bigint."""
    return date_key(year, month, day).try_cast("bigint")


def filter_day(clicks: DataFrame, date_id: int) -> DataFrame:
    """Clicks of the log partition whose year, month and day spell
    ``date_id``."""
    return clicks.where(receipt_day_filter(date_id))


def filter_days(clicks: DataFrame, days: Iterable[int]) -> DataFrame:
    """Clicks of any of the given receipt days.

    A few days are tested one by one with pushable comparisons; many days
    are tested with one set lookup on the day key, next to a pushable year
    test (on a log stored by day both act as partition filters).
    """
    days = sorted({int(x) for x in days})
    if not days:
        return clicks.where(F.lit(False))
    if len(days) <= 2:
        cond = receipt_day_filter(days[0])
        for d in days[1:]:
            cond = cond | receipt_day_filter(d)
        return clicks.where(cond)
    years = sorted({str(d)[:4] for d in days})
    return clicks.where(F.col("year").isin(years) & click_date_id().isin(days))


def filter_event(clicks: DataFrame, oper_id: str = CART_ADD_CODE) -> DataFrame:
    """Clicks whose event code equals ``oper_id`` exactly."""
    return clicks.where(F.col("oper_id") == oper_id)


def project(df: DataFrame, mapping: dict[str, str] | list) -> DataFrame:
    """Pick, order and rename columns: ``{new: old}`` or a list of names or
    positions."""
    if isinstance(mapping, dict):
        return df.select([F.col(old).alias(new) for new, old in mapping.items()])
    cols = [df.columns[c] if isinstance(c, int) else c for c in mapping]
    return df.select(cols)


def cart_events(clicks: DataFrame, with_day: bool = False) -> DataFrame:
    """Typed cart events: device, account, variant and click time in epoch
    seconds, plus the receipt day as ``date_id`` when ``with_day``."""
    cols = [
        F.col("udid").alias("browser_uniq_id"),
        F.col("uid").alias("user_log_acct"),
        variant_id("param").alias("product_skc"),
        epoch_seconds("time_stamp").alias("time_stamp_click"),
    ]
    if with_day:
        cols.append(click_date_id().alias("date_id"))
    return clicks.select(cols)


def extract_cart_events(clicks: DataFrame, date_id: int, oper_id: str = CART_ADD_CODE) -> DataFrame:
    """One day's clicks with event code ``oper_id`` as typed cart events."""
    return cart_events(filter_event(filter_day(clicks, date_id), oper_id))


def collapse_cart_events(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per (device, variant[, day]) with the largest account and the
    earliest time; NULLs are skipped, so the two may come from different
    clicks, and a NULL key forms its own group."""
    keys = keys or ["browser_uniq_id", "product_skc"]
    return events.groupBy(*keys).agg(
        F.max("user_log_acct").alias("user_log_acct"),
        F.min("time_stamp_click").alias("time_stamp_click"),
    )


def snapshot(df: DataFrame, date_id: int) -> DataFrame:
    """Exactly one day of a daily snapshot; never an earlier day."""
    return df.where(F.col("date_id") == int(date_id))


def join_variant_product(events: DataFrame, variants: DataFrame, date_id: int | None = None) -> DataFrame:
    """Map variant to product.

    With ``date_id`` the events are one day and the variant snapshot of that
    day is used; without it, events carrying ``date_id`` match the snapshot
    of their own day, and events without it match an undated table.
    """
    dims = variants.select("product_skc", "product_skn", *(["date_id"] if "date_id" in variants.columns else []))
    if date_id is not None:
        dims = snapshot(dims, date_id).drop("date_id")
    on = ["product_skc"]
    if "date_id" in events.columns and "date_id" in dims.columns:
        on.append("date_id")
    return join_dimension(events, dims, on)


def join_product_attrs(events: DataFrame, products: DataFrame, date_id: int | None = None) -> DataFrame:
    """Add brand, category (``sort_three``) and gender of the product, dated
    or undated as in :func:`join_variant_product`."""
    keep = ["product_skn", "brand_id", "sort_three", "gender"]
    dims = products.select(*keep, *(["date_id"] if "date_id" in products.columns else []))
    if date_id is not None:
        dims = snapshot(dims, date_id).drop("date_id")
    on = ["product_skn"]
    if "date_id" in events.columns and "date_id" in dims.columns:
        on.append("date_id")
    return join_dimension(events, dims, on)


def to_facts(joined: DataFrame, date_id: int | None = None) -> DataFrame:
    """The fact table's columns, in table order, from joined events."""
    df = joined.withColumnRenamed("sort_three", "small_sort_id")
    if date_id is not None:
        df = df.withColumn("date_id", F.lit(int(date_id)).cast("bigint"))
    return df.select(FACT_COLUMNS)


def daily_cart_facts(
    clicks: DataFrame, variants: DataFrame, products: DataFrame, date_id: int, oper_id: str = CART_ADD_CODE
) -> DataFrame:
    """One day of add-to-cart facts from raw clicks and that day's
    snapshots: filter, collapse per (device, variant), then two inner joins.
    No deduplication after the joins."""
    collapsed = collapse_cart_events(extract_cart_events(clicks, date_id, oper_id))
    joined = join_product_attrs(join_variant_product(collapsed, variants, date_id), products, date_id)
    return to_facts(joined, date_id)


def collapse_all_days(
    clicks: DataFrame, oper_id: str = CART_ADD_CODE, days: Iterable[int] | None = None
) -> DataFrame:
    """Cart events of every (or the given) receipt day collapsed per
    (device, variant, day)."""
    kept = filter_event(clicks, oper_id)
    if days is not None:
        kept = filter_days(kept, days)
    return collapse_cart_events(cart_events(kept, with_day=True), ["browser_uniq_id", "product_skc", "date_id"])


def cart_facts_all_days(
    clicks: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    oper_id: str = CART_ADD_CODE,
    days: Iterable[int] | None = None,
) -> DataFrame:
    """Facts of many days in one plan: the day joins the grouping key and
    both join keys, so each day only sees its own snapshots."""
    if days is not None:
        days = sorted({int(d) for d in days})
        variants = variants.where(F.col("date_id").isin(days))
        products = products.where(F.col("date_id").isin(days))
    collapsed = collapse_all_days(clicks, oper_id, days)
    return to_facts(join_product_attrs(join_variant_product(collapsed, variants), products))


def undated(snapshots: DataFrame, date_id: int) -> DataFrame:
    """One day of a snapshot without its ``date_id``, used as an undated
    lookup table."""
    return snapshot(snapshots, date_id).drop("date_id")


EXPORT_COLUMNS = ["browser_uniq_id", "user_log_acct", "product_skn", "time_stamp_click", "brand_id", "sort_three", "gender"]


def cart_export_from_events(events: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """Extracted cart events (device, account, variant, time) collapsed per
    (device, variant) and joined to undated variant and product tables.
    Columns are in export order: device, account, product, time, brand,
    category, gender."""
    collapsed = collapse_cart_events(events.select(EVENT_COLUMNS))
    joined = join_product_attrs(join_variant_product(collapsed, variants), products)
    return joined.select(EXPORT_COLUMNS)


def cart_export_rows(clicks: DataFrame, variants: DataFrame, products: DataFrame, oper_id: str = CART_ADD_CODE) -> DataFrame:
    """All add-to-cart clicks of every day, in the form of
    :func:`cart_export_from_events`."""
    return cart_export_from_events(cart_events(filter_event(clicks, oper_id)), variants, products)


def cart_join_losses(collapsed: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """Collapsed (device, variant, day) groups that yield no fact, with the
    reason: ``no_variant`` when the variant is NULL or not in that day's
    variant snapshot, else ``no_product`` when none of its products is in
    that day's product snapshot.

    One pass over the events: two left joins on distinct snapshot keys (so
    repeated snapshot keys never multiply the groups) flag each group, and
    the groups without a resolvable product are kept.
    """
    keys = ["product_skc", "date_id"]
    known = variants.select(*keys).distinct().withColumn("has_variant", F.lit(True))
    skn_keys = products.select("product_skn", "date_id").distinct()
    resolvable = (
        join_dimension(variants.select(*keys, "product_skn").distinct(), skn_keys, ["product_skn", "date_id"], "left_semi")
        .select(*keys)
        .distinct()
        .withColumn("has_product", F.lit(True))
    )
    flagged = join_dimension(join_dimension(collapsed, known, keys, "left"), resolvable, keys, "left")
    reason = F.when(F.col("has_variant").isNull(), F.lit("no_variant")).otherwise(F.lit("no_product"))
    return flagged.where(F.col("has_product").isNull()).select(
        "browser_uniq_id", "product_skc", "date_id", reason.alias("reason")
    )
