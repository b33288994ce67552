"""Users' cart days: which signed-in accounts added to the cart on which
days, inside a date window of the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartrec.functions.columns import date_window


def filter_date_window(df: DataFrame, begin: int, end: int, col: str = "date_id") -> DataFrame:
    """Rows with ``begin < date_id <= end``: a row on ``begin`` drops, a row
    on ``end`` stays.  On a day-partitioned table this is a partition
    filter."""
    c = F.col(col)
    return df.where((c > int(begin)) & (c <= int(end)))


def filter_known_user(df: DataFrame, col: str = "user_log_acct") -> DataFrame:
    """Rows with an account; account 0 is a real account and stays."""
    return df.where(F.col(col).isNotNull())


def distinct_user_days(facts: DataFrame) -> DataFrame:
    """Distinct (account, day) pairs as ``uid``, ``view_date``."""
    return facts.select(F.col("user_log_acct").alias("uid"), F.col("date_id").alias("view_date")).distinct()


def user_cart_history(
    facts: DataFrame, as_of: dt.date | str | None = None, end_offset: int = 0, begin_offset: int = -7
) -> DataFrame:
    """The distinct days in the window ending the day before ``as_of`` on
    which each signed-in account added to the cart."""
    begin, end = date_window(as_of, end_offset, begin_offset)
    return distinct_user_days(filter_known_user(filter_date_window(facts, begin, end)))


def user_cart_day_counts(
    facts: DataFrame, as_of: dt.date | str | None = None, end_offset: int = 0, begin_offset: int = -30
) -> DataFrame:
    """Per signed-in account: number of distinct cart days in the window,
    and the first and last of them."""
    days = user_cart_history(facts, as_of, end_offset, begin_offset)
    return days.groupBy("uid").agg(
        F.count("*").alias("days"),
        F.min("view_date").alias("first_day"),
        F.max("view_date").alias("last_day"),
    )
