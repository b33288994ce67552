"""Distinct devices over any window of days, from stored daily sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartrec.operators import sketches
from cartrec.plans.cart_jobs import fact_history
from cartrec.session import new_work_dir, unique_name
from cartrec.sources.tables import create_partitioned_table, register_partitions, replace_days, stored_anything, stored_days


def refresh_reach(spark: SparkSession, facts: DataFrame, table: str, days: list[int]) -> None:
    """Replace the stored device sketches of ``days`` with those of ``facts``."""
    replace_days(spark, sketches.daily_reach(facts.where(F.col("date_id").isin(days))), table, days)


def cart_reach_by_window_job(
    spark: SparkSession, data_dir: str, first_day: int = 20251001, last_day: int = 20251031, table: str | None = None, location: str | None = None
) -> DataFrame:
    """Distinct devices from ``first_day`` to ``last_day``, in total and by
    brand, category and gender, from daily sketches kept in ``table``.  Days of
    the history that the table does not hold yet are added first."""
    table = table or unique_name("cart_reach")
    schema = T._parse_datatype_string(sketches.REACH_SCHEMA)
    if not spark.catalog.tableExists(table):
        location = location or new_work_dir(spark, "cart_reach")
        create_partitioned_table(spark, table, schema, location)
        if stored_anything(spark, location, schema):
            register_partitions(spark, table)
    facts = fact_history(spark, data_dir)
    missing = {r.date_id for r in facts.select("date_id").distinct().collect()} - stored_days(spark, table)
    if missing:
        refresh_reach(spark, facts, table, sorted(missing))
    return sketches.reach_in_window(spark.table(table), first_day, last_day)
