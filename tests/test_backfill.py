"""Daily loads, backfills and restarts on the sf0.001 tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cartrec.plans import cart_jobs as cj
from cartrec.sources import tables as T
from tests.conftest import canon


def test_daily_load_rerun_and_other_days(spark, sf_small):
    table = cj.fact_table_from_history(spark, sf_small)
    before_other = canon(spark.table(table).where("date_id <> 20251105").collect())
    first = canon(cj.daily_cart_facts_job(spark, sf_small, day=20251105, table=table).collect())
    again = canon(cj.daily_cart_facts_job(spark, sf_small, day=20251105, table=table).collect())
    assert first == again
    assert canon(spark.table(table).where("date_id <> 20251105").collect()) == before_other
    assert spark.table(table).where("date_id = 20251105").count() == len(first)


def test_unknown_event_code_empties_the_day(spark, sf_small):
    table = cj.fact_table_from_history(spark, sf_small)
    assert spark.table(table).where("date_id = 20251105").count() > 0
    assert cj.daily_cart_facts_job(spark, sf_small, day=20251105, event_code="NO_SUCH_CODE", table=table).count() == 0


def test_resume_replaces_half_written_day_and_skips_done_days(spark, sf_small, scratch):
    clicks, variants, products = cj.cart_inputs(spark, sf_small)
    days = cj.day_range(20251101, 20251110)
    table = cj.fact_table_from_history(spark, sf_small)
    ledger = os.path.join(scratch, "ledger")
    done = cj.resume_backfill(spark, table, clicks, variants, products, days, ledger, max_days=4)
    assert done == days[:4]
    # A stopped run left made-up rows in day 20251105, which the ledger does not list.
    junk = spark.table(table).where("date_id = 20251101").limit(3).withColumn("browser_uniq_id", F.lit("half-written"))
    T.append_partitions(spark, junk.withColumn("date_id", F.lit(20251105).cast("bigint")), table)
    # A finished day changed afterwards is not rebuilt again.
    T.append_partitions(spark, junk.withColumn("browser_uniq_id", F.lit("kept")), table)
    while cj.resume_backfill(spark, table, clicks, variants, products, days, ledger, max_days=4):
        pass
    assert cj.completed_days(spark, ledger) == set(days)
    got = spark.table(table)
    assert got.where("browser_uniq_id = 'half-written'").count() == 0
    assert got.where("browser_uniq_id = 'kept'").count() == 3
    plain = cj.fact_table_from_history(spark, sf_small)
    cj.rebuild_days(spark, plain, clicks, variants, products, days)
    assert canon(got.where("browser_uniq_id <> 'kept' OR browser_uniq_id IS NULL").collect()) == canon(spark.table(plain).collect())


def test_lasting_table_survives_its_catalogue_entry(spark, sf_small, scratch):
    place = {"location": os.path.join(scratch, "facts"), "ledger": os.path.join(scratch, "ledger")}
    cj.cart_facts_resume_job(spark, sf_small, 20251101, 20251102, table="lasting_a", **place)
    # Another session knows the files, not the name.
    both = cj.cart_facts_resume_job(spark, sf_small, 20251101, 20251104, 1, table="lasting_b", **place)
    whole = cj.cart_facts_backfill_job(spark, sf_small, 20251101, 20251104, table="lasting_c", location=os.path.join(scratch, "c"))
    assert canon(both.collect()) == canon(whole.collect()) != []


def test_rebuilds_of_days_without_facts(spark, sf_small):
    for day in (20251117, 20251231):
        table = cj.fact_table_from_history(spark, sf_small)
        stored = cj.cart_facts_backfill_job(spark, sf_small, day, day, table=table)
        assert stored.where(F.col("date_id") == day).count() == cj.daily_cart_facts_job(spark, sf_small, day).count()
    assert cj.cart_facts_resume_job(spark, sf_small, 20251116, 20251118, 1).count() > 0
    assert cj.cart_history_refresh_job(spark, sf_small, as_of="2025-10-20").columns == ["uid", "view_date"]


def test_catch_up_twice_changes_nothing(spark, sf_small):
    table = cj.fact_table_from_history(spark, sf_small)
    first = canon(cj.cart_facts_catch_up_job(spark, sf_small, table).collect())
    assert canon(cj.cart_facts_catch_up_job(spark, sf_small, table).collect()) == first


def test_dated_sql_leaves_views_of_the_session_alone(spark, sf_small):
    spark.range(3).createOrReplaceTempView("rating_lines")
    try:
        assert cj.dated_sql_run_job(spark, sf_small, "SELECT * FROM rating_lines").count() == 3
        assert spark.table("rating_lines").count() == 3
        assert not spark.catalog.tableExists("mobile_clicks")
    finally:
        spark.catalog.dropTempView("rating_lines")
