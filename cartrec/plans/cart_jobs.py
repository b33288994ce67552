"""Jobs that build and maintain the day-partitioned add-to-cart fact table
and the exports made from it.

Every job reads the project tables from ``data_dir``.  Jobs that maintain the
fact table take the name and location of a lasting one, which is created if
absent.  Without a name they work on a new table below the session's shared
work folder (see :mod:`cartrec.session`) that starts with the stored history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrec.functions.columns import CART_ADD_CODE
from cartrec.operators.cart import (
    cart_export_rows,
    cart_facts_all_days,
    click_date_id,
    daily_cart_facts,
    undated,
)
from cartrec.operators.history import user_cart_history
from cartrec.plans import sql_parts as q
from cartrec.session import new_work_dir, read_if_present, unique_name
from cartrec.sources.files import export_parts, export_single_file, read_lines, to_lines
from cartrec.sources.tables import (
    FACT_COLUMNS,
    append_partitions,
    compact_days,
    copy_partition,
    create_fact_table,
    open_fact_table,
    overwrite_partition,
    partition_values,
    read_table,
    register_partitions,
    replace_days,
    run_sql,
)

DEFAULT_DAY = 20251115
LOG_FIRST_DAY = 20251101
LOG_LAST_DAY = 20251130


def day_range(first_day: int, last_day: int) -> list[int]:
    """Every calendar day from ``first_day`` to ``last_day`` as yyyyMMdd."""
    a = dt.datetime.strptime(str(first_day), "%Y%m%d").date()
    b = dt.datetime.strptime(str(last_day), "%Y%m%d").date()
    return [int((a + dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range((b - a).days + 1)]


def cart_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clicks, variant snapshots and product snapshots."""
    return (
        read_table(spark, data_dir, "mobile_clicks"),
        read_table(spark, data_dir, "skc_snapshots"),
        read_table(spark, data_dir, "product_snapshots"),
    )


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts stored by earlier daily loads."""
    return read_table(spark, data_dir, "cart_fact_history").select(FACT_COLUMNS)


def fact_table_from_history(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> str:
    """Declare a new fact table and load the stored history into it."""
    table = create_fact_table(spark, new_work_dir(spark, "cart_facts"), fmt=fmt)
    append_partitions(spark, fact_history(spark, data_dir), table)
    return table


def maintained_table(spark: SparkSession, data_dir: str, table: str | None, location: str | None) -> str:
    """The lasting table a job was given, else a new one with the history."""
    if table is None:
        return fact_table_from_history(spark, data_dir)
    return open_fact_table(spark, table, location or new_work_dir(spark, "cart_facts"))


# --- one day ---------------------------------------------------------------

DAILY_CART_FACTS_SQL = f"""
WITH ev AS (
  SELECT udid AS browser_uniq_id, uid AS user_log_acct, {q.CLICK_SKC} AS product_skc,
         {q.CLICK_TIME} AS time_stamp_click
  FROM mobile_clicks
  WHERE {q.CLICK_DAY_KEY} = '{DEFAULT_DAY}' AND oper_id = {q.CART_CODE}
), c AS (
  SELECT browser_uniq_id, product_skc, max(user_log_acct) AS user_log_acct,
         min(time_stamp_click) AS time_stamp_click
  FROM ev GROUP BY browser_uniq_id, product_skc
)
SELECT c.browser_uniq_id, c.user_log_acct, p.product_skn, p.brand_id, p.sort_three AS small_sort_id,
       p.gender, c.time_stamp_click, CAST({DEFAULT_DAY} AS BIGINT) AS date_id
FROM c
JOIN skc_snapshots v ON c.product_skc = v.product_skc AND v.date_id = {DEFAULT_DAY}
JOIN product_snapshots p ON v.product_skn = p.product_skn AND p.date_id = {DEFAULT_DAY}
"""


def daily_cart_facts_job(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    event_code: str = CART_ADD_CODE,
    table: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build day ``day`` of the fact table and store it as that day's
    partition, creating the table if needed; returns the stored day."""
    clicks, variants, products = cart_inputs(spark, data_dir)
    table = open_fact_table(spark, table or unique_name("cart_facts"), location or new_work_dir(spark, "cart_facts"))
    overwrite_partition(spark, daily_cart_facts(clicks, variants, products, day, event_code), table, day)
    return spark.table(table).where(F.col("date_id") == day)


# --- many days ---------------------------------------------------------------

CART_FACTS_BACKFILL_SQL = q.backfilled_table(LOG_FIRST_DAY, LOG_LAST_DAY)


def rebuild_days(
    spark: SparkSession,
    table: str,
    clicks: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    days: list[int],
    event_code: str = CART_ADD_CODE,
) -> None:
    """Replace each day of ``days`` in ``table`` with facts rebuilt from the
    clicks; all days are computed in one job and days without facts end up
    empty."""
    rebuilt = cart_facts_all_days(clicks, variants, products, event_code, days)
    replace_days(spark, rebuilt, table, days)


def cart_facts_backfill_job(
    spark: SparkSession,
    data_dir: str,
    first_day: int = LOG_FIRST_DAY,
    last_day: int = LOG_LAST_DAY,
    event_code: str = CART_ADD_CODE,
    table: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Rebuild every day of the click log into the stored fact table,
    replacing those days and keeping all older days; returns the table."""
    clicks, variants, products = cart_inputs(spark, data_dir)
    table = maintained_table(spark, data_dir, table, location)
    rebuild_days(spark, table, clicks, variants, products, day_range(first_day, last_day), event_code)
    return spark.table(table)


def completed_days(spark: SparkSession, ledger: str) -> set[int]:
    """Days a resumable backfill has recorded as complete (one ledger folder
    per day, read from the file listing)."""
    return partition_values(read_if_present(spark, ledger, schema="done boolean, date_id bigint"))


def record_days(spark: SparkSession, ledger: str, days: list[int]) -> None:
    """Mark ``days`` complete; written only after their partitions."""
    rows = [(int(d),) for d in days]
    marks = spark.createDataFrame(rows, "date_id bigint").withColumn("done", F.lit(True))
    marks.coalesce(1).write.mode("append").partitionBy("date_id").parquet(ledger)


def resume_backfill(
    spark: SparkSession,
    table: str,
    clicks: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    days: list[int],
    ledger: str,
    max_days: int | None = None,
    event_code: str = CART_ADD_CODE,
) -> list[int]:
    """One run of a restartable backfill: rebuild the days of ``days`` not
    yet in the ledger (at most ``max_days`` of them), replace their
    partitions whole, then record them.  A day left half-written by a
    stopped run is not in the ledger, so it is rewritten completely.
    Returns the days done by this run."""
    done = completed_days(spark, ledger)
    todo = [d for d in sorted(days) if d not in done]
    if max_days is not None:
        todo = todo[:max_days]
    if not todo:
        return []
    rebuild_days(spark, table, clicks, variants, products, todo, event_code)
    record_days(spark, ledger, todo)
    return todo


def cart_facts_resume_job(
    spark: SparkSession,
    data_dir: str,
    first_day: int = LOG_FIRST_DAY,
    last_day: int = LOG_LAST_DAY,
    days_per_run: int = 10,
    table: str | None = None,
    location: str | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """A backfill run in several restarts of at most ``days_per_run`` days
    each, until the ledger holds every day; returns the final table, which
    equals one uninterrupted backfill.  Given the table and ledger folder of
    a stopped run, it goes on where that run ended."""
    clicks, variants, products = cart_inputs(spark, data_dir)
    table = maintained_table(spark, data_dir, table, location)
    ledger = ledger or new_work_dir(spark, "backfill_ledger")
    days = day_range(first_day, last_day)
    while resume_backfill(spark, table, clicks, variants, products, days, ledger, days_per_run):
        pass
    return spark.table(table)


CART_FACTS_CATCH_UP_SQL = f"""
SELECT {q.FACT_COLUMNS} FROM cart_fact_history
UNION ALL
SELECT {q.FACT_COLUMNS} FROM ({q.rebuilt_facts(0, 99999999)}) r
WHERE date_id NOT IN (SELECT date_id FROM cart_fact_history)
"""


def cart_facts_catch_up_job(
    spark: SparkSession, data_dir: str, table: str | None = None, location: str | None = None
) -> DataFrame:
    """Load the click days for which the fact table holds no row yet; stored
    days stay as they are.  Each day appears whole when the load commits, so
    the next run completes what a stopped one left.  Returns the table."""
    clicks, variants, products = cart_inputs(spark, data_dir)
    table = maintained_table(spark, data_dir, table, location)
    held = spark.table(table).select("date_id").distinct()
    seen = clicks.select(click_date_id().alias("date_id")).distinct()
    missing = [r.date_id for r in seen.join(held, "date_id", "left_anti").collect() if r.date_id is not None]
    if missing:
        rebuild_days(spark, table, clicks, variants, products, missing)
    return spark.table(table)


def cart_facts_compaction_job(
    spark: SparkSession,
    data_dir: str,
    first_day: int = 20251001,
    last_day: int = 20251031,
    table: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Gather the small files of each stored day from ``first_day`` to
    ``last_day`` into fewer, larger ones; returns the table."""
    table = maintained_table(spark, data_dir, table, location)
    compact_days(spark, table, first_day, last_day)
    return spark.table(table)


# --- exports -----------------------------------------------------------------

SNAPSHOT_DAY = 20251115

CART_FACTS_TEXT_EXPORT_SQL = f"""
WITH c AS (
  SELECT browser_uniq_id, product_skc, max(user_log_acct) AS user_log_acct,
         min(time_stamp_click) AS time_stamp_click
  FROM ({q.CART_EVENTS}) e GROUP BY browser_uniq_id, product_skc
)
SELECT concat_ws(',', coalesce(CAST(c.browser_uniq_id AS VARCHAR), ''), coalesce(CAST(c.user_log_acct AS VARCHAR), ''),
       coalesce(CAST(p.product_skn AS VARCHAR), ''), coalesce(CAST(c.time_stamp_click AS VARCHAR), ''),
       coalesce(CAST(p.brand_id AS VARCHAR), ''), coalesce(CAST(p.sort_three AS VARCHAR), ''),
       coalesce(CAST(p.gender AS VARCHAR), '')) AS line
FROM c
JOIN (SELECT product_skc, product_skn FROM skc_snapshots WHERE date_id = {SNAPSHOT_DAY}) v ON c.product_skc = v.product_skc
JOIN (SELECT product_skn, brand_id, sort_three, gender FROM product_snapshots WHERE date_id = {SNAPSHOT_DAY}) p
  ON v.product_skn = p.product_skn
"""


def cart_facts_text_export_job(
    spark: SparkSession, data_dir: str, snapshot_day: int = SNAPSHOT_DAY, path: str | None = None
) -> DataFrame:
    """Collapse all add-to-cart clicks per (device, variant), join undated
    variant and product tables (one snapshot day) and export comma-joined
    lines as one text file; returns the exported lines."""
    clicks, variants, products = cart_inputs(spark, data_dir)
    rows = cart_export_rows(clicks, undated(variants, snapshot_day), undated(products, snapshot_day))
    path = path or new_work_dir(spark, "cart_export")
    export_single_file(rows, path)
    return read_lines(spark, path)


def read_history_lines(spark: SparkSession, path: str) -> DataFrame:
    """``uid,view_date`` lines read back as numbers."""
    parts = F.split(F.col("line"), ",")
    return read_lines(spark, path).select(
        F.get(parts, 0).cast("bigint").alias("uid"), F.get(parts, 1).cast("bigint").alias("view_date")
    )


USER_CART_HISTORY_SQL = """
SELECT DISTINCT user_log_acct AS uid, date_id AS view_date FROM cart_fact_history
WHERE date_id > 20251031 AND date_id <= 20251107 AND user_log_acct IS NOT NULL
"""


def user_cart_history_job(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-11-08",
    end_offset: int = 0,
    begin_offset: int = -7,
    path: str | None = None,
) -> DataFrame:
    """The distinct days in the window on which each signed-in account added
    to the cart, exported as ``uid,view_date`` text part files (the folder
    must not exist) and read back."""
    hist = user_cart_history(fact_history(spark, data_dir), as_of, end_offset, begin_offset)
    path = path or new_work_dir(spark, "cart_history")
    export_parts(hist, path)
    return read_history_lines(spark, path)


REFRESH_AS_OF = "2025-11-16"

CART_HISTORY_REFRESH_SQL = f"""
SELECT DISTINCT user_log_acct AS uid, date_id AS view_date
FROM ({q.backfilled_table(20251109, 20251115)}) t
WHERE date_id > 20251101 AND date_id <= 20251115 AND user_log_acct IS NOT NULL
"""


def cart_history_refresh_job(
    spark: SparkSession, data_dir: str, as_of: str = REFRESH_AS_OF, rebuild_days_back: int = 7, window_days: int = 14,
    table: str | None = None, location: str | None = None,
) -> DataFrame:
    """Daily run: rebuild the ``rebuild_days_back`` days before ``as_of``
    from clicks into the stored table, then export each account's cart days
    over the trailing ``window_days`` days and return them."""
    clicks, variants, products = cart_inputs(spark, data_dir)
    table = maintained_table(spark, data_dir, table, location)
    a = dt.date.fromisoformat(as_of)
    days = [int((a - dt.timedelta(days=k)).strftime("%Y%m%d")) for k in range(rebuild_days_back, 0, -1)]
    rebuild_days(spark, table, clicks, variants, products, days)
    hist = user_cart_history(spark.table(table), as_of, 0, -window_days)
    path = new_work_dir(spark, "cart_history")
    export_parts(hist, path)
    return read_history_lines(spark, path)


FACT_TEXT_LINES_SQL = f"""
SELECT concat_ws(',', {", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in FACT_COLUMNS)}) AS line
FROM cart_fact_history
"""


def fact_text_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored fact as one comma-joined line, NULL as an empty field."""
    return to_lines(fact_history(spark, data_dir))


FACT_PARTS_EXPORT_SQL = FACT_TEXT_LINES_SQL


def fact_parts_export_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the fact table as comma-joined lines in parallel part files to
    a new folder and read the lines back."""
    path = path or new_work_dir(spark, "fact_lines")
    export_parts(fact_history(spark, data_dir), path)
    return read_lines(spark, path)


# --- catalogue operations -------------------------------------------------------

COPY_SOURCE_DAY = 20251105
COPY_TARGET_DAY = 20251201

FACT_DAY_COPY_SQL = f"""
SELECT browser_uniq_id, user_log_acct, product_skn, brand_id, small_sort_id, gender, time_stamp_click,
       CAST({COPY_TARGET_DAY} AS BIGINT) AS date_id
FROM cart_fact_history WHERE date_id = {COPY_SOURCE_DAY}
"""


def fact_day_copy_job(
    spark: SparkSession, data_dir: str, source_day: int = COPY_SOURCE_DAY, target_day: int = COPY_TARGET_DAY
) -> DataFrame:
    """Copy one day of the stored facts into another day of a second,
    identically declared table (created here); returns the target day."""
    source = unique_name("cart_fact_history")
    fact_history(spark, data_dir).createOrReplaceTempView(source)
    target = create_fact_table(spark, new_work_dir(spark, "cart_facts_copy"))
    copy_partition(spark, source, source_day, target, target_day)
    return spark.table(target).where(F.col("date_id") == target_day)


def register_fact_table(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Declare the fact table as a tab-separated text table partitioned by
    ``date_id`` over existing day folders at ``location`` (nothing happens
    if it is already declared) and register every day folder, so all stored
    days are readable.  Returns the table name."""
    name = create_fact_table(spark, location, name, fmt="text")
    register_partitions(spark, name)
    return name


TABLE_SCAN_SQL = f"SELECT {q.FACT_COLUMNS} FROM cart_fact_history"


def register_external(spark: SparkSession, database: str, table: str, path: str, location: str) -> str:
    """Declare ``database.table`` over existing Parquet files at ``path``;
    the database itself is kept at ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    name = f"{database}.{table}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    return name


def table_scan_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Read a catalogue table by plain or database-qualified name.  Without
    a name, the stored facts are declared as a table first."""
    if name is None:
        db = unique_name("cart")
        name = register_external(
            spark, db, "cart_fact_history", f"{data_dir.rstrip('/')}/cart_fact_history.parquet", new_work_dir(spark, db)
        )
        return spark.table(name).select(FACT_COLUMNS)
    return spark.table(name)


RUN_DATE = 20251105

# The default statement of ``dated_sql_run_job``: one day's fact counts.
DAY_FACT_COUNTS = """
SELECT date_id, count(*) AS facts, count(user_log_acct) AS signed_in, count(DISTINCT browser_uniq_id) AS devices
FROM cart_fact_history WHERE date_id = :run_date GROUP BY date_id
"""

DATED_SQL_RUN_SQL = DAY_FACT_COUNTS.replace(":run_date", str(RUN_DATE))

PROJECT_TABLES = ["mobile_clicks", "skc_snapshots", "product_snapshots", "cart_fact_history", "rating_lines", "doc_collections"]


def dated_sql_run_job(spark: SparkSession, data_dir: str, sql: str = DAY_FACT_COUNTS, run_date: int = RUN_DATE) -> DataFrame:
    """Run one caller-supplied statement with ``:run_date`` bound as a
    parameter.  The project tables are visible under their own names while it
    runs, except where the session has a table or view of that name."""
    free = [t for t in PROJECT_TABLES if not spark.catalog.tableExists(t)]
    try:
        for t in free:
            read_table(spark, data_dir, t).createOrReplaceTempView(t)
        return run_sql(spark, sql, {"run_date": run_date})
    finally:
        for t in free:
            spark.catalog.dropTempView(t)
