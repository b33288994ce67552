"""Project tables, SQL runs and day-partitioned catalogue tables.

A fact table is declared once over a location and partitioned by
``date_id``.  A day is replaced with a static ``INSERT OVERWRITE ...
PARTITION (date_id = d)``, which deletes exactly that day's files, so a rerun
is idempotent and empty input empties the day while every other day stays as
it was.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartrec.session import read_if_present, unique_name

# Columns and types of the add-to-cart fact table; ``date_id`` is the
# partition column and comes last.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("browser_uniq_id", T.StringType()),
        T.StructField("user_log_acct", T.LongType()),
        T.StructField("product_skn", T.IntegerType()),
        T.StructField("brand_id", T.IntegerType()),
        T.StructField("small_sort_id", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("time_stamp_click", T.LongType()),
        T.StructField("date_id", T.LongType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Options of the Hive-style tab-separated text layout:
# tab between fields, \N for NULL, no quoting, whitespace kept.
TEXT_TABLE_OPTIONS = {
    "sep": "\t",
    "nullValue": "\\N",
    "quote": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One project table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def run_sql(spark: SparkSession, sql: str, params: Mapping[str, object] | None = None, **frames: DataFrame) -> DataFrame:
    """Run one query, DDL or DML statement with named parameters bound
    (``:run_date``); DataFrames passed by keyword can be named in braces."""
    return spark.sql(sql, args=dict(params or {}), **frames)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalogue table by plain or database-qualified name."""
    return spark.table(name)


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_partitioned_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    partition_by: str = "date_id",
    fmt: str = "parquet",
) -> None:
    """Declare a table partitioned by ``partition_by`` over ``location``;
    nothing happens if it already exists.

    ``fmt="text"`` gives the Hive-style tab-separated text layout
    (an empty string reads back as NULL there); Parquet keeps every value.
    Day folders already under ``location`` become readable after
    :func:`register_partitions`.
    """
    if fmt == "text":
        using = "csv"
        options = ", ".join(f"'{k}' '{v.encode('unicode_escape').decode()}'" for k, v in TEXT_TABLE_OPTIONS.items())
        opt_sql = f"OPTIONS ({options})"
    else:
        using, opt_sql = fmt, ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(schema)}) USING {using} {opt_sql} "
        f"PARTITIONED BY ({partition_by}) LOCATION '{location}'"
    )


def register_partitions(spark: SparkSession, name: str) -> None:
    """Register every day folder found under the table's location."""
    spark.catalog.recoverPartitions(name)


def _as_table_rows(spark: SparkSession, df: DataFrame, table: str, partition_col: str) -> DataFrame:
    target = spark.table(table).schema
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields if f.name != partition_col])


def overwrite_partition(
    spark: SparkSession, df: DataFrame, table: str, date_id: int, partition_col: str = "date_id"
) -> None:
    """Replace day ``date_id`` of ``table`` with the rows of ``df``.

    Columns are taken by name, cast to the table's types and put in table
    order; a ``date_id`` column in ``df`` is ignored.
    """
    view = unique_name("rows")
    _as_table_rows(spark, df, table, partition_col).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({partition_col} = {int(date_id)}) SELECT * FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def by_partition(df: DataFrame, partition_col: str = "date_id") -> DataFrame:
    """Group rows by partition value before a partitioned write, letting
    adaptive execution split large days and merge small ones, so each day
    gets a few well-sized files instead of one file per upstream task."""
    return df.hint("rebalance", partition_col)


def append_partitions(spark: SparkSession, df: DataFrame, table: str, partition_col: str = "date_id") -> None:
    """Add rows to whichever days of ``table`` they name."""
    target = spark.table(table).schema
    rows = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    by_partition(rows, partition_col).write.insertInto(table)


def partition_values(df: DataFrame, partition_col: str = "date_id") -> set[int]:
    """The integer partition values of a folder-partitioned dataset, read
    from its file listing without running a job."""
    pattern = re.compile(rf"/{re.escape(partition_col)}=(-?\d+)/")
    return {int(m.group(1)) for f in df.inputFiles() for m in [pattern.search(f)] if m}


@contextmanager
def _only_written_days(spark: SparkSession) -> Iterator[None]:
    """Let overwriting inserts replace just the partitions they write."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def replace_days(
    spark: SparkSession, df: DataFrame, table: str, days: Iterable[int], partition_col: str = "date_id"
) -> None:
    """Replace every day in ``days`` with the rows of ``df`` for that day.

    All days with rows are written in one job straight to the table, each
    swapped in whole when the job commits.  Days of ``days`` without rows end
    up empty, and days outside ``days`` are never touched.
    """
    days = sorted({int(d) for d in days})
    target = spark.table(table).schema
    rows = df.where(F.col(partition_col).isin(days)).select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields]
    )
    written = Observation()
    rows = by_partition(rows, partition_col).observe(written, F.collect_set(partition_col).alias("days"))
    with _only_written_days(spark):
        rows.write.insertInto(table, overwrite=True)
    stale = stored_days(spark, table, partition_col).intersection(days).difference(written.get["days"])
    for d in sorted(stale):
        overwrite_partition(spark, spark.createDataFrame([], target), table, d, partition_col)


def stored_days(spark: SparkSession, table: str, partition_col: str = "date_id") -> set[int]:
    """The days registered in the catalogue for ``table``."""
    pattern = re.compile(rf"{re.escape(partition_col)}=(-?\d+)")
    found = (pattern.fullmatch(r.partition) for r in spark.sql(f"SHOW PARTITIONS {table}").collect())
    return {int(m.group(1)) for m in found if m}


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's days."""
    rows = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").collect()
    return rows[0].data_type.rstrip("/")


def _finish_compaction(spark: SparkSession, table: str, copies: str) -> None:
    """Put back days that a stopped compaction had taken out of the table but
    not yet replaced; their rows lie in ``copies``."""
    schema = T.StructType([*spark.table(table).schema.fields, T.StructField("run", T.StringType())])
    kept = read_if_present(spark, copies, schema=schema)
    lost = kept.join(spark.table(table).select("date_id").distinct(), "date_id", "left_anti")
    runs = {r.date_id: r.run for r in lost.groupBy("date_id").agg(F.max("run").alias("run")).collect()}
    for day, run in sorted(runs.items()):
        overwrite_partition(spark, kept.where((F.col("date_id") == day) & (F.col("run") == run)).drop("run"), table, day)


def compact_days(spark: SparkSession, table: str, first_day: int, last_day: int, small_file_bytes: int = 32 << 20) -> list[int]:
    """Rewrite each day of a Parquet table, from ``first_day`` to
    ``last_day``, that lies in several files of less than
    ``small_file_bytes`` on average into fewer files; returns those days.

    The days stay in their folders below the table's location.  They are first
    copied to a hidden folder there, which is emptied in the end, so the next
    run can put back what a stopped one had not replaced yet.
    """
    copies = f"{table_location(spark, table)}/_compaction"
    _finish_compaction(spark, table, copies)
    stored = spark.table(table).where(F.col("date_id").between(first_day, last_day))
    files = stored.select("date_id", "_metadata.file_path", "_metadata.file_size").distinct()
    small = files.groupBy("date_id").agg(F.count("*").alias("n"), F.avg("file_size").alias("size"))
    days = sorted(r.date_id for r in small.where((F.col("n") > 1) & (F.col("size") < small_file_bytes)).collect())
    if days:
        copy = f"{copies}/run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        by_partition(stored.where(F.col("date_id").isin(days))).write.mode("errorifexists").partitionBy("date_id").parquet(copy)
        schema = spark.table(table).schema
        replace_days(spark, spark.read.schema(schema).parquet(copy), table, days)
        spark.createDataFrame([], schema).write.mode("overwrite").partitionBy("date_id").parquet(copy)
    return days


def copy_partition(
    spark: SparkSession, src: str, src_date: int, dst: str, dst_date: int, partition_col: str = "date_id"
) -> None:
    """Copy day ``src_date`` of table ``src`` into day ``dst_date`` of table
    ``dst``; the target day is replaced, everything else is unchanged."""
    rows = spark.table(src).where(F.col(partition_col) == int(src_date)).drop(partition_col)
    overwrite_partition(spark, rows, dst, dst_date, partition_col)


def from_values(spark: SparkSession, values: list, schema: str | T.StructType = "value int") -> DataFrame:
    """Distribute a short list of values as a table."""
    return spark.createDataFrame([(v,) if not isinstance(v, tuple) else v for v in values], schema)


def create_fact_table(spark: SparkSession, location: str, name: str | None = None, fmt: str = "parquet") -> str:
    """Declare the day-partitioned add-to-cart fact table; returns its name."""
    name = name or unique_name("cart_facts")
    create_partitioned_table(spark, name, FACT_SCHEMA, location, "date_id", fmt)
    return name


def open_fact_table(spark: SparkSession, name: str, location: str) -> str:
    """The lasting fact table ``name``; if the catalogue does not know it, it
    is declared over ``location`` with every day already stored there."""
    if not spark.catalog.tableExists(name):
        create_fact_table(spark, location, name)
        if stored_anything(spark, location):
            register_partitions(spark, name)
    return name


def stored_anything(spark: SparkSession, location: str, schema: T.StructType = FACT_SCHEMA) -> bool:
    """Whether any day folder lies at ``location``."""
    return bool(read_if_present(spark, location, schema=schema).inputFiles())
