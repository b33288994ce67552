"""Day-partitioned tables: overwrite, copy, text layout and scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartrec.session import unique_name
from cartrec.sources import tables as T

ROW = "browser_uniq_id string, user_log_acct bigint, product_skn int, brand_id int, small_sort_id int, gender int, time_stamp_click bigint, date_id bigint"


def facts(spark, rows):
    return spark.createDataFrame(rows, ROW)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_overwrite_partition_idempotent_and_empties_day(spark, scratch):
    name = T.create_fact_table(spark, os.path.join(scratch, "t"))
    T.append_partitions(spark, facts(spark, [("a", 1, 1, 1, 1, 1, 10, 1), ("b", 2, 2, 2, 2, 2, 20, 2)]), name)
    new = facts(spark, [("c", None, 3, 3, 3, 3, 30, 99)])
    T.overwrite_partition(spark, new, name, 2)
    T.overwrite_partition(spark, new, name, 2)
    assert rows_of(spark.table(name)) == sorted([("a", 1, 1, 1, 1, 1, 10, 1), ("c", None, 3, 3, 3, 3, 30, 2)], key=repr)
    T.overwrite_partition(spark, new.limit(0), name, 2)
    assert rows_of(spark.table(name)) == [("a", 1, 1, 1, 1, 1, 10, 1)]


def test_overwrite_partition_casts_to_table_types(spark, scratch):
    name = T.create_fact_table(spark, os.path.join(scratch, "t"))
    loose = spark.createDataFrame([("7", "1", "2", None, None, None, "5")], ", ".join(f"{c} string" for c in T.FACT_COLUMNS[:-1]))
    T.overwrite_partition(spark, loose.select(*reversed(loose.columns)), name, 3)
    assert rows_of(spark.table(name)) == [("7", 1, 2, None, None, None, 5, 3)]


@pytest.mark.parametrize("fmt", ["parquet", "text"])
def test_replace_days_empties_days_without_rows(spark, scratch, fmt):
    name = T.create_fact_table(spark, os.path.join(scratch, "t"), fmt=fmt)
    T.append_partitions(spark, facts(spark, [("a", 1, 1, 1, 1, 1, 10, d) for d in (1, 2, 3, 4)]), name)
    new = facts(spark, [("z", 9, 9, 9, 9, 9, 90, 2), ("y", 8, 8, 8, 8, 8, 80, 7)])
    T.replace_days(spark, new, name, [2, 3])
    got = rows_of(spark.table(name))
    assert got == sorted([("a", 1, 1, 1, 1, 1, 10, 1), ("z", 9, 9, 9, 9, 9, 90, 2), ("a", 1, 1, 1, 1, 1, 10, 4)], key=repr)


def test_replace_days_by_nothing(spark, scratch):
    name = T.create_fact_table(spark, os.path.join(scratch, "t"))
    T.append_partitions(spark, facts(spark, [("a", 1, 1, 1, 1, 1, 10, d) for d in (1, 2)]), name)
    for _ in range(2):
        T.replace_days(spark, facts(spark, []), name, [2, 3])
        assert rows_of(spark.table(name)) == [("a", 1, 1, 1, 1, 1, 10, 1)]


def test_compaction_gathers_small_files_of_chosen_days(spark, scratch):
    name = T.create_fact_table(spark, os.path.join(scratch, "t"))
    for run in range(3):
        T.append_partitions(spark, facts(spark, [("a", run, 1, 1, 1, 1, 10, d) for d in (1, 2, 5)]), name)
    before, files = rows_of(spark.table(name)), spark.table(name).inputFiles()
    assert T.compact_days(spark, name, 1, 3) == [1, 2]
    assert rows_of(spark.table(name)) == before
    after = spark.table(name).inputFiles()
    assert len(after) == 5 and {f for f in files if "date_id=5" in f} <= set(after)
    assert T.compact_days(spark, name, 1, 3) == []
    T.replace_days(spark, facts(spark, [("new", 1, 1, 1, 1, 1, 10, 1)]), name, [1, 2])
    assert rows_of(spark.table(name).where("date_id < 5")) == [("new", 1, 1, 1, 1, 1, 10, 1)]
    # Another session knows the files alone: no old row is back, none is lost.
    again = T.open_fact_table(spark, unique_name("again"), os.path.join(scratch, "t"))
    assert rows_of(spark.table(again)) == rows_of(spark.table(name))


def test_compaction_puts_back_what_a_stopped_one_left(spark, scratch, monkeypatch):
    """The second day is gone from the table when the first run stops."""
    name = T.create_fact_table(spark, os.path.join(scratch, "t"))
    for run in range(3):
        T.append_partitions(spark, facts(spark, [("a", run, 1, 1, 1, 1, 10, d) for d in (1, 2)]), name)
    before, replace = rows_of(spark.table(name)), T.replace_days

    def stop(spark, df, table, days):
        replace(spark, df, table, days[:1])
        T.overwrite_partition(spark, df.limit(0), table, days[1])
        raise KeyboardInterrupt

    monkeypatch.setattr(T, "replace_days", stop)
    with pytest.raises(KeyboardInterrupt):
        T.compact_days(spark, name, 1, 2)
    monkeypatch.undo()
    assert len(rows_of(spark.table(name))) == 3
    T.compact_days(spark, name, 1, 2)
    assert rows_of(spark.table(name)) == before


def test_copy_partition_needs_no_change_elsewhere(spark, scratch):
    src = unique_name("src")
    facts(spark, [("a", 1, 1, 1, 1, 1, 10, 5), ("a", 1, 1, 1, 1, 1, 10, 5), ("b", 2, 2, 2, 2, 2, 20, 6)]).createOrReplaceTempView(src)
    dst = T.create_fact_table(spark, os.path.join(scratch, "dst"))
    T.append_partitions(spark, facts(spark, [("old", 0, 0, 0, 0, 0, 0, 9), ("keep", 0, 0, 0, 0, 0, 0, 8)]), dst)
    T.copy_partition(spark, src, 5, dst, 9)
    assert rows_of(spark.table(dst)) == sorted(
        [("a", 1, 1, 1, 1, 1, 10, 9), ("a", 1, 1, 1, 1, 1, 10, 9), ("keep", 0, 0, 0, 0, 0, 0, 8)], key=repr
    )
    T.copy_partition(spark, src, 4, dst, 9)
    assert rows_of(spark.table(dst).where("date_id = 9")) == []


def test_text_table_registers_existing_days(spark, scratch):
    loc = os.path.join(scratch, "text")
    rows = facts(spark, [("", 1, 1, None, 1, 1, 10, 1), ("d", None, 2, 2, 2, 2, 20, 2)])
    rows.write.partitionBy("date_id").options(**T.TEXT_TABLE_OPTIONS).csv(loc)
    name = unique_name("facts_text")
    T.create_partitioned_table(spark, name, T.FACT_SCHEMA, loc, fmt="text")
    assert spark.table(name).count() == 0
    T.register_partitions(spark, name)
    T.create_partitioned_table(spark, name, T.FACT_SCHEMA, loc, fmt="text")
    assert rows_of(spark.table(name)) == sorted([(None, 1, 1, None, 1, 1, 10, 1), ("d", None, 2, 2, 2, 2, 20, 2)], key=repr)
    lines = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(os.path.join(loc, "date_id=2")) for f in fs if f.endswith(".csv"))).read()
    assert lines == "d\t\\N\t2\t2\t2\t2\t20\n"


def test_scan_by_plain_and_qualified_name(spark, scratch):
    from cartrec.plans.cart_jobs import register_external

    path = os.path.join(scratch, "parquet")
    facts(spark, [("a", 1, 1, 1, 1, 1, 10, 1)]).write.parquet(path)
    db = unique_name("db")
    name = register_external(spark, db, "facts", path, os.path.join(scratch, "db"))
    assert rows_of(T.scan_table(spark, name)) == [("a", 1, 1, 1, 1, 1, 10, 1)]
    spark.catalog.setCurrentDatabase(db)
    try:
        assert rows_of(T.scan_table(spark, "facts")) == [("a", 1, 1, 1, 1, 1, 10, 1)]
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_run_sql_binds_run_date(spark):
    view = unique_name("kv")
    spark.createDataFrame([(1, "a", 20240101), (2, "b", 20240102)], "key int, value string, date_id bigint").createOrReplaceTempView(view)
    got = T.run_sql(spark, f"SELECT key FROM {view} WHERE date_id = :d", {"d": 20240102}).collect()
    assert [r.key for r in got] == [2]


def test_from_values(spark):
    assert [r.value for r in T.from_values(spark, [1, 2, 3, 4]).collect()] == [1, 2, 3, 4]
    from cartrec.functions.columns import square

    assert [r[0] for r in T.from_values(spark, [1, 2, 3, 4]).select(square("value")).collect()] == [1, 4, 9, 16]


def test_static_overwrite_refuses_reading_same_table(spark, scratch):
    name = T.create_fact_table(spark, os.path.join(scratch, "t"))
    T.append_partitions(spark, facts(spark, [("a", 1, 1, 1, 1, 1, 10, 1)]), name)
    with pytest.raises(Exception):
        T.overwrite_partition(spark, spark.table(name).where(F.col("date_id") == 1), name, 2)


def test_run_sql_binds_table_and_day_in_dml(spark, scratch):
    name = T.create_fact_table(spark, os.path.join(scratch, "t"))
    T.append_partitions(spark, facts(spark, [("keep", 1, 1, 1, 1, 1, 10, 4)]), name)
    T.run_sql(
        spark,
        "INSERT OVERWRITE TABLE IDENTIFIER(:t) PARTITION (date_id = :d) "
        "SELECT 'x', 7L, 1, 2, 3, 1, 100L",
        {"t": name, "d": 20251105},
    )
    assert rows_of(spark.table(name)) == sorted(
        [("keep", 1, 1, 1, 1, 1, 10, 4), ("x", 7, 1, 2, 3, 1, 100, 20251105)], key=repr
    )
