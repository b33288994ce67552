"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartrec.functions import columns as C


def values(spark, col_values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in col_values], ddl)


def test_variant_id_lenient(spark):
    params = [
        '{"PRD_SKC":"12"}', '{"PRD_SKC":"12.7"}', '{"PRD_SKC":"-12.7"}', '{"PRD_SKC":"abc"}',
        '{"PRD_SKC":"3000000000"}', '{"OTHER":"5"}', "broken", '{"PRD_SKC":77}', '{"PRD_SKC":" 8 "}',
        '{"prd_skc":"5"}', None, '{"PRD_SKC":""}', '{"PRD_SKC":"n/a"}', '{"PRD_SKC":"12345.0"}',
    ]
    got = [r[0] for r in values(spark, params).select(C.variant_id("v")).collect()]
    assert got == [12, 12, -12, None, None, None, None, 77, 8, None, None, None, None, 12345]


def test_epoch_seconds(spark):
    stamps = ["1705276800123", "1705276800", "", "null", "-1", "0", None, "12.5"]
    got = [r[0] for r in values(spark, stamps).select(C.epoch_seconds("v")).collect()]
    assert got == [1705276800, 1705276800, None, None, -1, 0, None, None]


def test_date_key_pads_and_nulls(spark):
    df = spark.createDataFrame([("2024", "1", "5"), ("2025", "11", "05"), ("2025", None, "05")], "y string, m string, d string")
    got = [r[0] for r in df.select(C.date_key("y", "m", "d")).collect()]
    assert got == ["20240105", "20251105", None]


def test_receipt_day_filter_matches_unpadded_parts(spark):
    df = spark.createDataFrame(
        [("2025", "11", "5"), ("2025", "11", "05"), ("2025", "11", "15"), ("2024", "11", "05"), ("2025", "1", "105")],
        "year string, month string, day string",
    )
    assert df.where(C.receipt_day_filter(20251105)).count() == 2


def test_date_window():
    assert C.date_window(dt.date(2024, 3, 1), 0, -7) == (20240222, 20240229)
    assert C.date_window("2025-11-08", 0, -7) == (20251031, 20251107)


def test_join_fields_keeps_null_in_place(spark):
    df = spark.createDataFrame([("a", None, "b", 3)], "x string, y string, z string, n bigint")
    assert df.select(C.join_fields(["x", "y", "z", "n"])).first()[0] == "a,,b,3"


def test_split_fields_literal_and_trailing(spark):
    df = values(spark, ["1::2::3::", "a.b", "x"])
    got = [r[0] for r in df.select(C.split_fields("v", "::")).collect()]
    assert got == [["1", "2", "3", ""], ["a.b"], ["x"]]
    dots = [r[0] for r in values(spark, ["a.b.c"]).select(C.split_fields("v", ".")).collect()]
    assert dots == [["a", "b", "c"]]


def test_square(spark):
    df = spark.createDataFrame([(3,), (-4,), (100000,)], "v int")
    assert [r[0] for r in df.select(C.square("v")).collect()] == [9, 16, 10_000_000_000]


def test_format_factors_reads_back(spark):
    vec = [0.125, -1.0e-5, 3.4028235e38, 1.0]
    df = spark.createDataFrame([(7, vec)], "id int, f array<float>")
    line = df.select(C.format_factors("id", "f")).first()[0]
    head, body = line.split(",", 1)
    assert head == "7" and body.startswith("[") and body.endswith("]")
    parsed = [float(x) for x in body[1:-1].split(", ")]
    back = spark.createDataFrame([(parsed,)], "f array<double>").select(F.col("f").cast("array<float>")).first()[0]
    expect = df.select("f").first()[0]
    assert back == expect


def test_field_of_invalid_json_is_null(spark):
    rows = ["{'PRD_SKC':'5'}", '{"PRD_SKC":"5"} xx', '{"PRD_SKC":"5"},{}', '{"PRD_SKC":"5","PRD_SKC":"6"}', "", '{"PRD_SKC":"5"}']
    df = spark.createDataFrame([(r,) for r in rows], "param string")
    assert [r[0] for r in df.select(C.variant_id("param")).collect()] == [None] * 5 + [5]
