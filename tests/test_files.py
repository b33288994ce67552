"""Rating lines and text exports."""

from __future__ import annotations

import os

import pytest

from cartrec.sources import files


def lines(spark, items):
    return spark.createDataFrame([(x,) for x in items], "line string")


def test_parse_ratings_types_and_extra_fields(spark):
    got = files.parse_ratings(lines(spark, ["1::2::4::99", "3::4::4.5", "5::6::4.0::1::x"])).collect()
    assert [tuple(r) for r in got] == [(1, 2, 4.0), (3, 4, 4.5), (5, 6, 4.0)]


# Made-up malformed lines: too few fields, non-numeric ids or ratings, a
# fractional id, an empty line.
@pytest.mark.parametrize("bad", ["1::2", "a::2::3", "1::2::x", "1.5::2::3", ""])
def test_parse_ratings_fails_on_malformed_line(spark, bad):
    with pytest.raises(Exception, match="malformed rating line"):
        files.parse_ratings(lines(spark, ["1::2::3", bad])).collect()


def test_parse_ratings_comma_separator(spark):
    got = files.parse_ratings(lines(spark, ["1,2,5.0", "4,5,1"]), sep=",").collect()
    assert [tuple(r) for r in got] == [(1, 2, 5.0), (4, 5, 1.0)]


def test_export_single_file_replaces_only_own_folder(spark, scratch):
    df = spark.createDataFrame([("a", None, 1), ("b", 2, None)], "x string, y bigint, z int").repartition(3)
    path = os.path.join(scratch, "out")
    files.export_single_file(df, path)
    files.export_single_file(df, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    assert sorted(open(os.path.join(path, parts[0])).read().splitlines()) == ["a,,1", "b,2,"]
    foreign = os.path.join(scratch, "foreign")
    os.makedirs(foreign)
    with pytest.raises(Exception):
        files.export_single_file(df, foreign)


def test_export_parts_fails_if_folder_exists(spark, scratch):
    df = spark.createDataFrame([(1, 20251101)], "uid bigint, view_date bigint")
    path = os.path.join(scratch, "hist")
    files.export_parts(df, path)
    assert [r.line for r in files.read_lines(spark, path).collect()] == ["1,20251101"]
    with pytest.raises(Exception):
        files.export_parts(df, path)
    assert [r.line for r in files.read_lines(spark, path).collect()] == ["1,20251101"]
