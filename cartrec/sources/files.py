"""Text files: rating lines in, comma-joined lines out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrec.functions.columns import join_fields, split_fields
from cartrec.sources import outputs

RATING_SEPARATOR = "::"


def parse_ratings(lines: DataFrame, sep: str = RATING_SEPARATOR, col: str = "line") -> DataFrame:
    """``user``, ``item`` and ``rating`` from the first three fields of each
    line split on the literal ``sep``; later fields are ignored.

    A line with fewer than three fields, or whose fields are not an int, an
    int and a finite number, fails the job with the line in the message once
    its values are read; counting the rows alone does not read them.
    """
    fields = split_fields(col, sep)
    user = F.get(fields, 0).try_cast("int")
    item = F.get(fields, 1).try_cast("int")
    rating = F.get(fields, 2).try_cast("double")
    bad = (F.size(fields) < 3) | user.isNull() | item.isNull() | ~F.coalesce(F.abs(rating) < float("inf"), F.lit(False))
    fail = F.raise_error(F.concat(F.lit("malformed rating line: "), F.coalesce(F.col(col), F.lit("NULL"))))

    def checked(c: Column) -> Column:
        return F.when(bad, fail).otherwise(c)

    return lines.select(checked(user).alias("user"), checked(item).alias("item"), checked(rating).alias("rating"))


def read_ratings(spark: SparkSession, path: str, sep: str = RATING_SEPARATOR) -> DataFrame:
    """Ratings from a folder or file of text lines."""
    return parse_ratings(spark.read.text(path).withColumnRenamed("value", "line"), sep)


def split_lines(lines: DataFrame, sep: str = RATING_SEPARATOR, col: str = "line") -> DataFrame:
    """Each line with its fields split on the literal ``sep``."""
    return lines.select(F.col(col).alias("line"), split_fields(col, sep).alias("fields"))


def to_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One text line per row: every column as text, joined by ``sep``,
    NULL as an empty field."""
    return df.select(join_fields(df.columns, sep).alias("line"))


def export_single_file(df: DataFrame, path: str) -> None:
    """Write rows as one headerless text file of comma-joined lines.

    Earlier stages keep their parallelism; only the final write runs in one
    task.  An existing folder is replaced only if this process wrote it;
    otherwise the write fails.
    """
    mode = "overwrite" if outputs.owns(path) else "errorifexists"
    to_lines(df).repartition(1).write.mode(mode).text(path)
    outputs.claim(path)


def export_parts(df: DataFrame, path: str) -> None:
    """Write rows as comma-joined lines in parallel part files; fails,
    writing nothing, if ``path`` exists."""
    to_lines(df).write.mode("errorifexists").text(path)
    outputs.claim(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path`` as ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")
