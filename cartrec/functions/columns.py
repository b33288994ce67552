"""Column expressions: JSON fields, lenient integer text, click times, day
keys, text rendering and splitting.

All are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event code of an add-to-cart click in the app log.
CART_ADD_CODE = "GDS_DT_CART_ADD"

# JSON path of the variant id inside a click's parameters.
SKC_PATH = "$.PRD_SKC"

# Integer text as a lenient cast reads it: optional spaces, an optional sign,
# digits, an optional fraction that is cut off, optional spaces.
INT_TEXT_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_field(col: Column | str, path: str) -> Column:
    """Text at ``path`` of JSON text; NULL for an absent key and for text that
    is not one valid JSON value: single quotes, trailing text, repeated keys.
    Keys are case-sensitive and a bare number yields its text."""
    text = _col(col)
    # In brackets, trailing text is an error or a second element.
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(values) == 1, F.get_json_object(text, path))


def lenient_int(col: Column | str) -> Column:
    """Integer text to int without failing: a fraction is cut off, and junk
    or a value beyond 32 bits gives NULL."""
    return F.regexp_extract(_col(col), INT_TEXT_PATTERN, 1).try_cast("int")


def variant_id(param: Column | str = "param") -> Column:
    """The variant (SKC) id of a click, read from its JSON parameters."""
    return lenient_int(json_field(param, SKC_PATH))


def epoch_seconds(col: Column | str) -> Column:
    """The first ten characters of a time stamp as a bigint, so millisecond
    and second stamps of one instant agree; non-integer text gives NULL."""
    return F.substring(_col(col), 1, 10).try_cast("bigint")


def date_key(year: Column | str = "year", month: Column | str = "month", day: Column | str = "day") -> Column:
    """``yyyyMMdd`` text from date parts, month and day zero-padded to two
    characters; NULL if any part is NULL."""
    return F.concat(_col(year), F.lpad(_col(month), 2, "0"), F.lpad(_col(day), 2, "0"))


def _two_digit_part(col: Column, part: str) -> Column:
    """Rows whose part pads to ``part``: a superset test that the Parquet
    reader can evaluate on row-group statistics."""
    cond = col.startswith(part)
    if part.startswith("0"):
        cond = cond | (col == part[1:])
    return cond


def receipt_day_filter(date_id: int, year="year", month="month", day="day") -> Column:
    """Rows of the log partition spelling ``date_id``.

    The exact test is the padded date key; the extra year, month and day
    comparisons say the same for real dates and can be pushed to the scan
    (or act as partition filters when the log is stored by day).
    """
    text = str(int(date_id))
    y, m, d = _col(year), _col(month), _col(day)
    pushable = (y == text[:4]) & _two_digit_part(m, text[4:6]) & _two_digit_part(d, text[6:8])
    return pushable & (date_key(y, m, d) == text)


def date_window(as_of: dt.date | str | None = None, end_offset: int = 0, begin_offset: int = -7) -> tuple[int, int]:
    """(begin, end) as ``yyyyMMdd`` numbers: end is the day before ``as_of``
    moved by ``end_offset`` days, begin is end moved by ``begin_offset``.
    ``as_of`` defaults to today."""
    if as_of is None:
        as_of = dt.date.today()
    elif isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    end = as_of - dt.timedelta(days=1) + dt.timedelta(days=end_offset)
    begin = end + dt.timedelta(days=begin_offset)
    return int(begin.strftime("%Y%m%d")), int(end.strftime("%Y%m%d"))


def square(col: Column | str) -> Column:
    """x * x as a bigint."""
    c = _col(col).cast("bigint")
    return c * c


def join_fields(cols: list[Column | str], sep: str = ",") -> Column:
    """Values as text joined by ``sep`` without quoting; a NULL becomes an
    empty field so later fields never shift."""
    return F.array_join(F.array(*[_col(c).cast("string") for c in cols]), sep, "")


def split_fields(col: Column | str, sep: str) -> Column:
    """Text split on the literal ``sep``, keeping empty and trailing fields."""
    return F.split(_col(col), re.escape(sep), -1)


def format_factors(id_col: Column | str, features: Column | str) -> Column:
    """``id,[f1, f2, ...]``: each float written so that it reads back to the
    same value."""
    parts = F.transform(_col(features), lambda x: x.cast("string"))
    return F.concat(_col(id_col).cast("string"), F.lit(",["), F.array_join(parts, ", "), F.lit("]"))
