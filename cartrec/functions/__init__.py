"""Column expressions used across the jobs."""

from cartrec.functions.columns import (
    CART_ADD_CODE,
    INT_TEXT_PATTERN,
    SKC_PATH,
    date_key,
    date_window,
    epoch_seconds,
    format_factors,
    join_fields,
    json_field,
    lenient_int,
    receipt_day_filter,
    split_fields,
    square,
    variant_id,
)

__all__ = [
    "CART_ADD_CODE",
    "INT_TEXT_PATTERN",
    "SKC_PATH",
    "date_key",
    "date_window",
    "epoch_seconds",
    "format_factors",
    "join_fields",
    "json_field",
    "lenient_int",
    "receipt_day_filter",
    "split_fields",
    "square",
    "variant_id",
]
