"""Column expressions and SQL functions."""

from weblens.functions.columns import (
    array_top_n,
    day_prefix,
    decode_utf8,
    encode_utf8,
    field_at,
    format_rows,
    format_tuple,
    has_fields,
    is_blank,
    split_fields,
)
from weblens.functions.sql import register_sql_functions, round_half_up, sal_avg

__all__ = [
    "array_top_n", "day_prefix", "decode_utf8", "encode_utf8", "field_at", "has_fields", "format_rows", "format_tuple", "is_blank",
    "split_fields", "register_sql_functions", "round_half_up", "sal_avg",
]
