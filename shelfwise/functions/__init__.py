"""Column expressions built only from Spark's built-in functions (JVM side, codegen friendly)."""

from shelfwise.functions.text import normalize_header, snake_key, strip_ws
from shelfwise.functions.cells import (
    clean_flag,
    clean_number,
    clean_text,
    clean_timestamp,
    payload_value,
)
from shelfwise.functions.ratio import rounded_ratio, rounded_ratio_sql

__all__ = [
    "normalize_header",
    "snake_key",
    "strip_ws",
    "clean_flag",
    "clean_number",
    "clean_text",
    "clean_timestamp",
    "payload_value",
    "rounded_ratio",
    "rounded_ratio_sql",
]
