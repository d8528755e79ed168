"""Column expressions shared by the operators; all run inside Spark's codegen."""

from snapkeep.functions.casts import (
    INT_TEXT_PATTERN,
    TIMESTAMP_TEXT_PATTERN,
    fail_if,
    int_cast_fails,
    parse_int,
    parse_timestamp,
    parse_timestamp_with_format,
    strict_int,
    strict_timestamp,
    timestamp_cast_fails,
    utf8_bytes,
    within_bytes,
)
from snapkeep.functions.dates import (
    DATE_TEXT_PATTERN,
    is_calendar_date,
    resolve_run_date,
    today_utc,
    validate_date_text,
)

__all__ = [
    "DATE_TEXT_PATTERN",
    "INT_TEXT_PATTERN",
    "TIMESTAMP_TEXT_PATTERN",
    "fail_if",
    "int_cast_fails",
    "is_calendar_date",
    "parse_int",
    "parse_timestamp",
    "parse_timestamp_with_format",
    "resolve_run_date",
    "strict_int",
    "strict_timestamp",
    "timestamp_cast_fails",
    "today_utc",
    "utf8_bytes",
    "validate_date_text",
    "within_bytes",
]
