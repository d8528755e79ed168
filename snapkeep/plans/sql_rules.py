"""The cast and date rules written as DuckDB SQL expressions.

Queries of this package carry reference SQL that states their result
independently of Spark; these helpers spell the strict rules once, so every
statement checks values the same way.
"""

from __future__ import annotations

INT_TEXT = r"\s*[+-]?[0-9]+\s*"
TIMESTAMP_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"
DATE_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def int_value(c: str) -> str:
    """A 32-bit integer, or NULL, from text (DuckDB)."""
    return (
        f"CASE WHEN regexp_full_match({c}, '{INT_TEXT}') "
        f"THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS INTEGER) END"
    )


def timestamp_value(c: str) -> str:
    """A zone-less timestamp, or NULL, from ISO text (DuckDB)."""
    return f"CASE WHEN regexp_full_match({c}, '{TIMESTAMP_TEXT}') THEN TRY_CAST({c} AS TIMESTAMP) END"


def int_fails(c: str) -> str:
    return f"({c} IS NOT NULL AND ({int_value(c)}) IS NULL)"


def timestamp_fails(c: str) -> str:
    return f"({c} IS NOT NULL AND ({timestamp_value(c)}) IS NULL)"


def calendar_date(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '{DATE_TEXT}') AND TRY_CAST({c} AS DATE) IS NOT NULL, false)"

# Day-first date-time with one- or two-digit day, month and hour.
DAYFIRST_TEXT = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}"
