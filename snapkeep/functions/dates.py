"""Process-date rules: exact YYYY-MM-DD text naming a real calendar date."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def is_calendar_date(c: str | Column) -> Column:
    """True when the text is exactly YYYY-MM-DD and a real date; NULL gives false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        c.rlike(DATE_TEXT_PATTERN) & c.try_cast("date").isNotNull(), F.lit(False)
    )


def validate_date_text(value: str) -> str:
    """Return ``value`` if it is exactly a real YYYY-MM-DD date, else raise ValueError."""
    if not isinstance(value, str) or not _DATE_RE.fullmatch(value):
        raise ValueError(f"process date must be YYYY-MM-DD text, got {value!r}")
    try:
        _dt.date(int(value[0:4]), int(value[5:7]), int(value[8:10]))
    except ValueError as exc:
        raise ValueError(f"process date {value!r} is not a calendar date") from exc
    return value


def today_utc() -> str:
    """Today's date in UTC as YYYY-MM-DD."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d")


def resolve_run_date(process_date: str | None) -> str:
    """The run's process date: the one supplied, validated, otherwise today in UTC."""
    return today_utc() if process_date is None else validate_date_text(process_date)
