"""Strict text-to-type casts as Spark column expressions.

Spark's own casts are lenient in ways that would silently change data: with
ANSI mode off, ``CAST('1.5' AS INT)`` is 1, and ``CAST('2022' AS TIMESTAMP)``
is midnight of 1 January. These helpers accept only the documented text forms,
keep NULL as NULL, and either return NULL (``parse_*``) or fail the Spark job
(``strict_*``) for anything else. They behave the same with ANSI mode on or
off and in any session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional surrounding blanks, optional sign, decimal digits.
INT_TEXT_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"

# YYYY-MM-DD, optionally followed by a space or T and HH:MM:SS with an
# optional fraction of a second; no zone.
TIMESTAMP_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """32-bit integer from text, or NULL when the text is not a plain integer.

    Leading zeros vanish ('06' is 6); values outside the 32-bit range are NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INT_TEXT_PATTERN), c.try_cast("int"))


def parse_timestamp(c: str | Column) -> Column:
    """Zone-less timestamp from ISO text, or NULL when it is not a real one.

    A date alone is midnight; a fraction is kept to the microsecond.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def format_text_pattern(fmt: str) -> str:
    """A regular expression for text in a datetime pattern: a single letter stands
    for one or two digits (a year for any number), repeated letters for exactly as many.
    """
    out = []
    for part in re.finditer(r"'[^']*'|([a-zA-Z])\1*|.", fmt, re.DOTALL):
        text, letter = part[0], part[1]
        if letter is None:
            out.append(re.escape(text.strip("'") or "'"))
        elif letter in "dMHhkKmsyuS" and not (letter == "M" and len(text) > 2):
            size = "{%d}" % len(text) if len(text) > 1 else "+" if letter in "yu" else "{1,2}"
            out.append("[0-9]" + size)
        else:
            out.append(".+?")
    return "^" + "".join(out) + r"\z"


def parse_timestamp_with_format(c: str | Column, fmt: str) -> Column:
    """Zone-less timestamp from text in a datetime pattern, or NULL.

    ``try_to_timestamp`` decides whether the text matches ``fmt``;
    ``to_timestamp_ntz`` then reads the local date-time without any zone, so
    the session time zone cannot shift it.
    """
    c = _col(c)
    matches = c.rlike(format_text_pattern(fmt)) & F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
    return F.when(matches, F.to_timestamp_ntz(c, F.lit(fmt)))


def int_cast_fails(c: str | Column) -> Column:
    """True where a non-null text value is not a valid 32-bit integer."""
    c = _col(c)
    return c.isNotNull() & parse_int(c).isNull()


def timestamp_cast_fails(c: str | Column) -> Column:
    """True where a non-null text value is not a valid ISO timestamp."""
    c = _col(c)
    return c.isNotNull() & parse_timestamp(c).isNull()


def fail_if(condition: Column, message: str, value: Column) -> Column:
    """``value``, but raise a task error with ``message`` where ``condition``.

    The message names the column only: values may be personal data.
    """
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)


def strict_int(c: str, name: str | None = None) -> Column:
    """``parse_int`` that fails the job on malformed non-null text."""
    parsed = parse_int(c)
    return fail_if(
        F.col(c).isNotNull() & parsed.isNull(),
        f"value of column {name or c} is not a 32-bit integer",
        parsed,
    )


def strict_timestamp(c: str, fmt: str | None = None, name: str | None = None) -> Column:
    """``parse_timestamp`` (or the ``fmt`` form) that fails on malformed text."""
    parsed = parse_timestamp(c) if fmt is None else parse_timestamp_with_format(c, fmt)
    return fail_if(
        F.col(c).isNotNull() & parsed.isNull(),
        f"value of column {name or c} is not a timestamp"
        + ("" if fmt is None else f" in format {fmt}"),
        parsed,
    )


def utf8_bytes(c: str | Column) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(_col(c))


def within_bytes(c: str, limit: int) -> Column:
    """The text column, failing the job where it exceeds ``limit`` UTF-8 bytes."""
    return fail_if(
        utf8_bytes(c) > limit,
        f"value of column {c} is longer than {limit} bytes",
        F.col(c),
    )
