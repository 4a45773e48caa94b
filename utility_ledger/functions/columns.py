"""Built-in Spark column expressions used across the jobs.

All of them stay inside the JVM (no Python UDF), so Catalyst can push, fold and
code-generate them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end; $ would also match before a final line break.
DIGITS = r"^[0-9]+\z"


def amount(value: Column | str = "value", price: Column | str = "price_per_unit") -> Column:
    """Money owed for a bill: units times price, exact (decimal(10,2) * decimal(10,2) = decimal(21,4))."""
    units = F.col(value) if isinstance(value, str) else value
    unit_price = F.col(price) if isinstance(price, str) else price
    return units * unit_price


def money_text(c: Column) -> Column:
    """A decimal as plain text with all its decimals, e.g. 140.0000."""
    return c.cast("string")


def day_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def digits_to_bigint(c: Column, trim: bool = False) -> Column:
    """Text of ASCII digits as bigint; anything else, or a number too large, is null."""
    text = F.trim(c) if trim else c
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Midnight UTC of a day, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


# A client cursor: 'year-month-day hour:minute:second' with a four-digit year;
# the other fields may be unpadded.
CURSOR_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"


def parse_cursor(text: Column) -> Column:
    """A cursor as a UTC timestamp, or null when it does not parse or names no real time.

    Years start at 1 and seconds run 0-59 (a 60 would roll into the next minute
    in make_timestamp).
    """
    parts = [F.regexp_extract(text, CURSOR_PATTERN, i).cast("int") for i in range(1, 7)]
    made = F.try_make_timestamp(*parts, timezone=F.lit("UTC"))
    return F.when(text.rlike(CURSOR_PATTERN) & (parts[0] >= 1) & (parts[5] <= 59), made)


def months_index(day: Column) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def date_lit(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def joined(items: Column, field: str, render) -> Column:
    """Render one field of every struct in an array and join the texts with ';'."""
    return F.array_join(F.transform(items, lambda x: render(x[field])), ";")


def empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")
