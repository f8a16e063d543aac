"""Date parsing and UTC calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, then a month and a day of one or two digits.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_ymd(text: Column) -> Column:
    """A real calendar date written year-month-day, else null.

    ``2024-1-5`` is accepted; ``2024-02-30``, ``2024`` and year 0000 are not.
    """
    return F.when(
        text.rlike(YMD_PATTERN) & ~text.startswith("0000"),
        F.try_to_date(text, "yyyy-M-d"),
    )


def utc_date(ts: Column, session_tz: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    if session_tz in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return F.to_date(ts)
    return F.to_date(F.to_utc_timestamp(ts, session_tz))


def utc_hour(ts: Column, session_tz: str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    if session_tz in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return F.date_trunc("hour", ts)
    # Counted from the epoch: local clock times repeat or are missing where the clock is changed.
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
