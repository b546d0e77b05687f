"""Timestamp parsing and time-zone conversion.

Readings carry ``timestamp_ntz`` values: the UTC wall clock of the instant.
Every conversion here is independent of the session time zone, so results
never depend on the machine or the cluster's default zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted time layout, yyyy-MM-dd HH:mm:ss, written exactly.  Nothing
# may follow; "$" alone would still let a final line break pass.
UTC_TEXT_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-5][0-9]):([0-5][0-9])(?![\s\S])"


def parse_utc(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` strictly as a UTC ``timestamp_ntz``.

    Impossible dates (``2017-02-30``), hour 24, other layouts, empty text and
    NULL all give NULL instead of rolling over or raising.
    """
    col = F.col(text) if isinstance(text, str) else text

    def part(i: int) -> Column:
        return F.regexp_extract(col, UTC_TEXT_PATTERN, i).try_cast("int")

    return F.when(
        col.rlike(UTC_TEXT_PATTERN),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def line_time(line: Column | str) -> Column:
    """The time in the first field of a wide line, NULL if it is none."""
    return parse_utc(F.substring_index(line, ",", 1))


def full_hour(ts: Column | str) -> Column:
    """The hour that a ``timestamp_ntz`` lies in, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def to_local_time(ts_utc: Column | str, tz: Column | str) -> Column:
    """Wall-clock time in zone ``tz`` at the UTC instant ``ts_utc``.

    Daylight saving is applied: a skipped spring hour never appears, and both
    instants of a repeated autumn hour map to the same local time.
    """
    ts = F.col(ts_utc) if isinstance(ts_utc, str) else ts_utc
    zone = F.col(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(F.lit("UTC"), zone, ts)


def utc_wall_clock(instant: Column | str) -> Column:
    """UTC wall clock (``timestamp_ntz``) of a ``timestamp`` instant.

    Goes through epoch microseconds, so the session time zone plays no part.
    """
    col = F.col(instant) if isinstance(instant, str) else instant
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), epoch)


def utc_hour(instant: Column | str) -> Column:
    """UTC wall clock of an instant truncated to the hour (``timestamp_ntz``).

    Counts whole hours since the epoch; unlike ``date_trunc`` (which returns
    a session-zone timestamp) it never merges or splits hours around a
    daylight-saving change of the session time zone.
    """
    col = F.col(instant) if isinstance(instant, str) else instant
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    hours = F.floor(F.unix_micros(col) / F.lit(3_600_000_000))
    return F.timestamp_add("HOUR", hours, epoch)


def calendar_parts(ts_local: Column | str) -> dict[str, Column]:
    """Year, month (1-12), day of month and hour (0-23) of a local time."""
    ts = F.col(ts_local) if isinstance(ts_local, str) else ts_local
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
    }
