"""Exchange time utilities. Timestamps are naive and independent of the Spark session and system time zones."""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from strikeline.functions.numeric import as_column

# Exchange time zone (UTC+05:30), trading hours and bar interval.
UTC_OFFSET_MINUTES = 330
ZONE_LABEL = "IST"
MARKET_OPEN = time(9, 15)
MARKET_CLOSE = time(15, 30)
BAR_MINUTES = 5

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"


def to_exchange_time(dt: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive exchange time. Naive inputs are returned unchanged."""
    exchange_tz = timezone(timedelta(minutes=UTC_OFFSET_MINUTES))
    return dt.astimezone(exchange_tz).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal in exchange time. Plain ``F.lit`` would use the system time zone."""
    return F.lit(dt and to_exchange_time(dt).isoformat()).cast("timestamp_ntz")


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def session_date(ts: Column | str = "ts") -> Column:
    """Return the timestamp's calendar date, which identifies its trading session."""
    return as_column(ts).cast("date")


def session_timestamp(session: Column | str, time_of_day: time) -> Column:
    """Combine a session date and a time of day into a timestamp."""
    return as_column(session).cast("timestamp_ntz") + minutes(
        time_of_day.hour * 60 + time_of_day.minute
    )


def bucket_start(
    ts: Column | str, length_minutes: int = BAR_MINUTES, offset_minutes: int = 0
) -> Column:
    """Return the tumbling window start for ``ts``. Spark allows one window per projection and drops null timestamps."""
    return F.window(
        ts, f"{length_minutes} minutes", startTime=f"{offset_minutes} minutes"
    )["start"]


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact signed difference ``end - start`` in microseconds."""
    return ((as_column(end) - as_column(start)).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def in_market_hours(
    ts: Column | str = "ts", start: time = MARKET_OPEN, end: time = MARKET_CLOSE
) -> Column:
    """Check whether ``ts``, truncated to the minute, is between ``start`` and ``end`` inclusive."""
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return minute_of_day.between(
        start.hour * 60 + start.minute, end.hour * 60 + end.minute
    )


def in_lookback(as_of: datetime | None, days: int, ts: Column | str = "ts") -> Column:
    """Check whether ``ts`` is in the lookback window ``(as_of - days, as_of]``."""
    end = time_literal(as_of)
    return (as_column(ts) > end - F.make_dt_interval(F.lit(days))) & (
        as_column(ts) <= end
    )


def lookback_start(as_of: datetime, days: int) -> datetime:
    """Return the first microsecond of the lookback window ``(as_of - days, as_of]``."""
    end = to_exchange_time(as_of)
    return end - min(timedelta(days=days, microseconds=-1), end - datetime.min)


def parse_provider_time(text: Column, *, fractions: bool = False) -> Column:
    """Parse ``yyyy-MM-dd[( |T)HH:mm:ss[Z|+HH:mm]]`` as exchange time, returning null for any other format.

    Values with a UTC offset are converted; those without are assumed to be in exchange time. Date-only values
    resolve to midnight. Set ``fractions`` to also accept fractional seconds.
    """
    seconds = r"[0-5]\d(?:\.\d{1,6})?" if fractions else r"[0-5]\d"
    pattern = (
        rf"\A({_DATE}(?:\z|[ T]{_HOUR_MINUTE}:{seconds}))(Z|[+-]{_HOUR_MINUTE})?\z"
    )
    naive_ts = F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")
    zone = F.regexp_extract(text, pattern, 2)
    offset = F.when(zone == "Z", minutes(0)).otherwise(
        zone.try_cast("interval hour to minute")
    )
    return F.when(zone == "", naive_ts).otherwise(
        naive_ts - offset + minutes(UTC_OFFSET_MINUTES)
    )


def format_run_stamp(dt: datetime | None) -> str | None:
    """Format the run timestamp for a published document, e.g. ``2025-11-07 14:21 IST``."""
    return dt and f"{to_exchange_time(dt).isoformat(' ', 'minutes')} {ZONE_LABEL}"


def parse_run_stamp(text: Column | str) -> Column:
    """Parse a published document's run timestamp, returning null if it is invalid or in another format."""
    ts_text = F.regexp_extract(text, rf"\A({_DATE} {_HOUR_MINUTE}) {ZONE_LABEL}\z", 1)
    return ts_text.try_cast("timestamp_ntz")
