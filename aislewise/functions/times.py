"""Date and time expressions for epoch-millisecond columns.

All use plain arithmetic in UTC, so results are independent of the session time zone and locale.
Client clocks can be far off; timestamps outside the years 1970-9999 yield null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
YEAR_10000_MS = 253_402_300_800_000
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def is_valid_timestamp(ms_col: str) -> Column:
    """Check whether ``ms_col`` falls within the years 1970-9999; null for null input."""
    return (F.col(ms_col) >= 0) & (F.col(ms_col) < YEAR_10000_MS)


def _floor_div(dividend: Column, divisor: int) -> Column:
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def _valid_timestamp_or_null(ms_col: str) -> Column:
    return F.when(is_valid_timestamp(ms_col), F.col(ms_col))


def utc_date(ms_col: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(
        _floor_div(_valid_timestamp_or_null(ms_col), DAY_MS).cast("int")
    )


def format_utc_timestamp(ms_col: str) -> Column:
    """Format a timestamp in UTC like ``2024-01-02 15:04:05``, truncating milliseconds."""
    elapsed = _floor_div(_valid_timestamp_or_null(ms_col), 1000) * F.expr(
        "INTERVAL 1 SECOND"
    )
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed).cast("string")


def hour_start(ms_col: str) -> Column:
    """Return the start of the UTC hour, in epoch milliseconds."""
    return _floor_div(_valid_timestamp_or_null(ms_col), HOUR_MS) * HOUR_MS


def week_start(ms_col: str) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    day = utc_date(ms_col)
    return F.date_sub(day, F.weekday(day))


def day_name(weekday_col: str) -> Column:
    """Return the English name for a weekday number, where Monday is 0."""
    return F.get(F.lit(list(DAY_NAMES)), F.col(weekday_col))


def whole_days_between(start_ms: str, end_ms: str) -> Column:
    """Return the elapsed days, rounded down; negative if ``end_ms`` precedes ``start_ms``."""
    return _floor_div(
        _valid_timestamp_or_null(end_ms) - _valid_timestamp_or_null(start_ms), DAY_MS
    )


def recency_weight(snapshot_ms: str, event_ms: str) -> Column:
    """Return 1 / (snapshot age in days), uncapped. The snapshot must strictly precede the event."""
    exact_age_ms = F.try_subtract(event_ms, snapshot_ms).cast("double")
    approx_age_ms = F.col(event_ms).cast("double") - F.col(snapshot_ms).cast("double")
    return F.lit(float(DAY_MS)) / F.coalesce(exact_age_ms, approx_age_ms)
