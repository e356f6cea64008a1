"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, make_dt_interval, to_date, window

from riskloom.functions.sql_text import quoted

# Monitoring uses a one-minute window that slides every 15 seconds.
TICK_SECONDS = 15
WINDOW_SECONDS = 60


def seconds(duration: float) -> Column:
    """Return an interval literal for the given number of seconds."""
    return expr(f"INTERVAL '{duration:f}' SECOND")


def next_tick(timestamp_col: Column | str) -> Column:
    """Return the first tick boundary strictly after the timestamp."""
    return window(timestamp_col, f"{TICK_SECONDS} seconds")["end"]


def window_ends(tick_col: str) -> Column:
    """Return the end times of all sliding windows that contain the interval ending at the tick."""
    offsets = range(0, WINDOW_SECONDS, TICK_SECONDS)
    ends_sql = ", ".join(
        f"{quoted(tick_col)} + INTERVAL {offset} SECONDS" for offset in offsets
    )
    return expr(f"array({ends_sql})")


def hour_start(timestamp_col: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return to_date(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )


def hour_partition_key(timestamp_col: str) -> Column:
    """Return the hourly partition key as a ``yyyyMMddHH`` integer, such as 2025053121."""
    col = quoted(timestamp_col)
    return expr(
        f"year({col}) * 1000000L + month({col}) * 10000 + day({col}) * 100 + hour({col})"
    )
