"""Date and time expressions. Results for ``timestamp_ntz`` are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, make_dt_interval, weekday

_SATURDAY = 5


def is_weekend(timestamp_col: str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp_col) >= _SATURDAY


def hour_start(date_col: str, hour_col: str) -> Column:
    """Return the start of the given hour on the given date as ``timestamp_ntz``.

    Avoids ``date_trunc``, which converts through the session time zone and shifts
    timestamps that fall in a daylight saving gap.
    """
    return col(date_col).cast("timestamp_ntz") + make_dt_interval(hours=hour_col)
