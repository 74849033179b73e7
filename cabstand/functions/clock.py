"""Date and time arithmetic on wall-clock timestamps (`timestamp_ntz`).

`date_trunc`, `timestampdiff` and casts to `timestamp` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. This module avoids those conversions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofweek,
    expr,
    floor,
    timestamp_add,
    to_date,
    trunc,
    when,
)

from cabstand.functions import ColumnOrName, as_column
from cabstand.functions.logic import first_matching_label

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

SUNDAY, SATURDAY = 1, 7

# Inclusive hour range of each time-of-day bucket. All remaining hours are night.
TIMES_OF_DAY = {"morning": (6, 11), "afternoon": (12, 16), "evening": (17, 21)}
NIGHT = "night"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DAYS_OF_HISTORY = 1_000_000


def epoch_second(time_col: str) -> Column:
    """Convert the named timestamp column to seconds since 1970-01-01 00:00, rounded down."""
    # `unix_timestamp` truncates towards zero, so shift pre-1970 times past the epoch to floor them.
    shifted_sql = f"`{time_col}` + INTERVAL {_DAYS_OF_HISTORY} DAYS"
    pre_epoch_sql = (
        f"unix_timestamp({shifted_sql}) - {_DAYS_OF_HISTORY * SECONDS_PER_DAY}"
    )
    return expr(
        f"if(`{time_col}` < {_EPOCH}, {pre_epoch_sql}, unix_timestamp(`{time_col}`))"
    )


def epoch_hour(time_col: str) -> Column:
    """Convert the named timestamp column to hours since 1970-01-01 00:00, rounded down."""
    return floor(epoch_second(time_col) / SECONDS_PER_HOUR)


def from_epoch_second(seconds: ColumnOrName) -> Column:
    return timestamp_add("SECOND", as_column(seconds), expr(_EPOCH))


def from_epoch_hour(hours: ColumnOrName) -> Column:
    return timestamp_add("HOUR", as_column(hours), expr(_EPOCH))


def month_start(time_col: ColumnOrName) -> Column:
    """Return the first day of the month for a timestamp or date."""
    return trunc(to_date(time_col), "month")


def weekend_flag(time_col: ColumnOrName) -> Column:
    """Return 1 for Saturday or Sunday, and 0 for weekdays and nulls."""
    return when(dayofweek(time_col).isin(SATURDAY, SUNDAY), 1).otherwise(0)


def time_of_day(time_col: ColumnOrName) -> Column:
    """Bucket a timestamp as 'morning', 'afternoon', 'evening' or 'night'. Null maps to 'night'."""
    hour = F.hour(time_col)
    return first_matching_label(
        {name: hour.between(*bounds) for name, bounds in TIMES_OF_DAY.items()}, NIGHT
    )
