"""Date and time expressions on wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    lpad,
    minute,
    unix_date,
    weekday,
    year,
)

from forecourt.functions.numeric import ColumnOrName, column
from forecourt.months import Month

# Morning and evening rush hours.
COMMUTE_HOURS = (7, 8, 18, 19)


def format_year_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as YYYYMM."""
    return lpad((year(timestamp) * 100 + F.month(timestamp)).cast("string"), 6, "0")


def month_number(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's month index, matching ``Month.number``."""
    return year(timestamp) * 12 + F.month(timestamp) - 1


def quarter_hour_number(timestamp: ColumnOrName) -> Column:
    """Return the number of 15-minute intervals since 1970-01-01."""
    epoch_hours = unix_date(column(timestamp).cast("date")) * 24 + hour(timestamp)
    return epoch_hours * 4 + floor(minute(timestamp) / 15)


def month_start_timestamp(month: Month) -> Column:
    return lit(month.first_day.isoformat()).cast("timestamp_ntz")


def is_in_month_range(timestamp: ColumnOrName, first: Month, last: Month) -> Column:
    """Check whether the timestamp falls in the months ``first`` to ``last``, inclusive."""
    return (column(timestamp) >= month_start_timestamp(first)) & (
        column(timestamp) < month_start_timestamp(last + 1)
    )


def is_commute_hour(timestamp: ColumnOrName) -> Column:
    return hour(timestamp).isin(*COMMUTE_HOURS)


def is_weekend(timestamp: ColumnOrName) -> Column:
    return weekday(timestamp) >= 5
