"""UTC time buckets that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def utc_hour(timestamp_col: str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp_col) / HOUR_SECONDS) * HOUR_SECONDS
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / DAY_SECONDS).cast("int")
    )
