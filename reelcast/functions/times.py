"""Rating times. Calendar fields are taken in UTC, whatever the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# A timestamp is a 64-bit count of microseconds since 1970.
MAX_SECONDS = 2**63 // 10**6


def from_epoch_seconds(seconds: Column) -> Column:
    """The timestamp of a count of seconds since 1970; null only if no timestamp can hold it."""
    return F.when(
        seconds.between(-MAX_SECONDS, MAX_SECONDS), F.timestamp_seconds(seconds)
    )


def utc_date(moment: Column) -> Column:
    """The calendar day of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(moment: Column) -> Column:
    """The calendar year of a timestamp."""
    return F.year(utc_date(moment))


def utc_month(moment: Column) -> Column:
    """The first day of a timestamp's calendar month."""
    return F.trunc(utc_date(moment), "month")
