"""Epoch-second conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600


def epoch_to_timestamp(seconds: Column) -> Column:
    """The instant ``seconds`` after 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(seconds)


def utc_day(seconds: Column) -> Column:
    """UTC calendar date of an epoch-second time."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(seconds: Column) -> Column:
    """First day of the UTC calendar month of an epoch-second time."""
    return F.trunc(utc_day(seconds), "month")


def hour_bucket(seconds: Column) -> Column:
    """Whole UTC hours since the epoch."""
    return F.floor(seconds / SECONDS_PER_HOUR)
