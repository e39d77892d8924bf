"""Time parsing and time buckets.

Times carry no zone.  Jobs run in a UTC session so that TimestampType holds
the wall-clock value unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.feeds import WINDOW

# Day-first logger time: d/m/yyyy H:M:S, one or two digits per field except the
# four-digit year, one or more spaces between date and time, nothing else.
LOGGER_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$"
LOGGER_TIME_FORMAT = "d/M/yyyy H:m:s"

# Event time in a message: ISO local time to the second.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def parse_logger_time(text: Column) -> Column:
    """Timestamp of a logger ``Time`` cell, or null when it is not a valid time.

    Invalid dates (31 April), hour 24, minute or second 60 and over, two-digit
    years, stray spaces or ISO text all give null, so a bad line can be
    quarantined instead of stopping the feed.  The pattern fixes the shape;
    Spark's datetime parser, which takes one- or two-digit fields, checks the
    calendar and the ranges.
    """
    spaced = F.regexp_replace(text, " +", " ")
    return F.when(text.rlike(LOGGER_TIME), F.try_to_timestamp(spaced, F.lit(LOGGER_TIME_FORMAT)))


def parse_event_time(text: Column) -> Column:
    """Event time of a message's ``time`` field; null unless exactly yyyy-MM-ddTHH:mm:ss."""
    return F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT))


def format_event_time(ts: Column) -> Column:
    """Inverse of :func:`parse_event_time` for whole-second timestamps."""
    return F.date_format(ts, EVENT_TIME_FORMAT)


def time_window(ts: Column, size: str = WINDOW) -> Column:
    """Epoch-aligned tumbling window ``[start, start + size)`` as Spark's window struct."""
    return F.window(ts, size)


def window_day(ts: Column) -> Column:
    """Calendar day of a timestamp (UTC wall clock)."""
    return F.to_date(ts)
