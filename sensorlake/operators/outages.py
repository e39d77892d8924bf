"""Outages of stations, kept as the stretches of time in which each one reported.

Stretches of some readings and of others merge into the stretches of all of them, in any order and
however often a reading comes.  There is one more of them than a station has had outages, so
a table kept up to date this way stays small, and a late reading mends any outage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.feeds import FEEDS, WINDOW_SECONDS
from sensorlake.operators.decode import decode_keys

STATION = ("topic", "station")
#: Seconds behind a feed's newest reading at which a window counts as closed.
DELAY = 600


def merge_stretches(stretches: DataFrame) -> DataFrame:
    """Stretches (topic, station, first, last, newest) of which no two of a station overlap or touch."""
    earlier = Window.partitionBy(*STATION).orderBy("first", "last")
    before = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > before, F.lit(True)).cast("int")
    return (stretches.withColumn("begins", begins)
            .withColumn("number", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*STATION, "number").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("newest").alias("newest"))
            .drop("number"))


def reporting_stretches(messages: DataFrame, feeds=FEEDS) -> DataFrame:
    """Each station's longest runs of successive 5-minute windows with a reading: first and last are seconds since 1970.

    newest is the last reading's time.  Readings without an event time or a station's name are left out.
    """
    second = F.unix_seconds("timestamp")
    start = second - F.pmod(second, F.lit(WINDOW_SECONDS))
    windows = (decode_keys(messages, feeds).where("timestamp is not null and station != ''")
               .groupBy(*STATION, start.alias("first")).agg(F.max(second).alias("newest")))
    return merge_stretches(windows.select(*STATION, "first", (F.col("first") + WINDOW_SECONDS).alias("last"), "newest"))


def outages(stretches: DataFrame, delay: int = DELAY) -> DataFrame:
    """The closed windows between and after each station's merged stretches: topic, station, start_time, end_time, windows, ongoing.

    A window is closed when it ends ``delay`` seconds or more before its feed's newest reading.
    """
    limit = F.max("newest") - delay
    closed = stretches.groupBy("topic").agg((limit - F.pmod(limit, F.lit(WINDOW_SECONDS))).alias("closed"))
    again = F.lead("first").over(Window.partitionBy(*STATION).orderBy("first"))
    start, end = F.col("last"), F.least("again", "closed")  # least passes over the null after a last stretch
    return (stretches.withColumn("again", again).join(closed, "topic").where(end > start)
            .select(*STATION, F.timestamp_seconds(start).alias("start_time"), F.timestamp_seconds(end).alias("end_time"),
                    ((end - start) / WINDOW_SECONDS).cast("long").alias("windows"), F.col("again").isNull().alias("ongoing")))
