"""The newest reading of every station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.feeds import FEEDS, union_measures
from sensorlake.operators.decode import decode_feeds, measure_map

#: What makes a reading newer than another, first things first; no two records are equal in all of it.
ORDER = ("event_time", "arrival", "partition", "offset")


def newest(readings: DataFrame) -> DataFrame:
    """One row for each topic and station of ``readings``: the newest.

    Taking the newest of some rows and then of those and others gives the newest of all, in
    any order and however often a row comes.  So it can be kept up to date batch by batch.
    """
    rest = [c for c in readings.columns if c not in ("topic", "station")]
    best = readings.groupBy("topic", "station").agg(F.max_by(F.struct(*rest), F.struct(*ORDER)).alias("r"))
    return best.select("topic", "station", *[f"r.{c}" for c in rest])


def latest_readings(messages: DataFrame, feeds=FEEDS) -> DataFrame:
    """The newest reading of every station in a batch of messages, with its measures as a map by name.

    Readings without an event time or station are left out; empty text is a station.
    """
    decoded = (decode_feeds(messages, feeds, keep_log_position=True)
               .where(F.col("timestamp").isNotNull() & F.col("station").isNotNull())
               .select("topic", "station", F.col("timestamp").alias("event_time"), "arrival", "partition", "offset", *union_measures(feeds)))
    return newest(decoded).select("topic", "station", *ORDER, measure_map(feeds).alias("measures"))
