"""Decoding the message log and inspecting it.

All feeds can be decoded in one pass: one ``from_json`` over the union of the
feeds' fields, with each measure kept only for the topics that carry it.  A
plan that needs several feeds therefore scans the log once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.feeds import FEEDS, WINDOW_SECONDS, FeedSpec, union_measures
from sensorlake.functions.payload import (CORRUPT, decode_struct, is_bad_json, measure_field, payload_map,
                                          value_text)
from sensorlake.functions.times import parse_event_time


def decode_feeds(messages: DataFrame, feeds=FEEDS, *, keep_log_position: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat readings of the given feeds' topics, one row per record.

    Columns: topic, station, time, the union of the feeds' measures (null for a
    topic that does not carry the measure), timestamp (event time, null when
    ``time`` is not exactly yyyy-MM-ddTHH:mm:ss) and bad_json.  With
    ``keep_log_position`` also partition, offset, arrival (record timestamp) and
    the raw value; ``keep`` names further columns of the messages to keep.  Works on
    batch and streaming DataFrames.
    """
    feeds = tuple(feeds)
    measures = union_measures(feeds)
    text = value_text(F.col("value"))
    fields = [("station", T.StringType()), ("time", T.StringType())] + [(m, T.DoubleType()) for m in measures]
    src = messages.where(F.col("topic").isin(*[f.topic for f in feeds]))
    pos = [F.col("partition"), F.col("offset"), F.col("timestamp").alias("arrival"), F.col("value")] \
        if keep_log_position else []
    # The parsed struct comes out of a one-element generator: Catalyst cannot push
    # the window's null-time filter through it, so each value is parsed once.
    parsed = src.select(F.col("topic"), *pos, *keep, F.col("value").alias("_value"),
                        F.inline(F.array(F.struct(decode_struct(text, fields).alias("_j")))))
    j = F.col("_j")
    raw = value_text(F.col("_value"))
    cols = [F.col("topic"), *[c for c in ("partition", "offset", "arrival", "value") if keep_log_position], *keep,
            j["station"].alias("station"), j["time"].alias("time")]
    for m in measures:
        carriers = [f.topic for f in feeds if m in f.measures]
        v = measure_field(j, raw, m)
        if len(carriers) < len(feeds):
            v = F.when(F.col("topic").isin(*carriers), v)
        cols.append(v.alias(m))
    cols.append(parse_event_time(j["time"]).alias("timestamp"))
    cols.append(is_bad_json(j, raw, [n for n, _ in fields]).alias("bad_json"))
    return parsed.select(*cols)


def measure_map(feeds=FEEDS) -> Column:
    """The measures of a decoded reading's own topic as a map by name."""
    return F.coalesce(*[F.when(F.col("topic") == f.topic, F.create_map(*[x for m in f.measures for x in (F.lit(m), F.col(m))])) for f in feeds])


def decode_keys(messages: DataFrame, feeds=FEEDS, *, keep_log_position: bool = False) -> DataFrame:
    """topic, station, time and event time of every record, parsing only those two fields.

    Station and time come out exactly as :func:`decode_feeds` gives them (a
    value that is not one JSON object leaves both null); skipping the measures
    makes this the cheaper pass for counts, coverage, lateness and quarantine.
    Both fields are read as text, which any JSON value converts to, so the
    corrupt-record marker is set only when the value is not one JSON object:
    ``bad_json`` is exact here too.
    """
    feeds = tuple(feeds)
    src = messages.where(F.col("topic").isin(*[f.topic for f in feeds]))
    pos = [F.col("partition"), F.col("offset"), F.col("timestamp").alias("arrival"), F.col("value")] \
        if keep_log_position else []
    keys = decode_struct(value_text(F.col("value")), [("station", T.StringType()), ("time", T.StringType())])
    parsed = src.select(F.col("topic"), *pos, F.inline(F.array(F.struct(keys.alias("_j")))))
    j = F.col("_j")
    return parsed.select("topic", *[c for c in ("partition", "offset", "arrival", "value") if keep_log_position],
                         j["station"].alias("station"), j["time"].alias("time"),
                         parse_event_time(j["time"]).alias("timestamp"),
                         (j.isNull() | j[CORRUPT].isNotNull()).alias("bad_json"))


def decode_feed(messages: DataFrame, f: FeedSpec) -> DataFrame:
    """One feed's readings: station, time, measures, timestamp (event time)."""
    return decode_feeds(messages, (f,)).select("station", "time", *f.measures, "timestamp")


def quarantine(messages: DataFrame, feeds=FEEDS) -> DataFrame:
    """Records that yield no usable reading: topic, partition, offset, reason, value.

    ``bad_json`` when the value is not one complete JSON object, else
    ``bad_time`` when the event time is missing or unparsable.  These are
    exactly the records that fall in no window.
    """
    d = decode_keys(messages, feeds, keep_log_position=True)
    reason = F.when(F.col("bad_json"), F.lit("bad_json")).when(F.col("timestamp").isNull(), F.lit("bad_time"))
    return (d.select("topic", "partition", "offset", reason.alias("reason"), "value")
            .where(F.col("reason").isNotNull()))


def inspect_topics(messages: DataFrame) -> DataFrame:
    """Every record as topic, partition, offset, key text (empty -> null) and payload map."""
    return messages.select(
        "topic", "partition", "offset",
        F.nullif(F.col("key").cast("string"), F.lit("")).alias("key"),
        payload_map(value_text(F.col("value"))).alias("payload"),
    )


def payload_field_counts(messages: DataFrame, feeds=FEEDS) -> DataFrame:
    """Top-level JSON field names seen per topic: messages containing each, and whether expected."""
    keys = F.map_keys(payload_map(value_text(F.col("value"))))
    exploded = messages.select("topic", F.explode(F.array_distinct(keys)).alias("field"))
    counts = exploded.groupBy("topic", "field").agg(F.count(F.lit(1)).alias("messages"))
    expected = F.lit(False)
    for f in feeds:
        expected = expected | ((F.col("topic") == f.topic) & F.col("field").isin("station", "time", *f.measures))
    return counts.select("topic", "field", "messages", expected.alias("expected"))


def duplicate_records(messages: DataFrame) -> DataFrame:
    """Groups of records equal in topic, partition, key and value (bytes) with two or more members.

    Values are grouped by their SHA-256 digest, so the long ones never leave the task that reads them.
    """
    g = messages.groupBy("topic", "partition", "key", F.unhex(F.sha2("value", 256)).alias("value")).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))
    return g.where(F.col("copies") >= 2).select(
        "topic", "partition", "first_offset", "last_offset", F.col("key").cast("string").alias("station"),
        "copies", "first_arrival", "last_arrival")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic and partition: offset range, record count and arrival span."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("min_arrival"), F.max("timestamp").alias("max_arrival"))


def lateness(messages: DataFrame, feeds=FEEDS, *, late_after_seconds: int = 600,
             future_after_seconds: int = 60) -> DataFrame:
    """Per topic and station: readings, late arrivals, readings stamped after arrival, worst lateness.

    Lateness is arrival minus event time.  Aggregates are partial, so a station
    with a large share of the records is combined on the map side.
    """
    d = decode_keys(messages, feeds, keep_log_position=True).where(F.col("timestamp").isNotNull())
    lag_us = F.unix_micros(F.col("arrival")) - F.unix_micros(F.col("timestamp"))
    d = d.select("topic", "station", lag_us.alias("lag_us"))
    g = d.groupBy("topic", "station").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("lag_us") > late_after_seconds * 1_000_000, 1)).alias("late"),
        F.count(F.when(F.col("lag_us") < -future_after_seconds * 1_000_000, 1)).alias("future"),
        F.max("lag_us").alias("max_lag_us"))
    return g.select("topic", "station", "readings", "late", "future",
                    F.floor(F.col("max_lag_us") / F.lit(1_000_000)).cast("bigint").alias("max_lateness_seconds"))


def daily_coverage(messages: DataFrame, feeds=FEEDS) -> DataFrame:
    """Per topic, station and day: readings, distinct 5-minute windows covered, first and last time."""
    d = decode_keys(messages, feeds).where(F.col("timestamp").isNotNull())
    win = F.floor(F.unix_seconds(F.col("timestamp")) / F.lit(WINDOW_SECONDS))
    return (d.select("topic", "station", F.to_date("timestamp").alias("day"), win.alias("w"), "timestamp")
            .groupBy("topic", "station", "day").agg(
                F.count(F.lit(1)).alias("readings"), F.count_distinct("w").alias("windows"),
                F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")))
