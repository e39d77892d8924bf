"""Jobs that decode and inspect the message log (``feed_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.feeds import AIR, EARTH, WATER
from sensorlake.operators import decode, sketches
from sensorlake.sources.catalog import messages


def decode_air_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every air message as a flat reading: station, time, 11 measures, event time."""
    return decode.decode_feed(messages(spark, data_dir), AIR)


def decode_earth_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every earth message as a flat reading: station, time, 7 measures, event time."""
    return decode.decode_feed(messages(spark, data_dir), EARTH)


def decode_water_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every water message as a flat reading: station, time, 4 measures, event time."""
    return decode.decode_feed(messages(spark, data_dir), WATER)


def topic_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record as topic, partition, offset, key text and a schemaless payload map."""
    return decode.inspect_topics(messages(spark, data_dir))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that yield no usable reading, with the reason (bad_json or bad_time)."""
    return decode.quarantine(messages(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the producer wrote more than once (same topic, partition, key and value)."""
    return decode.duplicate_records(messages(spark, data_dir))


def late_readings_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and station: readings arriving over 10 minutes late or stamped over a minute ahead."""
    return decode.lateness(messages(spark, data_dir))


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: offset range, record count and arrival span."""
    return decode.offset_ranges(messages(spark, data_dir))


def payload_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON field names per topic, with counts and whether each is expected."""
    return decode.payload_field_counts(messages(spark, data_dir))


def station_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, station and day: readings, 5-minute windows covered, first and last time."""
    return decode.daily_coverage(messages(spark, data_dir))


def approx_distinct_stations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and day: readings and an approximate count of reporting stations."""
    return sketches.distinct_stations_by_day(messages(spark, data_dir))


def approx_pm2dot5_quantiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: approximate median and 95th percentile of air PM2.5 readings."""
    return sketches.quantiles_by_day(messages(spark, data_dir), "pm2dot5", AIR)
