"""Reading the stored input tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``feed_messages`` (the message log), ``air_csv``/``earth_csv``/``water_csv``
(logger lines as text) and ``air_window_store`` (a stored Air table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.feeds import FeedSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, data_dir, "feed_messages")


def logger_lines(spark: SparkSession, data_dir: str, f: FeedSpec) -> DataFrame:
    """One feed's logger lines, every cell as text, with source_file and line_no."""
    return read_table(spark, data_dir, f"{f.name}_csv")


def air_window_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_window_store")
