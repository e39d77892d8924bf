"""One clean table of readings out of a message log in which some messages were sent twice.

A message and its copies carry the same event time, so a new reading is looked up among the
stored ones of its own day, however late it comes, and nowhere else.  Of copies, the one with the least
offset counts.  Should it arrive after another, it is added and the other is listed as replaced;
readers leave out what is listed.  Rows are only ever added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlake.feeds import FEEDS, union_measures
from sensorlake.operators.decode import decode_feeds, measure_map, quarantine
from sensorlake.sources.messages import stream_messages
from sensorlake.sources.tables import BATCH_COLUMN, QUERY_COLUMN, BatchTable, running_query

#: What copies have in common; ``content`` is a digest of the message's key and value.
COPY = ("day", "topic", "partition", "content")
READING = ("topic", "partition", "offset", "station", "event_time", "measures")
READINGS = "topic string, partition int, offset long, station string, event_time timestamp, measures map<string,double>, content binary, day date"
REPLACED = "topic string, partition int, offset long, day date"
UNUSABLE = "topic string, partition int, offset long, reason string, value binary"


def clean_readings(messages: DataFrame, feeds=FEEDS) -> DataFrame:
    """Readings with an event time, one for each set of copies among ``messages``, with ``content`` and ``day``."""
    # A missing key leaves one digest to hash instead of two, so it equals no other key.
    content = F.unhex(F.sha2(F.concat(F.coalesce(F.sha2("key", 256), F.lit("")), F.sha2("value", 256)), 256))
    decoded = (decode_feeds(messages.withColumn("content", content), feeds, keep_log_position=True, keep=("content",))
               .where(F.col("timestamp").isNotNull()).withColumn("day", F.to_date("timestamp")))
    rest = ("offset", "station", F.col("timestamp").alias("event_time"), *union_measures(feeds))
    first = decoded.groupBy(*COPY).agg(F.min_by(F.struct(*rest), "offset").alias("r")).select(*COPY, "r.*")
    return first.select(*READING[:-1], measure_map(feeds).alias("measures"), "content", "day")


class CleanLog:
    """The clean readings, by day, and the records without a usable reading, under ``root``."""

    def __init__(self, root: str):
        def table(name: str, columns: str, *by: str) -> BatchTable:
            return BatchTable(f"{root}/{name}", T.StructType.fromDDL(columns), by)

        self.readings, self.replaced = table("readings", READINGS, "day"), table("replaced", REPLACED, "day")
        self.unusable = table("unusable", UNUSABLE)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of messages; delivered again, it replaces what it wrote before."""
        spark, query = batch.sparkSession, running_query(batch)
        self.unusable.write_batch(quarantine(batch), batch_id)
        fresh = clean_readings(batch).persist()
        try:
            days = [r.day for r in fresh.select("day").distinct().toLocalIterator()]
            own = (F.col(QUERY_COLUMN) == query) & (F.col(BATCH_COLUMN) == batch_id)
            held = (self.readings._stored(spark).where(F.col("day").isin(*days) & ~own)
                    .groupBy(*COPY).agg(F.min("offset").alias("held")))
            found = fresh.join(held, list(COPY), "left")
            self.readings.write_batch(found.where("held is null or offset < held"), batch_id)
            self.replaced.write_batch(found.where("offset < held").select("topic", "partition", F.col("held").alias("offset"), "day"), batch_id)
        finally:
            fresh.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every reading once: topic, partition, offset, station, event_time and its measures by name."""
        replaced = self.replaced.read(spark)
        return self.readings.read(spark).join(replaced, replaced.columns, "left_anti").select(*READING)


def keep_clean_log(spark: SparkSession, log_path: str, clean: CleanLog, checkpoint: str, *, available_now: bool = True,
                   max_files_per_trigger: int | None = None, kafka: dict | None = None) -> StreamingQuery:
    """Keep the clean table current from the log read as a stream."""
    w = (stream_messages(spark, log_path, max_files_per_trigger=max_files_per_trigger, kafka=kafka)
         .writeStream.foreachBatch(clean.add).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()
