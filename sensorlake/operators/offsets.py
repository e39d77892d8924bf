"""How far each station's sensors read from the other stations', to find probes that drift or fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.feeds import FEEDS, union_measures
from sensorlake.functions.numbers import finite

#: With fewer stations a median says little about what is usual.
MIN_STATIONS = 3


def sensor_offsets(windows: DataFrame, *, min_stations: int = MIN_STATIONS, decimals: int = 9) -> DataFrame:
    """Each station's offset per day and measure: topic, station, day, measure, windows, offset, typical.

    ``windows`` are the feeds' window means in one table, read twice, so give a stored one.
    In a window where ``min_stations`` stations or more have a finite mean of a measure, a
    station deviates by its mean less the median of all.  offset is the median of its
    deviations on that day, from so many windows; typical is the median size of all
    stations' offsets.  Stations without a name are left out.

    A group for a median holds one value for each station, or for each window of a day, however
    many readings there were.
    """
    names = union_measures(FEEDS)
    rows = windows.where("station != ''").select("topic", "start_time", "station", *[finite(F.col(m)).alias(m) for m in names])
    usual = rows.groupBy("topic", "start_time").agg(
        *[F.when(F.count(m) >= min_stations, F.median(m)).alias(f"usual_{m}") for m in names])
    items = F.array(*[F.struct(F.lit(m).alias("measure"), (F.col(m) - F.col(f"usual_{m}")).alias("deviation")) for m in names])
    offsets = (rows.join(usual, ["topic", "start_time"])
               .select("topic", "station", F.to_date("start_time").alias("day"), F.inline(items)).where("deviation is not null")
               .groupBy("topic", "station", "day", "measure").agg(F.count("*").alias("windows"), F.median("deviation").alias("offset")))
    typical = F.median(F.abs("offset")).over(Window.partitionBy("topic", "day", "measure"))
    return offsets.withColumn("typical", typical).select(
        "topic", "station", "day", "measure", "windows", *[F.round(c, decimals).alias(c) for c in ("offset", "typical")])
