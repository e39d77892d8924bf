"""Approximate daily statistics for dashboards over many stations.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna), so partial
aggregates are combined before the shuffle and a busy station costs nothing
extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.feeds import AIR, FEEDS
from sensorlake.operators.decode import decode_feeds, decode_keys


def distinct_stations_by_day(messages: DataFrame, feeds=FEEDS, rsd: float = 0.02) -> DataFrame:
    """Per topic and day: exact reading count and an estimate of distinct stations.

    ``rsd`` is the sketch's relative standard deviation; 0.02 keeps the estimate
    within 10% of the exact count with a wide margin.
    """
    d = decode_keys(messages, feeds).where(F.col("timestamp").isNotNull() & F.col("station").isNotNull())
    return d.groupBy("topic", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("station", rsd).alias("stations"))


def quantiles_by_day(messages: DataFrame, measure: str = "pm2dot5", feed=AIR,
                     probabilities=(0.5, 0.95), accuracy: int = 10000) -> DataFrame:
    """Per day: readings and approximate quantiles of one measure (null and NaN left out).

    The rank error is at most 1/accuracy of the day's readings, and every
    returned value is one of that day's readings.
    """
    d = decode_feeds(messages, (feed,))
    v = F.col(measure)
    d = d.where(F.col("timestamp").isNotNull() & v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx(measure, list(probabilities), accuracy)
    g = d.groupBy(F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return g.select("day", "readings", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
