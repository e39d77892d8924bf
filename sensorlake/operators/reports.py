"""Station profiles, daily profiles and daily trends over the unified table.

Every report averages columns of the unified table, where a feed's window row
repeats once per station pair of the other two feeds in its window.  The
reports are therefore weighted means of window means, not means of readings.

Two equivalent forms are offered:

* :func:`direct_report` averages a materialized unified table, as a dashboard
  over the stored table does;
* :func:`weighted_report` gets the same numbers from the window tables without
  building the E x A x W rows: with ``k`` the product of the other two feeds'
  station counts in the window, each mean is ``sum(m * k) / sum(k where m is not
  null)``.  Its cost is linear in the window tables, so it is the form to run at
  scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.feeds import AIR, EARTH, FEEDS, WATER, FeedSpec, feed
from sensorlake.operators.windows import one_feed, station_counts


@dataclass(frozen=True)
class ReportSpec:
    """A report: the feed it reads, its grouping (``station`` or ``day``) and (output, measure) pairs."""

    feed: str
    by: str
    outputs: tuple[tuple[str, str], ...]
    key_name: str

    @property
    def spec(self) -> FeedSpec:
        return feed(self.feed)


# Output names and source measures of the dashboard's profiles, as it shows them.
AIR_PROFILE = (("avg_temp", "temperature"), ("avg_moisture", "moisture"), ("avg_light", "light"),
               ("avg_rainfall", "rainfall"), ("avg_winddirection", "windDirection"),
               ("avg_PM2.5", "pm2dot5"), ("avg_pm10", "pm10"), ("avg_co", "CO"), ("avg_nox", "NOx"),
               ("avg_so2", "SO2"))
# The water profile labels salinity avg_moisture.
WATER_PROFILE = (("avg_temp", "temperature"), ("avg_moisture", "salinity"), ("avg_ph", "pH"))
EARTH_PROFILE = (("avg_temp", "temperature"), ("avg_moisture", "moisture"), ("avg_ph", "pH"))

PROFILES = {AIR.name: AIR_PROFILE, WATER.name: WATER_PROFILE, EARTH.name: EARTH_PROFILE}


def station_profile(feed_name: str) -> ReportSpec:
    return ReportSpec(feed_name, "station", PROFILES[feed_name], f"{feed_name}_station")


def daily_profile(feed_name: str) -> ReportSpec:
    return ReportSpec(feed_name, "day", PROFILES[feed_name], "day_start")


def daily_trend(measure: str, feed_name: str = AIR.name) -> ReportSpec:
    """Daily mean of one measure, columns ``date`` and ``avg``.  Directions average arithmetically."""
    return ReportSpec(feed_name, "day", (("avg", measure),), "date")


def _order(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.col(f"`{key}`").asc_nulls_last())


def direct_report(unified: DataFrame, r: ReportSpec) -> DataFrame:
    """The report as a plain GROUP BY over unified rows."""
    f = r.spec
    key: Column = (F.col(f"{f.name}_station") if r.by == "station" else F.to_date("start_time"))
    g = unified.groupBy(key.alias(r.key_name)).agg(
        *[F.avg(f"{f.name}_{m}").alias(out) for out, m in r.outputs])
    return _order(g, r.key_name)


def weights(counts: DataFrame, f: FeedSpec) -> DataFrame:
    """Per window holding all three feeds: k, how often each of ``f``'s rows repeats in the unified table.

    ``counts`` is :func:`sensorlake.operators.windows.station_counts` output.
    """
    others = [o for o in FEEDS if o.name != f.name]
    k = F.col(f"{others[0].name}_stations") * F.col(f"{others[1].name}_stations")
    return counts.where(F.col("unified_rows") > 0).select("start_time", k.alias("k"))


def weighted_report(windows: DataFrame, r: ReportSpec, counts: DataFrame | None = None) -> DataFrame:
    """The report from window tables (:func:`feed_windows` layout) without the unified join.

    ``windows`` must hold the report's feed; ``counts`` (stations per window of
    every feed) defaults to the counts of ``windows``, which then must hold all
    three feeds.
    """
    f = r.spec
    counts = station_counts(windows) if counts is None else counts
    rows = one_feed(windows, f).join(weights(counts, f), "start_time")
    key: Column = F.col("station") if r.by == "station" else F.to_date("start_time")
    aggs = []
    for out, m in r.outputs:
        v = F.col(f"`{m}`")
        aggs.append((F.sum(v * F.col("k")) / F.sum(F.when(v.isNotNull(), F.col("k")))).alias(out))
    g = rows.groupBy(key.alias(r.key_name)).agg(*aggs)
    return _order(g, r.key_name)

