"""The dashboard's thirteen reports, refreshed together from stored window tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.feeds import FEEDS
from sensorlake.operators import reports as R
from sensorlake.operators import windows as W
from sensorlake.session import run_dir
from sensorlake.sources.catalog import messages
from sensorlake.sources.releases import Release, Releases, Step

PROFILES = {f"{feed}_by_{by}": spec(feed) for by, spec in (("station", R.station_profile), ("day", R.daily_profile))
            for feed in ("air", "water", "earth")}
#: Daily trends, and the column of the daily air profile that each one shows alone.
TRENDS = {"trend_air_temperature": "avg_temp", "trend_air_moisture": "avg_moisture", "trend_air_light": "avg_light",
          "trend_air_wind_direction": "avg_winddirection", "trend_air_pm2dot5": "avg_PM2.5", "trend_air_pm10": "avg_pm10", "trend_air_co": "avg_co"}


def dashboard_steps(spark: SparkSession, windows: dict[str, DataFrame]) -> Iterator[Step]:
    """The tables of a refresh, each step from those stored before it: windows, stations of each window, profiles, trends."""
    def feed(release: Release, name: str) -> DataFrame:
        return release.read(spark, name).withColumn("topic", F.lit(name))

    def profile(spec: R.ReportSpec):
        return lambda release: R.weighted_report(feed(release, spec.feed), spec, release.read(spark, "station_counts"))

    yield {f.name: lambda release, f=f: windows[f.name] for f in FEEDS}
    yield {"station_counts": lambda release: W.station_counts(
        reduce(DataFrame.union, [feed(release, f.name).select("topic", "start_time", "station") for f in FEEDS]))}
    yield {name: profile(spec) for name, spec in PROFILES.items()}
    yield {name: lambda release, c=c: release.read(spark, "air_by_day").select(F.col("day_start").alias("date"), F.col(f"`{c}`").alias("avg"))
           for name, c in TRENDS.items()}


def refresh_dashboard(spark: SparkSession, data_dir: str, releases: Releases) -> Release:
    """Average the log's readings once, store the window tables and make every report from them.

    Viewers see all reports change together; a refresh that fails leaves them as they were.
    """
    windows = W.stored_windows(messages(spark, data_dir))
    return releases.publish(spark, dashboard_steps(spark, {f.name: W.one_feed(windows, f) for f in FEEDS}))


def report_values(spark: SparkSession, release: Release) -> DataFrame:
    """All reports in one table: report, station or day, measure, value."""
    def values(name: str) -> DataFrame:
        table = release.read(spark, name)
        key, *measures = table.columns
        items = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"`{m}`").alias("value")) for m in measures])
        station, day = (F.col(key) if name.endswith("_by_station") is of_station else F.lit(None) for of_station in (True, False))
        return table.select(F.lit(name).alias("report"), station.cast("string").alias("station"), day.cast("date").alias("day"), F.inline(items))

    return reduce(DataFrame.union, [values(name) for name in (*PROFILES, *TRENDS)])


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the 13 dashboard reports from the stored window tables; one row for each average in them."""
    releases = Releases(run_dir(spark, "dashboard"), keep=2)
    return report_values(spark, refresh_dashboard(spark, data_dir, releases))
