"""Window tables, the unified table and the dashboard reports, in batch over the whole log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.feeds import AIR, EARTH, FEEDS, WATER
from sensorlake.operators import reports as R
from sensorlake.operators import windows as W
from sensorlake.operators.correlations import measure_correlations
from sensorlake.operators.forecast import forecast
from sensorlake.operators.offsets import sensor_offsets
from sensorlake.operators.series import fill_all_series
from sensorlake.session import run_dir, run_together
from sensorlake.sources.catalog import messages
from sensorlake.streaming.jobs import SensorTables, table_row_counts


def air_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each air measure per station and 5-minute window, over all air messages."""
    return W.feed_window_avg(messages(spark, data_dir), AIR)


def earth_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each earth measure per station and 5-minute window, over all earth messages."""
    return W.feed_window_avg(messages(spark, data_dir), EARTH)


def water_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each water measure per station and 5-minute window, over all water messages."""
    return W.feed_window_avg(messages(spark, data_dir), WATER)


def join_earth_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every earth window row paired with every air window row of the same window start."""
    windows = W.stored_windows(messages(spark, data_dir), (EARTH, AIR))
    return W.join_earth_air(W.one_feed(windows, EARTH), W.one_feed(windows, AIR))


def unified_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every earth, air and water window row triple sharing a window start, measures prefixed by feed."""
    return W.unified_from_log(messages(spark, data_dir))


def window_feed_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window start: stations of each feed and the unified rows the window yields."""
    return W.station_counts(W.window_keys(messages(spark, data_dir)))


def unified_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: windows, windows with all three feeds and unified rows, without building them."""
    return W.unified_rows_per_day(W.station_counts(W.window_keys(messages(spark, data_dir))))


def report(spark: SparkSession, data_dir: str, spec: R.ReportSpec) -> DataFrame:
    """A dashboard report computed from the window tables (weighted form, no unified join).

    The report's feed is averaged with only its own fields decoded; the station
    counts of all feeds come from a pass that decodes only station and time.
    """
    log = messages(spark, data_dir)
    rows = W.feed_windows(log, (spec.spec,))
    return R.weighted_report(rows, spec, counts=W.station_counts(W.window_keys(log)))


def stored_report(spark: SparkSession, tables: SensorTables, spec: R.ReportSpec) -> DataFrame:
    """A dashboard report from the stored Earth, Air and Water tables, without reading the log."""
    stored = {f.name: tables.table(f.name).read(spark).withColumn("topic", F.lit(f.topic)) for f in FEEDS}
    keys = [t.select("topic", "start_time", "station") for t in stored.values()]
    return R.weighted_report(stored[spec.spec.name], spec, counts=W.station_counts(reduce(DataFrame.unionByName, keys)))


def air_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air profile of each air station, as the dashboard shows it."""
    return report(spark, data_dir, R.station_profile("air"))


def water_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water profile of each water station; avg_moisture holds salinity, as the dashboard labels it."""
    return report(spark, data_dir, R.station_profile("water"))


def earth_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earth profile of each earth station, as the dashboard shows it."""
    return report(spark, data_dir, R.station_profile("earth"))


def air_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air profile of each day over all stations."""
    return report(spark, data_dir, R.daily_profile("air"))


def water_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water profile of each day; avg_moisture holds salinity, as the dashboard labels it."""
    return report(spark, data_dir, R.daily_profile("water"))


def earth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earth profile of each day over all stations."""
    return report(spark, data_dir, R.daily_profile("earth"))


def trend_air_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of air_temperature over the unified table."""
    return report(spark, data_dir, R.daily_trend("temperature"))


def trend_air_moisture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of air_moisture over the unified table."""
    return report(spark, data_dir, R.daily_trend("moisture"))


def trend_air_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of air_light over the unified table."""
    return report(spark, data_dir, R.daily_trend("light"))


def trend_air_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arithmetic mean of air_windDirection over the unified table (350 and 10 give 180)."""
    return report(spark, data_dir, R.daily_trend("windDirection"))


def trend_air_pm2dot5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of air_pm2dot5 over the unified table."""
    return report(spark, data_dir, R.daily_trend("pm2dot5"))


def trend_air_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of air_pm10 over the unified table."""
    return report(spark, data_dir, R.daily_trend("pm10"))


def trend_air_co(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of air_CO over the unified table."""
    return report(spark, data_dir, R.daily_trend("CO"))


def forecast_air_pm2dot5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-window PM2.5 forecast per air station from its window means, with held-out errors."""
    return forecast(W.feed_window_avg(messages(spark, data_dir), AIR), "pm2dot5")


def unified_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How air, soil and water conditions move together: the correlation of every pair of measures over the unified table."""
    return measure_correlations(W.stored_windows(messages(spark, data_dir)))


def impute_window_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's 5-minute series without gaps shorter than a day, for trends and prediction."""
    windows = W.stored_windows(messages(spark, data_dir))
    return fill_all_series({f.name: W.one_feed(windows, f) for f in FEEDS})


def sensor_offsets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each station's sensors read from those of the other stations each day, to find probes that drift or fail."""
    return sensor_offsets(W.stored_windows(messages(spark, data_dir)))


def replay_tables(spark: SparkSession, data_dir: str, root: str) -> SensorTables:
    """Recompute Earth, Air, Water and UnifiedData under ``root`` from the whole log, replacing them.

    The three feeds are averaged in one pass over the log; that window table is
    checkpointed to the shared folder so the four writes reuse it.
    """
    tables = SensorTables(root)
    windows = W.stored_windows(messages(spark, data_dir))
    run_together(*[lambda f=f: tables.table(f.name).replace(W.one_feed(windows, f)) for f in FEEDS])
    parts = [tables.table(n).read(spark) for n in ("earth", "air", "water")]
    tables.table("unified").replace(W.unify(*parts))
    return tables


def batch_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four tables in batch from the whole log; one row per table with its row count."""
    return table_row_counts(spark, replay_tables(spark, data_dir, run_dir(spark, "replay")))
