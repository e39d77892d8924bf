"""Forecasting a measure per station from its past window means.

Model: per station, a first-order autoregression on consecutive 5-minute window
means, ``y[t] = a + b * y[t-1]``, fitted by least squares from running sums.
Fitting is a grouped aggregate, so it runs on any number of stations; the lag
comes from a window function over one station's window series, whose length is
bounded by the time span (288 windows a day), not by the readings.

Each station's series is split in time: pairs before ``train_share`` of its
span train the model, the rest measure it (mean absolute error), next to the persistence forecast
``y[t] = y[t-1]`` as a baseline.  The forecast is for the window after each
station's last window, from a model refitted on all of its windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.feeds import WINDOW_SECONDS


def with_previous(windows: DataFrame, measure: str) -> DataFrame:
    """(station, start_time, y = this window's mean, x = the mean of the window just before, else null)."""
    v = F.col(f"`{measure}`")
    w = Window.partitionBy("station").orderBy("start_time")
    adjacent = F.unix_seconds("start_time") - F.unix_seconds(F.lag("start_time").over(w)) == WINDOW_SECONDS
    clean = windows.where(v.isNotNull() & ~F.isnan(v)).select("station", "start_time", v.alias("y"))
    return clean.select("*", F.when(adjacent, F.lag("y").over(w)).alias("x"))


def forecast(windows: DataFrame, measure: str = "pm2dot5", train_share: float = 0.8) -> DataFrame:
    """Per station: next-window forecast, model coefficients and held-out errors.

    ``windows`` is a window table (start_time, station, measures).  Columns:
    station, last_start_time, forecast_start_time, forecast, slope, intercept,
    train_pairs, holdout_pairs, holdout_mae, persistence_mae.

    Readings without a station make one series.  A station whose pairs fix no line
    (fewer than two, or all with the same previous mean) has a null forecast and
    coefficients; if that holds for its training pairs, a null holdout_mae.
    """
    span = Window.partitionBy("station")
    t = F.when(F.col("x").isNotNull(), F.unix_seconds("start_time"))
    split = F.min(t).over(span) + (F.max(t).over(span) - F.min(t).over(span)) * F.lit(train_share)
    pairs = with_previous(windows, measure).withColumn("train", t < split)
    x, y = F.col("x"), F.col("y")
    trained = F.when(F.col("train"), y)
    guess = F.regr_intercept(trained, x).over(span) + F.regr_slope(trained, x).over(span) * x
    tested = pairs.withColumn("error", F.when(~F.col("train"), F.abs(guess - y)))
    fitted = tested.groupBy("station").agg(
        F.max("start_time").alias("last_start_time"), F.max_by("y", "start_time").alias("last"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.count_if("train").alias("train_pairs"), F.count_if(~F.col("train")).alias("holdout_pairs"),
        F.avg("error").alias("holdout_mae"), F.avg(F.when(~F.col("train"), F.abs(x - y))).alias("persistence_mae"))
    return fitted.select(
        "station", "last_start_time",
        (F.col("last_start_time") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")).alias("forecast_start_time"),
        (F.col("intercept") + F.col("slope") * F.col("last")).alias("forecast"),
        "slope", "intercept", "train_pairs", "holdout_pairs", "holdout_mae", "persistence_mae")
