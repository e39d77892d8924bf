"""Station series on a regular time grid, with short gaps filled by straight lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.feeds import FEEDS, WINDOW_SECONDS, FeedSpec

#: Gaps of this length or more stay open.
LONGEST_GAP = 24 * 3600


def fill_series(windows: DataFrame, f: FeedSpec, *, step: int = WINDOW_SECONDS, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """One feed's window means on a grid of ``step`` seconds: topic, station, start_time, measure, value, imputed.

    Between two successive windows of a station that start less than ``longest_gap`` seconds apart,
    every missing start is added.  A finite mean stays as it is.  Any other value is marked
    imputed and lies on the line between the nearest finite means before and after it, if
    these are less than ``longest_gap`` apart, and is null else.

    A series has a row for each window however many readings it had, so a busy station's
    is no longer than another's.
    """
    series = Window.partitionBy("station")
    back, ahead = series.orderBy("start_time"), series.orderBy(F.desc("start_time"))
    at = F.unix_seconds("start_time")

    def known(m: str) -> Column:
        v = F.col(m)
        return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), F.struct(F.col("at"), v.alias("v")))

    rows = windows.select("station", at.alias("at"), "start_time", *[F.col(f"`{m}`") for m in f.measures])
    # The nearest finite mean up to each window and after it; both look back, in opposite orders.
    rows = rows.select("station", "at", F.lag("at").over(ahead).alias("next"), *[
        F.struct(F.last(known(m), ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
                 F.last(known(m), ignorenulls=True).over(ahead.rowsBetween(Window.unboundedPreceding, -1)).alias("b")).alias(m)
        for m in f.measures])
    until = F.when(F.col("next") - F.col("at") < longest_gap, F.col("next") - step).otherwise(F.col("at"))
    grid = rows.select("station", *f.measures, F.explode(F.sequence("at", F.greatest(until, F.col("at")), F.lit(step).cast("long"))).alias("t"))
    items = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m)["a"].alias("a"), F.col(m)["b"].alias("b")) for m in f.measures])
    t, a, b = F.col("t"), F.col("a"), F.col("b")
    line = a["v"] + (b["v"] - a["v"]) * ((t - a["at"]) / (b["at"] - a["at"]))
    own = F.coalesce(a["at"] == t, F.lit(False))
    return grid.select("station", "t", F.inline(items)).select(
        F.lit(f.topic).alias("topic"), "station", F.timestamp_seconds("t").alias("start_time"), "measure",
        F.when(own, a["v"]).when(b["at"] - a["at"] < longest_gap, line).alias("value"), (~own).alias("imputed"))


def fill_all_series(windows: dict[str, DataFrame]) -> DataFrame:
    """:func:`fill_series` of every feed's window table, by feed name."""
    return reduce(DataFrame.unionByName, [fill_series(windows[f.name], f) for f in FEEDS])
