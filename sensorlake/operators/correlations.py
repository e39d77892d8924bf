"""Correlations between the unified table's measures, without building its rows.

A unified row pairs one earth, air and water window row of the same window.  Sums over all
these rows follow from sums within each feed and window: a pair of measures of one feed
counts as often as there are station pairs of the other two, and a pair of measures of two
feeds takes the product of their sums, as often as the third has stations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.feeds import FEEDS, FeedSpec
from sensorlake.functions.numbers import finite
from sensorlake.operators.windows import station_counts

#: Values that differ by less than this part of their size are one value, rounded differently.
ROUNDING = 1e-12
#: Sums that a correlation needs; ``low`` and ``high`` tell whether a measure varies at all.
SUMS = ("n", "x", "y", "xx", "yy", "xy")
LIMITS = ("x_low", "x_high", "y_low", "y_high")


def _long(windows: DataFrame, f: FeedSpec) -> DataFrame:
    """(start_time, measure, v) of a feed's finite means."""
    items = F.array(*[F.struct(F.lit(f"{f.name}_{m}").alias("measure"), finite(F.col(m)).alias("v")) for m in f.measures])
    return windows.where(F.col("topic") == f.topic).select("start_time", F.inline(items)).where("v is not null")


def _within(windows: DataFrame, f: FeedSpec, counts: DataFrame, centre: dict[str, float]) -> DataFrame:
    """Sums over the unified rows for each pair of measures of one feed."""
    others = reduce(lambda a, b: a * b, [F.col(f"{o.name}_stations") for o in FEEDS if o != f])
    rows = (windows.where(F.col("topic") == f.topic)
            .join(counts.where("unified_rows > 0").select("start_time", others.alias("k")), "start_time"))
    value = {m: finite(F.col(m)) for m in f.measures}
    pairs = [(a, b) for i, a in enumerate(f.measures) for b in f.measures[i + 1:]]
    items = F.array(*[F.struct(F.lit(f"{f.name}_{a}").alias("measure_a"), F.lit(f"{f.name}_{b}").alias("measure_b"), value[a].alias("p"),
                               value[b].alias("q"), F.lit(centre[f"{f.name}_{a}"]).alias("cp"), F.lit(centre[f"{f.name}_{b}"]).alias("cq"))
                      for a, b in pairs])
    p, q, k = F.col("p"), F.col("q"), F.col("k")
    x, y = p - F.col("cp"), q - F.col("cq")
    sums = {"n": k, "x": k * x, "y": k * y, "xx": k * x * x, "yy": k * y * y, "xy": k * x * y}
    return (rows.select("k", F.inline(items)).where("p is not null and q is not null").groupBy("measure_a", "measure_b")
            .agg(*[F.sum(sums[s]).alias(s) for s in SUMS], F.min(p).alias("x_low"), F.max(p).alias("x_high"), F.min(q).alias("y_low"), F.max(q).alias("y_high")))


def _between(stats: DataFrame, f: FeedSpec, g: FeedSpec, counts: DataFrame) -> DataFrame:
    """Sums over the unified rows for each pair of a measure of ``f`` and one of ``g``, from their sums in each window."""
    third = next(o for o in FEEDS if o not in (f, g))
    k = counts.where("unified_rows > 0").select("start_time", F.col(f"{third.name}_stations").alias("k"))
    a, b = (stats.where(F.col("feed") == o.name).select(
        "start_time", *[F.col(c).alias(f"{side}_{c}") for c in ("measure", "n", "v", "vv", "low", "high")]) for o, side in ((f, "a"), (g, "b")))
    rows = a.join(b, "start_time").join(k, "start_time")
    c = {name: F.col(name) for name in rows.columns}
    sums = {"n": c["a_n"] * c["b_n"], "x": c["a_v"] * c["b_n"], "y": c["a_n"] * c["b_v"], "xx": c["a_vv"] * c["b_n"],
            "yy": c["a_n"] * c["b_vv"], "xy": c["a_v"] * c["b_v"]}
    return rows.groupBy(c["a_measure"].alias("measure_a"), c["b_measure"].alias("measure_b")).agg(
        *[F.sum(c["k"] * sums[s]).alias(s) for s in SUMS], F.min("a_low").alias("x_low"), F.max("a_high").alias("x_high"),
        F.min("b_low").alias("y_low"), F.max("b_high").alias("y_high"))


def _varies(side: str) -> Column:
    low, high = F.col(f"{side}_low"), F.col(f"{side}_high")
    return high - low > ROUNDING * F.greatest(F.abs(low), F.abs(high))


def measure_correlations(windows: DataFrame) -> DataFrame:
    """The Pearson correlation of every pair of the unified table's measures: measure_a, measure_b, n, corr.

    ``windows`` are the three feeds' window means in one table, read several times, so give a
    stored one.  n counts the unified rows where both means are finite.  corr is null
    when n is below 2 or one of the two never varies.  All pairs are there, even
    without any rows.
    """
    names = [f"{f.name}_{m}" for f in FEEDS for m in f.measures]
    counts = station_counts(windows)
    long = reduce(DataFrame.union, [_long(windows, f).withColumn("feed", F.lit(f.name)) for f in FEEDS])
    # Sums of values near 0 lose the fewest digits, so each measure's overall mean is taken off first.
    centre = dict.fromkeys(names, 0.0) | {r.measure: r.mean for r in long.groupBy("measure").agg(F.avg("v").alias("mean")).collect() if abs(r.mean) < float("inf")}
    v = F.col("v") - F.create_map(*[F.lit(x) for item in centre.items() for x in item])[F.col("measure")]
    stats = long.groupBy("feed", "start_time", "measure").agg(
        F.count("v").alias("n"), F.sum(v).alias("v"), F.sum(v * v).alias("vv"), F.min(F.col("v")).alias("low"), F.max(F.col("v")).alias("high"))
    sums = [_within(windows, f, counts, centre) for f in FEEDS]
    sums += [_between(stats, f, g, counts) for i, f in enumerate(FEEDS) for g in FEEDS[i + 1:]]

    n, x, y = F.col("n"), F.col("x"), F.col("y")
    spread = F.sqrt(F.greatest(F.col("xx") - x * x / n, F.lit(0.0))) * F.sqrt(F.greatest(F.col("yy") - y * y / n, F.lit(0.0)))
    corr = F.when((n >= 2) & _varies("x") & _varies("y"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.col("xy") - x * y / n, spread))))
    pairs = windows.sparkSession.createDataFrame([(a, b) for i, a in enumerate(names) for b in names[i + 1:]], "measure_a string, measure_b string")
    return pairs.join(reduce(DataFrame.unionByName, sums), ["measure_a", "measure_b"], "left").select(
        "measure_a", "measure_b", F.coalesce(n.cast("long"), F.lit(0)).alias("n"), corr.alias("corr"))
