"""Window means per station and the alignment of the three feeds.

Each feed is averaged per station over epoch-aligned 5-minute event-time windows.
The unified table pairs every earth, air and water window row that share a window
start: station is never a join key, so a window with E, A and W stations gives
E x A x W rows, and a window missing from any feed gives none.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.feeds import AIR, EARTH, FEEDS, WATER, WINDOW, FeedSpec, unified_columns, union_measures
from sensorlake.operators.decode import decode_feeds, decode_keys
from sensorlake.session import shared_dir


def window_means(readings: DataFrame, measures: list[str], *, by: tuple[str, ...] = (),
                 size: str = WINDOW) -> DataFrame:
    """Mean of each measure per window and station (plus the ``by`` columns).

    Readings with a null event time fall in no window.  ``avg`` skips nulls, is
    null when every value is null and NaN when any is NaN.  The aggregate is
    partial before its shuffle, so a busy station's rows are combined where they
    are read.
    """
    g = readings.groupBy(*by, F.window("timestamp", size).alias("window"), "station").agg(
        *[F.avg(m).alias(m) for m in measures])
    return g.select(*by, F.col("window.start").alias("start_time"), F.col("window.end").alias("end_time"),
                    "station", *measures)


def feed_windows(messages: DataFrame, feeds=FEEDS, size: str = WINDOW) -> DataFrame:
    """Window means of several feeds from one scan and one shuffle of the log.

    Columns: topic, start_time, end_time, station and the union of the feeds'
    measures.  Select one feed with :func:`one_feed`; plans that use several
    feeds reuse this single aggregate.
    """
    d = decode_feeds(messages, feeds)
    return window_means(d, union_measures(feeds), by=("topic",), size=size)


def one_feed(windows: DataFrame, f: FeedSpec) -> DataFrame:
    """One feed's window table (Earth, Air or Water layout) out of :func:`feed_windows`."""
    return windows.where(F.col("topic") == f.topic).select(*f.window_columns())


def feed_window_avg(messages: DataFrame, f: FeedSpec, size: str = WINDOW) -> DataFrame:
    """One feed's window table straight from the log."""
    return one_feed(feed_windows(messages, (f,), size), f)


#: Joined rows that one part of a window yields, about, and one task.
PART_ROWS = 1_000_000
#: Tasks that make a joined table, at most.
MOST_TASKS = 20_000
#: What rows of the same part of a window share.
PART = ("start_time", "_e", "_a")


def _joined_rows(tables: list[DataFrame]) -> DataFrame:
    """Per window that all tables have: the rows each has (_n0, _n1, ...) and how many their join yields (_joined)."""
    counts = reduce(lambda x, y: x.join(y, "start_time"),
                    [t.groupBy("start_time").agg(F.count(F.lit(1)).alias(f"_n{i}")) for i, t in enumerate(tables)])
    return counts.withColumn("_joined", reduce(lambda x, y: x * y, [F.col(f"_n{i}").cast("double") for i in range(len(tables))]))


def split_windows(earth: DataFrame, air: DataFrame, *others: DataFrame, part_rows: int = PART_ROWS) -> list[DataFrame]:
    """The tables with ``_e`` and ``_a``, which with start_time make a join key of even parts.

    All stations of a window meet, so a window's rows multiply.  Each window is dealt to
    a grid whose size follows from its own station counts: earth rows go to a row of
    the grid and air rows to a column by station, and other rows to every cell, so
    every combination meets exactly once.  Windows that a table lacks are left out.

    The tables come dealt by that key to as many tasks as their joined rows need.  Left to
    adaptive execution, which knows only the few bytes before the join, they would be
    merged into about one task a core, of which the longest holds up the rest.
    """
    tables = [earth, air, *others]
    counts = _joined_rows(tables)
    parts = F.ceil(F.col("_joined") / part_rows)
    columns = F.least("_n1", parts)
    grid = counts.select("start_time", F.least("_n0", F.ceil(parts / columns)).alias("_rows"), columns.alias("_columns"))
    joined = counts.agg(F.sum("_joined")).first()[0] or 0
    tasks = min(max(earth.sparkSession.sparkContext.defaultParallelism, math.ceil(joined / part_rows)), MOST_TASKS)

    def deal(table: DataFrame, row, column) -> DataFrame:
        dealt = table.join(grid, "start_time").withColumn("_e", row).withColumn("_a", column).drop("_rows", "_columns")
        return dealt.repartition(tasks, *PART)

    every = {n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("_rows", "_columns")}
    own = {n: F.pmod(F.xxhash64("station"), F.col(n)) for n in ("_rows", "_columns")}
    return [deal(earth, own["_rows"], every["_columns"]), deal(air, every["_rows"], own["_columns"]),
            *(deal(t, every["_rows"], every["_columns"]) for t in others)]


def prefixed(f: FeedSpec) -> list[Column]:
    """A feed's station and measures, named as in the unified table."""
    return [F.col(f"`{c}`").alias(f"{f.name}_{c}") for c in ("station", *f.measures)]


def unify(earth: DataFrame, air: DataFrame, water: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """The unified table from the three window tables, joined on window start only.

    Bounds come from the earth row; stations and measures are prefixed by feed.  Busy
    windows are spread over many tasks (see :func:`split_windows`).  The water rows of a part
    meet each pair of earth and air rows as one list, so only pairs are joined row by row.
    The tables are read more than once, so give stored ones.
    """
    e, a, w = split_windows(earth, air, water, part_rows=part_rows)
    lists = w.groupBy(*PART).agg(F.collect_list(F.struct(*prefixed(WATER))).alias("_water"))
    pairs = e.select(*PART, "end_time", *prefixed(EARTH)).join(a.select(*PART, *prefixed(AIR)), [*PART])
    return pairs.join(lists, [*PART]).select("*", F.inline("_water")).select(*unified_columns())


def unified_from_windows(windows: DataFrame) -> DataFrame:
    return unify(one_feed(windows, EARTH), one_feed(windows, AIR), one_feed(windows, WATER))


def stored_windows(messages: DataFrame, feeds=FEEDS, size: str = WINDOW) -> DataFrame:
    """:func:`feed_windows` computed now, in one pass over the log, and kept in the shared folder."""
    shared_dir(messages.sparkSession)
    return feed_windows(messages, feeds, size).checkpoint()


def unified_from_log(messages: DataFrame, size: str = WINDOW) -> DataFrame:
    """The unified table from one pass over the log."""
    return unified_from_windows(stored_windows(messages, size=size))


def join_earth_air(earth: DataFrame, air: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Every (earth row, air row) pair with the same window start."""
    e, a = split_windows(earth, air, part_rows=part_rows)
    pairs = e.select(*PART, "end_time", F.col("station").alias("earth_station")).join(a.select(*PART, F.col("station").alias("air_station")), [*PART])
    return pairs.select("start_time", "end_time", "earth_station", "air_station")


def window_keys(messages: DataFrame, feeds=FEEDS, size: str = WINDOW) -> DataFrame:
    """(topic, start_time, station) of every window row the feeds have, decoding only station and time.

    The same rows as :func:`feed_windows` without the means: the input of
    :func:`station_counts` when only the number of stations per window matters.
    """
    d = decode_keys(messages, feeds)
    g = d.groupBy("topic", F.window("timestamp", size).alias("window"), "station").agg(F.count(F.lit(1)).alias("n"))
    return g.select("topic", F.col("window.start").alias("start_time"), "station")


def station_counts(windows: DataFrame) -> DataFrame:
    """Per window start present in any feed: stations of each feed and the unified rows they yield.

    ``windows`` has one row per window and station with its ``topic`` (the
    output of :func:`window_keys` or :func:`feed_windows`).  One row per window start, so its size is bounded by the time span
    (288 rows a day), not by the number of stations or readings.
    """
    g = windows.groupBy("start_time").agg(
        *[F.count(F.when(F.col("topic") == f.topic, 1)).alias(f"{f.name}_stations") for f in FEEDS])
    product = F.col("earth_stations") * F.col("air_stations") * F.col("water_stations")
    return g.select("start_time", "earth_stations", "air_stations", "water_stations",
                    product.alias("unified_rows"))


def unified_rows_per_day(counts: DataFrame) -> DataFrame:
    """Per day: windows, windows with all three feeds and unified rows, without building the rows."""
    all_feeds = (F.col("earth_stations") > 0) & (F.col("air_stations") > 0) & (F.col("water_stations") > 0)
    return counts.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"), F.count(F.when(all_feeds, 1)).alias("windows_all_feeds"),
        F.sum("unified_rows").cast("bigint").alias("unified_rows"))
