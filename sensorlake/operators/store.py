"""Maintenance of a stored window table: removing retried duplicates, merging recomputed windows."""

from __future__ import annotations

from pyspark.sql import DataFrame

WINDOW_KEY = ("start_time", "station")


def distinct_rows(table: DataFrame) -> DataFrame:
    """Rows of the table once each; null equals null and NaN equals NaN.

    Windows written again with other means are all kept: which one is right is
    not decided here.  Applying it to its own output changes nothing.
    """
    return table.distinct()


def upsert_windows(stored: DataFrame, fresh: DataFrame, key=WINDOW_KEY) -> DataFrame:
    """Merge recomputed windows into a stored window table.

    Every fresh row, plus every stored row whose key matches no fresh row (a
    null key matches nothing).  Equal rows are kept once, so a second merge with
    the same fresh rows changes nothing.
    """
    cols = stored.columns
    kept = stored.join(fresh.select(*key), list(key), "left_anti")
    return fresh.select(*cols).unionByName(kept.select(*cols)).distinct()
