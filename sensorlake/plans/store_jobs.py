"""Maintenance of the stored air window table (``air_window_store``).

The table a data folder ships with is read-only input, so each job first releases a copy and
then the changed table.  Readers have the copy until the change is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.feeds import AIR
from sensorlake.operators import store
from sensorlake.operators.windows import feed_window_avg
from sensorlake.session import run_dir
from sensorlake.sources.catalog import air_window_store, messages
from sensorlake.sources.releases import Releases

TABLE = "air"


def replace_store(spark: SparkSession, releases: Releases, rows: DataFrame) -> DataFrame:
    """Release ``rows``, which may be computed from the present table, as the window table."""
    return releases.publish(spark, [{TABLE: lambda release: rows}]).read(spark, TABLE)


def dedup_store(spark: SparkSession, releases: Releases) -> DataFrame:
    """Remove rows a retried write appended twice from the released window table."""
    return replace_store(spark, releases, store.distinct_rows(releases.current(spark).read(spark, TABLE)))


def merge_store(spark: SparkSession, releases: Releases, fresh: DataFrame) -> DataFrame:
    """Upsert freshly computed windows into the released window table."""
    return replace_store(spark, releases, store.upsert_windows(releases.current(spark).read(spark, TABLE), fresh))


def working_copy(spark: SparkSession, data_dir: str, job: str) -> Releases:
    releases = Releases(run_dir(spark, job))
    replace_store(spark, releases, air_window_store(spark, data_dir))
    return releases


def dedup_air_window_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored air window table without rows written twice by a retried write."""
    return dedup_store(spark, working_copy(spark, data_dir, "dedup"))


def merge_air_window_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored air window table after upserting air window means recomputed from the whole log."""
    return merge_store(spark, working_copy(spark, data_dir, "merge"), feed_window_avg(messages(spark, data_dir), AIR))
