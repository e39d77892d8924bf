"""Reading logger CSV archives.

A logger file has a header line naming its columns; every cell is read as text
and columns are picked by header name, so their order is free and extra
columns are ignored.  The result has the layout of the stored logger tables:
the feed's columns (``PM2.5`` stored as ``PM2_5``), ``source_file`` and
``line_no``, an increasing position of the record within its file.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.feeds import FeedSpec


#: Standard quoting: quotes within a cell are doubled, and a quoted cell may hold line breaks.
CSV = {"header": True, "inferSchema": False, "escape": '"', "multiLine": True, "enforceSchema": False}


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, those with the same header line together."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header")
    return [[unquote(x) for x in r.files] for r in groups.toLocalIterator()]


def read_logger_csv(spark: SparkSession, path: str, f: FeedSpec) -> DataFrame:
    """Read one feed's logger files under ``path``; raise when a file lacks a required header.

    Spark binds columns by position, while logger columns must be found by name, so
    files are read together only when their headers are equal.  ``line_no`` keeps
    record order within a file.
    """
    names = [f.time_header, f.station_header, *f.headers]
    columns = [F.col(f"`{h}`").alias(t) for h, t in zip(names, [f.time_header, f.station_header, *f.table_headers])]
    parts = []
    for files in files_by_header(spark, path):
        raw = spark.read.options(**CSV).csv(files)
        missing = [h for h in names if h not in raw.columns]
        if missing:
            raise ValueError(f"{f.name} logger files lack required headers {missing}: {files[0]}")
        parts.append(raw.select(*columns, F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("line_no")))
    if not parts:
        raise FileNotFoundError(f"no {f.name} logger files under {path}")
    return reduce(DataFrame.union, parts)
