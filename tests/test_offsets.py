import datetime as dt

from pyspark.sql import functions as F

from sensorlake.feeds import FEEDS, union_measures
from sensorlake.operators.offsets import sensor_offsets

START = dt.datetime(2024, 5, 1)


def windows(spark, rows, shift=0.0):
    """Window means of one measure, temperature, from (topic, window, station, mean)."""
    made = [(topic, START + dt.timedelta(minutes=5 * k), station, None if v is None else v + shift) for topic, k, station, v in rows]
    df = spark.createDataFrame(made, "topic string, start_time timestamp, station string, temperature double")
    return df.select("*", *[F.lit(None).cast("double").alias(m) for m in union_measures(FEEDS) if m != "temperature"])


def test_offset_is_the_distance_from_the_other_stations(spark):
    rows = [("air", k, s, 20.0 + k + d) for k in range(4) for s, d in (("a", 0.0), ("b", 0.5), ("c", -3.0 - k))]
    rows += [("air", 0, "", 99.0), ("air", 0, None, 99.0), ("air", 1, "d", float("nan")), ("air", 2, "d", float("inf")), ("air", 3, "d", None)]
    rows += [("earth", 0, "a", 1.0), ("earth", 0, "b", 9.0)]  # two stations say nothing about what is usual
    for shift in (0.0, 7.0):
        found = {r.station: (r.topic, r.day, r.measure, r.windows, r.offset, r.typical) for r in sensor_offsets(windows(spark, rows, shift)).collect()}
        same = ("air", START.date(), "temperature", 4)
        assert found == {"a": (*same, 0.0, 0.5), "b": (*same, 0.5, 0.5), "c": (*same, -4.5, 0.5)}


def test_no_windows_give_no_offsets(spark):
    assert sensor_offsets(windows(spark, [])).count() == 0
