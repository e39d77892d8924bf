import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.feeds import AIR, EARTH, FEEDS, WATER
from sensorlake.functions.payload import encode_value
from sensorlake.functions.times import format_event_time
from sensorlake.operators import reports as R
from sensorlake.operators import windows as W
from sensorlake.sources.catalog import messages
from tests.helpers import rows_equal

T0 = dt.datetime(2023, 8, 1)


def at(h, m, s=0):
    return T0 + dt.timedelta(hours=h, minutes=m, seconds=s)


def message_log(spark, readings):
    """Build a message log from (feed, station, time, temperature) readings, other measures 1.0."""
    rows = []
    for i, (f, station, t, temp) in enumerate(readings):
        rows.append((f.topic, station, t, temp, i))
    df = spark.createDataFrame(rows, "topic string, station string, time timestamp, temp double, offset long")
    parts = []
    for f in (EARTH, AIR, WATER):
        sub = df.where(F.col("topic") == f.topic)
        measures = [(m, F.col("temp") if m == "temperature" else F.lit(1.0)) for m in f.measures]
        parts.append(sub.select("topic", "offset", F.encode("station", "UTF-8").alias("key"),
                                encode_value(format_event_time(F.col("time")), F.col("station"), measures).alias("value")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("key", "value", "topic", F.lit(0).alias("partition"), "offset",
                      F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


HAND_WORKED = [
    (EARTH, "E1", at(0, 1), 20.0), (EARTH, "E1", at(0, 4, 59), 0.0), (EARTH, "E1", at(0, 5), 30.0),
    (EARTH, "E1", at(0, 10), 40.0),
    (AIR, "A1", at(0, 2), 10.0), (AIR, "A1", at(0, 6), 40.0), (AIR, "A1", at(0, 11), 50.0),
    (AIR, "A2", at(0, 3), 20.0),
    (WATER, "W1", at(0, 0), 25.0), (WATER, "W1", at(0, 7), 28.0),
]


def test_hand_worked_pipeline(spark):
    log = message_log(spark, HAND_WORKED)
    fw = W.feed_windows(log)
    earth = {(r.start_time, r.station): r.temperature for r in W.one_feed(fw, EARTH).collect()}
    assert earth == {(at(0, 0), "E1"): 10.0, (at(0, 5), "E1"): 30.0, (at(0, 10), "E1"): 40.0}
    u = W.unified_from_windows(fw).collect()
    assert sorted((r.start_time, r.earth_station, r.air_station, r.water_station) for r in u) == [
        (at(0, 0), "E1", "A1", "W1"), (at(0, 0), "E1", "A2", "W1"), (at(0, 5), "E1", "A1", "W1")]
    assert all(r.end_time - r.start_time == dt.timedelta(minutes=5) for r in u)
    by_station = {}
    for f in (EARTH, AIR, WATER):
        for r in R.weighted_report(fw, R.station_profile(f.name)).collect():
            by_station[r[0]] = r.avg_temp
    assert by_station == pytest.approx({"E1": 50 / 3, "A1": 25.0, "A2": 20.0, "W1": 26.0})
    days = {f.name: R.weighted_report(fw, R.daily_profile(f.name)).collect()[0].avg_temp for f in (EARTH, AIR, WATER)}
    assert days == pytest.approx({"earth": 50 / 3, "air": 70 / 3, "water": 26.0})


def test_window_bounds_are_half_open(spark):
    log = message_log(spark, [(AIR, "A1", at(0, 4, 59), 1.0), (AIR, "A1", at(0, 5), 2.0)])
    starts = sorted(r.start_time for r in W.feed_window_avg(log, AIR).collect())
    assert starts == [at(0, 0), at(0, 5)]


def test_null_station_sorts_last_and_groups(spark):
    log = message_log(spark, [(EARTH, "E1", at(0, 1), 1.0), (AIR, None, at(0, 1), 3.0), (AIR, "A1", at(0, 2), 5.0),
                              (WATER, "W1", at(0, 1), 1.0)])
    rows = R.weighted_report(W.feed_windows(log), R.station_profile("air")).collect()
    assert [r.air_station for r in rows] == ["A1", None]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_weighted_reports_equal_direct_reports(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    fw = W.feed_windows(messages(spark, data_dir))
    unified = W.unified_from_windows(fw)
    specs = ([R.station_profile(f) for f in ("air", "water", "earth")] + [R.daily_profile(f) for f in ("air", "water", "earth")]
             + [R.daily_trend(m) for m in ("temperature", "moisture", "light", "windDirection", "pm2dot5", "pm10", "CO")])
    for spec in specs:
        direct = R.direct_report(unified, spec).collect()
        weighted = R.weighted_report(fw, spec).collect()
        assert [r[0] for r in direct] == [r[0] for r in weighted]
        rows_equal([r.asDict() for r in weighted], [r.asDict() for r in direct], [spec.key_name], tol=1e-9)


def test_unified_rows_are_the_product_of_station_counts(spark, odd_dir):
    fw = W.feed_windows(messages(spark, odd_dir))
    counts = W.station_counts(fw)
    total = counts.agg(F.sum("unified_rows")).first()[0]
    assert W.unified_from_windows(fw).count() == total
    per_day = W.unified_rows_per_day(counts).agg(F.sum("unified_rows")).first()[0]
    assert per_day == total
    pairs = W.join_earth_air(W.one_feed(fw, EARTH), W.one_feed(fw, AIR)).count()
    assert pairs == counts.agg(F.sum(F.col("earth_stations") * F.col("air_stations"))).first()[0]


def test_plans_have_no_python_udf_and_no_cartesian_product(spark, small_dir):
    fw = W.feed_windows(messages(spark, small_dir))
    for df in (W.unified_from_windows(fw), R.weighted_report(fw, R.daily_profile("air"))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_window_means_shuffle_once_after_a_partial_aggregate(spark, small_dir):
    from sensorlake.operators.decode import decode_keys
    log = messages(spark, small_dir)
    for df in (W.feed_window_avg(log, AIR), W.window_keys(log)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert "partial_" in plan or "HashAggregate(keys=[topic" in plan
    parsed = decode_keys(log)._jdf.queryExecution().optimizedPlan().toString()
    assert parsed.count("from_json(StructField") == 1


def test_hot_station_keeps_whole_results(spark):
    # Made-up log where one station sends a third of all readings.
    readings = []
    for i in range(300):
        readings.append((AIR, "HOT", at(0, i % 10, i % 60), float(i)))
    for s in range(20):
        for i in range(30):
            readings.append((AIR, f"A{s}", at(0, i % 10, i), 1.0))
    log = message_log(spark, readings)
    rows = {(r.start_time, r.station): r.temperature for r in W.feed_window_avg(log, AIR).collect()}
    hot = [v for (t, s), v in rows.items() if s == "HOT"]
    assert len(hot) == 2 and sum(1 for (t, s) in rows if s != "HOT") == 40
    first = [float(i) for i in range(300) if i % 10 < 5]
    assert rows[(at(0, 0), "HOT")] == pytest.approx(sum(first) / len(first))


@pytest.mark.parametrize("stations", [(30, 1, 20), (1, 25, 12), (6, 7, 8)])
def test_busy_window_is_split_without_losing_or_repeating_rows(spark, stations):
    log = message_log(spark, [(f, f"{f.name}{s}", at(0, 1), 1.0) for f, n in zip((EARTH, AIR, WATER), stations) for s in range(n)])
    parts = [W.one_feed(W.feed_windows(log), f) for f in (EARTH, AIR, WATER)]
    keys = lambda df: sorted((r.earth_station, r.air_station, r.water_station) for r in df.collect())
    split = keys(W.unify(*parts, part_rows=40))
    assert len(set(split)) == len(split) == stations[0] * stations[1] * stations[2]
    assert split == keys(W.unify(*parts))
    pairs = W.split_windows(*parts, part_rows=40)[2].select("_e", "_a").distinct().count()
    assert pairs >= 7


def test_joined_tables_get_tasks_for_the_rows_they_yield(spark):
    # Made-up log: a few rows that yield many.
    log = message_log(spark, [(f, f"{f.name}{s}", at(0, 1 + 5 * w), 1.0) for f in FEEDS for s in range(5) for w in range(8)])
    windows = W.stored_windows(log)
    parts = [W.one_feed(windows, f) for f in (EARTH, AIR, WATER)]
    assert W.unify(*parts, part_rows=50).rdd.getNumPartitions() == 8 * 5 ** 3 // 50
    assert W.join_earth_air(*parts[:2], part_rows=10).rdd.getNumPartitions() == 8 * 5 ** 2 // 10


def test_unified_table_scans_the_log_once(spark, odd_dir):
    plan = W.feed_windows(messages(spark, odd_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "FileScan" not in W.unified_from_log(messages(spark, odd_dir))._jdf.queryExecution().executedPlan().toString()
