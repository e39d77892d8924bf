import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.feeds import WATER
from sensorlake.functions.payload import encode_value, payload_map
from sensorlake.functions.times import format_event_time, parse_event_time, parse_logger_time
from sensorlake.operators.decode import decode_feed, decode_feeds
from tests.helpers import decode_value, logger_time


def test_logger_times(spark):
    values = ["01/08/2023 00:00:05", "1/8/2023 0:0:5", "01/08/2023  00:00:05", "31/02/2023 00:00:00",
              "31/04/2024 10:00:00", "01/08/2023 00:00", "01/08/23 00:00:05", "01/08/2023 24:00:00",
              "01/08/2023 10:61:00", "01/08/2023 10:00:60", " 01/08/2023 00:00:05", "", None,
              "2023-08-01T00:00:05", "29/02/2024 23:59:59", "01/08/2023\t00:00:05", "01/08/2023 00:00:05 "]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    for r in df.select("t", parse_logger_time(F.col("t")).alias("ts")).collect():
        assert r.ts == logger_time(r.t), r.t
    assert logger_time("1/8/2023 0:0:5") == dt.datetime(2023, 8, 1, 0, 0, 5)


def test_event_time_rejects_fractions_zones_and_blanks(spark):
    values = ["2024-05-01T05:52:07", "2024-05-01T05:52:07.5", "", " 2024-05-01T05:52:07",
              "2024-05-01T05:52:07Z", "2024-5-1T05:52:07", "2024-02-30T00:00:00", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_event_time(F.col("t")).alias("ts")).collect()}
    assert got["2024-05-01T05:52:07"] == dt.datetime(2024, 5, 1, 5, 52, 7)
    assert all(v is None for k, v in got.items() if k != "2024-05-01T05:52:07")


# Made-up message values covering each decoding rule.
ODD_VALUES = [
    b'{"station": "W1", "pH": 7.0}{"station": "W2"}',
    b'{"station": "W1", "pH": 7.0},{"station": "W2"}',
    b'{"station": "W1", "pH": 7.0} junk }',
    b"{'station': 'W1', 'pH': 7.0}",
    b'{"x": {"pH": "a"}, "time": "2024-05-01T00:00:05", "station": "W1", "pH": NaN}',
    b'{"time": "2024-05-01T00:00:05", "station": "W}1}", "note": "}{", "pH": 7.0} \n',
    b'{"time": "2024-05-01T00:00:05", "station": "W1", "pH": 7.25, "DO": 0.0, "temperature": 28.5, "salinity": 0.5}',
    b'{"time": "2024-05-01T00:00:05", "station": "W1", "pH": "7.25", "DO": NaN, "temperature": Infinity}',
    b'{"time": "2024-05-01T00:00:05", "station": "W1", "pH": "NaN", "DO": "-Infinity", "temperature": null}',
    b'{"time": "2024-05-01T00:00:05", "station": "W1", "PH": 7.0, "do": 1.0, "fw": "1.2", "note": "x"}',
    b'{"time": "2024-05-01T00:00:05.250", "station": "", "pH": 7.0}',
    b'{"time": "2024-05-01T00:00:05", "station": "W1", "pH": 7.0',
    b'[{"station": "W1"}]',
    b'null',
    b'',
    b'{"time": "", "station": null, "pH": true, "DO": [1], "temperature": {"a": 1}, "salinity": -1e999}',
    b'{"station": "W2", "pH": 1, "pH": 2}',
    b'{"note": "\\"pH\\": \\"NaN\\"", "pH": NaN, "time": "2024-05-01T00:00:05", "station": "W3"}',
    b'{"time": "2024-05-01T00:00:05", "station": "W4", "pH": 1} trailing',
    b'{"time": "2024-05-01T00:00:05", "station": "W5", "pH": 2}\n',
]


def test_decoding_rules(spark):
    log = spark.createDataFrame([(WATER.topic, v, 0, i) for i, v in enumerate(ODD_VALUES)],
                                "topic string, value binary, partition int, offset long")
    log = log.withColumn("timestamp", F.current_timestamp())
    rows = {r.offset: r for r in decode_feeds(log, (WATER,), keep_log_position=True).collect()}
    assert len(rows) == len(ODD_VALUES)
    for i, v in enumerate(ODD_VALUES):
        exp = decode_value(v, WATER.measures)
        r = rows[i]
        for k, e in exp.items():
            g = getattr(r, k)
            if isinstance(e, float) and math.isnan(e):
                assert g is not None and math.isnan(g), (v, k, g)
            else:
                assert g == e, (v, k, g, e)


def test_payload_map_keeps_case_and_json_text(spark):
    df = spark.createDataFrame([(ODD_VALUES[7],), (ODD_VALUES[9],), (ODD_VALUES[11],)], "value binary")
    maps = [r.m for r in df.select(payload_map(F.col("value").cast("string")).alias("m")).collect()]
    assert maps[0]["pH"] == "7.25" and maps[0]["DO"] == "NaN" and maps[0]["temperature"] == "Infinity"
    assert "PH" in maps[1] and "do" in maps[1]
    assert maps[2] is None


finite = st.floats(allow_nan=True, allow_infinity=True, width=64)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=8), st.lists(finite, min_size=4, max_size=4)), min_size=1, max_size=5))
def test_encoding_then_decoding_returns_the_readings(spark, readings):
    ts = dt.datetime(2024, 5, 1, 12, 0, 7)
    rows = [(ts, s, *vals) for s, vals in readings]
    schema = "time timestamp, station string, " + ", ".join(f"{m} double" for m in WATER.measures)
    df = spark.createDataFrame(rows, schema)
    enc = df.select(F.lit("water").alias("topic"),
                    encode_value(format_event_time(F.col("time")), F.col("station"),
                                 [(m, F.col(m)) for m in WATER.measures]).alias("value"))
    back = decode_feed(enc, WATER).collect()
    assert len(back) == len(rows)
    got = [(r.timestamp, r.station, *[r[m] for m in WATER.measures]) for r in back]
    for w, g in zip(sorted(rows, key=repr), sorted(got, key=repr)):
        assert w[0] == g[0] and w[1] == g[1]
        for a, b in zip(w[2:], g[2:]):
            assert (math.isnan(a) and math.isnan(b)) or a == b


def test_light_decoding_flags_the_same_bad_values(spark):
    from sensorlake.operators.decode import decode_keys
    log = spark.createDataFrame([(WATER.topic, v, 0, i) for i, v in enumerate(ODD_VALUES)],
                                "topic string, value binary, partition int, offset long")
    log = log.withColumn("timestamp", F.current_timestamp())
    rows = {r.offset: r for r in decode_keys(log, (WATER,), keep_log_position=True).collect()}
    for i, v in enumerate(ODD_VALUES):
        exp = decode_value(v, WATER.measures)
        assert (rows[i].bad_json, rows[i].station, rows[i].timestamp) == (exp["bad_json"], exp["station"], exp["timestamp"]), v
