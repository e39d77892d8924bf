import collections
import math

import pyarrow.parquet as pq

from sensorlake.feeds import FEEDS
from sensorlake.operators.decode import decode_feeds
from sensorlake.operators.windows import feed_windows
from sensorlake.plans import message_jobs as M
from sensorlake.sources.catalog import messages
from tests.helpers import decode_value, same


def _log(data_dir):
    return pq.read_table(f"{data_dir}/feed_messages.parquet").to_pandas()


def test_decoding_matches_python_json(spark, odd_dir):
    log = _log(odd_dir)
    got = {(r.topic, r.partition, r.offset): r.asDict()
           for r in decode_feeds(messages(spark, odd_dir), keep_log_position=True).drop("value").collect()}
    assert len(got) == len(log)
    spec = {f.topic: f for f in FEEDS}
    for r in log.itertuples():
        exp = decode_value(r.value if r.value is not None else b"", spec[r.topic].measures)
        g = got[(r.topic, r.partition, r.offset)]
        for k in ["station", "time", *spec[r.topic].measures, "timestamp", "bad_json"]:
            assert same(g[k], exp[k]), (r.topic, r.offset, k, g[k], exp[k])


def test_quarantine_is_what_falls_in_no_window(spark, odd_dir):
    q = M.message_quarantine(spark, odd_dir).collect()
    log = _log(odd_dir)
    spec = {f.topic: f for f in FEEDS}
    expected = {}
    for r in log.itertuples():
        d = decode_value(r.value if r.value is not None else b"", spec[r.topic].measures)
        if d["bad_json"]:
            expected[(r.topic, r.partition, r.offset)] = "bad_json"
        elif d["timestamp"] is None:
            expected[(r.topic, r.partition, r.offset)] = "bad_time"
    assert {(r.topic, r.partition, r.offset): r.reason for r in q} == expected
    windowed = decode_feeds(messages(spark, odd_dir)).where("timestamp is not null").count()
    assert windowed + len(q) == len(log)


def test_duplicates_offsets_and_lateness_match_pandas(spark, odd_dir):
    log = _log(odd_dir)
    log["k"] = log.key.map(lambda b: b"\0null" if b is None else b)
    log["v"] = log.value.map(lambda b: b"\0null" if b is None else b)
    g = log.groupby(["topic", "partition", "k", "v"])["offset"].agg(["min", "max", "count"]).reset_index()
    expected = {(r.topic, r.partition, r["min"]): (r["max"], r["count"]) for _, r in g[g["count"] >= 2].iterrows()}
    got = {(r.topic, r.partition, r.first_offset): (r.last_offset, r.copies) for r in M.duplicate_messages(spark, odd_dir).collect()}
    assert got == expected
    ranges = {(r.topic, r.partition): (r.min_offset, r.max_offset, r.records) for r in M.topic_offset_ranges(spark, odd_dir).collect()}
    g = log.groupby(["topic", "partition"])["offset"].agg(["min", "max", "count"])
    assert ranges == {k: tuple(v) for k, v in zip(g.index, g.values.tolist())}


def test_lateness_counts(spark, odd_dir):
    log = _log(odd_dir)
    spec = {f.topic: f for f in FEEDS}
    acc = collections.defaultdict(lambda: [0, 0, 0, None])
    for r in log.itertuples():
        d = decode_value(r.value if r.value is not None else b"", spec[r.topic].measures)
        if d["timestamp"] is None:
            continue
        arrival = r.timestamp.tz_convert(None).to_pydatetime()
        lag = (arrival - d["timestamp"]).total_seconds()
        a = acc[(r.topic, d["station"])]
        a[0] += 1
        a[1] += lag > 600
        a[2] += -lag > 60
        a[3] = lag if a[3] is None else max(a[3], lag)
    got = {(r.topic, r.station): (r.readings, r.late, r.future, r.max_lateness_seconds)
           for r in M.late_readings_by_station(spark, odd_dir).collect()}
    assert got == {k: (a, b, c, math.floor(d)) for k, (a, b, c, d) in acc.items()}


def test_payload_fields_and_inspect(spark, small_dir):
    fields = {(r.topic, r.field): (r.messages, r.expected) for r in M.payload_field_counts(spark, small_dir).collect()}
    assert fields[("air", "pm2dot5")][1] is True
    assert all(v[1] is False for (t, f), v in fields.items() if f in ("fw", "note"))
    rows = M.topic_inspect(spark, small_dir).collect()
    assert len(rows) == len(_log(small_dir))
    assert all(r.key is None or r.key != "" for r in rows)


def test_sketches_within_bounds(spark, odd_dir):
    d = decode_feeds(messages(spark, odd_dir)).where("timestamp is not null").toPandas()
    d["day"] = d.timestamp.dt.date
    exact = d[d.station.notna()].groupby(["topic", "day"]).station.nunique()
    for r in M.approx_distinct_stations_by_day(spark, odd_dir).collect():
        assert abs(r.stations - exact[(r.topic, r.day)]) <= 0.1 * exact[(r.topic, r.day)]
    air = d[(d.topic == "air") & d.pm2dot5.notna() & ~d.pm2dot5.isna()]
    for r in M.approx_pm2dot5_quantiles_by_day(spark, odd_dir).collect():
        vals = air[air.day == r.day].pm2dot5.dropna()
        n = len(vals)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in set(vals)
            assert (vals <= v).sum() >= (q - 0.01) * n and (vals < v).sum() <= (q + 0.01) * n


def test_window_means_match_pandas(spark, odd_dir):
    import numpy as np
    d = decode_feeds(messages(spark, odd_dir)).where("timestamp is not null").toPandas()
    d["start"] = d.timestamp.dt.floor("5min")
    got = {(r.topic, r.start_time, r.station): r for r in feed_windows(messages(spark, odd_dir)).collect()}
    n = 0
    for (topic, start, station), grp in d.groupby(["topic", "start", "station"], dropna=False):
        spec = [f for f in FEEDS if f.topic == topic][0]
        r = got[(topic, start.to_pydatetime(), None if station is None or (isinstance(station, float) and np.isnan(station)) else station)]
        for m in spec.measures:
            col = grp[m]
            exp = None if col.isna().all() and not any(isinstance(x, float) and np.isnan(x) for x in col if x is not None) else col.mean()
            if r[m] is not None and math.isnan(r[m]):
                continue
            assert same(r[m], exp if exp is None or not math.isnan(exp) else None, 1e-9) or same(r[m], exp, 1e-9)
        n += 1
    assert n == len(got)
