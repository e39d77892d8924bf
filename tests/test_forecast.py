import datetime as dt
import random

from sensorlake.operators.forecast import forecast


def test_forecast_beats_persistence_on_held_out_windows(spark):
    # Made-up window means: each station follows y[t] = a + b * y[t-1] + noise.
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 5, 1)
    rows = []
    params = {"S1": (10.0, 0.5), "S2": (4.0, 0.8), "S3": (30.0, 0.2)}
    for station, (a, b) in params.items():
        y = a / (1 - b)
        for i in range(400):
            if i % 97 == 50:
                continue  # an outage: the pair across it is not adjacent
            y = a + b * y + rnd.gauss(0, 1.0)
            rows.append((t0 + dt.timedelta(minutes=5 * i), station, y))
    rows.append((t0, "S4", float("nan")))
    rows.append((t0 + dt.timedelta(minutes=5), "S4", 3.0))
    rows += [(start, None, y) for start, station, y in rows if station == "S1"]
    df = spark.createDataFrame(rows, "start_time timestamp, station string, pm2dot5 double")
    out = {r.station: r for r in forecast(df, "pm2dot5").collect()}
    assert set(out) == {"S1", "S2", "S3", "S4", None}
    for station, (a, b) in params.items():
        r = out[station]
        assert abs(r.slope - b) < 0.15 and r.holdout_pairs > 50 and r.train_pairs > 200
        assert r.holdout_mae < r.persistence_mae
        assert r.forecast_start_time == r.last_start_time + dt.timedelta(minutes=5)
    assert out["S4"].train_pairs == 0 and out["S4"].forecast is None
    assert out[None][1:] == out["S1"][1:]
