import pytest

from sensorlake.operators import reports as R
from sensorlake.plans import window_jobs


@pytest.fixture(scope="module")
def tables(spark, small_dir, tmp_path_factory):
    return window_jobs.replay_tables(spark, small_dir, str(tmp_path_factory.mktemp("tables")))


@pytest.mark.parametrize("spec", [*map(R.station_profile, ("air", "earth", "water")), *map(R.daily_profile, ("air", "earth", "water")),
                                  *map(R.daily_trend, ("temperature", "moisture", "light", "windDirection", "pm2dot5", "pm10", "CO"))],
                         ids=lambda s: f"{s.feed}-{s.by}-{s.outputs[0][1]}-{len(s.outputs)}")
def test_stored_tables_give_the_reports_of_the_log(spark, small_dir, tables, spec):
    stored = window_jobs.stored_report(spark, tables, spec).collect()
    direct = window_jobs.report(spark, small_dir, spec).collect()
    assert stored and len(stored) == len(direct)
    for a, b in zip(stored, direct):
        assert a[0] == b[0]
        assert list(a[1:]) == pytest.approx(list(b[1:]), rel=1e-9, nan_ok=True)
