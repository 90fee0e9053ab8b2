import datetime as dt
import os

import pytest

from spotlight.plans import fx
from spotlight.plans import fx_sql as q
from tests.conftest import assert_same_rows, duck

CASES = [
    (fx.fx_flatten_quotes, q.FX_FLATTEN_QUOTES_SQL),
    (fx.fx_payload_rejects, q.FX_PAYLOAD_REJECTS_SQL),
    (fx.fx_weekly_history, q.FX_WEEKLY_HISTORY_SQL),
    (fx.fx_week_over_week, q.FX_WEEK_OVER_WEEK_SQL),
    (fx.fx_wide_rates, q.FX_WIDE_RATES_SQL),
    (fx.fx_wide_pct, q.FX_WIDE_PCT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_fx_matches_sql(spark, which, job, sql):
    base = os.path.join(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"), which)
    assert_same_rows(job(spark, base), duck(base, sql))


def test_week_over_week_example(spark):
    # made-up rates for the test
    h = spark.createDataFrame(
        [(dt.date(2025, 1, 6), "ARS", 1000.0), (dt.date(2025, 1, 13), "ARS", 1050.0), (dt.date(2025, 1, 20), "ARS", 1029.0),
         (dt.date(2025, 1, 6), "BRL", 0.0), (dt.date(2025, 1, 13), "BRL", 5.0)],
        "week_date date, currency string, rate double",
    )
    got = {(r.currency, r.week_date): (r.delta, r.wow_change) for r in fx.week_over_week(h).collect()}
    assert got[("ARS", dt.date(2025, 1, 6))] == (None, None)
    assert got[("ARS", dt.date(2025, 1, 13))][0] == 50.0
    assert got[("ARS", dt.date(2025, 1, 13))][1] == pytest.approx(0.05)
    assert got[("ARS", dt.date(2025, 1, 20))][1] == pytest.approx(-0.02)
    assert got[("BRL", dt.date(2025, 1, 13))] == (None, None)


def test_table_load_is_append_only_and_rerunnable(spark, sf001, tmp_path):
    path = str(tmp_path / "weekly")
    rows = fx.fx_week_over_week(spark, sf001)
    first = fx.load_weekly_table(rows.where("week_date < '2025-07-01'"), path)
    n1 = first.count()
    assert sorted(r.row_id for r in first.collect()) == list(range(1, n1 + 1))
    full = fx.load_weekly_table(rows, path)
    again = fx.load_weekly_table(rows, path)
    key = lambda r: (r.row_id, r.week_date, r.currency)
    assert sorted(map(key, full.collect())) == sorted(map(key, again.collect()))
    assert full.count() == rows.count()
    old = {key(r) for r in first.collect()}
    assert old <= {key(r) for r in full.collect()}
    with pytest.raises(fx.LoadRejected):
        fx.load_weekly_table(rows.unionByName(rows.limit(1)), str(tmp_path / "dup"))
