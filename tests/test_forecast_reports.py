"""The per-key forecast against its reference SQL, and a brute-force least-squares check of the closed form."""

import numpy as np

from compare import assert_same
from millrace.operators.forecast import seasonal_trend_fit
from millrace.plans import fiscal


def test_forecast_by_state_matches_reference_sql(spark, sf001, duck001):
    assert_same(fiscal.run_revenue_forecast_by_key(spark, sf001), duck001, fiscal.REVENUE_FORECAST_BY_STATE_SQL)


def test_closed_form_equals_least_squares(spark):
    rng = np.random.default_rng(3)
    rows, expected = [], {}
    for key in ("a", "b"):
        ts = sorted(rng.choice(60, size=40, replace=False).tolist())
        ys = [float(100 + 3 * t + 20 * ((t % 12) == 5) + rng.normal(0, 5)) for t in ts]
        rows += [(key, int(t), int(t % 12) + 1, y) for t, y in zip(ts, ys)]
        x = np.column_stack([np.ones(len(ts)), ts] + [[1.0 if t % 12 == m else 0.0 for t in ts] for m in range(1, 12)])
        beta, *_ = np.linalg.lstsq(x, np.array(ys), rcond=None)
        target = np.array([1.0, 60] + [1.0 if 60 % 12 == m else 0.0 for m in range(1, 12)])
        resid = np.array(ys) - x @ beta
        expected[key] = (float(target @ beta), float(np.std(resid, ddof=1)))
    series = spark.createDataFrame(rows, "key string, t int, m int, y double")
    targets = spark.createDataFrame([(k, 60, 1) for k in expected], "key string, target_t int, target_m int")
    got = {r["key"]: (r["forecast"], r["residual_sd"]) for r in seasonal_trend_fit(series, targets).collect()}
    for key, (fc, sd) in expected.items():
        assert abs(got[key][0] - fc) < 1e-6
        assert abs(got[key][1] - sd) < 1e-6
