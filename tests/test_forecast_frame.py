"""The forecasting frame, its split, flag encoding and correlations."""

import pytest

from streetflow.plans import forecast
from tests.oracle import assert_matches

CASES = [
    ("run_density_forecast_frame", forecast.DENSITY_FORECAST_FRAME_SQL),
    ("run_chronological_split", forecast.CHRONOLOGICAL_SPLIT_SQL),
    ("run_one_hot_flags", forecast.ONE_HOT_FLAGS_SQL),
    ("run_feature_correlation", forecast.FEATURE_CORRELATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_frame_queries_match_sql(spark, small_dir, name, sql):
    assert_matches(getattr(forecast, name)(spark, small_dir), sql, small_dir, rel=1e-7, abs_tol=1e-9)


def test_correlation_is_symmetric_with_unit_diagonal(spark, small_dir):
    rows = {(r.col_a, r.col_b): r.corr for r in forecast.run_feature_correlation(spark, small_dir).collect()}
    for (a, b), v in rows.items():
        assert v == pytest.approx(rows[(b, a)]) if v is not None else rows[(b, a)] is None
        if a == b and v is not None:
            assert v == 1.0
