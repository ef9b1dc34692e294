import pytest

from alphapanel.plans import modelling
from tests.support import assert_matches_sql

CASES = [
    (modelling.trim_warmup, modelling.TRIM_WARMUP_SQL, ["ts_code", "trade_date"]),
    (modelling.impute_factor_means, modelling.IMPUTE_FACTOR_MEANS_SQL, ["ts_code", "trade_date"]),
    (modelling.standardize_factors, modelling.STANDARDIZE_FACTORS_SQL, ["ts_code", "trade_date"]),
    (modelling.model_matrix, modelling.MODEL_MATRIX_SQL, ["ts_code", "trade_date"]),
    (modelling.walk_forward_folds, modelling.WALK_FORWARD_FOLDS_SQL, ["fold"]),
    (modelling.fold_model_matrix, modelling.FOLD_MODEL_MATRIX_SQL, ["fold", "ts_code", "trade_date"]),
    (modelling.forecast_accuracy, modelling.FORECAST_ACCURACY_SQL, ["fold"]),
    (modelling.factor_profile, modelling.FACTOR_PROFILE_SQL, ["column"]),
    (modelling.snap_symbol_calendar, modelling.SNAP_SYMBOL_CALENDAR_SQL, ["ts_code", "trade_date"]),
    (modelling.factor_ic_report, modelling.FACTOR_IC_REPORT_SQL, ["trade_date", "factor"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql, key):
    input_dir = request.getfixturevalue(scale)
    n = assert_matches_sql(job(spark, input_dir), sql, input_dir, key, rel=1e-8)
    assert n > 0
