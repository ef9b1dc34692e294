import pytest

from alphapanel.plans import factors, monthly
from tests.support import assert_matches_sql

KEY = ["ts_code", "month_end"]
CASES = [
    (monthly.monthly_quotes, monthly.MONTHLY_QUOTES_SQL, KEY),
    (monthly.monthly_daily_basic, monthly.MONTHLY_DAILY_BASIC_SQL, KEY),
    (monthly.monthly_fin_indicators, monthly.MONTHLY_FIN_INDICATORS_SQL, KEY),
    (monthly.monthly_income, monthly.MONTHLY_INCOME_SQL, KEY),
    (monthly.monthly_balance, monthly.MONTHLY_BALANCE_SQL, KEY),
    (monthly.monthly_aux_coverage, monthly.MONTHLY_AUX_COVERAGE_SQL, ["table_name", *KEY]),
    (monthly.point_in_time_fundamentals, monthly.POINT_IN_TIME_FUNDAMENTALS_SQL, KEY),
    (factors.monthly_panel, factors.MONTHLY_PANEL_SQL, KEY),
    (factors.value_factors, factors.VALUE_FACTORS_SQL, KEY),
    (factors.growth_factors, factors.GROWTH_FACTORS_SQL, KEY),
    (factors.financial_factors, factors.FINANCIAL_FACTORS_SQL, KEY),
    (factors.leverage_factors, factors.LEVERAGE_FACTORS_SQL, KEY),
    (factors.technical_factors, factors.TECHNICAL_FACTORS_SQL, KEY),
    (factors.return_labels, factors.RETURN_LABELS_SQL, KEY),
    (factors.fundamental_factors_row_fallback, factors.FUNDAMENTAL_ROW_FALLBACK_SQL, KEY),
    (factors.fundamental_factors_corrected, factors.FUNDAMENTAL_CORRECTED_SQL, KEY),
    (factors.adjusted_return_labels, factors.ADJUSTED_RETURN_LABELS_SQL, KEY),
    (factors.factor_panel, factors.FACTOR_PANEL_SQL, ["ts_code", "trade_date"]),
    (factors.factor_panel_by_index, factors.FACTOR_PANEL_BY_INDEX_SQL, ["index_code", "ts_code", "trade_date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql, key):
    input_dir = request.getfixturevalue(scale)
    n = assert_matches_sql(job(spark, input_dir), sql, input_dir, key)
    assert n > 0
