import pytest

from alphapanel.plans import reports
from tests.support import assert_matches_sql

CASES = [
    (reports.quote_quality_report, reports.QUOTE_QUALITY_REPORT_SQL, ["batch_id"]),
    (reports.data_coverage_report, reports.DATA_COVERAGE_REPORT_SQL, ["table_name", "ts_code"]),
    (reports.restatement_audit, reports.RESTATEMENT_AUDIT_SQL, ["table_name", "ts_code", "end_date"]),
    (reports.suspension_days_monthly, reports.SUSPENSION_DAYS_MONTHLY_SQL, ["ts_code", "month_end"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql, key):
    input_dir = request.getfixturevalue(scale)
    assert assert_matches_sql(job(spark, input_dir), sql, input_dir, key) > 0
