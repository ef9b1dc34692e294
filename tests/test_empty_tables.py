"""Jobs over a landing folder whose tables hold no rows yet."""

import pytest

from alphapanel.plans import  modelling, monthly
from alphapanel.sources.raw import RAW_SCHEMAS
from alphapanel.streaming import quotes


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("nothing")
    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


def test_reports_with_fixed_rows(spark, nothing):
    calendar = modelling.month_end_calendar(spark, nothing).collect()
    assert len(calendar) == 32 and all(r.last_trade_date is None for r in calendar)
    assert {r.n for r in modelling.factor_profile(spark, nothing).collect()} == {0}
    assert modelling.rolling_factor_profile(spark, nothing).count() == 0
