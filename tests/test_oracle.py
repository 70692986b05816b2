"""Rate queries compared with DuckDB SQL over the input tables at two scales."""

import os

import pytest

from ratelab import queries as q
from ratelab.plans import rates_sql as S
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    ("monthly_mean", S.MONTHLY_MEAN_SQL),
    ("month_align", S.MONTH_ALIGN_SQL),
    ("month_join", S.MONTH_JOIN_SQL),
    ("fisher_rate", S.FISHER_RATE_SQL),
    ("real_rate_by_series", S.REAL_RATE_BY_SERIES_SQL),
    ("real_rate_calendar_window", S.REAL_RATE_CALENDAR_WINDOW_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("name,sql", CASES)
def test_rate_queries_match_sql(spark, data_root, scale, name, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(getattr(q, name)(spark, data_dir), duckdb_result(data_dir, sql))
