"""Window jobs against their reference SQL on the landed tables."""

import pytest

from tests.compare import frames_equal
from tests.conftest import data_dir, duck
from tickwise.plans import analytics as A
from tickwise.plans import reference_sql as R

CASES = [
    ("symbol_window_summary", A.symbol_window_summary, R.SYMBOL_WINDOW_SUMMARY, ["symbol", "timestamp"]),
    ("window_metrics", A.window_metrics_frame, R.WINDOW_METRICS, ["symbol", "window_start"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, key, scale):
    folder = data_dir(scale)
    got = job(spark, folder).toPandas()
    expected = duck(folder).execute(sql).fetchdf()
    frames_equal(got, expected[list(got.columns)], key)
