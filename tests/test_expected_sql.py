"""Every job with an expected-result SQL statement gives the same rows in DuckDB."""

import pytest

from stridekit.plans import catalog, expected_sql
from tests.oracle import assert_same

WITH_SQL = sorted(name for name in catalog() if expected_sql(name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_expected_sql(spark, data_root, name, scale):
    root = f"{data_root}/{scale}"
    job = catalog()[name]
    assert_same(job(spark, root), root, expected_sql(name))
