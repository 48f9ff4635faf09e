"""Plan shape: no Python in the hot path, filters and columns reach the scan."""

import pytest

from stridekit.plans import catalog

PURE = [n for n in catalog() if not n.startswith(("load_", "stream_", "ingest_", "setup_",
                                                   "migrate_", "upsert_", "export_", "write_"))
        and not n.endswith(("_analysis", "_tables"))]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(catalog()[name](spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_behaviour_scan_is_pruned(spark, data_root):
    plan = _plan(catalog()["daily_traffic"](spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<id:bigint,user_id:bigint,action:string,create_time:timestamp_ntz>" in plan


@pytest.mark.parametrize("name", PURE)
def test_no_cartesian_product(spark, data_root, name):
    plan = _plan(catalog()[name](spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
