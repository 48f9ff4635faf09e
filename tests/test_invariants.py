"""Laws the queries promise, checked on the sample data."""

import pytest
from pyspark.sql import functions as F

from stridekit.plans import catalog
from stridekit.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_attribution_shares_sum_to_one(spark, root):
    for name in ("last_click_attribution", "time_decay_attribution"):
        assert _sum(catalog()[name](spark, root), "credit_share") == pytest.approx(1.0)
    cmp = catalog()["attribution_comparison"](spark, root)
    assert _sum(cmp, "last_click_share") == pytest.approx(1.0)
    assert _sum(cmp, "time_decay_share") == pytest.approx(1.0)


def test_budgets_sum_to_total_spend(spark, root):
    alloc = catalog()["reallocate_budget"](spark, root)
    assert _sum(alloc, "budget") == _sum(alloc, "current_spend")
    assert _sum(alloc, "weight") == pytest.approx(1.0)


def test_segments_partition_their_population(spark, root):
    for name in ("rfmg_segments", "rfmg_ntile_segments"):
        segs = catalog()[name](spark, root)
        wide = catalog()["user_wide_table"](spark, root)
        assert segs.count() == wide.where("frequency >= 1").count()
        assert segs.where(F.col("segment").isNull()).count() == 0
    prof = catalog()["segment_profile"](spark, root)
    assert _sum(prof, "user_share") == pytest.approx(1.0)
    assert _sum(prof, "gmv_share") == pytest.approx(1.0)


def test_funnels_never_rise(spark, root):
    rows = catalog()["chained_funnel"](spark, root).orderBy("step_no").collect()
    for a, b in zip(rows, rows[1:]):
        assert b.reached_unordered <= a.reached_unordered
        assert b.reached_ordered <= a.reached_ordered
    assert all(r.reached_ordered <= r.reached_unordered for r in rows)


def test_shares_sum_to_one_per_bucket(spark, root):
    mix = catalog()["status_mix_by_age"](spark, root)
    for r in mix.groupBy("bucket").agg(F.sum("share").alias("s")).collect():
        assert r.s == pytest.approx(1.0)
    assert _sum(catalog()["hourly_activity"](spark, root), "share") == pytest.approx(1.0)
    assert _sum(catalog()["platform_mix"](spark, root), "unit_share") == pytest.approx(1.0)


def test_surrogate_ids_are_dense(spark, root):
    ids = catalog()["assign_surrogate_ids"](spark, root)
    n = Tables(spark, root).user_behavior.select("id").distinct().count()
    agg = ids.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq"), F.count("*")).first()
    assert tuple(agg) == (1, n, n, n)


def test_z_squared_equals_chi_square(spark, root):
    chi = catalog()["promotion_chi_square"](spark, root).first()
    z = catalog()["promotion_ztest"](spark, root).first()
    assert z.z ** 2 == pytest.approx(chi.chi2, rel=1e-9)
    assert z.p_value == pytest.approx(chi.p_value, rel=1e-9)
