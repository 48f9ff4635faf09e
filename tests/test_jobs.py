"""Write-style jobs: exact round trips and indexes that match what was written."""

import csv
import glob

from pyspark.sql import functions as F

from stridekit.plans import catalog, loading, studies
from stridekit.sources.tables import Tables


def test_clustered_events_round_trip(spark, data_root):
    root = f"{data_root}/odd"
    back = catalog()["write_clustered_events"](spark, root)
    src = Tables(spark, root).user_behavior.withColumn("event_date", F.to_date("create_time"))
    assert back.count() == src.count()
    assert back.exceptAll(src.select(*back.columns)).count() == 0
    assert src.select(*back.columns).exceptAll(back).count() == 0


def test_setup_tags_every_subject(spark, data_root):
    rows = loading.setup_all_subjects(spark, f"{data_root}/sf0.001").collect()
    got = {(r.subject, r.table_name) for r in rows}
    assert got == {("operations", "user_behavior"), ("operations", "shop_orders"),
                   ("customers", "shop_users"), ("customers", "order_lines"),
                   ("customers", "products"), ("customers", "user_activities"),
                   ("advertising", "ad_campaigns"), ("advertising", "attribution_data"),
                   ("products", "products"), ("products", "sales_data"),
                   ("products", "inventory_data")}
    for r in rows:
        assert (r.values_defaulted is None) == (r.subject != "customers")


def test_study_index_matches_its_queries(spark, data_root):
    root = f"{data_root}/sf0.001"
    index = {r.table_name: r for r in studies.operations_analysis(spark, root).collect()}
    for name in ("daily_traffic", "conversion_funnel", "rfm_segments"):
        assert index[name].rows == catalog()[name](spark, root).count()
        assert spark.read.parquet(index[name].location).count() == index[name].rows


def test_export_writes_readable_csv(spark, data_root):
    root = f"{data_root}/sf0.001"
    index = {r.table_name: r for r in studies.export_bi_datasets(spark, root).collect()}
    assert {n.split("__")[0] for n in index} == {"operations", "customers", "advertising",
                                                 "products", "cockpit"}
    kpis = index["cockpit__kpi_cockpit"]
    lines = []
    for path in sorted(glob.glob(f"{kpis.location}/part-*.csv")):
        with open(path, encoding="utf-8") as fh:
            lines.extend(list(csv.DictReader(fh)))
    assert kpis.rows == len(lines) == 6
    want = {r.kpi: r.value for r in catalog()["kpi_cockpit"](spark, root).collect()}
    for row in lines:
        assert abs(float(row["value"]) - want[row["kpi"]]) <= 1e-9 * max(1.0, abs(want[row["kpi"]]))
