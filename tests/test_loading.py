"""Loads report consistent counts and write what they report."""

from pyspark.sql import functions as F

from stridekit.operators.cleaning import current_orders
from stridekit.plans import loading
from stridekit.sources.tables import Tables


def test_store_operations_counts(spark, data_root):
    rows = {r.table_name: r for r in
            loading.load_store_operations(spark, f"{data_root}/odd").collect()}
    for r in rows.values():
        assert r.rows_written + r.rows_rejected <= r.rows_read
    orders = Tables(spark, f"{data_root}/odd").shop_orders
    assert rows["shop_orders"].rows_written == current_orders(orders).count()


def test_customer_tables_fill_defaults(spark, data_root):
    rows = {r.table_name: r for r in
            loading.load_customer_tables(spark, f"{data_root}/odd").collect()}
    lines = Tables(spark, f"{data_root}/odd").order_lines
    assert rows["order_lines"].values_defaulted == lines.where(F.col("quantity").isNull()).count()
    for r in rows.values():
        assert r.rows_written == r.rows_read - r.rows_rejected


def test_migrate_copies_every_row(spark, data_root):
    out = loading.migrate_tables(spark, f"{data_root}/sf0.001",
                                 rename_map={"shop_orders": "orders_p2"}).collect()
    t = Tables(spark, f"{data_root}/sf0.001")
    for r in out:
        assert r.status == "copied"
        assert r.rows_copied == t[r.table_name].count()
    assert {r.target_name for r in out if r.table_name == "shop_orders"} == {"orders_p2"}


def test_upsert_equals_latest_state(spark, data_root):
    feed = Tables(spark, f"{data_root}/odd").shop_orders
    got = loading.upsert_order_state(spark, f"{data_root}/odd", batches=3)
    want = current_orders(feed).select(*feed.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
