"""Setup jobs: load each subject's feeds into typed, validated tables, copy
tables between namespaces, and merge the order status feed into order state.

Every run writes into a new folder of its own under ``out_root`` (default:
the session's checkpoint folder) and reports one row per written table. The
row counts come from reading back what was written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stridekit.operators import customers as cust
from stridekit.operators import loading as rules
from stridekit.operators import marketing
from stridekit.operators import operations as ops
from stridekit.operators import products as prod
from stridekit.session import run_folder
from stridekit.sources.sinks import counted, replace_table, replace_table_counted
from stridekit.sources.tables import read_table, scan_table, table_path, table_row_counts

log = logging.getLogger(__name__)

REPORT = "table_name string, rows_read bigint, rows_rejected bigint, rows_written bigint"
REPORT_DEFAULTS = REPORT + ", values_defaulted bigint"
TABLES = ("user_behavior", "shop_orders", "order_lines", "shop_users", "products",
          "user_activities", "ad_campaigns", "attribution_data", "sales_data", "inventory_data")


def _load(spark: SparkSession, raw: DataFrame, table: str, folder: str, namespace: str,
          clean=None, defaults: bool = False) -> tuple:
    """Quarantine invalid rows, clean and write one table; return its counts.

    Rows read, rejected and written are counted by the write jobs themselves.
    """
    raw, read_obs = counted(raw)
    valid, bad = rules.split_valid(raw, rules.rules_for(table))
    rejected = replace_table_counted(bad, f"{folder}/_quarantine", table)[1]
    read = int(read_obs.get["rows"])
    obs = None
    if defaults:
        counter = rules.fill_defaults(valid, table)[1]
        if counter is not None:
            obs = Observation()
            valid = valid.observe(obs, counter.alias("n"))
        valid = rules.fill_defaults(valid, table)[0]
    out = clean(valid) if clean else valid
    written = replace_table_counted(out, folder, table, namespace)[1]
    if not defaults:
        return table, read, rejected, written
    return table, read, rejected, written, int(obs.get["n"]) if obs is not None else 0


def _report(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def _summary(spark: SparkSession, folder: str, name: str, df: DataFrame) -> None:
    """Write and log a one-row summary next to the loaded tables."""
    written = replace_table(df, folder, f"_summary_{name}")
    log.info("%s: %s", name, spark.read.parquet(written).first().asDict())


def load_store_operations(spark: SparkSession, root: str, out_root: str | None = None,
                          namespace: str = "store_operations") -> DataFrame:
    """Load behaviour and order feeds: normalise actions, quarantine invalid rows,
    keep one row per event id and each order's latest state."""
    folder = run_folder(spark, "load_store_operations", out_root)
    ev = read_table(spark, root, "user_behavior")
    od = read_table(spark, root, "shop_orders")
    rows = [_load(spark, ev, "user_behavior", folder, namespace, rules.clean_behavior),
            _load(spark, od, "shop_orders", folder, namespace, rules.clean_orders)]
    events = spark.read.parquet(f"{folder}/user_behavior")
    orders = spark.read.parquet(f"{folder}/shop_orders")
    _summary(spark, folder, "operations", ops.operations_summary(events, orders))
    return _report(spark, rows, REPORT)


def load_customer_tables(spark: SparkSession, root: str, out_root: str | None = None,
                         namespace: str = "customers") -> DataFrame:
    """Load customers, order lines, products and promotion invitations, filling
    defaults (quantity 1, participation 0) and quarantining invalid rows."""
    folder = run_folder(spark, "load_customer_tables", out_root)
    rows = [_load(spark, read_table(spark, root, t), t, folder, namespace, defaults=True)
            for t in ("shop_users", "order_lines", "products", "user_activities")]
    _summary(spark, folder, "customers", cust.customer_summary(
        spark.read.parquet(f"{folder}/shop_users"), read_table(spark, root, "shop_orders"),
        spark.read.parquet(f"{folder}/user_activities")))
    return _report(spark, rows, REPORT_DEFAULTS)


def load_ad_tables(spark: SparkSession, root: str, out_root: str | None = None,
                   namespace: str = "advertising") -> DataFrame:
    """Load campaign and attribution feeds, quarantining rows missing required fields."""
    folder = run_folder(spark, "load_ad_tables", out_root)
    rows = [_load(spark, read_table(spark, root, t), t, folder, namespace)
            for t in ("ad_campaigns", "attribution_data")]
    _summary(spark, folder, "advertising",
             marketing.overall_roi(spark.read.parquet(f"{folder}/ad_campaigns")))
    return _report(spark, rows, REPORT)


def load_product_tables(spark: SparkSession, root: str, out_root: str | None = None,
                        namespace: str = "product_range") -> DataFrame:
    """Load products, platform sales and stock parameters; stock rows gain current
    and safety stock."""
    folder = run_folder(spark, "load_product_tables", out_root)
    sales_raw = read_table(spark, root, "sales_data")

    def with_stock(inv: DataFrame) -> DataFrame:
        stock = prod.safety_stock(prod.current_stock(inv, sales_raw))
        return stock.select("product_id", "initial_stock", "lead_time_days", "current_stock",
                            "safety_stock")

    rows = [_load(spark, read_table(spark, root, "products"), "products", folder, namespace),
            _load(spark, sales_raw, "sales_data", folder, namespace),
            _load(spark, read_table(spark, root, "inventory_data"), "inventory_data", folder,
                  namespace, with_stock)]
    _summary(spark, folder, "products", prod.sales_summary(spark.read.parquet(f"{folder}/sales_data")))
    return _report(spark, rows, REPORT)


def setup_all_subjects(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load operations, customers, advertising and products in turn and report
    every written table, tagged with its subject."""
    parts = [("operations", load_store_operations), ("customers", load_customer_tables),
             ("advertising", load_ad_tables), ("products", load_product_tables)]
    out = None
    for subject, job in parts:
        df = job(spark, root, out_root)
        if "values_defaulted" not in df.columns:
            df = df.withColumn("values_defaulted", F.lit(None).cast("bigint"))
        df = df.select(F.lit(subject).alias("subject"), "table_name", "rows_read",
                       "rows_rejected", "rows_written", "values_defaulted")
        out = df if out is None else out.unionByName(df)
    return out


def migrate_tables(spark: SparkSession, root: str, rename_map: dict[str, str] | None = None,
                   namespace: str = "store", out_root: str | None = None,
                   tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Copy every table unchanged into one namespace under mapped names.

    A failing table is reported as 'failed' and the copy goes on; rows copied
    are counted on the target after the copy.
    """
    folder = run_folder(spark, "migrate_tables", out_root)
    names = rename_map or {}
    status: dict[str, str] = {}
    for table in tables:
        target = names.get(table, table)
        try:
            src = scan_table(spark, table_path(root, table))
            replace_table(src, folder, target, namespace)
            status[table] = "copied"
        except Exception as exc:  # report the failure and continue with the next table
            log.warning("copy of %s failed: %s", table, exc)
            status[table] = "failed"
    copied = [t for t in tables if status[t] == "copied"]
    counts = {}
    if copied:
        targets = {t: spark.read.parquet(f"{folder}/{names.get(t, t)}") for t in copied}
        counts = {r.table_name: r.row_count for r in table_row_counts(targets).collect()}
    rows = [(t, names.get(t, t), counts.get(t), status[t]) for t in tables]
    return spark.createDataFrame(
        rows, "table_name string, target_name string, rows_copied bigint, status string")


def upsert_order_state(spark: SparkSession, root: str, batches: int = 4,
                       out_root: str | None = None, folder: str | None = None) -> DataFrame:
    """Merge the order status feed into an order table keyed by order_id, in
    ``batches`` slices of the feed; returns the table after the last merge.

    ``folder`` names the table of an earlier call, to go on with it after a stop or
    with a new feed; by default a new table starts."""
    from stridekit.streaming.state import OrderStateTable

    feed = read_table(spark, root, "shop_orders")
    table = OrderStateTable(spark, folder or run_folder(spark, "upsert_order_state", out_root))
    slice_of = F.pmod(F.xxhash64("order_id", "update_time"), F.lit(batches))
    for b in range(batches):
        table.merge(feed.where(slice_of == b), batch_id=b)
    return table.current()
