"""End-to-end studies, dashboard refresh, BI export and the clustered event layout.

A study computes its subject's tables, writes each into a new run folder and
returns an index of what it wrote (one row per table: name, rows, location).
The tables are shaped for charting; drawing the charts is left to the BI tool
that reads them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.operators import customers as cust
from stridekit.operators import diagnosis as diag
from stridekit.operators import marketing as mkt
from stridekit.operators import operations as ops
from stridekit.operators import products as prod
from stridekit.plans import conform
from stridekit.session import run_folder
from stridekit.sources.sinks import export_csv, lookup_shares, replace_table_counted, write_clustered, write_interleaved
from stridekit.sources.tables import Tables

INDEX = "table_name string, rows bigint, location string"


def _publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame],
             csv: bool = False) -> DataFrame:
    rows = []
    for name, df in tables.items():
        if csv:
            path, n = export_csv(df, f"{folder}/{name}")
        else:
            path, n = replace_table_counted(df, folder, name)
        rows.append((name, n, path))
    return spark.createDataFrame(rows, INDEX)


def operations_tables(t: Tables, repurchase_from: dt.date | None = None) -> dict[str, DataFrame]:
    ev, od = t.user_behavior, t.shop_orders
    scores = ops.rfm_scores(od)
    return {
        "daily_traffic": ops.daily_traffic(ev),
        "daily_pay_rate": ops.daily_pay_rate(ev),
        "repurchase_rate": ops.repurchase_rate(od, repurchase_from),
        "conversion_funnel": ops.conversion_funnel(ev),
        "chained_funnel": ops.chained_funnel(ev),
        "rfm_scores": scores,
        "rfm_segments": ops.rfm_segments(scores),
    }


def customer_tables(t: Tables) -> dict[str, DataFrame]:
    wide = cust.user_wide_table(t.shop_users, t.shop_orders, t.order_lines, t.products,
                                t.user_activities)
    segments = cust.rfmg_segments(wide)
    arms = cust.promotion_arms(t.user_activities)
    return {
        "user_wide_table": wide,
        "rfmg_segments": segments,
        "segment_profile": cust.segment_profile(segments, wide),
        "promotion_chi_square": cust.ab_chi_square(arms),
        "promotion_ztest": cust.ab_proportion_ztest(arms),
        "assign_strategy": cust.assign_strategy(segments),
    }


def advertising_tables(t: Tables) -> dict[str, DataFrame]:
    camp, touches = t.ad_campaigns, t.attribution_data
    metrics = mkt.channel_metrics(camp)
    fit = mkt.quadratic_response(camp)
    marginal = mkt.marginal_roi(fit)
    allocation = mkt.reallocate_budget(metrics, marginal)
    last, decay = mkt.last_click_attribution(touches), mkt.time_decay_attribution(touches)
    return {
        "channel_metrics": metrics,
        "channel_quadrants": mkt.channel_quadrants(metrics),
        "quadratic_response": fit,
        "marginal_roi": marginal,
        "log_response": mkt.log_response(camp),
        "attribution_comparison": mkt.attribution_comparison(last, decay),
        "reallocate_budget": allocation,
        "projected_roi_uplift": mkt.projected_roi_uplift(allocation, mkt.overall_roi(camp)),
    }


def product_tables(t: Tables) -> dict[str, DataFrame]:
    health = prod.product_health(t.products, t.sales_data, t.inventory_data)
    quadrants = prod.product_quadrants(health)
    trend = prod.sales_trend(t.products, t.sales_data)
    stock = prod.safety_stock(prod.current_stock(t.inventory_data, t.sales_data))
    return {
        "product_health": health,
        "product_quadrants": quadrants,
        "sales_trend": trend,
        "trend_class": prod.trend_class(trend),
        "replenishment_list": prod.replenishment_list(trend, stock),
        "clearance_channels": prod.clearance_channels(quadrants, t.products, t.sales_data),
    }


def dashboard_tables(t: Tables) -> dict[str, DataFrame]:
    trend = diag.gmv_trend(t.shop_orders)
    return {
        "kpi_cockpit": diag.kpi_cockpit(t.user_behavior, t.shop_orders, t.ad_campaigns,
                                        t.inventory_data, t.sales_data),
        "gmv_trend": trend,
        "kpi_anomalies": diag.kpi_anomalies(trend),
        "kpi_breakdown": diag.kpi_breakdown(t.sales_data, t.products),
        "category_channel_cross": diag.category_channel_cross(t.sales_data, t.products),
        "root_cause": diag.root_cause(t.sales_data, t.products,
                                      (dt.date(2025, 11, 1), dt.date(2025, 11, 30)),
                                      (dt.date(2025, 12, 1), dt.date(2025, 12, 31))),
    }


def operations_analysis(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store-operations study: traffic, pay rate, repurchase, funnels, RFM tiers."""
    folder = run_folder(spark, "operations_analysis", out_root)
    return _publish(spark, folder, operations_tables(Tables(spark, root)))


def customer_analysis(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Customer reactivation study: wide table, RFM-G segments, promotion test, strategy."""
    folder = run_folder(spark, "customer_analysis", out_root)
    return _publish(spark, folder, customer_tables(Tables(spark, root)))


def advertising_analysis(spark: SparkSession, root: str,
                         out_root: str | None = None) -> DataFrame:
    """Advertising study: channel metrics, response curves, attribution, budgets."""
    folder = run_folder(spark, "advertising_analysis", out_root)
    return _publish(spark, folder, advertising_tables(Tables(spark, root)))


def product_analysis(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Product range study: health grades, trends, replenishment, clearance."""
    folder = run_folder(spark, "product_analysis", out_root)
    return _publish(spark, folder, product_tables(Tables(spark, root)))


def refresh_dashboard_tables(spark: SparkSession, root: str,
                             out_root: str | None = None) -> DataFrame:
    """Rebuild the cockpit, trend, anomaly, breakdown and root-cause tables."""
    folder = run_folder(spark, "refresh_dashboard_tables", out_root)
    return _publish(spark, folder, dashboard_tables(Tables(spark, root)))


def export_bi_datasets(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """UTF-8 CSV datasets for the BI report: one folder per dataset, four
    subjects plus the cockpit."""
    t = Tables(spark, root)
    folder = run_folder(spark, "export_bi_datasets", out_root)
    datasets = {}
    for subject, tables in (("operations", operations_tables(t)), ("customers", customer_tables(t)),
                            ("advertising", advertising_tables(t)), ("products", product_tables(t)),
                            ("cockpit", dashboard_tables(t))):
        for name, df in tables.items():
            datasets[f"{subject}__{name}"] = df
    return _publish(spark, folder, datasets, csv=True)


def write_clustered_events(spark: SparkSession, root: str,
                           out_root: str | None = None) -> DataFrame:
    """Write every behaviour row (copies and dirty values included) partitioned by
    event_date and sorted by user and time within files, then read it back."""
    events = Tables(spark, root).user_behavior.withColumn("event_date", F.to_date("create_time"))
    path = write_clustered(events, f"{run_folder(spark, 'write_clustered_events', out_root)}"
                                   "/user_behavior", ["event_date"], ["user_id", "create_time"])
    back = spark.read.parquet(path)
    return conform(back, "id bigint, user_id bigint, session_id string, platform string, "
                         "action string, product_id bigint, create_time timestamp_ntz, "
                         "event_date date")


def write_lookup_layout(spark: SparkSession, root: str, files: int = 64, out_root: str | None = None) -> DataFrame:
    """Write the behaviour table so that a lookup of one customer or one product skips most
    files, read it back, and report the share of files that a lookup still reads."""
    events = Tables(spark, root).user_behavior
    columns = ["user_id", "product_id"]
    path = write_interleaved(events, f"{run_folder(spark, 'write_lookup_layout', out_root)}/user_behavior", columns, files)
    return conform(lookup_shares(spark.read.schema(events.schema).parquet(path), columns),
                   "column_name string, rows bigint, files bigint, file_share double")
