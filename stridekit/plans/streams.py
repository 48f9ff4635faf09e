"""Streaming jobs over a root of feeds: each runs its stream over everything
available, then returns the resulting table. Pass the same ``folder`` again to
resume a stopped stream; by default each run gets a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridekit.plans import conform
from stridekit.session import run_folder
from stridekit.sources.tables import Tables, table_path
from stridekit.streaming import behavior as streams
from stridekit.streaming import stockouts

BEHAVIOR_ROW = ("id bigint, user_id bigint, session_id string, platform string, action string, "
                "product_id bigint, create_time timestamp_ntz, event_date date")


def ingest_behavior_stream(spark: SparkSession, root: str, folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean, deduplicated behaviour table built from the feed read as a stream."""
    folder = folder or run_folder(spark, "ingest_behavior_stream")
    return conform(streams.ingest_behavior_stream(
        spark, table_path(root, "user_behavior"), folder, max_files_per_trigger), BEHAVIOR_ROW)


def stream_daily_traffic(spark: SparkSession, root: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily page views and visitors maintained from the streamed feed."""
    folder = folder or run_folder(spark, "stream_daily_traffic")
    return conform(streams.stream_daily_traffic(
        spark, table_path(root, "user_behavior"), folder, max_files_per_trigger),
        "event_date date, pv bigint, uv bigint, pv_per_uv double")


def stream_new_product_monitor(spark: SparkSession, root: str, folder: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """New products' first-month daily funnel counts from the streamed feed."""
    folder = folder or run_folder(spark, "stream_new_product_monitor")
    return conform(streams.stream_new_product_monitor(
        spark, table_path(root, "user_behavior"), Tables(spark, root).products, folder,
        max_files_per_trigger),
        "product_id bigint, event_date date, days_since_launch int, views bigint, "
        "carts bigint, orders bigint, pays bigint")


def stream_order_state(spark: SparkSession, root: str, folder: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Current-state order table kept up to date from the streamed status feed."""
    folder = folder or run_folder(spark, "stream_order_state")
    return conform(streams.stream_order_state(
        spark, table_path(root, "shop_orders"), folder, max_files_per_trigger),
        "order_id bigint, user_id bigint, amount decimal(12,2), order_status string, "
        "create_time timestamp_ntz, update_time timestamp_ntz")


def stream_stockouts(spark: SparkSession, root: str, folder: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The day each product sold out, from the streamed sales feed."""
    folder = folder or run_folder(spark, "stream_stockouts")
    return conform(stockouts.stream_stockouts(
        spark, table_path(root, "sales_data"), Tables(spark, root).inventory_data, folder, max_files_per_trigger),
        "product_id bigint, stockout_date date, units_sold bigint")
