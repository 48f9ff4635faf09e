"""Cleaning steps every study starts from.

The behaviour feed is re-delivered (same ``id``, identical row) and carries
action text with stray case and spaces; the order feed holds one row per
observed status of an order. These operators give the clean views: counted
behaviour rows and each order's current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.functions.columns import ACTIONS, is_paid_status, normalized_action


def counted_events(events: DataFrame, *cols: str) -> DataFrame:
    """Behaviour rows that count: action normalised (trimmed, lower-cased) and one
    of the four funnel actions, each event id once.

    Only ``id`` and the requested ``cols`` are kept; ``action`` always comes
    back normalised and ``event_date`` may be requested as a derived column.
    Copies of an id are identical, so a DISTINCT over the kept columns is the
    dedup -- a hash aggregate with map-side combine, not a sort.
    """
    wanted = [c for c in cols if c not in ("id",)]
    out = events.withColumn("action", normalized_action("action")).where(
        F.col("action").isin(*ACTIONS))
    if "event_date" in wanted:
        out = out.withColumn("event_date", F.to_date("create_time"))
    return out.select("id", *wanted).distinct()


def current_orders(orders: DataFrame) -> DataFrame:
    """Each order's current state: its row with the greatest ``update_time``.

    An order and update_time fix the whole row, so copies are harmless. Rows
    with a null order_id or update_time carry no state and are ignored.

    Each column is an aggregate of its own, so columns that nobody reads are never
    scanned, and without text columns the plan needs no sort.
    """
    others = [c for c in orders.columns if c != "order_id"]
    return (orders.where(F.col("order_id").isNotNull() & F.col("update_time").isNotNull())
            .groupBy("order_id").agg(*[F.max_by(c, "update_time").alias(c) for c in others]))


def paid_orders(orders: DataFrame) -> DataFrame:
    """Orders whose current state is paid, shipped or completed."""
    flagged = orders.withColumn("_paid", is_paid_status("order_status"))
    return current_orders(flagged).where("_paid").drop("_paid")
