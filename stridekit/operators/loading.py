"""Validation and cleaning rules for loading the raw feeds into typed tables.

Each feed has an ordered list of rules; a row breaking any of them goes to
quarantine with the first broken rule as its reason, every other row is
written. Defaults fill optional columns the way the store's schemas declare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.functions.columns import ACTIONS, ORDER_STATUSES, label_by_rules, normalized_action
from stridekit.operators.cleaning import current_orders
from stridekit.sources.schemas import REQUIRED, SCHEMAS


def _not_null_rules(table: str, cols: tuple[str, ...] | None = None) -> list[tuple[Column, str]]:
    return [(F.col(c).isNull(), f"null {c}") for c in (cols or REQUIRED[table])]


def rules_for(table: str) -> list[tuple[Column, str]]:
    """Ordered (broken-condition, reason) rules of a feed."""
    if table == "user_behavior":
        return _not_null_rules(table) + [
            (~F.coalesce(normalized_action("action").isin(*ACTIONS), F.lit(False)),
             "unknown action")]
    if table == "shop_orders":
        every = tuple(f.name for f in SCHEMAS[table].fields)
        return _not_null_rules(table, every) + [
            (~F.col("order_status").isin(*ORDER_STATUSES), "unknown status")]
    if table == "user_activities":
        return _not_null_rules(table) + [
            (F.col("is_participated").isNotNull() & ~F.col("is_participated").isin(0, 1),
             "bad participation flag")]
    return _not_null_rules(table)


def split_valid(df: DataFrame, rules: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    reason = label_by_rules(rules, None)
    tagged = df.withColumn("_reason", reason)
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad


def clean_behavior(valid: DataFrame) -> DataFrame:
    """Valid behaviour rows with normalised action, one per event id (copies are
    identical, so a DISTINCT over all columns keeps exactly one)."""
    return valid.withColumn("action", normalized_action("action")).distinct()


def clean_orders(valid: DataFrame) -> DataFrame:
    """Each order's latest observed state."""
    return current_orders(valid).select(*[f.name for f in SCHEMAS["shop_orders"].fields])


# Optional columns and the default that replaces a null.
DEFAULTS = {"order_lines": {"quantity": 1}, "user_activities": {"is_participated": 0}}


def fill_defaults(df: DataFrame, table: str) -> tuple[DataFrame, Column | None]:
    """(rows with defaults filled, a count expression of values replaced)."""
    spec = DEFAULTS.get(table)
    if not spec:
        return df, None
    filled = df
    replaced = None
    for col, value in spec.items():
        filled = filled.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
        c = F.count_if(F.col(col).isNull())
        replaced = c if replaced is None else replaced + c
    return filled, replaced
