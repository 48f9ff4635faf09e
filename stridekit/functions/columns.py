"""Column expressions shared by every subject: value domains, normalisation,
guarded arithmetic and calendar rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four funnel actions, in funnel order.
ACTIONS = ("view", "add_to_cart", "place_order", "pay")
# Every order status, and the three that mean the order was paid.
ORDER_STATUSES = ("unpaid", "paid", "shipped", "completed", "cancelled")
PAID_STATUSES = ("paid", "shipped", "completed")
# Sales platforms: Tmall, JD, Dewu, Douyin.
PLATFORMS = ("天猫", "京东", "得物", "抖音")
# Product categories of the catalogue; any id above 1 is apparel.
CATEGORY_NAMES = {1: "socks", 2: "t-shirts", 3: "trousers", 4: "jackets"}
SOCKS_CATEGORY = 1


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_action(c: str | Column = "action") -> Column:
    """Action text trimmed of edge spaces and lower-cased."""
    return F.lower(F.trim(col(c)))


def clean_text(c: str | Column) -> Column:
    """Text trimmed of edge spaces; null stays null."""
    return F.trim(col(c))


def is_paid_status(c: str | Column = "order_status") -> Column:
    return col(c).isin(*PAID_STATUSES)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    d = col(den).cast("double")
    return F.when(d != 0, col(num).cast("double") / d)


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def is_weekend(c: str | Column) -> Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return F.dayofweek(col(c)).isin(1, 7)


def day_type(c: str | Column) -> Column:
    """Calendar day type, first match: shopping festivals, month start, weekend."""
    d = col(c)
    return (F.when((F.month(d) == 11) & (F.dayofmonth(d) == 11), F.lit("double_11"))
            .when((F.month(d) == 12) & (F.dayofmonth(d) == 12), F.lit("double_12"))
            .when(F.dayofmonth(d) == 1, F.lit("month_start"))
            .when(is_weekend(d), F.lit("weekend"))
            .otherwise(F.lit("weekday")))


def is_promo_month(c: str | Column) -> Column:
    """June and November carry the big mid-year and Singles' Day promotions."""
    return F.month(col(c)).isin(6, 11)


def label_by_rules(rules: list[tuple[Column, str]], default: str | None) -> Column:
    """First-match labelling: the label of the first true condition, else default."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def erfc(x: str | Column) -> Column:
    """Complementary error function for x >= 0 as a column expression.

    Chebyshev fit with fractional error below 1.2e-7 everywhere (Numerical
    Recipes, ``erfcc``); the coefficients are that published fit.
    """
    z = F.abs(col(x).cast("double"))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    coeffs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
              0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    return t * F.exp(-z * z + poly)
