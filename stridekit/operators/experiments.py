"""Offer experiments: did an arm's customers order more often than the control's?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.columns import clean_text, erfc
from stridekit.operators.cleaning import paid_orders

CONTROL = "control"


def first_assignments(enrolled: DataFrame) -> DataFrame:
    """Each customer's first arm per experiment: (experiment_id, user_id, arm, assigned_time).
    Later assignments and rows without an arm don't count."""
    arm = F.lower(clean_text("arm"))
    first = F.struct("assigned_time", "assignment_id")
    return (enrolled.withColumn("arm", arm).where(F.col("arm") != "")
            .groupBy("experiment_id", "user_id")
            .agg(F.min_by("arm", first).alias("arm"), F.min("assigned_time").alias("assigned_time")))


def arm_conversions(assigned: DataFrame, orders: DataFrame, days: int) -> DataFrame:
    """Users and users with a paid order placed within ``days`` of their assignment, per arm."""
    bought = paid_orders(orders).select(F.col("user_id").alias("_buyer"), "create_time")
    until = F.col("assigned_time") + F.make_dt_interval(F.lit(days))
    converted = assigned.join(bought, (F.col("user_id") == F.col("_buyer"))
                              & (F.col("create_time") >= F.col("assigned_time")) & (F.col("create_time") < until),
                              "left_semi")
    # Added up instead of joined back: each side is aggregated before it moves.
    counts = assigned.select("experiment_id", "arm", F.lit(1).alias("users"), F.lit(0).alias("conversions")).unionByName(
        converted.select("experiment_id", "arm", F.lit(0).alias("users"), F.lit(1).alias("conversions")))
    return counts.groupBy("experiment_id", "arm").agg(F.sum("users").alias("users"), F.sum("conversions").alias("conversions"))


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Probability that a chi-square variable with ``dof`` degrees of freedom exceeds ``statistic``.

    This is the upper incomplete gamma function at dof/2. It is known for 1 and 2 degrees;
    each two more add one term: Q(a + 1, y) = Q(a, y) + y^a e^-y / Gamma(a + 1).
    """
    half = statistic / 2
    odd = dof % 2 == 1
    start = F.struct(
        F.when(odd, erfc(F.sqrt(half))).otherwise(F.exp(-half)).alias("tail"),
        (F.exp(-half) * F.when(odd, 2 * F.sqrt(half / F.pi())).otherwise(half)).alias("term"),
        F.when(odd, 1.5).otherwise(2.0).alias("a"))
    steps = F.array_repeat(F.lit(0), F.floor((dof - 1) / 2).cast("int"))
    summed = F.aggregate(steps, start, lambda s, _: F.struct(
        (s["tail"] + s["term"]).alias("tail"), (s["term"] * half / s["a"]).alias("term"), (s["a"] + 1).alias("a")))
    return F.when(dof >= 1, summed["tail"])


def experiment_report(enrolled: DataFrame, orders: DataFrame, days: int = 14, alpha: float = 0.05) -> DataFrame:
    """Conversion of every arm, tested against its experiment's control arm (two-proportion
    z-test) and over all arms (chi-square).

    The tests are null for the control arm, without one, and where nobody or everybody
    converted; the chi-square test also where there is one arm.
    """
    arms = arm_conversions(first_assignments(enrolled), orders, days)
    per = Window.partitionBy("experiment_id")  # a handful of arms
    n, x = F.col("users").cast("double"), F.col("conversions").cast("double")
    is_control = F.col("arm") == CONTROL
    control_n, control_x = (F.max(F.when(is_control, c)).over(per) for c in (n, x))
    pooled = (x + control_x) / (n + control_n)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / control_n))
    uplift = F.when(~is_control, x / n - control_x / control_n)
    share = F.sum(x).over(per) / F.sum(n).over(per)
    spread = n * share * (1 - share)
    # Of both outcomes together: (observed - expected)^2 * (1/np + 1/n(1-p)).
    chi2 = F.sum(F.when(spread > 0, (x - n * share) * (x - n * share) / spread)).over(per)
    n_arms = F.count(F.lit(1)).over(per)
    return (arms.select("experiment_id", "arm", "users", "conversions", (x / n).alias("rate"), uplift.alias("uplift"),
                        F.when(error > 0, uplift / error).alias("z"),
                        F.when(n_arms > 1, chi2).alias("chi2"), (n_arms - 1).alias("dof"))
            .withColumn("p", erfc(F.abs("z") / F.sqrt(F.lit(2.0))))
            .select("experiment_id", "arm", "users", "conversions", "rate", "uplift", "z", F.round("p", 4).alias("p_value"),
                    (F.col("p") < alpha).alias("significant"), "chi2",
                    F.round(chi_square_tail(F.col("chi2"), F.col("dof")), 4).alias("chi2_p_value")))
