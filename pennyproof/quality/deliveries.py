"""Delivery-level quality checks for issues that row-level validation cannot detect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyproof.operators.execution import materialize
from pennyproof.operators.ranking import compute_lower_medians
from pennyproof.operators.reshape import build_date_spine

_ALL_FEEDS = "*"


def build_delivery_calendar(
    records: DataFrame, feeds: Sequence[str], grace_days: int = 1
) -> DataFrame:
    """Flag missing deliveries and count late, future-dated and undated rows per feed and calendar day."""
    lag_days = F.datediff("delivered_on", "record_date")
    count_exprs = {
        "row_count": F.count("*"),
        "late_rows": F.count_if(lag_days > grace_days),
        "future_rows": F.count_if(lag_days < 0),
        "undated_rows": F.count_if(lag_days.isNull()),
    }
    stats = materialize(
        records.groupBy("feed", "delivered_on").agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max(lag_days).alias("max_lag_days")
        )
    )
    spine = build_date_spine(stats, "delivered_on", "delivered_on").withColumn(
        "feed", F.explode(F.lit(list(feeds)))
    )
    return (
        spine.join(stats, ["feed", "delivered_on"], "left")
        .fillna(0, list(count_exprs))
        .select(
            "feed",
            "delivered_on",
            "row_count",
            (F.col("row_count") == 0).alias("is_missing"),
            "late_rows",
            "future_rows",
            "undated_rows",
            "max_lag_days",
        )
    )


def detect_unit_shifts(payments: DataFrame, ratio_threshold: int = 10) -> DataFrame:
    """Compare each delivery's median amount with the overall median to detect pence sent as pounds.

    An affected delivery contains valid numbers and loads without errors, but its median is off by a factor of 100.
    Medians are exact and computed over non-zero absolute amounts.
    """
    abs_amounts = payments.filter("amount != 0").select(
        "feed", "delivered_on", F.abs("amount").alias("amount")
    )
    histogram = (
        abs_amounts.groupingSets(
            [["feed", "delivered_on", "amount"], ["amount"]],
            "feed",
            "delivered_on",
            "amount",
        )
        .agg(F.count("*").alias("amounts"))
        .fillna({"feed": _ALL_FEEDS})
    )
    medians = materialize(
        compute_lower_medians(histogram, ["feed", "delivered_on"], "amount", "amounts")
    )
    is_overall = F.col("feed") == _ALL_FEEDS
    median_cols = ("median_amount", "overall_median")
    return (
        medians.filter(~is_overall)
        .withColumnRenamed("median", "median_amount")
        .withColumn(
            "overall_median", medians.filter(is_overall).select("median").scalar()
        )
        .withColumn(
            "is_suspect",
            F.greatest(*median_cols) >= F.least(*median_cols) * ratio_threshold,
        )
    )
