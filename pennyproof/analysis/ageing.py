"""Ageing reports for the unreconciled backlog: current balance and daily history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.analysis.failures import count_failures, sum_failed_amount
from pennyproof.functions.money import TOTAL_TYPE, count_or_zero, total_or_zero
from pennyproof.operators.execution import materialize
from pennyproof.operators.reshape import (
    create_literal_df,
    build_date_spine,
    union_by_name,
)


def summarise_aged_balance(aged_settlements: DataFrame) -> DataFrame:
    """Return the settlement count, account count and gross amount per ageing bucket, by processor and overall."""
    bucket_totals = aged_settlements.groupingSets(
        [["processor", "ageing_bucket"], ["ageing_bucket"]],
        "processor",
        "ageing_bucket",
    ).agg(
        (F.grouping("processor") == 1).alias("all_processors"),
        F.count("*").alias("settlements"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("gross_gbp").alias("gross_gbp"),
    )
    overall_placeholder = create_literal_df(
        aged_settlements.sparkSession, "all_processors boolean", [(True,)]
    )

    def value_in_bucket(column: str) -> Column:
        return F.when(F.col("ageing_bucket") == F.col("label"), F.col(column))

    return (
        union_by_name([bucket_totals, overall_placeholder])
        .withColumn("label", F.explode(F.lit(list(rules.BUCKET_LABELS))))
        .groupBy("all_processors", "processor", "label")
        .agg(
            count_or_zero(value_in_bucket("settlements")).alias("settlements"),
            count_or_zero(value_in_bucket("accounts")).alias("accounts"),
            total_or_zero(value_in_bucket("gross_gbp")).alias("gross_gbp"),
        )
        .withColumnRenamed("label", "ageing_bucket")
    )


def compute_daily_backlog(settlements: DataFrame) -> DataFrame:
    """Aggregate the currently failed settlements by day and by the ageing bucket they were in on that day.

    Each batch produces bucket entry and exit events, and the backlog is a running sum of those events.
    After the first aggregation, the cost depends only on the number of days.
    """
    batches = materialize(
        settlements.dropna(subset="batch_date")
        .groupBy("batch_date")
        .agg(count_failures().alias("failed"), sum_failed_amount().alias("gbp"))
    )

    def build_event(label: str, age_days: int, direction: int) -> Column:
        event_date = F.date_add("batch_date", age_days).alias("as_at_date")
        return F.struct(
            F.lit(label).alias("ageing_bucket"),
            event_date,
            F.lit(direction).alias("direction"),
        )

    entries = [
        build_event(bucket.label, bucket.first_day, 1)
        for bucket in rules.AGEING_BUCKETS
    ]
    exits = [
        build_event(bucket.label, bucket.last_day + 1, -1)
        for bucket in rules.AGEING_BUCKETS[:-1]
    ]
    events = batches.select("*", F.inline(F.array(*entries, *exits)))
    date_bucket_spine = build_date_spine(batches, "batch_date", "as_at_date").select(
        "as_at_date",
        F.explode(F.lit([bucket.label for bucket in rules.AGEING_BUCKETS])).alias(
            "ageing_bucket"
        ),
    )

    def running_balance(quantity: Column) -> Column:
        running_window = Window.partitionBy("ageing_bucket").orderBy("as_at_date")
        return F.zeroifnull(F.sum(quantity * F.col("direction")).over(running_window))

    gbp = F.col("gbp")
    pound_days = running_balance(gbp) * F.unix_date("as_at_date") - running_balance(
        gbp * F.unix_date("batch_date")
    )
    return (
        union_by_name([events, date_bucket_spine])
        .select(
            "direction",
            "as_at_date",
            "ageing_bucket",
            running_balance(F.col("failed")).alias("failed_settlements"),
            running_balance(gbp).cast(TOTAL_TYPE).alias("gbp_stuck"),
            pound_days.cast(TOTAL_TYPE).alias("pound_days"),
        )
        .filter(F.isnull("direction"))
        .drop("direction")
    )
