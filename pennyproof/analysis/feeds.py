"""Reconciliation of the card and bank feeds. Every function operates on the unioned payments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.functions.evaluation import evaluate_once
from pennyproof.functions.money import TOTAL_TYPE, total, total_or_zero
from pennyproof.operators.execution import materialize
from pennyproof.operators.reshape import union_by_name


def _is_card() -> Column:
    return F.col("source_system") == rules.CARD_SOURCE


def compute_daily_feed_gaps(payments: DataFrame) -> DataFrame:
    """Return both feeds' totals per calendar day and currency, with the daily and cumulative difference."""
    measures = {
        "card_payments": F.count_if(_is_card()),
        "bank_payments": F.count_if(~_is_card()),
        "card_amount": total(F.when(_is_card(), F.col("amount_gbp"))),
        "bank_amount": total(F.when(~_is_card(), F.col("amount_gbp"))),
    }
    daily_totals = materialize(
        payments.dropna(subset="posted_date")
        .groupBy(F.col("posted_date").alias("date_day"), "currency")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    date_range = daily_totals.agg(
        F.sequence(F.min("date_day"), F.max("date_day"))
    ).scalar()
    currencies = (
        daily_totals.select("currency").distinct().withColumn("days", date_range)
    )
    date_spine = currencies.select("currency", F.explode("days").alias("date_day"))
    running_window = Window.partitionBy("currency").orderBy("date_day")
    return (
        union_by_name([daily_totals, date_spine])
        .groupBy("date_day", "currency")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in measures))
        .withColumn(
            "gap", (F.col("card_amount") - F.col("bank_amount")).cast(TOTAL_TYPE)
        )
        .withColumn("running_gap", F.sum("gap").over(running_window))
    )


def _count_rows_per_feed(payments: DataFrame) -> DataFrame:
    """Count each feed's rows per account, date, currency and amount. A group is `matchable` if all four are known.

    Rows are aggregated rather than joined, so a very common amount costs no more than a rare one.
    """
    match_keys = ["account_id", "posted_date", "currency", "amount_gbp"]
    is_matchable = F.expr(
        " AND ".join(
            [
                "NOT is_unknown_account",
                *(f"{column} IS NOT NULL" for column in match_keys),
            ]
        )
    )
    counts = F.count_if(_is_card()).alias("card_rows"), F.count_if(~_is_card()).alias(
        "bank_rows"
    )
    return payments.groupBy(*match_keys, is_matchable.alias("matchable")).agg(*counts)


def find_cross_feed_duplicates(payments: DataFrame) -> DataFrame:
    """Find payments with the same account, date, currency and amount in both feeds, and their overlap amount."""
    overlap_amount = F.col("amount_gbp") * F.least("card_rows", "bank_rows")
    duplicates = (
        _count_rows_per_feed(payments)
        .filter("matchable AND card_rows > 0 AND bank_rows > 0")
        .drop("matchable")
    )
    return duplicates.withColumn("overlap_amount", overlap_amount.cast(TOTAL_TYPE))


def match_feeds(payments: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Return matched and unmatched payment counts and amounts per account and currency.

    A bank payment matches one card payment of the same amount that is dated up to `max_lag_days` before it.
    Greedily matching each bank payment to the oldest eligible card payment (FIFO) maximizes the number of matches.
    Matching runs on daily counts, so each group holds at most one entry per calendar day.

    Payments with a null account, date, currency or amount, or an unknown account, are `unmatchable`. Each feed's
    matched, single-feed and unmatchable figures sum to its total count and amount.
    """
    group_keys = ["account_id", "currency", "amount_gbp", "matchable"]

    def cumulative_card_count(lag_days: int) -> Column:
        window = Window.partitionBy(*group_keys).orderBy(F.unix_date("posted_date"))
        return F.zeroifnull(
            F.sum("card_rows").over(
                window.rangeBetween(Window.unboundedPreceding, -lag_days)
            )
        )

    def match_day(acc: Column, day: Column) -> Column:
        """Match one day's bank payments. `closed` counts the oldest card payments, already matched or expired."""
        closed = F.greatest(acc["closed"], day["too_old"])
        new_matches = F.least(day["bank_rows"], day["posted"] - closed)
        return F.struct(
            (closed + new_matches).alias("closed"),
            (acc["matched"] + new_matches).alias("matched"),
        )

    has_matchable_bank_rows = F.col("matchable") & (F.col("bank_rows") > 0)
    daily_counts = F.collect_list(
        F.when(
            has_matchable_bank_rows,
            F.struct("posted_date", "bank_rows", "posted", "too_old"),
        )
    )
    match_count = F.aggregate(
        F.sort_array("days"), F.expr("struct(0L AS closed, 0L AS matched)"), match_day
    )["matched"]
    counts_by_amount = (
        _count_rows_per_feed(payments)
        .withColumns(
            {
                "posted": cumulative_card_count(0),
                "too_old": cumulative_card_count(max_lag_days + 1),
            }
        )
        .groupBy(*group_keys)
        .agg(
            daily_counts.alias("days"),
            F.sum("card_rows").alias("cards"),
            F.sum("bank_rows").alias("banks"),
        )
        .withColumn("matched", evaluate_once(match_count))
    )
    count_exprs = {
        "matched": "matched",
        "card_only": "if(matchable, cards - matched, 0)",
        "bank_only": "if(matchable, banks - matched, 0)",
        "card_unmatchable": "if(matchable, 0, cards)",
        "bank_unmatchable": "if(matchable, 0, banks)",
    }
    measures = []
    for category, count_expr in count_exprs.items():
        measures.append(F.sum(F.expr(count_expr)).alias(f"{category}_payments"))
        measures.append(
            total_or_zero(F.expr(count_expr) * F.col("amount_gbp")).alias(
                f"{category}_amount"
            )
        )
    return counts_by_amount.groupBy("account_id", "currency").agg(*measures)
