"""Close reporting periods, applying each period's end date to the date dimension and every data quality report."""

import posixpath
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.functions.conditions import is_after
from pennyproof.functions.money import count_or_zero, total_or_zero
from pennyproof.models import marts, register
from pennyproof.models.star import Star
from pennyproof.operators.reshape import union_by_name
from pennyproof.quality import evidence, profile
from pennyproof.session import map_concurrently, working_folder
from pennyproof.sources.feeds import CARD
from pennyproof.sources.store import Commit, TableStore
from pennyproof.sources.tables import RawTables
from pennyproof.streaming import payments

SUMMARY_TABLE = "period_summary"


def close_periods(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    period_ends: Sequence[date],
    expected: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write each period's date dimension and quality reports, and return its in-period and post-period totals.

    Each period has its own store, `<target_dir>/<yyyy-mm-dd>`, so rerunning one does not affect the others. The
    raw report shows the `expected` values alongside the actual counts. The models are computed once for all periods.
    """
    star = Star(spark, data_dir).narrowed(
        ["row_count", "gbp_value", "amount_gbp", "currency"]
    )
    stores = {
        end: TableStore(spark, posixpath.join(target_dir, end.isoformat()))
        for end in period_ends
    }
    return union_by_name(
        _close_period(star, store, end, expected) for end, store in stores.items()
    )


def _close_period(
    star: Star, store: TableStore, period_end: date, expected: Mapping[str, str] | None
) -> DataFrame:
    raw = star.raw
    with store.commit("close the period") as commit, working_folder(
        raw.spark, "counters"
    ) as temp_dir:
        builders = {
            "dim_dates": lambda: marts.build_date_dimension(
                star.fct_payments, period_end
            ),
            "fct_data_quality_log": lambda: register.build_defect_register(
                star.traced_payments, star.fct_settlements, period_end
            ),
            "dq_raw_report": lambda: profile.build_raw_report(
                raw, expected, period_end
            ),
            "card_defect_rows": lambda: evidence.find_card_defects(
                raw.card, raw.accounts, period_end
            ),
            payments.QUALITY_COUNTERS_TABLE: lambda: _run_counter_stream(
                raw, TableStore(raw.spark, temp_dir), period_end
            ),
        }
        map_concurrently(
            raw.spark, lambda table: commit.replace(table, builders[table]()), builders
        )
        return commit.replace(
            SUMMARY_TABLE, _summarise(star.fct_payments, commit, period_end)
        )


def _run_counter_stream(
    raw: RawTables, store: TableStore, period_end: date
) -> DataFrame:
    """Run the defect counter stream over all card rows.

    A table with no files triggers no micro-batch, so fall back to computing the counters on an empty DataFrame.
    """
    payments.count_card_defects(
        raw.stream(CARD), raw.accounts, store, period_end=period_end
    ).awaitTermination()
    if store.latest_version():
        return store.read(payments.QUALITY_COUNTERS_TABLE)
    return payments.compute_defect_counters(raw.card.limit(0), raw.accounts, period_end)


def _summarise(fct_payments: DataFrame, commit: Commit, period_end: date) -> DataFrame:
    is_after_period = is_after("posted_date", period_end)
    gbp_amount = F.when(F.col("currency") == rules.HOME_CURRENCY, F.col("amount_gbp"))
    late_issue = next(
        defect.issue
        for defect in register.KNOWN_DEFECTS
        if defect.measure == "late_dates"
    )
    date_check_df = commit.read("dq_raw_report").filter(
        "check_name = 'out of range dates'"
    )
    metric_dfs = {
        "after_payments": commit.read("fct_data_quality_log")
        .filter(F.col("issue") == late_issue)
        .select("row_count"),
        "days_after": commit.read("dim_dates").agg(F.count_if("is_outside_q1")),
        "report_after": date_check_df.select(F.col("actual").cast("bigint")),
        "defects_after": commit.read("card_defect_rows").agg(
            F.count_if(F.col("defect") == "after_period")
        ),
        "counters_after": commit.read(payments.QUALITY_COUNTERS_TABLE).agg(
            count_or_zero("after_period")
        ),
    }
    after_payments, *other_metrics = (
        df.scalar().alias(name) for name, df in metric_dfs.items()
    )
    totals_df = fct_payments.agg(
        F.count_if(~is_after_period).alias("closed_payments"),
        F.count_if(F.isnull("posted_date")).alias("undated_payments"),
        total_or_zero(F.when(~is_after_period, gbp_amount)).alias("closed_gbp"),
        total_or_zero(F.when(is_after_period, gbp_amount)).alias("after_gbp"),
    )
    period_end_col = F.lit(period_end.isoformat()).cast("date").alias("period_end")
    return totals_df.select(
        period_end_col,
        "closed_payments",
        after_payments,
        *totals_df.columns[1:],
        *other_metrics
    )
