"""Data profiling for the raw tables. A successful load shows that files were readable, not that the data is correct."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.functions.conditions import is_after, is_invalid_negative, is_padded
from pennyproof.functions.money import count_or_zero
from pennyproof.models.staging import parse_settlements
from pennyproof.operators.dedup import find_duplicate_keys
from pennyproof.operators.reshape import (
    create_literal_df,
    count_rows,
    union_by_name,
    unpivot_measures,
)
from pennyproof.operators.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    build_partial_sketches,
)
from pennyproof.sources.tables import RawTables

RAW_REPORT_LINES = (
    "card rows",
    "bank rows",
    "account rows",
    "settlement rows",
    "currency spellings",
    "padded account_ids",
    "orphan accounts",
    "duplicate txn_ids",
    "bad negatives",
    "out of range dates",
)

# A frequent-items sketch of this size overestimates a count by less than 0.05% of the total row count.
_MAX_TRACKED_ACCOUNTS = 6_000


def build_raw_report(
    raw: RawTables,
    expected: Mapping[str, str] | None = None,
    period_end: date = rules.PERIOD_END,
) -> DataFrame:
    """Report raw row counts and card defect counts alongside the caller's `expected` values.

    The orphan check joins to the untrimmed account list, so padded IDs in that list also produce orphans.
    """
    card = raw.card
    rows_per_account = card.groupBy(F.trim("account_id").alias("account_id")).count()
    orphans = rows_per_account.join(
        raw.accounts.select("account_id").distinct(), "account_id", "left_anti"
    )
    measures = unpivot_measures(
        count_rows(
            {
                "card rows": card,
                "bank rows": raw.bank,
                "account rows": raw.accounts,
                "settlement rows": raw.settlements,
            }
        ),
        card.agg(
            F.count_distinct("currency").alias("currency spellings"),
            F.count_if(is_padded("account_id")).alias("padded account_ids"),
            F.count_if(is_invalid_negative()).alias("bad negatives"),
            F.count_if(is_after("posted_date", period_end)).alias("out of range dates"),
        ),
        orphans.agg(count_or_zero("count").alias("orphan accounts")),
        find_duplicate_keys(card, "txn_id").agg(
            F.count("*").alias("duplicate txn_ids")
        ),
    )
    report_lines = create_literal_df(
        raw.spark,
        "ord int, measure string, expected string",
        (
            (position, name, (expected or {}).get(name))
            for position, name in enumerate(RAW_REPORT_LINES, start=1)
        ),
    )
    return (
        measures.join(F.broadcast(report_lines), "measure")
        .select(
            "ord",
            F.col("measure").alias("check_name"),
            F.col("value").cast("string").alias("actual"),
            "expected",
        )
        .orderBy("ord")
    )


def count_rows_by_currency(raw_card: DataFrame) -> DataFrame:
    """Count card rows per raw currency value, most frequent first."""
    return (
        raw_card.groupBy("currency")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), "currency")
    )


def count_rows_by_month(raw_card: DataFrame) -> DataFrame:
    """Count card rows per posting month, with null dates last."""
    month = F.trunc("posted_date", "month").alias("mth")
    return (
        raw_card.groupBy(month)
        .agg(F.count("*").alias("n"))
        .orderBy(F.asc_nulls_last("mth"))
    )


def build_settlement_preview(
    raw_settlements: DataFrame, num_rows: int = 10
) -> DataFrame:
    """Return up to `num_rows` payloads with their parsed fields, leaving account IDs untrimmed."""
    return parse_settlements(raw_settlements.limit(num_rows), "payload").select(
        "payload",
        "settlement_id",
        "batch_date",
        "processor",
        "account_id",
        F.col("gross_gbp").alias("gross"),
        F.col("fees_gbp").alias("fees"),
        F.col("is_reconciled").alias("reconciled"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null and padded-value counts and an approximate distinct count for each column.

    Each table is read once and only sketches are shuffled.
    """
    return union_by_name(
        _profile_table(table_name, df) for table_name, df in tables.items()
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("rows"),
            F.count(column).alias("filled"),
            F.count_if(
                is_padded(column) if data_type == "string" else F.lit(False)
            ).alias("padded"),
            distinct_sketch(column).alias("sketch"),
        )
        for column, data_type in df.dtypes
    )
    partial_stats = build_partial_sketches(
        df, [], F.array(*column_stats).alias("columns")
    ).select(F.inline("columns"))
    all_columns = create_literal_df(
        df.sparkSession, "column_name string", ((column,) for column in df.columns)
    )
    return (
        union_by_name([partial_stats, all_columns])
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            count_or_zero("rows").alias("row_count"),
            count_or_zero(F.col("rows") - F.col("filled")).alias("null_count"),
            count_or_zero("padded").alias("padded_count"),
            estimate_distinct_count("sketch").alias("distinct_estimate"),
        )
    )


def find_heavy_hitter_accounts(payments: DataFrame) -> DataFrame:
    """Find accounts with at least 0.5% of a feed's rows, in a single pass and without shuffling by account.

    `rows_estimate` is an upper bound: there are no false negatives, but accounts just below the threshold may appear.
    """
    partial_sketches = build_partial_sketches(
        payments,
        ["feed"],
        F.count("*").alias("feed_rows"),
        F.expr(f"approx_top_k_accumulate(account_id, {_MAX_TRACKED_ACCOUNTS})").alias(
            "sketch"
        ),
    )
    merged = partial_sketches.groupBy("feed").agg(
        F.sum("feed_rows").alias("feed_rows"),
        F.expr("approx_top_k_combine(sketch)").alias("sketch"),
    )
    return (
        merged.select(
            "feed",
            "feed_rows",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_ACCOUNTS})")),
        )
        .filter("item IS NOT NULL AND count * 200 >= feed_rows")
        .select(
            "feed",
            F.col("item").alias("account_id"),
            F.col("count").alias("rows_estimate"),
            "feed_rows",
        )
    )
