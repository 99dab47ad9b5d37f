"""Register of known data quality defects. Counts are recomputed on every build, so they cannot go stale."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.functions.conditions import is_after
from pennyproof.functions.money import count_or_zero
from pennyproof.operators.reshape import (
    create_literal_df,
    union_by_name,
    unpivot_measures,
)

# Resolution statuses: corrected in staging, accepted as is, reported to the data provider, or undecided.
DEFECT_STATUSES = ("Fixed", "Accepted", "Escalated", "Open")


class KnownDefect(NamedTuple):
    """A defect register entry; `measure` names the count that `build_defect_register` reports for it."""

    measure: str
    issue: str
    detail: str
    decision: str
    rationale: str
    status: str


KNOWN_DEFECTS = (
    KnownDefect(
        measure="resent_ids",
        issue="Card transactions sent more than once",
        detail="Transaction ids found on several raw card rows",
        decision="Only the earliest copy is staged",
        rationale="Each further copy would be counted as a further payment.",
        status="Fixed",
    ),
    KnownDefect(
        measure="miscased_currencies",
        issue="Currency codes not in upper case",
        detail="Raw card rows whose currency has lower-case letters",
        decision="Upper-cased in staging",
        rationale="Totals per currency need a single spelling of each.",
        status="Fixed",
    ),
    KnownDefect(
        measure="padded_accounts",
        issue="Padded account ids",
        detail="Raw card rows with spaces around the account id",
        decision="Spaces stripped before the account is looked up",
        rationale="A padded id looks right to a person but equals no listed account.",
        status="Fixed",
    ),
    KnownDefect(
        measure="unknown_accounts",
        issue="Card payments to unlisted accounts",
        detail="Payments whose account is absent from the account list",
        decision="Booked on the UNKNOWN account",
        rationale="The money moved, so totals without it would be too low.",
        status="Accepted",
    ),
    KnownDefect(
        measure="missing_amounts",
        issue="Payments without an amount",
        detail="Card and bank payments whose amount was left empty",
        decision="Counted as payments but left out of sums",
        rationale="Any figure put in their place, zero included, would be invented.",
        status="Accepted",
    ),
    KnownDefect(
        measure="contradictions",
        issue="Unreconciled settlements carrying the OK code",
        detail="The reason codes say all is well while the flag says it is not",
        decision="Marked in the settlement fact and reported to the sender",
        rationale="Only the sender can tell which of the two fields is right.",
        status="Escalated",
    ),
    KnownDefect(
        measure="late_dates",
        issue="Payments dated after the period",
        detail="Posting dates later than the last day the feeds should cover",
        decision="Kept as sent until the sender explains them",
        rationale="The dates may be wrong, or the stated period may be.",
        status="Open",
    ),
)


def build_defect_register(
    payments: DataFrame, fct_settlements: DataFrame, period_end: date = rules.PERIOD_END
) -> DataFrame:
    """Build one row per known defect, including defects with a zero count.

    `payments` is the traced payment fact. Its card rows include counts of the defects fixed in staging, computed
    during deduplication, which avoids rescanning the raw feed.
    """
    raw_counts = F.when(F.col("_first"), F.col("_sent"))
    payment_metrics = unpivot_measures(
        payments.agg(
            F.count_if(raw_counts["copies"] > 1).alias("resent_ids"),
            count_or_zero(raw_counts["miscased"]).alias("miscased_currencies"),
            count_or_zero(raw_counts["padded"]).alias("padded_accounts"),
            F.count_if("is_unknown_account").alias("unknown_accounts"),
            F.count_if(~F.col("has_amount")).alias("missing_amounts"),
            F.count_if(is_after("posted_date", period_end)).alias("late_dates"),
        )
    )
    settlement_metrics = fct_settlements.filter("is_contradictory").agg(
        F.lit("contradictions").alias("measure"),
        F.count("*").alias("value"),
        F.sum("gross_gbp").alias("gbp_value"),
    )
    defects = create_literal_df(
        payments.sparkSession,
        ", ".join(
            ["sort_order int", *(f"{name} string" for name in KnownDefect._fields)]
        ),
        (
            (sort_order, *defect)
            for sort_order, defect in enumerate(KNOWN_DEFECTS, start=1)
        ),
    )
    # The right side of the left join is unique per measure, so Spark skips the aggregation if no metric is selected.
    metrics = (
        union_by_name([payment_metrics, settlement_metrics])
        .groupBy("measure")
        .agg(F.max("value").alias("row_count"), F.max("gbp_value").alias("gbp_value"))
    )
    return (
        defects.join(F.broadcast(metrics), "measure", "left")
        .select(
            "sort_order",
            "issue",
            "detail",
            "row_count",
            "gbp_value",
            "decision",
            "rationale",
            "status",
        )
        .orderBy("sort_order")
    )
