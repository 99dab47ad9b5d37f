"""Single-row summary of the reconciliation analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof.analysis import failures, reasons, significance
from pennyproof.operators.execution import materialize
from pennyproof.session import map_concurrently


def summarise_findings(settlements: DataFrame) -> DataFrame:
    """Summarise the unreconciled amount and whether a processor, a few accounts or a reason code explains it."""
    spark = settlements.sparkSession
    projected = materialize(
        settlements.select(
            "processor", "account_id", "gross_gbp", "is_reconciled", "reason_codes"
        )
    )
    reports = {
        "size": failures.headline,
        "holders": failures.concentration,
        "processors": lambda df: significance.any_processors_differ(
            failures.compute_processor_failure_rates(df)
        ),
        "codes": reasons.most_telling_code,
        "contradictions": failures.contradictions,
    }

    def build_subquery(name: str) -> Column:
        return reports[name](projected).select(F.struct("*")).scalar().alias(name)

    return (
        spark.range(1, numPartitions=1)
        .select(*map_concurrently(spark, build_subquery, reports))
        .select(
            "size.unreconciled",
            "size.gbp_unreconciled",
            "holders.accounts",
            "holders.top1_pct",
            "holders.top20_pct",
            "processors.processors_differ",
            "codes.widest_code",
            "codes.widest_gap",
            F.col("contradictions.pct").alias("contradictory_pct"),
        )
    )
