"""Anomaly scoring for payments, to find bad records that load successfully and pass all data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof.functions.money import AMOUNT_TYPE
from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.operators.joins import equi_join, lookup, lookup_in_place

# Pseudo-count that smooths merchants and accounts with little history towards the global statistics.
PRIOR_PAYMENTS = 20

# log(0) is undefined, so a zero amount is scored as half a penny.
_MIN_AMOUNT = 0.005
# Lower bound on the standard deviation, needed for merchants with a single price.
_MIN_SPREAD = 0.05

_OUTPUT_COLUMNS = (
    "txn_id",
    "source_system",
    "posted_date",
    "account_id",
    "merchant_name",
    "channel",
    "currency",
    "amount_gbp",
)


def score_payments(payments: DataFrame) -> DataFrame:
    """Return each payment with its anomaly `score`, a sum of three components, and the largest as `main_reason`.

    - amount: `amount_z` is the z-score of the log amount relative to `typical_amount`, the merchant's usual
      charge adjusted for the account's usual deviation. A hundredfold error is about five standard
      deviations away.
    - channel: how rare the channel is for the merchant.
    - currency: how rare the currency is for the account.

    Components are negative log likelihoods: a score higher by 2.3 is ten times less likely. A payment with a
    null amount is scored on the other two.
    """
    log_amount = F.when(
        F.isnotnull("amount_gbp"),
        F.ln(F.greatest(F.abs("amount_gbp"), F.lit(_MIN_AMOUNT))),
    )
    merchant_z = _z_score(log_amount, "merchant")
    df = materialize_as_parquet(payments.select(*_OUTPUT_COLUMNS))
    df = _with_peer_statistics(df, log_amount, "merchant_name", "channel", "merchant")
    df = _with_peer_statistics(df, merchant_z, "account_id", "currency", "account")
    df = df.withColumn("z", _z_score(merchant_z, "account"))

    components = {
        "amount": F.zeroifnull(F.pow("z", 2) / 2),
        "channel": F.col("merchant.surprise"),
        "currency": F.col("account.surprise"),
    }
    component_structs = (
        F.struct(value.alias("value"), F.lit(name).alias("name"))
        for name, value in components.items()
    )
    return df.select(
        *_OUTPUT_COLUMNS,
        F.expr("exp(merchant.centre + merchant.spread * account.centre)")
        .try_cast(AMOUNT_TYPE)
        .alias("typical_amount"),
        F.round("z", 3).alias("amount_z"),
        F.round(sum(components.values()), 3).alias("score"),
        F.greatest(*component_structs)["name"].alias("main_reason"),
    )


def _z_score(measure: Column, stats_col: str) -> Column:
    return (measure - F.col(f"{stats_col}.centre")) / F.col(f"{stats_col}.spread")


def _with_peer_statistics(
    df: DataFrame, measure: Column, entity_col: str, category_col: str, output_col: str
) -> DataFrame:
    """Add a struct with the entity's mean and standard deviation of `measure`, and the category's surprisal.

    Statistics are leave-one-out, so an outlier cannot mask itself. Only payments with a rare (entity, category)
    pair are shuffled, and the measure is computed after the join to keep it out of the shuffle.
    """
    z = F.col("z")
    aggregations = {
        "payments": F.count("*"),
        "n": F.count(z),
        "z": F.sum(z),
        "zz": F.sum(z * z),
    }
    grouped = df.withColumn("z", measure).groupBy(entity_col, category_col)
    pair_stats = materialize_as_parquet(
        grouped.agg(*(value.alias(key) for key, value in aggregations.items()))
    )
    totals = F.struct(*(F.zeroifnull(F.sum(key)).alias(key) for key in aggregations))

    profiles = pair_stats.select(
        entity_col, category_col, F.col("payments").alias("alike")
    )
    profiles = equi_join(
        profiles,
        pair_stats.groupBy(entity_col).agg(totals.alias("own")),
        [entity_col],
        nulls_match=True,
    )
    category_counts = pair_stats.groupBy(category_col).agg(
        F.sum("payments").alias("alike_anywhere")
    )
    profiles = lookup(
        profiles,
        category_counts,
        [category_col],
        nulls_match=True,
        weight="alike_anywhere",
    )

    def leave_one_out_mean(key: str, row_value: Column) -> Column:
        prior = PRIOR_PAYMENTS * F.try_divide(f"overall.{key}", "overall.n")
        peer_count = F.col("own.n") - row_value.isNotNull().cast("int")
        return (F.col(f"own.{key}") - F.zeroifnull(row_value) + prior) / (
            peer_count + PRIOR_PAYMENTS
        )

    mean = leave_one_out_mean("z", z)
    stddev = F.sqrt(
        F.greatest(leave_one_out_mean("zz", z * z) - mean * mean, F.lit(_MIN_SPREAD**2))
    )
    smoothed_count = (
        F.col("alike")
        - 1
        + PRIOR_PAYMENTS * F.col("alike_anywhere") / F.col("overall.payments")
    )
    surprisal = -F.ln(smoothed_count / (F.col("own.payments") - 1 + PRIOR_PAYMENTS))
    peer_stats = F.struct(
        mean.alias("centre"), stddev.alias("spread"), surprisal.alias("surprise")
    )
    return (
        lookup_in_place(
            df,
            materialize_as_parquet(profiles),
            [entity_col, category_col],
            nulls_match=True,
            weight="alike",
        )
        .withColumns({"z": measure, "overall": pair_stats.agg(totals).scalar()})
        .select(*df.columns, peer_stats.alias(output_col))
    )
