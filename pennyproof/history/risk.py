"""Compare account risk bands at payment posting time with current risk bands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyproof.functions.money import total
from pennyproof.history.versions import AccountHistory, next_version_value
from pennyproof.operators.joins import lookup

_MICROS_PER_DAY = 86_400_000_000


def _get_daily_versions(log: DataFrame) -> DataFrame:
    """Return the version in effect at the start of each UTC `day`, through the latest version's first day."""
    micros = F.unix_micros("committed_at")
    next_midnight = micros + F.pmod(-micros, _MICROS_PER_DAY)
    periods = log.withColumn(
        "first_day",
        F.date_from_unix_date((next_midnight / _MICROS_PER_DAY).cast("int")),
    )
    return (
        periods.withColumn(
            "last_day",
            F.coalesce(F.date_sub(next_version_value("first_day"), 1), "first_day"),
        )
        .filter("first_day <= last_day")
        .select(
            "version_id", F.explode(F.sequence("first_day", "last_day")).alias("day")
        )
    )


def _get_min_risk_band(accounts: DataFrame, alias: str, *keys: str) -> DataFrame:
    return accounts.groupBy(*keys, F.trim("account_id").alias("account_id")).agg(
        F.min("risk_band").alias(alias)
    )


def compute_band_migration(
    payments: DataFrame, raw_accounts: DataFrame, history: AccountHistory
) -> DataFrame:
    """Aggregate payment counts and amounts by currency, `band_then` and `band_now`.

    Exploding versions to one row per day turns the as-of lookup into an equi-join. Payments are pre-aggregated
    by account and version before joining to the account tables.
    """
    versions = _get_daily_versions(history.log)
    last_day = versions.agg(F.max("day")).scalar()
    dated_payments = payments.withColumn(
        "day", F.when(F.isnotnull("posted_date"), F.least("posted_date", last_day))
    )
    totals = (
        lookup(dated_payments, versions, ["day"])
        .groupBy("version_id", "account_id", "currency")
        .agg(F.count("*").alias("payments"), F.sum("amount_gbp").alias("amount"))
    )
    return (
        totals.join(
            _get_min_risk_band(history.rows, "band_then", "version_id"),
            ["version_id", "account_id"],
            "left",
        )
        .join(_get_min_risk_band(raw_accounts, "band_now"), "account_id", "left")
        .groupBy("band_then", "band_now", "currency")
        .agg(F.sum("payments").alias("payments"), total("amount").alias("amount"))
    )
