"""Publish the models to a catalog under stable names for SQL-only clients.

The five staging models become views in the `staging` schema, and the six marts become Parquet tables in `marts`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pennyproof import rules
from pennyproof.functions import documents
from pennyproof.models import staging
from pennyproof.models.star import MART_TABLES
from pennyproof.operators.dedup import build_dedup_sql
from pennyproof.operators.joins import should_use_shuffle_hash_join
from pennyproof.plans.build import nightly_build
from pennyproof.session import resolve_hadoop_path
from pennyproof.sources.feeds import ACCOUNTS, BANK, CARD, SETTLEMENTS
from pennyproof.sources.store import TableStore
from pennyproof.sources.tables import RawTables

SESSION_CATALOG = "spark_catalog"


def publish_models(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    catalog: str = SESSION_CATALOG,
    period_end: date = rules.PERIOD_END,
) -> DataFrame:
    """Build the marts in `target_dir`, register all models in the catalog, and return the build summary.

    Each table's location is switched atomically, so readers never see missing, partial or duplicated data. Sessions
    that have already read a table see the new rows after `REFRESH TABLE`. Failed checks do not block publishing.
    """
    summary_df = nightly_build(spark, data_dir, target_dir, period_end)
    snapshot = TableStore(spark, target_dir).snapshot()
    for schema in ("staging", "marts"):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {catalog}.{schema} {_build_location_clause(spark, f'{target_dir}/{schema}.db')}"
        )
    publish_views(spark, data_dir, catalog)
    for mart in MART_TABLES:
        table_schema, (folder,) = snapshot.files(mart)
        table_name = f"{catalog}.marts.{mart}"
        location = _build_location_clause(spark, f"{target_dir}/{folder}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({table_schema.toNullable().toDDL()}) USING parquet {location}"
        )
        spark.sql(f"ALTER TABLE {table_name} SET {location}")
    return summary_df


def publish_views(
    spark: SparkSession, data_dir: str, catalog: str = SESSION_CATALOG
) -> None:
    """Create or replace the staging views, which read whatever files are in the raw tables' directories.

    Each load writes to new directories, so call this again after a load to expose its rows before the next build.
    """
    for view, definition in _build_view_definitions(
        RawTables(spark, data_dir), f"{catalog}.staging"
    ).items():
        spark.sql(f"CREATE OR REPLACE VIEW {catalog}.staging.{view} AS {definition}")


def _build_location_clause(spark: SparkSession, path: str) -> str:
    escaped_path = (
        resolve_hadoop_path(spark, path)[1]
        .toString()
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"


def _build_view_definitions(raw: RawTables, schema: str) -> dict[str, str]:
    """Build each view's SQL from the same column expressions as the staging functions."""
    # A shuffle hash join keeps only account IDs in memory. A sort-merge join sorts the payments, with all rows for
    # a skewed account in one task.
    hint = (
        "/*+ SHUFFLE_HASH(listed) */"
        if should_use_shuffle_hash_join(raw.accounts.select("account_id"))
        else ""
    )
    deduplicated_cards_sql = f"""
        SELECT {hint} sent.*, listed.account_id IS NULL AS is_unknown_account
        FROM ({build_dedup_sql(raw.sql(CARD), "txn_id", staging.CARD_DEDUP_ORDER)}) sent
        LEFT JOIN {schema}.stg_accounts listed ON listed.account_id = trim(sent.account_id)"""

    settlements_sql = raw.sql(SETTLEMENTS)
    for step in documents.build_parsing_steps("payload", staging.SETTLEMENT_PATHS):
        settlements_sql = f"(SELECT *, {step} FROM {settlements_sql})"
    field_exprs = {
        field.column: field.read(field.path) for field in staging.SETTLEMENT_FIELDS
    }
    field_exprs["account_id"] = f"trim({field_exprs['account_id']})"

    return {
        "stg_accounts": f"SELECT {', '.join(staging.ACCOUNT_CLEANING_EXPRS)} FROM {raw.sql(ACCOUNTS)}",
        "stg_card_payments": f"SELECT {', '.join(staging.CARD_CLEANING_EXPRS)} FROM ({deduplicated_cards_sql})",
        "stg_bank_payments": f"SELECT {', '.join(staging.BANK_CLEANING_EXPRS)} FROM {raw.sql(BANK)}",
        "stg_settlements": f"SELECT {', '.join(f'{expr} AS {name}' for name, expr in field_exprs.items())} FROM {settlements_sql}",
        "int_payments_unioned": f"""
            SELECT *, '{rules.CARD_SOURCE}' AS source_system FROM {schema}.stg_card_payments
            UNION ALL
            SELECT txn_id, posted_date, account_id, false, merchant_name, amount_gbp, currency, channel, status,
                '{rules.BANK_SOURCE}'
            FROM {schema}.stg_bank_payments""",
    }
