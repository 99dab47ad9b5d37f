"""The eleven models and their dependencies on each other and on the raw tables."""

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pennyproof import rules
from pennyproof.models import marts, register, staging
from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.session import run_concurrently
from pennyproof.sources.store import Commit
from pennyproof.sources.tables import RawTables

STAGING_VIEWS = (
    "stg_accounts",
    "stg_card_payments",
    "stg_bank_payments",
    "stg_settlements",
    "int_payments_unioned",
)
MART_TABLES = (
    "dim_accounts",
    "dim_dates",
    "fct_payments",
    "fct_settlements",
    "fct_settlement_reasons",
    "fct_data_quality_log",
)

# Source columns in the traced payments and staged settlements that downstream columns are derived from.
_CONTRADICTION_COLUMNS = ("is_reconciled", "reason_codes")
_COLUMN_DEPENDENCIES = {
    "date_day": {"posted_date"},
    "days_outstanding": {"batch_date"},
    "ageing_bucket": {"batch_date", "is_reconciled"},
    "reason_code": {"reason_codes"},
    "row_count": {
        "_first",
        "_sent",
        "is_unknown_account",
        "has_amount",
        "posted_date",
        *_CONTRADICTION_COLUMNS,
    },
    "gbp_value": {"gross_gbp", *_CONTRADICTION_COLUMNS},
}


class PaymentReconciliationError(RuntimeError):
    """Raised when the payment fact does not reconcile with the raw card row count."""


def _materialize_columns(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Materialize only the given columns. The others still resolve in a plan, but raise an error if evaluated."""
    materialized = materialize_as_parquet(
        rows.select(*(name for name in rows.columns if name in columns))
    )
    placeholders = (
        f"CAST(raise_error('{c} is not pinned') AS {dtype}) AS {c}"
        for c, dtype in rows.dtypes
        if c not in columns
    )
    return materialized.selectExpr("*", *placeholders)


class Star:
    """Lazily planned models over the raw tables in a directory, accessible as attributes or by name.

    Assigning to a model, e.g. its stored or materialized copy, overrides it for all models planned afterwards.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, period_end: date = rules.PERIOD_END
    ):
        self.raw = RawTables(spark, data_dir)
        self.period_end = period_end

    def __getitem__(self, model: str) -> DataFrame:
        return getattr(self, model)

    def __setitem__(self, model: str, rows: DataFrame) -> None:
        setattr(self, model, rows)

    def pinned(self, *models: str) -> "Star":
        """Eagerly materialize the named models so that repeated reads do not recompute them."""
        for model in models:
            self[model] = materialize_as_parquet(self[model])
        return self

    def narrowed(self, columns: Collection[str]) -> "Star":
        """Materialize the deduplicated payments and parsed settlements, pruned to what `columns` requires.

        This makes it cheap to read those columns from any model and to count the rows of the payment models.
        """
        required = {"source_system", "_staged", *columns}.union(
            *(_COLUMN_DEPENDENCIES.get(name, ()) for name in columns)
        )

        def materialize_payments() -> None:
            self._read_payments_from(
                _materialize_columns(self.traced_payments, required)
            )

        def materialize_settlements() -> None:
            if required.intersection(staging.SETTLEMENT_COLUMNS):
                self.stg_settlements = _materialize_columns(
                    self.stg_settlements, required
                )

        run_concurrently(self.raw.spark, materialize_payments, materialize_settlements)
        return self

    def for_counting(self) -> "Star":
        """Materialize `account_id` of the deduplicated cards, the only column that affects model row counts.

        Each payment model is then derived independently, so their row counts can be checked against each other.
        """
        self.kept_cards = _materialize_columns(self.kept_cards, ["account_id"])
        return self

    def account_for_cards(self) -> None:
        """Raise `PaymentReconciliationError` unless the traced fact's copy counts sum to the raw card row count.

        Comparing with the staged card rows would not detect a missing payment, as they are read back from the fact.
        """
        negated_counts = self.traced_payments.filter("_first").select(
            -F.col("_sent.copies")
        )
        (difference,) = (
            self.raw.card.select(F.lit(1).alias("rows"))
            .union(negated_counts)
            .agg(F.sum("rows"))
            .first()
        )
        if difference:
            raise PaymentReconciliationError(
                f"The raw card rows and the copies behind the payment fact differ by {difference}."
            )

    def store(self, mart: str, commit: Commit) -> DataFrame:
        """Replace a mart's table in a commit and use the stored table for subsequent reads.

        Rows are written unsorted, because sorting would make each task buffer all of its rows.
        The payment files also contain the tracing columns, which are excluded from the table schema.
        """
        if mart == "fct_payments":
            files = commit.store.write(mart, self.traced_payments)
            commit.replace(
                mart,
                files._replace(
                    schema=StructType([files.schema[c] for c in marts.PAYMENT_COLUMNS])
                ),
            )
            self._read_payments_from(commit.store.scan(files))
        else:
            self[mart] = commit.replace(mart, self[mart])
        return self[mart]

    def trace_payments(self, *, tally: bool) -> DataFrame:
        """Build the payment fact with tracing columns. `tally` adds the register's raw defect counts at extra cost."""
        deduplicated = (
            staging.deduplicate_card_rows_with_counts(self.raw.card)
            if tally
            else self.kept_cards
        )
        extra_columns = ["_sent"] if tally else []
        return marts.traced_payments(
            deduplicated,
            self.stg_bank_payments,
            self.stg_accounts,
            *extra_columns,
            raw_card=self.raw.card,
        )

    def _read_payments_from(self, traced: DataFrame) -> None:
        """Derive all models that depend on the deduplicated cards from one materialized traced fact."""
        self.traced_payments = traced
        self.fct_payments = traced.select(*marts.PAYMENT_COLUMNS)
        staged = (
            traced.filter("_staged")
            .select(*marts.PAYMENT_COLUMNS)
            .drop("has_amount", "region", "risk_band")
        )
        self.int_payments_unioned = staged
        self.stg_card_payments = staged.filter(
            F.col("source_system") == rules.CARD_SOURCE
        ).drop("source_system")

    @cached_property
    def stg_accounts(self) -> DataFrame:
        return staging.clean_accounts(self.raw.accounts)

    @cached_property
    def kept_cards(self) -> DataFrame:
        return staging.deduplicate_card_rows(self.raw.card)

    @cached_property
    def stg_card_payments(self) -> DataFrame:
        return staging.clean_card_payments(
            self.kept_cards, self.stg_accounts, raw_card=self.raw.card
        )

    @cached_property
    def stg_bank_payments(self) -> DataFrame:
        return staging.clean_bank_payments(self.raw.bank)

    @cached_property
    def stg_settlements(self) -> DataFrame:
        return staging.clean_settlements(self.raw.settlements)

    @cached_property
    def int_payments_unioned(self) -> DataFrame:
        return staging.union_payments(self.stg_card_payments, self.stg_bank_payments)

    @cached_property
    def dim_accounts(self) -> DataFrame:
        return marts.build_account_dimension(self.stg_accounts)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return marts.build_date_dimension(self.int_payments_unioned, self.period_end)

    @cached_property
    def traced_payments(self) -> DataFrame:
        return self.trace_payments(tally=True)

    @cached_property
    def fct_payments(self) -> DataFrame:
        return self.trace_payments(tally=False).select(*marts.PAYMENT_COLUMNS)

    @cached_property
    def fct_settlements(self) -> DataFrame:
        return marts.build_settlement_fact(self.stg_settlements)

    @cached_property
    def fct_settlement_reasons(self) -> DataFrame:
        return marts.build_reason_fact(self.fct_settlements)

    @cached_property
    def fct_data_quality_log(self) -> DataFrame:
        return register.build_defect_register(
            self.traced_payments, self.fct_settlements, self.period_end
        )
