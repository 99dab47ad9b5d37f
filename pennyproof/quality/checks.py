"""Data quality checks for the models. Each check looks for violations and passes if it finds none."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyproof.operators.dedup import split_duplicate_candidates
from pennyproof.operators.joins import exceeds_broadcast_threshold
from pennyproof.operators.reshape import create_literal_df, count_rows, union_by_name
from pennyproof.session import run_concurrently

REPORT_TABLE = "check_report"

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"

PASS = "pass"
WARN = "warn"
ERROR = "error"


class ModelProvider(Protocol):
    """Any object that supports model lookup by name, such as a `Star` or a dict."""

    def __getitem__(self, model: str, /) -> DataFrame: ...


class ColumnCheck(NamedTuple):
    """A check on one column. Violations are grouped by the `shown` column, which defaults to the checked column.

    A uniqueness check can set `same_values` to another model with row-for-row identical values to reuse its counts.
    """

    model: str
    column: str
    kind: str
    allowed: Sequence[str] = ()
    shown: str | None = None
    severity: str = ERROR
    same_values: str | None = None

    def suspect(self) -> Column:
        """Return a predicate for candidate violations. Only uniqueness checks need a count to confirm them."""
        if self.kind == NOT_NULL:
            return F.isnull(self.column)
        if self.kind == ACCEPTED_VALUES:
            return ~F.col(self.column).isin(*self.allowed)
        return F.isnotnull(self.column)


class RowCountCheck(NamedTuple):
    """A check that a model's row count equals the sum of its sources' row counts."""

    name: str
    model: str
    sources: Sequence[str]


class RelationshipCheck(NamedTuple):
    """A referential integrity check: every non-null value in the column must be a key of the parent model."""

    model: str
    column: str
    parent_model: str
    parent_key: str


class CheckResult(NamedTuple):
    """The result of a check. `status` is `pass`, or the check's severity if it failed."""

    model: str
    column_name: str
    check_name: str
    failures: int
    status: str


def _count_violating_values(
    models: ModelProvider, checks: dict[int, ColumnCheck]
) -> DataFrame:
    """Return the row count `n` for each check ID (`number`) and violating `value`.

    Each model is scanned once for its unique key and once for all other checks, exploding only the violating rows.
    All checks share one shuffle of partial counts. Large models are prefiltered to duplicate candidates, which
    costs an extra scan of the keys but keeps those known to be unique out of the shuffle.
    """
    check_ids_by_key = defaultdict(list)
    checks_by_model = defaultdict(dict)
    for check_id, check in checks.items():
        if check.kind == UNIQUE:
            check_ids_by_key[check.same_values or check.model, check.column].append(
                check_id
            )
        else:
            checks_by_model[check.model][check_id] = check

    def get_duplicate_candidates(model: str, column: str) -> DataFrame:
        df = models[model]
        return (
            split_duplicate_candidates(df, column)[0]
            if exceeds_broadcast_threshold(df)
            else df
        )

    def find_candidate_violations(
        df: DataFrame, model_checks: dict[int, ColumnCheck]
    ) -> DataFrame:
        check_structs = (
            F.struct(
                F.when(check.suspect(), check_id).alias("number"),
                F.col(check.shown or check.column).cast("string").alias("value"),
            )
            for check_id, check in model_checks.items()
        )
        candidates_df = df.filter(
            reduce(or_, (check.suspect() for check in model_checks.values()))
        )
        return candidates_df.select(F.inline(F.array(*check_structs))).dropna(
            subset="number"
        )

    scans = [
        (get_duplicate_candidates(*key), {ids[0]: checks[ids[0]]})
        for key, ids in check_ids_by_key.items()
    ]
    scans += [
        (models[model], model_checks) for model, model_checks in checks_by_model.items()
    ]
    counts_df = (
        union_by_name(find_candidate_violations(*scan) for scan in scans)
        .groupBy("number", "value")
        .agg(F.count("*").alias("n"))
    )
    shared_check_ids = F.coalesce(
        *(
            F.when(F.col("number") == ids[0], F.lit(ids))
            for ids in check_ids_by_key.values()
            if ids[1:]
        ),
        F.array("number"),
    )
    is_unique_check = F.col("number").isin(
        [ids[0] for ids in check_ids_by_key.values()]
    )
    return counts_df.filter(~is_unique_check | (F.col("n") > 1)).withColumn(
        "number", F.explode(shared_check_ids)
    )


def find_violations(models: ModelProvider, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Return one row per check and violating `value`, with its row count `n`."""
    violations_df = _count_violating_values(models, dict(enumerate(checks)))
    labels_df = create_literal_df(
        violations_df.sparkSession,
        "number int, model string, column_name string, check_name string, severity string",
        (
            (check_id, c.model, c.column, c.kind, c.severity)
            for check_id, c in enumerate(checks)
        ),
    )
    return violations_df.join(F.broadcast(labels_df), "number").select(
        *labels_df.columns[1:], "value", "n"
    )


def count_model_rows(
    models: ModelProvider, checks: Sequence[RowCountCheck]
) -> DataFrame:
    """Return a single row with the row count of every model the checks compare."""
    return count_rows(
        {
            name: models[name]
            for check in checks
            for name in (check.model, *check.sources)
        }
    )


def compare_row_counts(
    counts_df: DataFrame, checks: Sequence[RowCountCheck]
) -> DataFrame:
    """Return the model and source row counts for each check, and whether they match."""
    comparisons = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.col(check.model).alias("model_rows"),
            sum(map(F.col, check.sources)).alias("source_rows"),
        )
        for check in checks
    ]
    return counts_df.select(F.inline(F.array(*comparisons))).withColumn(
        "passed", F.expr("model_rows = source_rows")
    )


def find_relationship_violations(
    models: ModelProvider, checks: Sequence[RelationshipCheck]
) -> DataFrame:
    """Return foreign key values that have no parent row, each with its row count `n`.

    Both sides are reduced to distinct keys before the join to avoid skew.
    """

    def find_orphan_keys(check: RelationshipCheck) -> DataFrame:
        child_keys_df = (
            models[check.model]
            .dropna(subset=check.column)
            .groupBy(F.col(check.column).alias("key"))
            .count()
        )
        parent_keys_df = (
            models[check.parent_model]
            .select(F.col(check.parent_key).alias("key"))
            .distinct()
        )
        return child_keys_df.join(parent_keys_df, "key", "left_anti").select(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.col("key").cast("string").alias("bad_value"),
            F.lit(check.parent_model).alias("parent_model"),
            F.col("count").alias("n"),
        )

    return union_by_name(map(find_orphan_keys, checks))


def evaluate_checks(
    models: ModelProvider,
    column_checks: Sequence[ColumnCheck],
    count_checks: Sequence[RowCountCheck],
) -> tuple[list[CheckResult], dict[str, int]]:
    """Run the checks and return their results, along with the row count of each model involved.

    Not-null checks count one failure per row and run in the same pass as the row counts. Other column checks
    count one failure per violating value. Only one count per check and per model is collected to the driver.
    """
    checked_models = [check.model for check in column_checks]
    model_names = list(
        dict.fromkeys(
            checked_models
            + [name for check in count_checks for name in (check.model, *check.sources)]
        )
    )
    not_null_checks = {
        check_id: check
        for check_id, check in enumerate(column_checks)
        if check.kind == NOT_NULL
    }
    value_checks = {
        check_id: check
        for check_id, check in enumerate(column_checks)
        if check_id not in not_null_checks
    }

    def count_rows_and_nulls() -> dict:
        check_ids_by_model = {
            name: [
                check_id
                for check_id, check in not_null_checks.items()
                if check.model == name
            ]
            for name in model_names
        }
        null_flags_df = union_by_name(
            models[name].selectExpr(
                f"'{name}' AS model",
                *(
                    f"{not_null_checks[check_id].column} IS NULL AS null_{i}"
                    for i, check_id in enumerate(check_ids_by_model[name])
                ),
            )
            for name in model_names
        )
        counts = (
            null_flags_df.groupBy("model")
            .agg(F.count("*"), *map(F.count_if, null_flags_df.columns[1:]))
            .collect()
        )
        return {
            key: count
            for name, *model_counts in counts
            for key, count in zip(
                [name, *check_ids_by_model[name]], model_counts, strict=False
            )
        }

    def count_value_failures() -> dict:
        return (
            dict(
                _count_violating_values(models, value_checks)
                .groupBy("number")
                .count()
                .collect()
            )
            if value_checks
            else {}
        )

    row_and_null_counts, value_failures = run_concurrently(
        models[model_names[0]].sparkSession, count_rows_and_nulls, count_value_failures
    )
    counts = defaultdict(int, row_and_null_counts | value_failures)
    results = [
        CheckResult(
            check.model,
            check.column,
            check.kind,
            counts[check_id],
            check.severity if counts[check_id] else PASS,
        )
        for check_id, check in enumerate(column_checks)
    ]
    for check in count_checks:
        is_mismatch = counts[check.model] != sum(
            counts[source] for source in check.sources
        )
        results.append(
            CheckResult(
                check.model,
                "*",
                check.name,
                int(is_mismatch),
                ERROR if is_mismatch else PASS,
            )
        )
    return results, {name: counts[name] for name in model_names}


def build_check_report(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    """Convert the check results to a DataFrame."""
    schema = "model string, column_name string, check_name string, failures bigint, status string"
    return create_literal_df(spark, schema, results).coalesce(1)


def has_errors(report_df: DataFrame) -> bool:
    """Return whether any check in the report has error status. Warnings are ignored."""
    return not report_df.filter(F.col("status") == ERROR).isEmpty()
