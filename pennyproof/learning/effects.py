"""Logistic regression of settlement failure on processor, risk band and reason codes."""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.analysis.failures import count_failures
from pennyproof.functions.conditions import has_reason
from pennyproof.operators.execution import materialize
from pennyproof.operators.reshape import create_literal_df

INTERCEPT = "intercept"
PENALTY = 0.0005

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-13


class _LossEvaluation(NamedTuple):
    """The loss, gradient and sparse Hessian (in coordinate format) for one coefficient vector."""

    loss: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvatures: np.ndarray


def fit_failure_odds_ratios(
    settlements: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Fit a logistic model of failure and return the odds ratio of each binary `term`.

    The fit minimises the mean log loss plus `penalty` times the sum of the terms' squared coefficients.
    Settlements are first aggregated, without loss of information, into counts per combination of terms. Each
    Newton step sums the gradient and Hessian over those counts in Spark, so only model-sized aggregates reach
    the driver. The result is empty unless both outcomes occur.
    """
    terms = F.array(
        F.lit(INTERCEPT),
        F.concat(F.lit("processor="), "processor"),
        F.concat(F.lit("risk_band="), "risk_band"),
        *(F.when(has_reason(code), f"code={code}") for code in rules.REASON_CODES),
    )
    pattern_counts = materialize(
        settlements.dropna(subset="is_reconciled")
        .groupBy(terms.alias("terms"))
        .agg(F.count("*").alias("n"), count_failures().alias("failed"))
        .withColumn("terms", F.array_compact("terms"))
    )
    by_term = pattern_counts.withColumn("term", F.explode("terms")).groupBy("term")
    counts = {
        term: (n, failed) for term, n, failed in by_term.sum("n", "failed").collect()
    }
    total, failed = counts.get(INTERCEPT, (0, 0))

    result_rows = []
    if 0 < failed < total:
        names = [
            INTERCEPT,
            *sorted(
                (counts.keys() - {INTERCEPT})
                | {f"code={code}" for code in rules.REASON_CODES}
            ),
        ]
        index_by_term = _collection_literal(
            {name: index for index, name in enumerate(names)}, "map<string, int>"
        )
        weighted_patterns = pattern_counts.select(
            F.transform("terms", lambda term: index_by_term[term]).alias("places"),
            (F.col("n") / total).alias("n"),
            (F.col("failed") / total).alias("failed"),
        )
        coefficients = _minimise_loss(
            materialize(weighted_patterns),
            ridge=np.array([0.0, *[penalty] * (len(names) - 1)]),
        )
        result_rows = zip(
            names,
            (counts.get(name, (0, 0))[0] for name in names),
            np.exp(coefficients),
            strict=True,
        )
    return create_literal_df(
        settlements.sparkSession,
        "term string, settlements bigint, odds_ratio double",
        result_rows,
    )


def _collection_literal(value: list | dict, data_type: str) -> Column:
    """Encode a collection of any size as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _minimise_loss(weighted_patterns: DataFrame, ridge: np.ndarray) -> np.ndarray:
    """Fit the coefficients with Newton's method, halving any step that would increase the loss."""
    beta = np.zeros(len(ridge))
    current = _evaluate_loss(weighted_patterns, beta, ridge)
    step = _solve_newton_step(current, ridge)
    for _ in range(_MAX_ITERATIONS):
        if (
            np.abs(current.gradient).max() < _TOLERANCE
            or np.abs(step).max() < _TOLERANCE
        ):
            break
        candidate = _evaluate_loss(weighted_patterns, beta - step, ridge)
        if candidate.loss > current.loss + _TOLERANCE:
            step = step / 2
        else:
            beta = beta - step
            current = candidate
            step = _solve_newton_step(candidate, ridge)
    return beta


def _evaluate_loss(
    weighted_patterns: DataFrame, beta: np.ndarray, ridge: np.ndarray
) -> _LossEvaluation:
    """Compute the loss, gradient and Hessian in one pass.

    Every pattern includes the intercept, so the intercept's row of sums gives the loss and gradient.
    """
    coefficients = _collection_literal(beta.tolist(), "array<double>")
    log_odds = F.aggregate(
        "places", F.lit(0.0), lambda acc, index: acc + coefficients[index]
    )
    term_pair_sums = (
        weighted_patterns.withColumn("z", log_odds)
        .withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
        .withColumn("one", F.explode("places"))
        .withColumn("other", F.explode("places"))
        .groupBy("one", "other")
        .agg(
            F.expr(
                "sum(n * (greatest(z, 0) + log1p(exp(-abs(z)))) - failed * z) AS loss"
            ),
            F.expr("sum(n * p - failed) AS slope"),
            F.expr("sum(n * p * (1 - p)) AS curvature"),
        )
    )
    rows, columns, losses, slopes, curvatures = (
        column.to_numpy() for column in term_pair_sums.toArrow().columns
    )
    gradient = np.bincount(columns, slopes * (rows == 0), len(beta)) + 2 * ridge * beta
    return _LossEvaluation(
        losses[rows + columns == 0].sum() + ridge @ beta**2,
        gradient,
        rows,
        columns,
        curvatures,
    )


def _solve_newton_step(evaluation: _LossEvaluation, ridge: np.ndarray) -> np.ndarray:
    """Solve Hessian x step = gradient by conjugate gradients, using only the non-zero Hessian entries."""
    step = np.zeros(len(ridge))
    residual = evaluation.gradient
    direction = evaluation.gradient
    for _ in range(10 * len(ridge)):
        if (squared_norm := residual @ residual) < (_TOLERANCE / 100) ** 2:
            break
        hessian_product = np.bincount(
            evaluation.rows,
            evaluation.curvatures * direction[evaluation.columns],
            len(ridge),
        )
        hessian_product += 2 * ridge * direction
        step_size = squared_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / squared_norm * direction
    return step
