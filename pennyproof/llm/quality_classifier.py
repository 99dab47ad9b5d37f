"""Quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad texts are each modelled as a Gaussian over transformed text statistics. Bad texts vary in many
directions while good texts cluster tightly, which per-class covariances capture and a linear model cannot.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pennyproof.llm.statistics import text_statistics
from pennyproof.operators.execution import materialize_as_parquet

# Maps each count to its denominator. Features use the square root of the ratio to stabilise variance.
_RATIO_DENOMINATORS = {
    "n_symbols": "word_chars",
    "n_nonletters": "word_chars",
    "n_capitals": "word_chars",
    "n_exclamations": "word_chars",
    "n_words": "word_chars",
    "n_repeat_words": "n_words",
    "n_distinct_words": "n_words",
    "n_echoes": "n_words",
    "n_plain_words": "n_words",
    "n_short_words": "n_words",
    "n_dup_lines": "n_lines",
}
NUM_FEATURES = len(_RATIO_DENOMINATORS) + 1
# Prevents a singular covariance matrix when a feature is constant in the training data.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class's mean, inverse Cholesky factor of its covariance, and log prior minus half the log determinant."""

    mean: np.ndarray
    whitener: np.ndarray
    offset: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Build a Gaussian, factorising the covariance once for reuse during scoring."""
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(cholesky_factor.diagonal()).sum(),
        )

    def log_density(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = np.einsum("ij,nj->ni", self.whitener, feature_matrix - self.mean)
        return self.offset - (whitened**2).sum(axis=1) / 2


@dataclass(frozen=True)
class DiscriminantModel:
    """Fitted Gaussians for the bad and good classes."""

    bad: Gaussian
    good: Gaussian

    def score(self, features: Column | str = "features") -> Column:
        """Return the sigmoid of the good class's log odds per feature.

        Text statistics have heavier tails than a Gaussian, so unscaled log odds would saturate most scores at 1.
        """

        def predict_probability(batch: pa.Array) -> pa.Array:
            feature_matrix = (
                batch.flatten().to_numpy().reshape(len(batch), len(self.good.mean))
            )
            scaled_log_odds = (
                self.good.log_density(feature_matrix)
                - self.bad.log_density(feature_matrix)
            ) / feature_matrix.shape[1]
            return pa.array(np.exp(-np.logaddexp(0, -scaled_log_odds)))

        return F.arrow_udf(predict_probability, "double")(features)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `features` of its full text. Null texts are treated as empty."""
    counts = F.col("counts")
    ratio_features = (
        F.sqrt(counts[numerator] / F.greatest(counts[denominator], F.lit(1)))
        for numerator, denominator in _RATIO_DENOMINATORS.items()
    )
    statistics = docs.select("doc_id", text_statistics().alias("counts"))
    return statistics.select(
        "doc_id", F.array(F.log1p(counts["n_words"]), *ratio_features).alias("features")
    )


def fit_discriminant(
    examples: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> DiscriminantModel:
    """Fit the model on all rows of `features` and `quality` (0 or 1), collecting only per-class moments.

    Each class covariance is blended with the pooled covariance by `pooling`, then shrunk towards the pooled
    diagonal by `shrinkage`. If either class has no examples, all texts get the same score, based on the priors.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1."
        )
    feature_columns = [F.col("features")[i] for i in range(NUM_FEATURES)]
    moments = examples.groupBy("quality").agg(
        F.count("*").alias("examples"),
        F.array(*map(F.avg, feature_columns)).alias("mean"),
        F.array(
            *(
                F.avg(left * right)
                for left, right in combinations_with_replacement(feature_columns, 2)
            )
        ).alias("products"),
    )
    class_moments = {
        row["quality"]: row
        for row in moments.filter(F.col("quality").isin(0, 1)).collect()
    }
    counts = np.array(
        [
            class_moments[label]["examples"] if label in class_moments else 0
            for label in (0, 1)
        ]
    )
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return DiscriminantModel(
            *(
                Gaussian.of(np.zeros(NUM_FEATURES), np.eye(NUM_FEATURES), prior)
                for prior in priors
            )
        )

    covariances = [_covariance(class_moments[label]) for label in (0, 1)]
    pooled_covariance = np.average(covariances, axis=0, weights=counts)
    shrinkage_target = np.diag(np.maximum(pooled_covariance.diagonal(), _MIN_VARIANCE))

    def build_regularised_gaussian(label: int) -> Gaussian:
        blended_covariance = (1 - pooling) * covariances[
            label
        ] + pooling * pooled_covariance
        shrunk_covariance = (
            1 - shrinkage
        ) * blended_covariance + shrinkage * shrinkage_target
        return Gaussian.of(
            np.array(class_moments[label]["mean"]), shrunk_covariance, priors[label]
        )

    return DiscriminantModel(
        build_regularised_gaussian(0), build_regularised_gaussian(1)
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> DataFrame:
    """Train on `labels` (`doc_id`, `quality`) and return `doc_id`, `score` and `predicted` for each row of `docs`.

    Scores depend only on the text; null and empty texts are also scored. `predicted` is 1 when `score` >= 0.5.
    Labels with a null id or a quality other than 0 or 1 are ignored, duplicate labels count once, and a document
    with conflicting labels is an example of both classes. Duplicate documents are scored and used for training
    once per row. Other columns are ignored. Empty input gives empty output.
    """
    features = materialize_as_parquet(extract_document_features(docs))
    distinct_labels = labels.select("doc_id", "quality").distinct()
    model = fit_discriminant(
        features.join(distinct_labels, "doc_id"), pooling, shrinkage
    )
    scores = features.select("doc_id", model.score().alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _covariance(moments: Row) -> np.ndarray:
    second_moments = np.zeros((NUM_FEATURES, NUM_FEATURES))
    second_moments[np.triu_indices(NUM_FEATURES)] = moments["products"]
    return (
        second_moments
        + np.triu(second_moments, 1).T
        - np.outer(moments["mean"], moments["mean"])
    )
