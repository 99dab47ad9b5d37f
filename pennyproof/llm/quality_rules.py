"""Quality filtering by weak supervision.

Each rule labels a text as good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy from
the agreement between rules (Dawid and Skene, 1979), and the votes are combined into a single probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof.llm.statistics import text_statistics
from pennyproof.operators.execution import materialize_as_parquet

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
# Ratios are too noisy below this word count, so the rules abstain.
_MIN_WORDS_TO_VOTE = 20
# Pseudo-count per class and prior rule accuracies, used to initialise and smooth the fit.
_IMAGINED_TEXTS = 10
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-10


@dataclass(frozen=True)
class Rule:
    """Labelling function that compares a SQL `measure` of the statistics with inclusive `good` and `bad` thresholds."""

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return the vote for each row, abstaining between the thresholds, on null measures and on short texts."""
        normalised_measure = (F.expr(self.measure) - self.good) / (self.bad - self.good)
        too_short = F.col("n_words") < _MIN_WORDS_TO_VOTE
        return (
            F.when(too_short, ABSTAIN)
            .when(normalised_measure <= 0, GOOD)
            .when(normalised_measure >= 1, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    Rule("nonletters", "try_divide(n_nonletters, word_chars)", good=0.08, bad=0.15),
    Rule("plain_words", "try_divide(n_plain_words, n_words)", good=0.7, bad=0.55),
    Rule("function_words", "try_divide(n_short_words, n_words)", good=0.15, bad=0.08),
    Rule("capitals", "try_divide(n_capitals, word_chars)", good=0.1, bad=0.3),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", good=0.02, bad=0.2),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", good=0.15, bad=0.4),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.3),
    Rule("echoes", "try_divide(n_echoes, n_words)", good=0.05, bad=0.2),
    Rule(
        "vocabulary", "try_divide(ln(n_distinct_words), ln(n_words))", good=0.8, bad=0.7
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text and each rule's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good text and the log-likelihood ratios of each rule's good and bad votes.

        Rules estimated to be worse than chance get zero weight instead of being inverted.
        """
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.maximum(np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)), 0),
            np.minimum(np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad), 0),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        prior_log_odds, good_vote_weights, bad_vote_weights = self.log_odds()
        evidence = (
            F.when(votes[i] == GOOD, good_weight)
            .when(votes[i] == BAD, bad_weight)
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_vote_weights.tolist(), bad_vote_weights.tolist())
            )
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(prior_log_odds))))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model to distinct vote patterns and their counts using EM. No ground-truth labels are needed."""
    voted_good = patterns == GOOD
    voted_bad = patterns == BAD
    voted = patterns != ABSTAIN
    posterior = 0.5 ** voted_bad.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        expected_good = counts * posterior
        expected_bad = counts * (1 - posterior)
        model = LabelModel(
            (expected_good.sum() + _IMAGINED_TEXTS)
            / (counts.sum() + 2 * _IMAGINED_TEXTS),
            (expected_good @ voted_good + _IMAGINED_TEXTS * _PRIOR_ON_GOOD)
            / (expected_good @ voted + _IMAGINED_TEXTS),
            (expected_bad @ voted_bad + _IMAGINED_TEXTS * _PRIOR_ON_BAD)
            / (expected_bad @ voted + _IMAGINED_TEXTS),
        )
        prior_log_odds, good_vote_weights, bad_vote_weights = model.log_odds()
        previous_posterior = posterior
        posterior = 1 / (
            1
            + np.exp(
                -(
                    prior_log_odds
                    + voted_good @ good_vote_weights
                    + voted_bad @ bad_vote_weights
                )
            )
        )
        if np.allclose(posterior, previous_posterior, rtol=0, atol=_TOLERANCE):
            break
    return model


def fit_label_model(statistics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the label model on all rows of text statistics. The driver collects at most 3 ** len(rules) counts."""
    rows = sorted(statistics.groupBy(_votes(rules).alias("votes")).count().collect())
    patterns = np.array([row["votes"] for row in rows]).reshape(len(rows), len(rules))
    return estimate_accuracies(patterns, np.array([row["count"] for row in rows]))


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the text statistics, `votes`, `quality`, `base_failed` and `kept` for each row of `docs`.

    `quality` is the probability that the text is good. `base_failed` flags texts with fewer than 50 words
    (including null and empty texts) or with over half their words in repeated phrases. Other rows are `kept` if
    `quality` >= `threshold`. Only the text is evaluated: ids may be null or duplicated, every row contributes to
    the fit, and other columns are ignored. Empty input gives empty output.
    """
    statistics = materialize_as_parquet(
        docs.select("doc_id", text_statistics().alias("counts")).select(
            "doc_id", "counts.*"
        )
    )
    return _with_verdict(
        statistics, rules, fit_label_model(statistics, rules), threshold
    )


def keep_good_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with all columns. Texts are scanned twice and never shuffled."""
    statistics = docs.select(
        F.struct("*").alias("row"), text_statistics().alias("counts")
    ).select("row", "counts.*")
    return (
        _with_verdict(statistics, rules, fit_label_model(statistics, rules), threshold)
        .filter("kept")
        .select("row.*")
    )


def _votes(rules: Sequence[Rule]) -> Column:
    return F.array(*(rule.vote() for rule in rules))


def _with_verdict(
    statistics: DataFrame, rules: Sequence[Rule], model: LabelModel, threshold: float
) -> DataFrame:
    return (
        statistics.withColumn("votes", _votes(rules))
        .withColumn("quality", model.posterior(F.col("votes")))
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (2 * F.col("n_repeat_words") > F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )
