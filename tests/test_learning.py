"""Tests for model convergence, holdout performance and handling of insufficient training data."""

import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pennyproof.learning import queries
from pennyproof.models.star import Star
from pennyproof.sources.store import TableStore
from tests.support import account, card, day, collect_by_key, make_settlement, values


def collect_labelled_settlements(spark, data_dir):
    return (
        Star(spark, data_dir).fct_settlements.dropna(subset="is_reconciled").collect()
    )


@pytest.fixture
def three_hundred_terms(tables):
    rng = random.Random(8)
    processors = [rng.randrange(295) for _ in range(3000)]
    return tables(
        settlements=[
            make_settlement(reconciled=rng.random() < n / 295, processor=f"P{n}")
            for n in processors
        ]
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "three_hundred_terms"])
def test_failure_effects_fit_converges_to_zero_gradient(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fit = collect_by_key(
        queries.failure_effects_fit(spark, data_dir),
        "term",
        "settlements",
        "odds_ratio",
    )
    coefficients = {term: math.log(odds_ratio) for term, (_, odds_ratio) in fit.items()}
    gradient = {
        term: 0 if term == "intercept" else 0.001 * value
        for term, value in coefficients.items()
    }
    rows = collect_labelled_settlements(spark, data_dir)
    term_counts = Counter()
    for row in rows:
        terms = {"intercept"} | {
            f"{name}={row[name]}"
            for name in ("processor", "risk_band")
            if row[name] is not None
        }
        terms |= {f"code={code}" for code in row.reason_codes or ()} & fit.keys()
        term_counts.update(terms)
        residual = 1 / (1 + math.exp(-sum(coefficients[term] for term in terms))) - (
            not row.is_reconciled
        )
        for term in terms:
            gradient[term] += residual / len(rows)
    assert sum(term.startswith("code=") for term in fit) == 5
    assert {term: count for term, (count, _) in fit.items()} == {
        term: term_counts[term] for term in fit
    }
    assert max(map(abs, gradient.values())) < 1e-12


def test_failure_effects_fit_is_empty_without_both_classes(spark, tables, empty_dir):
    assert queries.failure_effects_fit(
        spark, tables(settlements=[make_settlement(), make_settlement("S2", None)])
    ).isEmpty()
    assert queries.failure_effects_fit(spark, empty_dir).isEmpty()


def test_prior_strength_maximises_likelihood(spark, medium_dir):
    accounts = queries.account_failure_rates_smoothed(spark, medium_dir).collect()
    rows = collect_labelled_settlements(spark, medium_dir)
    assert {a.account_id: a.settlements for a in accounts} == Counter(
        row.account_id for row in rows
    )
    base_rate = sum(not row.is_reconciled for row in rows) / len(rows)

    def log_likelihood(strength):
        def log_rising_factorial(start, steps):
            return math.fsum(math.log(start + step) for step in range(steps))

        return math.fsum(
            log_rising_factorial(strength * base_rate, failed)
            + log_rising_factorial(strength * (1 - base_rate), n - failed)
            - log_rising_factorial(strength, n)
            for _, n, failed, *_ in accounts
        )

    (best_strength,) = {a.prior_strength for a in accounts}
    candidates = [
        best_strength * 0.9999,
        best_strength * 1.0001,
        *(10 ** (step / 4) for step in range(17)),
    ]
    assert log_likelihood(best_strength) > max(map(log_likelihood, candidates))
    assert all(
        a.smoothed_rate
        == pytest.approx(
            (a.failed + best_strength * base_rate) / (a.settlements + best_strength)
        )
        for a in accounts
    )


@pytest.mark.parametrize(
    ("outcomes", "strength"),
    [
        ({}, None),
        ({"A": [False, False], "B": [False]}, 10_000),
        ({"A": [False], None: [True]}, 10_000),
        ({"A": [False, True] * 5, "B": [False, True] * 5}, 10_000),
        ({"A": [False] * 9, "B": [True] * 9}, 1),
    ],
)
def test_prior_strength_boundary_cases(spark, tables, outcomes, strength):
    rows = [
        make_settlement(reconciled=label, account_id=name)
        for name, labels in outcomes.items()
        for label in labels
    ]
    smoothed_df = queries.account_failure_rates_smoothed(
        spark, tables(settlements=rows)
    )
    assert collect_by_key(smoothed_df, "account_id", "prior_strength") == dict.fromkeys(
        outcomes, strength
    )


def test_predictions_beat_baseline_on_holdout_set(spark, medium_dir, tmp_path):
    def log_loss(pairs):
        return -sum(
            math.log(1 - p if reconciled else p) for reconciled, p in pairs
        ) / len(pairs)

    predictions_df = queries.settlement_failure_model(
        spark, medium_dir, str(tmp_path)
    ).dropna(subset="is_reconciled")
    dated_rows = [
        row
        for row in collect_labelled_settlements(spark, medium_dir)
        if row.days_outstanding is not None
    ]
    train_counts = Counter(
        (row.processor, row.risk_band, row.is_reconciled)
        for row in dated_rows
        if row.days_outstanding >= 14
    )
    baseline = []
    for row in (row for row in dated_rows if row.days_outstanding < 14):
        failed, reconciled = (
            train_counts[row.processor, row.risk_band, label] for label in (False, True)
        )
        baseline.append((row.is_reconciled, (failed + 1) / (failed + reconciled + 2)))

    model_loss = log_loss(
        predictions_df.select("is_reconciled", "failure_probability").collect()
    )
    assert model_loss < log_loss(baseline)
    metrics = TableStore(spark, str(tmp_path)).read("failure_model_evaluation").first()
    assert tuple(metrics) == pytest.approx(
        (len(baseline), model_loss, log_loss(baseline))
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, tables):
    train_rows = [
        make_settlement(f"old {n}", n % 3 > 0, account_id=f"A{n % 6}", gross=n)
        for n in range(120)
    ]

    def predict_holdout(label):
        holdout_rows = [
            make_settlement(name, label, on=day(15), account_id=name)
            for name in ("A0", "A1", "unseen")
        ]
        predictions_df = queries.settlement_failure_model(
            spark,
            tables(settlements=train_rows + holdout_rows + [make_settlement(on=None)]),
        )
        return collect_by_key(predictions_df, "settlement_id", "failure_probability")

    probabilities = predict_holdout(False)
    assert probabilities == predict_holdout(True)
    assert 0 < probabilities["A1"] < probabilities["unseen"] < probabilities["A0"] < 1
    assert len(probabilities) == 3


def test_failure_probability_is_half_without_training_data(spark, tables):
    null_settlement = make_settlement(
        None,
        None,
        gross=None,
        codes=None,
        account_id=None,
        processor=None,
        risk_band=None,
    )
    predictions_df = queries.settlement_failure_model(
        spark, tables(settlements=[null_settlement])
    )
    assert values(predictions_df, "failure_probability") == {0.5: 1}


def test_injected_anomalies_get_highest_scores(spark, tables):
    rng = random.Random(8)
    prices = {"Cafe": 4, "Garage": 400}
    cards = [
        card(
            f"{name} {n}",
            f"{price * rng.lognormvariate(0, 0.3):.2f}",
            merchant_name=name,
            account_id=f"A{n % 4}",
        )
        for name, price in prices.items()
        for n in range(600)
    ]
    # Each anomalous amount would be typical for the other merchant.
    cards += [
        card("pence as pounds", "400.00", merchant_name="Cafe"),
        card("pounds as pence", "4.00", merchant_name="Garage"),
        card("strange currency", "4.00", merchant_name="Cafe", currency="XXX"),
        card("strange channel", None, merchant_name="Cafe", channel="post"),
    ]
    scores_df = queries.unusual_payment_scores(
        spark, tables(cards=cards, accounts=[account(f"A{n}") for n in range(4)])
    )
    top_anomalies = collect_by_key(
        scores_df.orderBy(F.desc("score")).limit(4),
        "txn_id",
        "main_reason",
        "typical_amount",
    )
    assert {txn_id: reason for txn_id, (reason, _) in top_anomalies.items()} == {
        "pence as pounds": "amount",
        "pounds as pence": "amount",
        "strange currency": "currency",
        "strange channel": "channel",
    }
    assert Decimal(3) < top_anomalies["pence as pounds"][1] < Decimal(5)


@pytest.mark.parametrize("folder", ["empty_dir", "awkward_dir"])
def test_every_payment_gets_a_finite_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = queries.unusual_payment_scores(spark, data_dir).collect()
    assert Counter(row.txn_id for row in scores) == values(
        Star(spark, data_dir).int_payments_unioned, "txn_id"
    )
    assert all(0 <= row.score < math.inf for row in scores)
