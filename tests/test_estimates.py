"""Tests that approximate results stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from pennyproof.analysis import queries as analysis
from pennyproof.crosscheck import build_expected_sql
from pennyproof.quality import queries as quality
from tests.support import (
    to_multiset,
    bank,
    day,
    collect_by_key,
    run_sql,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def many_values_dir(tmp_path_factory):
    """Write more distinct amounts and accounts than any sketch holds, with accounts near the heavy-hitter threshold."""
    rng = random.Random(6)
    accounts = ["hot"] * 40_000 + ["just in"] * 600 + ["just out"] * 479 + [None] * 900
    accounts += [f"A{rng.randrange(60_000)}" for _ in range(120_000 - len(accounts))]
    rng.shuffle(accounts)
    days = [day(n) for n in (1, 2, 31, 70)]
    banks = (
        bank(
            f"B{n}",
            rng.randrange(-(10**6), 10**17),
            customer_account=account,
            value_date=rng.choice(days),
        )
        for n, account in enumerate(accounts)
    )
    return write_tables(tmp_path_factory.mktemp("many"), banks=banks)


@pytest.fixture(params=["empty_dir", "awkward_dir", "many_values_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, model, columns):
    return run_sql(data_dir, f"SELECT {columns} FROM ({build_expected_sql(model)})")[1]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_column_profile(spark, data_dir):
    profile = quality.approx_raw_column_profile(spark, data_dir).collect()
    assert (
        len({(row.table_name, row.column_name) for row in profile})
        == len(profile)
        == 23
    )
    for table, column, *metrics in profile:
        col_values = pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[
            0
        ].to_pylist()
        padded_count = sum(
            isinstance(value, str) and value != value.strip(" ") for value in col_values
        )
        assert metrics == [
            len(col_values),
            col_values.count(None),
            padded_count,
            approx_count(len(set(col_values) - {None})),
        ]


def test_heavy_accounts(spark, data_dir):
    counts = Counter(
        row
        for row in query_exact_values(data_dir, "records_as_sent", "feed, account_id")
        if row[0] != "settlements"
    )
    feed_sizes = Counter(feed for feed, _ in counts.elements())
    actual = quality.approx_heavy_accounts(spark, data_dir).collect()
    heavy_hitters = {
        key
        for key, count in counts.items()
        if key[1] is not None and count >= 0.005 * feed_sizes[key[0]]
    }
    assert heavy_hitters <= {(row.feed, row.account_id) for row in actual}
    for feed, account_id, estimate, feed_rows in actual:
        assert account_id is not None
        assert feed_rows == feed_sizes[feed]
        assert counts[feed, account_id] >= 0.004 * feed_rows
        assert estimate == pytest.approx(
            counts[feed, account_id], abs=0.001 * feed_rows
        )


def test_amount_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for source, currency, amount in query_exact_values(
        data_dir, "int_payments_unioned", "source_system, currency, amount_gbp"
    ):
        if amount is not None:
            groups[source, currency].append(amount)
    actual = analysis.approx_amount_quantiles(spark, data_dir).collect()
    percentiles = (1, 25, 50, 75, 99)
    assert Counter(row[:3] for row in actual) == Counter(
        (*key, percentile) for key in groups for percentile in percentiles
    )
    for source, currency, percentile, n, amount in actual:
        sorted_amounts = sorted(groups[source, currency])
        min_rank = bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect_right(sorted_amounts, amount)
        tolerance = 0.001 * n + 1
        assert n == len(sorted_amounts)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_active_accounts(spark, data_dir):
    accounts_by_date = defaultdict(list)
    payments = query_exact_values(
        data_dir, "int_payments_unioned", "posted_date, account_id, is_unknown_account"
    )
    for posted_date, account_id, is_unknown in payments:
        if account_id is not None and not is_unknown:
            accounts_by_date[posted_date].append(account_id)

    def count_active(end_date, days):
        return approx_count(
            len(
                {
                    account
                    for offset in range(days)
                    for account in accounts_by_date[end_date - timedelta(offset)]
                }
            )
        )

    estimates = analysis.approx_active_accounts(spark, data_dir)
    actual = collect_by_key(
        estimates, "date_day", "payments", "accounts_day", "accounts_30_days"
    )
    calendar = query_exact_values(data_dir, "dim_dates", "date_day")
    assert actual == {
        date: (
            len(accounts_by_date[date]),
            count_active(date, 1),
            count_active(date, 30),
        )
        for (date,) in calendar
    }


def test_audit_sample_draws_source_rows_from_every_stratum(spark, data_dir):
    columns = [
        "source_system",
        "status",
        "txn_id",
        "posted_date",
        "account_id",
        "amount_gbp",
        "currency",
    ]
    fact_rows = query_exact_values(data_dir, "fct_payments", ", ".join(columns))
    sample = analysis.audit_sample(spark, data_dir)
    assert values(sample, *columns) <= to_multiset(fact_rows)
    expected_sizes = {
        (*stratum, size): min(size, 25)
        for stratum, size in Counter(row[:2] for row in fact_rows).items()
    }
    assert values(sample, "source_system", "status", "stratum_rows") == expected_sizes
