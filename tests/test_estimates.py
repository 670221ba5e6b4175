"""Distinct-user estimates stay within their error bounds of the exact counts.

Bound: within max(1, 5%) of the exact count for at least 95% of rows and
within max(2, 15%) for every row; never below 1.
"""

from __future__ import annotations

import pytest

from tallyflow.plans import visits


def _check(exact: dict, estimate: dict) -> None:
    assert set(exact) == set(estimate)
    close = sum(abs(estimate[k] - v) <= max(1, 0.05 * v) for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(estimate[k] - v) <= max(2, 0.15 * v) for k, v in exact.items())
    assert min(estimate.values()) >= 1


@pytest.mark.parametrize("length", ["5 milliseconds", "1 day"])
def test_window_estimates(spark, data_root, length):
    lines = visits.lines_table(spark, str(data_root / "sf0.01"))
    exact = {(r[0], r[1]): r[2] for r in visits.window_distinct_users(lines, length).collect()}
    estimate = {(r[0], r[1]): r[2] for r in visits.window_distinct_users_approx(lines, length).collect()}
    _check(exact, estimate)


def test_running_estimates(spark, data_root):
    lines = visits.lines_table(spark, str(data_root / "sf0.01"))
    exact = {r.seq: r.distinct_users for r in visits.running_distinct_users(lines).collect()}
    estimate = {r.seq: r.users_estimate for r in visits.running_distinct_users_approx(lines, bucket_width=500).collect()}
    _check(exact, estimate)
