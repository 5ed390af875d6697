"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from quadpulse.queries import estimates
from quadpulse.queries.shared_sql import ISO_WEEK, TIMESTAMPED_USER_ACTIONS, UTC_DATE
from tests.helpers import run_sql


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    """Map the first two columns of each row to its remaining columns."""
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def assert_counts_are_close(pairs):
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(estimate >= 1 for estimate, _ in pairs)
    assert all(error <= max(3, 0.2 * exact) for error, exact in errors)
    assert sum(error <= max(1, 0.05 * exact) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_approx_monthly_reach_is_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT target_id, event_type, count(DISTINCT {ISO_WEEK}), count(DISTINCT user_id)
        FROM ({TIMESTAMPED_USER_ACTIONS})
        WHERE event_type IN ('view_post', 'view_event', 'qr_scan_success')
          AND target_id IS NOT NULL AND {ISO_WEEK} BETWEEN '2026_w50' AND '2026_w53'
        GROUP BY ALL"""
    exact = index_by_key(run_sql(data_dir, sql)[1])
    approx = index_by_key(estimates.approx_monthly_reach(spark, data_dir).collect())
    assert {key: row[0] for key, row in approx.items()} == {
        k: row[0] for k, row in exact.items()
    }
    assert_counts_are_close([(approx[key][1], exact[key][1]) for key in exact])


def test_approx_active_users_are_within_tolerance(spark, data_dir):
    sql = f"""
        WITH used AS (
            SELECT {UTC_DATE} AS seen, event_type, user_id, count(*) AS n
            FROM ({TIMESTAMPED_USER_ACTIONS}) GROUP BY ALL),
        days AS (SELECT seen AS today, event_type, sum(n) AS n, count(*) AS users
                 FROM used GROUP BY ALL)
        SELECT today, event_type, days.n, users, count(DISTINCT user_id)
        FROM days JOIN used USING (event_type)
        WHERE seen BETWEEN today - 27 AND today GROUP BY ALL"""
    exact = index_by_key(run_sql(data_dir, sql)[1])
    approx = index_by_key(estimates.approx_active_users(spark, data_dir).collect())
    assert {key: row[0] for key, row in approx.items()} == {
        k: row[0] for k, row in exact.items()
    }
    for column in (1, 2):
        assert_counts_are_close(
            [(approx[key][column], exact[key][column]) for key in exact]
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"""
        SELECT {ISO_WEEK}, event_type, list(metric_value ORDER BY metric_value) FROM app_actions
        WHERE metric_value IS NOT NULL AND server_timestamp IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(run_sql(data_dir, sql)[1])
    approx = index_by_key(
        estimates.approx_metric_percentiles(spark, data_dir).collect()
    )
    assert approx.keys() == exact.keys()
    for key, (values,) in exact.items():
        count, min_value, max_value, *percentiles = approx[key]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_approx_heavy_targets_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT {ISO_WEEK} AS week, target_id, count(*), sum(count(*)) OVER (PARTITION BY week)
        FROM app_actions WHERE target_id IS NOT NULL AND server_timestamp IS NOT NULL
        GROUP BY week, target_id"""
    exact = index_by_key(run_sql(data_dir, sql)[1])
    approx = index_by_key(estimates.approx_heavy_targets(spark, data_dir).collect())
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= approx.keys()
    for key, (estimate, week_total) in approx.items():
        assert week_total == exact[key][1]
        assert exact[key][0] >= 0.005 * week_total >= abs(estimate - exact[key][0])
