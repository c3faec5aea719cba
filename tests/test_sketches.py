"""Tests that sketch estimates stay within their documented error bounds."""

import math

import numpy as np
import pytest

from kpiwatch.operators.sketches import find_heavy_hitters
from kpiwatch.plans.audience_store import AudienceStore
from kpiwatch.queries import audience, audience_sql, loading, series, series_sql
from kpiwatch.queries.dataset_sql import EVENTS
from tests.helpers import as_pandas, collect_sorted_rows, run_sql


def join_with_exact(approx_df, sql, data_dir, keys):
    """Join estimates to the exact SQL results, asserting that both have the same keys."""
    approx_pdf = as_pandas(approx_df.toArrow(), keys)
    exact_pdf = as_pandas(run_sql(sql, data_dir), keys)
    joined_pdf = approx_pdf.merge(exact_pdf, on=keys, validate="one_to_one")
    assert len(joined_pdf) == len(approx_pdf) == len(exact_pdf) > 0
    return joined_pdf


def within(estimate, exact, rel_tol, abs_tol):
    return (estimate - exact).abs() <= np.maximum(rel_tol * exact, abs_tol)


def is_within_rank_error(estimate, sorted_values, quantile, rank_error):
    count = len(sorted_values)
    min_rank = max(1, math.floor((quantile - rank_error) * count))
    max_rank = min(count, math.ceil((quantile + rank_error) * count) + 1)
    return (
        sorted_values[min_rank - 1] - 1e-6
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-6
    )


def test_approx_bucket_users_within_tolerance(spark, tables):
    sql = f"""WITH {EVENTS} SELECT service, ts, count(*) AS n, count(DISTINCT user_id) AS users
              FROM identified GROUP BY ALL"""
    joined_pdf = join_with_exact(
        audience.approx_bucket_users(spark, tables), sql, tables, ["service", "ts"]
    )
    assert (joined_pdf.actions == joined_pdf.n).all()
    assert within(joined_pdf.users_estimate, joined_pdf.users, 0.05, 2).all()


def test_approx_weekly_audience_within_tolerance(spark, tables):
    approx_df = audience.approx_weekly_audience(spark, tables)
    joined_pdf = join_with_exact(
        approx_df, audience_sql.ROLLING_ACTIVE_USERS, tables, ["scope", "event_date"]
    )
    assert within(joined_pdf.dau_estimate, joined_pdf.dau, 0.05, 2).all()
    assert within(joined_pdf.wau_estimate, joined_pdf.wau, 0.05, 2).all()


def test_high_cardinality_sketch_is_compact_and_accurate(spark, tmp_path):
    num_users = 2_000_000
    events_df = spark.range(num_users).selectExpr(
        "id AS user_id", "'feed' service", "timestamp(0) time"
    )
    store = AudienceStore(spark, str(tmp_path / "sketches"))
    store.summarise(events_df)
    assert len(store.table.read().first()["sketch"]) < 17_000
    assert (
        collect_sorted_rows(store.audiences(), "wau_estimate")
        == [pytest.approx((num_users,), rel=0.03)] * 2
    )


def test_approx_arrival_delay_within_rank_error(spark, tables):
    sql = f"""WITH {EVENTS} SELECT service, ingested_at::DATE AS arrival_date,
              list_sort(list((epoch_us(ingested_at) - epoch_us(time)) / 1e6)) AS delays
              FROM timed GROUP BY ALL"""
    approx_df = loading.approx_arrival_delay(spark, tables)
    for row in join_with_exact(
        approx_df, sql, tables, ["service", "arrival_date"]
    ).itertuples():
        assert row.row_count == len(row.delays) and row.p50 <= row.p90 <= row.p99
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert is_within_rank_error(estimate, row.delays, quantile, 0.002)


def test_approx_iqr_fences_use_quartiles_within_rank_error(spark, tables):
    sql = f"""SELECT metric, list_sort(list(residual)) AS ordered FROM ({series_sql.DECOMPOSE})
              WHERE residual IS NOT NULL GROUP BY ALL"""
    approx_df = series.approx_iqr_fences(spark, tables)
    for row in join_with_exact(approx_df, sql, tables, ["metric"]).itertuples():
        assert row.residuals == len(row.ordered)
        assert is_within_rank_error(row.q25, row.ordered, 0.25, 0.01)
        assert is_within_rank_error(row.q75, row.ordered, 0.75, 0.01)
        margin = 1.5 * (row.q75 - row.q25)
        assert (row.iqr_low, row.iqr_high) == pytest.approx(
            (row.q25 - margin, row.q75 + margin)
        )


def test_approx_heavy_users_within_error_bounds(spark, tables):
    sql = f"""WITH {EVENTS} SELECT service, user_id, count(*) AS n,
              (sum(count(*)) OVER (PARTITION BY service))::BIGINT AS total
              FROM activity WHERE user_id IS NOT NULL GROUP BY service, user_id"""
    approx_pdf = as_pandas(audience.approx_heavy_users(spark, tables).toArrow())
    users_pdf = as_pandas(run_sql(sql, tables)).merge(
        approx_pdf, how="outer", validate="one_to_one"
    )
    heavy_users_pdf = users_pdf.dropna(subset="actions_estimate")
    assert (
        (users_pdf.n > 0.001 * users_pdf.total).sum()
        == (heavy_users_pdf.n > 0.001 * heavy_users_pdf.total).sum()
        > 0
    )
    assert (heavy_users_pdf.n >= 0.0005 * heavy_users_pdf.total).all()
    assert (
        (heavy_users_pdf.actions_estimate - heavy_users_pdf.n).abs()
        <= 0.0005 * heavy_users_pdf.total
    ).all()
    assert (heavy_users_pdf.service_rows == heavy_users_pdf.total).all()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    """Users -1, -2 and -3 have a third, just over 0.1% and just under 0.05% of the rows."""
    user_id_expr = """CASE WHEN id % 990 = 1 THEN -2 WHEN id % 2100 = 2 THEN -3
                   WHEN id % 3 = 0 THEN -1 ELSE id END"""
    events_df = spark.range(2_000_000).selectExpr(
        f"{user_id_expr} AS user_id", "'feed' AS service"
    )
    assert collect_sorted_rows(
        find_heavy_hitters(events_df), "user_id", "actions_estimate"
    ) == [
        (-2, pytest.approx(2_000_000 / 990, abs=1000)),
        (-1, pytest.approx(2_000_000 / 3, abs=1000)),
    ]
