"""Validate models against brute-force reference implementations and held-out data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when
from pytest import approx

from kpiwatch.clock import QUARTER_HOUR
from kpiwatch.domain import FEED
from kpiwatch.models.classifier import predict_incident_probabilities
from kpiwatch.models.forecast import learned_forecast
from kpiwatch.models.joint import JOINT_METRICS, compute_mahalanobis_distances
from kpiwatch.models.like_rate import FACTORS, fit_like_rates
from kpiwatch.queries import diagnostics, learning, monitor_sql
from kpiwatch.queries.dataset import Dataset
from kpiwatch.queries.dataset_sql import POINTS, detector_ctes, utc
from kpiwatch.sources.schemas import INCIDENT_LABELS, METRIC_POINTS
from tests.helpers import (
    arrow_table,
    as_pandas,
    assert_tables_equal,
    at,
    collect_sorted_rows,
    run_sql,
    series_rows,
    write_logs,
)


@pytest.fixture(scope="module")
def simulated_dir(tmp_path_factory):
    """Write synthetic series with drift, labelled incidents, nulls, NaNs, gaps and duplicates."""
    rng, points, incidents = np.random.default_rng(11), [], []
    steps = np.arange(14 * 96)
    for i in range(12):
        metric, scale = f"series {i}", 10.0 ** (i % 5 - 1)
        seasonality = np.sin(steps * np.pi / 48 + i)
        values = scale * (
            3 + steps / 2000 + seasonality + rng.normal(0, 0.15, len(steps))
        )
        incident_starts = rng.choice(steps[200:-8], 8)
        for start in incident_starts:
            values[start : start + 6] += scale * rng.choice([-1, 1])
        values[rng.choice(steps, 10)] = np.nan
        rows = series_rows([*values, None, np.inf], metric, start=at("2025-03-10"))
        incidents += [
            (metric, rows[start][1], rows[start + 6][1]) for start in incident_starts
        ]
        points += rows[:500] + rows[520:] + rows[-50:]
    output_dir = tmp_path_factory.mktemp("simulated")
    labels = [
        (incident_id, *incident) for incident_id, incident in enumerate(incidents)
    ]
    pq.write_table(
        arrow_table(points, METRIC_POINTS), output_dir / "metric_points.parquet"
    )
    pq.write_table(
        arrow_table(labels, INCIDENT_LABELS), output_dir / "incident_labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(params=["data_dir", "simulated_dir"])
def learnable(request):
    """Provide each dataset directory whose series have a learnable pattern."""
    return request.getfixturevalue(request.param)


def each_series(dataset_dir):
    """Return the non-null points grouped by metric, in time order."""
    sql = f"WITH {POINTS} SELECT *, strftime(ts, '%H:%M') AS hm FROM points WHERE value IS NOT NULL"
    return as_pandas(run_sql(sql, dataset_dir)).groupby("metric")


def table_like(template, rows):
    return pa.Table.from_pylist(
        [dict(zip(template.column_names, row)) for row in rows], template.schema
    )


def test_level_shifts_match_brute_force_binary_segmentation(spark, tables):
    def cost(x):
        return x.var() * len(x)

    def find_segments(metric, ts, x):
        costs = {
            split: cost(x[:split]) + cost(x[split:]) for split in range(96, len(x) - 95)
        }
        if costs:
            min_cost = min(costs.values())
            split = min(
                split for split in costs if costs[split] <= min_cost * (1 + 1e-9)
            )
            if cost(x) - costs[split] > cost(x) / 10 + 1e-9:
                return find_segments(metric, ts[:split], x[:split]) + find_segments(
                    metric, ts[split:], x[split:]
                )
        return [(metric, ts[0], ts[-1], len(x), x.mean())]

    expected = []
    for metric, series in each_series(tables):
        deseasonalized = series.value - series.groupby("hm").value.transform("mean")
        expected += find_segments(metric, series.ts.tolist(), deseasonalized.to_numpy())
    assert len(expected) > len({row[0] for row in expected})
    result = diagnostics.level_shifts(spark, tables).toArrow()
    assert_tables_equal(result, table_like(result, expected))


def test_smoothing_matches_sequential_reference(spark, tables):
    expected = []
    for metric, series in each_series(tables):
        if len(series) < 96:
            continue
        level, seasonal = series.value[:96].mean(), {}
        for slot, value in zip(series.hm, series.value):
            error = value - level - seasonal.setdefault(slot, value - level)
            level, seasonal[slot] = level + 0.05 * error, seasonal[slot] + 0.3 * error
        forecast_times = [
            series.ts.max() + step * QUARTER_HOUR for step in range(1, 97)
        ]
        expected += [
            (metric, ts, level + seasonal.get(f"{ts:%H:%M}", 0))
            for ts in forecast_times
        ]
    result = learning.smoothed_forecast(spark, tables).toArrow()
    assert_tables_equal(result, table_like(result, expected))


def test_forecast_beats_seasonal_naive_baseline_with_calibrated_intervals(
    spark, learnable
):
    result = as_pandas(learning.learned_forecast(spark, learnable).toArrow())
    beats_baseline, expected_count = [], 0
    for metric, series in each_series(learnable):
        training, held_out = (
            series[(series.ts < "2025-03-23") == is_training]
            for is_training in (True, False)
        )
        if len(training) >= 672 and len(held_out):
            baseline = held_out.hm.map(training.groupby("hm").value.last())
            predictions = result[result.metric == metric]
            errors = (predictions.forecast - predictions.value).abs(), (
                baseline - held_out.value
            ).abs()
            beats_baseline.append(errors[0].mean() < errors[1].mean())
            expected_count += len(held_out)
    assert len(result) == expected_count and np.mean(beats_baseline) > 0.7
    assert result.forecast.between(result.low, result.high).all()
    assert 0.9 < result.value.between(result.low, result.high).mean() < 0.99


def test_forecast_is_finite_and_does_not_leak_held_out_values(spark, odd_dir):
    cutoff = at("2025-03-23 11:30")
    points_df = Dataset(spark, odd_dir).points().distinct()
    factor = when(col("ts") < cutoff, 1).otherwise(9)
    perturbed_df = points_df.withColumn("value", col("value") * factor)
    original_forecast, perturbed_forecast = (
        learned_forecast(df, cutoff, min_training=1).drop("value").toArrow()
        for df in (points_df, perturbed_df)
    )
    assert_tables_equal(perturbed_forecast, original_forecast)
    assert np.isfinite(
        original_forecast.select(["forecast", "low", "high"]).to_pandas()
    ).all(axis=None)


def test_classifier_has_high_auc_on_held_out_incidents(spark, learnable):
    result = learning.incident_classifier(spark, learnable).toArrow()
    labels_sql = f"""
        WITH {POINTS}
        SELECT metric, ts, EXISTS (
            FROM incident_labels i
            WHERE i.metric = p.metric AND {utc("started_at")} <= ts AND ts < {utc("ended_at")}
        ) AS label
        FROM points p WHERE value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY metric ORDER BY ts) > 192 AND ts >= '2025-03-19'
    """
    assert_tables_equal(
        result.drop_columns("probability"), run_sql(labels_sql, learnable)
    )
    predictions = result.to_pandas()
    num_positives = predictions.label.sum()
    u_statistic = (
        predictions.probability.rank()[predictions.label].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert u_statistic / (num_positives * (len(predictions) - num_positives)) > 0.9
    assert predictions.probability.between(0, 1).all()


def test_classifier_does_not_leak_future_values_or_labels(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    cutoff = at("2025-03-23")
    now = at("2025-03-23 18:00")
    incidents_df = dataset.table("incident_labels")
    full_df = predict_incident_probabilities(
        dataset.points(), incidents_df, cutoff
    ).where(col("ts") < now)
    past_incidents_df = incidents_df.where(col("started_at") < cutoff)
    as_of_df = predict_incident_probabilities(
        dataset.points().where(col("ts") < now), past_incidents_df, cutoff
    )
    assert_tables_equal(
        full_df.drop("label").toArrow(), as_of_df.drop("label").toArrow()
    )


def test_classifier_without_incidents_predicts_a_small_constant(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    empty_incidents_df = dataset.table("incident_labels").limit(0)
    result_df = predict_incident_probabilities(
        dataset.points(), empty_incidents_df, at("2025-03-23")
    )
    ((probability,),) = set(collect_sorted_rows(result_df, "probability"))
    assert 0 < probability < 0.01


def test_clusters_converge_and_are_no_worse_than_grouping_by_peak_hour(spark, tables):
    profiles = {}
    for metric, series in each_series(tables):
        hourly_means = series.groupby(series.ts.dt.hour).value.mean()
        if len(hourly_means) == 24 and hourly_means.std(ddof=0) > 1e-9:
            profiles[metric] = (hourly_means - hourly_means.mean()) / hourly_means.std(
                ddof=0
            )
    profiles = pd.DataFrame(profiles).T
    result = as_pandas(learning.profile_clusters(spark, tables).toArrow()).set_index(
        "metric"
    )

    def compute_squared_distances(assignments):
        return ((profiles - profiles.groupby(assignments).transform("mean")) ** 2).sum(
            axis=1
        )

    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    min_distances = (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert result.peak_hour.to_dict() == profiles.idxmax(axis=1).to_dict()
    assert set(result.cluster) <= {0, 1, 2, 3}
    assert result.distance.tolist() == approx(
        compute_squared_distances(result.cluster).tolist()
    )
    assert result.distance.tolist() == approx(min_distances.tolist())
    assert (
        result.distance.sum()
        <= compute_squared_distances(result.peak_hour // 6).sum() + 1e-6
    )


def test_like_rates_are_multiplicative_and_match_marginal_totals(spark, tables):
    cells = learning.like_rate_model(spark, tables).toPandas()
    cells["fitted"] = cells.views * cells.expected_ctr
    for factor in FACTORS:
        marginals = cells.groupby(factor)[["fitted", "likes"]].sum()
        assert marginals.fitted.tolist() == approx(marginals.likes.tolist())
    rates = cells.pivot(index="hour", columns=["os", "source"], values="expected_ctr")
    assert len(cells) == 96 and np.linalg.matrix_rank(rates, tol=1e-9) == 1


def test_like_rates_converge_to_limit_when_no_finite_fit_exists(spark, tmp_path):
    def make_events(os, source, hour, likes):
        ts = at(f"2024-01-09 {hour:02}:00")
        return [
            (ts, None, action, os, source) for action in ["view"] * 4 + ["like"] * likes
        ]

    rows = (
        make_events("iOS", "ads", 1, 0)
        + make_events("iOS", "organic", 1, 2)
        + make_events("Android", "ads", 1, 1)
    )
    feed_df = write_logs(tmp_path, rows + make_events("Android", "ads", 2, 0)).read(
        spark, FEED
    )
    rates = [
        rate
        for _, rate in collect_sorted_rows(
            fit_like_rates(feed_df), "likes", "expected_ctr"
        )
    ]
    assert rates == approx([0, 0, 0.25, 0.5], abs=1e-8)


def test_joint_distances_match_mahalanobis_formula(spark, tables):
    sql = f"""WITH points AS (SELECT metric, ts, value FROM ({monitor_sql.MONITORED_SERIES})),
              {detector_ctes()} SELECT metric, ts, residual FROM decomposed"""
    residuals = as_pandas(run_sql(sql, tables)).set_index(["ts", "metric"]).residual
    vectors = residuals.unstack()[list(JOINT_METRICS)].dropna()
    centred = (vectors - vectors.mean()).to_numpy()
    distances = (centred @ np.linalg.inv(vectors.cov()) * centred).sum(axis=1)
    result = learning.joint_anomaly_score(spark, tables).toArrow()
    assert_tables_equal(result, table_like(result, zip(vectors.index, distances)))
    assert distances.sum() == approx(4 * (len(vectors) - 1))


@pytest.mark.parametrize(
    ("moments", "second"),
    [(1, "cos(id)"), (50, "0.1"), (50, "3 * sin(id) + 1")],
    ids=["single", "constant", "collinear"],
)
def test_joint_distance_is_null_when_covariance_is_not_invertible(
    spark, moments, second
):
    residuals_expr = f"explode(map('a', sin(id), 'b', {second})) AS (metric, residual)"
    residuals_df = spark.range(moments).selectExpr(
        "timestamp(id) AS ts", residuals_expr
    )
    assert (
        collect_sorted_rows(
            compute_mahalanobis_distances(residuals_df, ["a", "b"]), "distance"
        )
        == [(None,)] * moments
    )
