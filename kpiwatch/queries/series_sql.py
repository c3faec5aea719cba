"""The detector queries in plain SQL."""

from kpiwatch.queries.dataset_sql import (
    ALERTS,
    CLOCK,
    POINTS,
    TODAY,
    detector_ctes,
    limits_ctes,
    floor_to_quarter_hour,
)

_SCORED_CTES = f"{POINTS}, {detector_ctes()}"
_SIGMA_BAND_COLUMNS = (
    "expected - 2 * sigma AS sigma_low, expected + 2 * sigma AS sigma_high"
)

ROLLING_TREND = f"""
WITH {_SCORED_CTES} SELECT metric, ts, value, trend, value - trend AS detrended FROM trended
"""

SEASONAL_PROFILE = f"""
WITH {_SCORED_CTES} SELECT metric, hm, trended_points AS points, seasonal FROM profile
"""

DECOMPOSE = f"""
WITH {_SCORED_CTES} SELECT metric, ts, value, trend, seasonal, expected, residual FROM decomposed
"""

SIGMA_BAND = f"""
WITH {_SCORED_CTES} SELECT metric, ts, value, expected, sigma, {_SIGMA_BAND_COLUMNS}, outside FROM judged
"""

IQR_FENCES = f"""
WITH {_SCORED_CTES}
SELECT metric, count(residual) AS residuals, q25, q75, iqr_low, iqr_high,
       count(*) FILTER (residual < iqr_low - 1e-9) AS below,
       count(*) FILTER (residual > iqr_high + 1e-9) AS above
FROM judged GROUP BY ALL
"""

LATEST_SCORE = (
    f"WITH {_SCORED_CTES} SELECT metric, ts, value, residual, score FROM latest"
)

ALERT_MESSAGES = f"""
WITH {_SCORED_CTES}, {ALERTS} SELECT metric, ts, score, value, direction, deviation, text FROM alerts
"""

FORECAST_CHART = f"""
WITH {_SCORED_CTES}, {ALERTS} SELECT metric, ts, value, trend, expected, {_SIGMA_BAND_COLUMNS} FROM charted
"""

RESIDUAL_CHART = f"""
WITH {_SCORED_CTES}, {ALERTS}
SELECT metric, ts, residual, -2 * sigma AS sigma_low, 2 * sigma AS sigma_high, iqr_low, iqr_high
FROM charted
"""

RULE_TUNED_SCORES = f"""
WITH {POINTS},
ruled AS (
    SELECT points.*,
           if(period > 0, period, 96) AS window_points,
           if(min_periods > 0, least(min_periods, window_points), window_points) AS needed,
           if(periods > 0, periods, 3) AS windows_charted,
           if(iqr_k > 0 AND isfinite(iqr_k), iqr_k, 1.5) AS fence_width,
           if(sigma_k > 0 AND isfinite(sigma_k), sigma_k, 2) AS band_width,
           coalesce(channel, 'default') AS channel
    FROM points LEFT JOIN monitor_rules USING (metric)
),
trended AS (
    SELECT *, CASE WHEN count(value) OVER recent >= needed THEN avg(value) OVER recent END AS trend
    FROM ruled WINDOW recent AS (PARTITION BY metric ORDER BY ts ROWS window_points - 1 PRECEDING)
),
{limits_ctes(sigma_k="band_width", iqr_k="fence_width")}
SELECT metric, ts, trend, score, channel,
       least(window_points::BIGINT * windows_charted, points) AS chart_points
FROM latest
"""

DETECTOR_BACKTEST = f"""
WITH whole AS (WITH {POINTS} FROM points),
points AS (
    SELECT cut.ts AS cutoff, whole.*
    FROM whole cut JOIN whole ON whole.metric = cut.metric AND whole.ts <= cut.ts
    WHERE cut.ts::DATE = {TODAY} - 1
),
{detector_ctes("metric, cutoff")}
SELECT metric, ts, value, residual, score FROM judged WHERE ts = cutoff
"""

ALERT_EPISODES = f"""
WITH {_SCORED_CTES},
numbered AS (
    SELECT *, count(*) FILTER (score = 0) OVER (PARTITION BY metric ORDER BY ts) AS episode
    FROM judged
)
SELECT metric, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points,
       max(abs(residual)) AS peak
FROM numbered WHERE score > 0 GROUP BY metric, episode
"""

ALERT_COOLDOWN = f"""
WITH RECURSIVE flagged AS MATERIALIZED (
    WITH {_SCORED_CTES} SELECT metric, ts, value FROM judged WHERE score > 0
),
sent AS (
    SELECT metric, min(ts) AS ts FROM flagged GROUP BY metric
    UNION ALL
    SELECT metric, min(flagged.ts) FROM sent JOIN flagged USING (metric)
    WHERE flagged.ts >= sent.ts + INTERVAL 60 MINUTE GROUP BY metric
)
SELECT metric, sent.ts, arg_min(value, flagged.ts) AS value, count(*) - 1 AS held_back
FROM sent JOIN flagged USING (metric)
WHERE flagged.ts >= sent.ts AND flagged.ts < sent.ts + INTERVAL 60 MINUTE GROUP BY ALL
"""

ALERT_STORMS = f"""
WITH {_SCORED_CTES}
SELECT ts, count(*) AS judged, count(*) FILTER (score > 0) AS flagged,
       count(*) FILTER (score > 0 AND residual > 0) AS flagged_high,
       flagged / count(*) AS flagged_share
FROM judged WHERE residual IS NOT NULL GROUP BY ts
"""

SERIES_GAPS = f"""
WITH {POINTS},
present AS (SELECT DISTINCT metric, {floor_to_quarter_hour("ts")} AS ts FROM points WHERE value IS NOT NULL),
grid AS (
    SELECT metric, unnest(range(min(ts), {floor_to_quarter_hour(CLOCK)}, INTERVAL 15 MINUTE)) AS ts
    FROM present GROUP BY metric
),
absent AS (
    SELECT *, epoch(ts) - 900 * row_number() OVER (PARTITION BY metric ORDER BY ts) AS run
    FROM (FROM grid EXCEPT FROM present)
)
SELECT metric, min(ts) AS gap_start, max(ts) + INTERVAL 15 MINUTE AS gap_end,
       count(*) AS missing_buckets, gap_end = {floor_to_quarter_hour(CLOCK)} AS ongoing
FROM absent GROUP BY metric, run
"""
