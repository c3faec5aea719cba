"""Reference SQL for the diagnostic queries that can be expressed in SQL."""

from kpiwatch.queries.dataset_sql import POINTS, TODAY, detector_ctes, utc

_SCORED_CTES = f"{POINTS}, {detector_ctes()}"

_PAIRS_CTES = f"""
{_SCORED_CTES},
yesterday AS (
    SELECT metric, ts, residual FROM decomposed
    WHERE ts::DATE = {TODAY} - 1 AND epoch_us(ts) % 900000000 = 0 AND residual IS NOT NULL
    WINDOW series AS (PARTITION BY metric)
    QUALIFY count(*) OVER series = 96 AND stddev_samp(residual) OVER series > 1e-9
),
pairs AS MATERIALIZED (
    SELECT a.metric AS metric_a, b.metric AS metric_b, corr(a.residual, b.residual) AS correlation
    FROM yesterday a JOIN yesterday b USING (ts) GROUP BY ALL HAVING correlation >= 0.8 - 1e-9
)
"""

_LABELLED_CTES = f"""
{_SCORED_CTES},
incidents AS (
    SELECT incident_id, metric, {utc("started_at")} AS started_at, {utc("ended_at")} AS ended_at
    FROM incident_labels
),
labelled AS (
    SELECT *, EXISTS (
        FROM incidents i WHERE i.metric = judged.metric AND started_at <= ts AND ts < ended_at
    ) AS is_covered
    FROM judged WHERE residual IS NOT NULL
)
"""

SEASON_LENGTH_CHECK = f"""
WITH {POINTS},
lagged AS (SELECT *, unnest([1, 6, 12, 24, 168]) AS lag_hours FROM points),
paired AS (
    SELECT l.metric, lag_hours, count(*) AS pairs,
           CASE WHEN pairs >= 3 AND count(DISTINCT l.value) > 1 AND count(DISTINCT p.value) > 1
                THEN corr(l.value, p.value) END AS correlation
    FROM lagged l JOIN points p ON p.metric = l.metric AND p.ts = l.ts - to_hours(lag_hours)
    WHERE l.value IS NOT NULL AND p.value IS NOT NULL GROUP BY l.metric, lag_hours
)
SELECT metric, lag_hours, coalesce(pairs, 0) AS pairs, correlation
FROM (SELECT DISTINCT metric, lag_hours FROM lagged) LEFT JOIN paired USING (metric, lag_hours)
"""

CORRELATED_SERIES = f"WITH {_PAIRS_CTES} SELECT * FROM pairs WHERE metric_a < metric_b"

CORRELATED_GROUPS = f"""
WITH RECURSIVE {_PAIRS_CTES},
reached AS (
    SELECT metric_a AS metric, metric_b AS other FROM pairs
    UNION
    SELECT metric, metric_b FROM reached JOIN pairs ON metric_a = other
)
SELECT metric, min(other) AS group_metric, count(*) AS group_size FROM reached GROUP BY metric
"""

THRESHOLD_SWEEP = f"""
WITH {_LABELLED_CTES},
grid AS (
    FROM unnest([2, 2.5, 3, 4]::DOUBLE[]) s(sigma_k), unnest([1.5, 2, 3]::DOUBLE[]) i(iqr_k)
),
tried AS (
    SELECT sigma_k, iqr_k, is_covered,
           abs(residual) > sigma_k * sigma + 1e-9
           OR residual < q25 - iqr_k * (q75 - q25) - 1e-9
           OR residual > q75 + iqr_k * (q75 - q25) + 1e-9 AS is_flagged
    FROM grid LEFT JOIN labelled ON true
)
SELECT sigma_k, iqr_k, count(*) FILTER (is_flagged) AS flagged,
       count(*) FILTER (is_covered) AS covered, count(*) FILTER (is_flagged AND is_covered) AS hits,
       hits / nullif(flagged, 0) AS precision, hits / nullif(covered, 0) AS recall
FROM tried GROUP BY sigma_k, iqr_k
"""

INCIDENT_DETECTION_DELAY = f"""
WITH {_LABELLED_CTES}
SELECT incident_id, count(ts) AS points, min(ts) FILTER (score > 0) AS detected_at,
       (epoch_us(detected_at) - epoch_us(started_at)) / 60e6 AS delay_minutes
FROM incidents i LEFT JOIN judged ON i.metric = judged.metric AND started_at <= ts AND ts < ended_at
GROUP BY incident_id, started_at
"""

LEARNED_SIGMA_K = f"""
WITH {_LABELLED_CTES},
tried AS (
    SELECT metric, sigma_k, is_covered, abs(residual) > sigma_k * sigma + 1e-9 AS is_flagged
    FROM labelled, unnest([1.5, 2, 2.5, 3, 3.5, 4]::DOUBLE[]) k(sigma_k) WHERE sigma IS NOT NULL
),
outcomes AS (
    SELECT metric, sigma_k, count(*) FILTER (is_flagged) AS flagged,
           count(*) FILTER (is_covered) AS covered,
           2 * count(*) FILTER (is_flagged AND is_covered) / (flagged + covered) AS f1
    FROM tried GROUP BY metric, sigma_k HAVING covered > 0
)
SELECT metric, sigma_k, f1, flagged, covered FROM outcomes
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY f1 DESC, sigma_k DESC) = 1
"""

MEDIAN_POLISH_PROFILE = f"""
WITH RECURSIVE {POINTS},
polished AS (
    SELECT 0 AS sweep, metric, ts::DATE AS day, strftime(ts, '%H:%M') AS hm,
           value AS remainder, 0::DOUBLE AS effect
    FROM points WHERE value IS NOT NULL
    UNION ALL
    SELECT sweep + 1, metric, day, hm,
           rest - median(rest) OVER (PARTITION BY metric, hm),
           effect + median(rest) OVER (PARTITION BY metric, hm)
    FROM (
        SELECT *, remainder - median(remainder) OVER (PARTITION BY metric, day) AS rest
        FROM polished WHERE sweep < 5
    )
)
SELECT metric, hm, count(*) AS points, max(effect) AS seasonal, median(abs(remainder)) AS spread
FROM polished WHERE sweep = 5 GROUP BY ALL
"""

ROBUST_SIGMA = f"""
WITH RECURSIVE {_SCORED_CTES},
clipped AS (
    SELECT metric, 0 AS rounds, residual FROM decomposed WHERE residual IS NOT NULL
    UNION ALL
    SELECT metric, rounds + 1, residual
    FROM (
        SELECT *, abs(residual - avg(residual) OVER series)
                  > 3 * stddev_samp(residual) OVER series + 1e-9 AS far
        FROM clipped WINDOW series AS (PARTITION BY metric)
    )
    QUALIFY bool_or(far) OVER (PARTITION BY metric) AND NOT far
)
SELECT metric, rounds, count(*) AS kept, max(count(*)) OVER series - count(*) AS discarded,
       avg(residual) AS centre, stddev_samp(residual) AS sigma
FROM clipped GROUP BY metric, rounds HAVING count(*) > 1
WINDOW series AS (PARTITION BY metric) QUALIFY rounds = max(rounds) OVER series
"""
