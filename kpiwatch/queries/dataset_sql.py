"""Common table expressions (CTEs) shared by the reference SQL queries.

The queries run on DuckDB, against views named after the input tables, as of the default clock.
They implement each definition directly, without regard for performance, and return times in UTC.
"""

from collections.abc import Callable

CLOCK = "TIMESTAMP '2025-03-24 11:07:00'"
TODAY = f"{CLOCK}::DATE"


def utc(column: str) -> str:
    """Return SQL that converts a timestamp to UTC wall time, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({column}))"


def in_new_york(moment: str) -> str:
    """Return SQL that converts UTC wall time to the default time zone, America/New_York."""
    return f"timezone('America/New_York', timezone('UTC', {moment}))"


def floor_to_quarter_hour(moment: str) -> str:
    """Return SQL that truncates a timestamp to the start of its 15-minute bucket."""
    return f"time_bucket(INTERVAL 15 MINUTE, {moment})"


def round_to_hundredths(value: str) -> str:
    """Return SQL that rounds to two decimals, using half-even rounding on the scaled double."""
    return f"(round_even(({value}) * 100, 0) / 100 + 0)"


CTR = round_to_hundredths("likes / nullif(views, 0)")


def events(wall_time: Callable[[str], str] = str) -> str:
    """Return CTEs that union both logs. ``wall_time`` maps UTC to local time for ``event_date``."""
    return f"""
logged AS (
    SELECT 'feed' AS service, time, user_id, action, os, source, city, ingested_at
    FROM feed_actions
    UNION ALL
    SELECT 'messages', time, user_id, NULL, os, source, city, ingested_at FROM message_actions
),
activity AS (
    SELECT * REPLACE ({utc("time")} AS time, {utc("ingested_at")} AS ingested_at),
           {wall_time(utc("time"))}::DATE AS event_date, {floor_to_quarter_hour(utc("time"))} AS ts
    FROM logged
),
timed AS (SELECT * FROM activity WHERE time IS NOT NULL),
identified AS (SELECT * FROM timed WHERE user_id IS NOT NULL)
"""


EVENTS = events()

POINTS = f"""
points AS (
    SELECT DISTINCT metric, {utc("ts")} AS ts, CASE WHEN isfinite(value) THEN value END AS value
    FROM metric_points
)
"""


def limits_ctes(
    keys: str = "metric", sigma_k: str = "2", iqr_k: str = "1.5", wall_time: str = "ts"
) -> str:
    """Return CTEs that derive ``judged`` (all scored points) and ``latest`` from ``trended``."""
    return f"""
profile AS (
    SELECT {keys}, strftime({wall_time}, '%H:%M') AS hm, avg(value - trend) AS seasonal,
           count(trend) AS trended_points
    FROM trended GROUP BY ALL
),
decomposed AS (
    SELECT *, trend + seasonal AS expected, value - trend - seasonal AS residual
    FROM (SELECT *, strftime({wall_time}, '%H:%M') AS hm FROM trended)
    JOIN profile USING ({keys}, hm)
),
spread AS (
    SELECT {keys}, count(*) AS points, stddev_samp(residual) AS sigma,
           quantile_cont(residual, 0.25) AS q25, quantile_cont(residual, 0.75) AS q75
    FROM decomposed GROUP BY ALL
),
judged AS (
    SELECT *, q25 - {iqr_k} * (q75 - q25) AS iqr_low, q75 + {iqr_k} * (q75 - q25) AS iqr_high,
           coalesce(abs(residual) > {sigma_k} * sigma + 1e-9, false) AS outside,
           outside::INT
           + coalesce(residual < iqr_low - 1e-9 OR residual > iqr_high + 1e-9, false)::INT AS score,
           lag(value) OVER (PARTITION BY {keys} ORDER BY ts) AS previous,
           row_number() OVER (PARTITION BY {keys} ORDER BY ts DESC) AS recency
    FROM decomposed JOIN spread USING ({keys})
),
latest AS (SELECT * FROM judged WHERE recency = 1)
"""


def detector_ctes(keys: str = "metric", **options: str) -> str:
    """Return CTEs that compute the default trend from ``points``, followed by ``limits_ctes``."""
    return f"""
trended AS (
    SELECT *, CASE WHEN count(value) OVER day = 96 THEN avg(value) OVER day END AS trend
    FROM points WINDOW day AS (PARTITION BY {keys} ORDER BY ts ROWS 95 PRECEDING)
),
{limits_ctes(keys, **options)}
"""


ALERTS = """
alerts AS (
    SELECT *, CASE WHEN value > previous THEN 'up' ELSE 'down' END AS direction,
           value / nullif(previous, 0) - 1 AS deviation,
           printf('Anomaly in %s: %s to %.2f, %s against the previous value', metric, direction,
                  value, coalesce(printf('%+.2f%%', deviation * 100), 'n/a')) AS text
    FROM latest WHERE score > 0
),
charted AS (SELECT * FROM judged WHERE recency <= 288 AND metric IN (SELECT metric FROM alerts))
"""
