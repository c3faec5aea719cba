"""The monitor queries in plain SQL."""

from kpiwatch.queries.dataset_sql import (
    ALERTS,
    CLOCK,
    CTR,
    EVENTS,
    TODAY,
    detector_ctes,
    limits_ctes,
    floor_to_quarter_hour,
    utc,
)
from kpiwatch.queries.reports_sql import DAILY_REPORT

BUCKET_MEASURES = f"""
count(DISTINCT user_id) AS users,
count(user_id) FILTER (action = 'view') AS views, count(user_id) FILTER (action = 'like') AS likes,
count(user_id) FILTER (os = 'iOS') AS ios, count(user_id) FILTER (os = 'Android') AS android,
{CTR} AS ctr
"""


def run_buckets_ctes(ingestion_filter: str = "true", today: str = "clock::DATE") -> str:
    """Build the ``buckets`` CTE for ``runs (run, clock)`` from rows matching the filter."""
    return f"""
buckets AS (
    SELECT run, service, ts, false AS filled, {BUCKET_MEASURES}
    FROM runs JOIN timed
      ON event_date >= {today} - if(service = 'feed', 21, 14) AND time < {floor_to_quarter_hour("clock")}
     AND {ingestion_filter}
    GROUP BY run, service, ts
)
"""


def series(buckets_table: str = "buckets") -> str:
    """Build the ``points`` CTE, which unpivots the nine metrics of each run."""
    return f"""
points AS (
    SELECT run, ts, filled,
           unnest(['feed_users', 'views', 'likes', 'actions_ios', 'actions_android', 'ctr'])
               AS metric,
           unnest([users, views, likes, ios, android, ctr]::DOUBLE[]) AS value
    FROM {buckets_table} WHERE service = 'feed'
    UNION ALL
    SELECT run, ts, filled, unnest(['message_users', 'messages_ios', 'messages_android']),
           unnest([users, ios, android])
    FROM {buckets_table} WHERE service = 'messages'
)
"""


def _single_run_ctes(clock: str, ingestion_filter: str = "true") -> str:
    return f"{EVENTS}, runs AS (SELECT 1 AS run, {clock} AS clock), {run_buckets_ctes(ingestion_filter)}"


def _scheduled_runs_cte(job_name: str) -> str:
    return f"""
runs AS (
    SELECT {utc("scheduled_at")} AS run, min({utc("started_at")}) AS clock FROM job_runs
    WHERE job = '{job_name}' AND state = 'success' AND started_at IS NOT NULL GROUP BY ALL
)
"""


# Gap-fill ``buckets`` into ``gapless``, so each run has every 15-minute bucket up to its clock.
GAP_FILL_CTES = f"""
grid AS (
    SELECT run, service, unnest(range(min(ts), {floor_to_quarter_hour("clock")}, INTERVAL 15 MINUTE)) AS ts
    FROM buckets JOIN runs USING (run) GROUP BY run, service, clock
),
gapless AS (
    SELECT run, service, ts, filled IS NULL AS filled, ctr,
           coalesce(users, 0) AS users, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
           coalesce(ios, 0) AS ios, coalesce(android, 0) AS android
    FROM grid LEFT JOIN buckets USING (run, service, ts)
)
"""

_SCORED_CTES = f"{_single_run_ctes(CLOCK)}, {series()}, {detector_ctes()}"
_TIME_COLUMNS = "ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm"

FEED_BUCKETS = f"""
WITH {_single_run_ctes(CLOCK)}
SELECT {_TIME_COLUMNS}, users AS feed_users, views, likes,
       ios AS actions_ios, android AS actions_android, ctr
FROM buckets WHERE service = 'feed'
"""

MESSAGE_BUCKETS = f"""
WITH {_single_run_ctes(CLOCK)}
SELECT {_TIME_COLUMNS}, users AS message_users, ios AS messages_ios, android AS messages_android
FROM buckets WHERE service = 'messages'
"""

MONITORED_SERIES = f"""
WITH {_single_run_ctes(CLOCK)}, {series()} SELECT metric, ts, strftime(ts, '%H:%M') AS hm, value FROM points
"""

MONITOR = f"""
WITH {_SCORED_CTES}
SELECT metric, ts, value, expected - 2 * sigma AS sigma_low, expected + 2 * sigma AS sigma_high,
       residual, iqr_low, iqr_high, score
FROM latest
"""

ANOMALY_MONITOR = (
    f"WITH {_SCORED_CTES} SELECT metric, ts, value, expected, sigma, score FROM latest"
)

_SIGMA_K = "if(metric = 'likes', 4, 2)"
_IQR_K = "if(metric = 'likes', 3, 1.5)"

PER_METRIC_MONITOR = f"""
WITH {_single_run_ctes(CLOCK)}, {series()},
trended AS (
    SELECT *, CASE WHEN count(value) OVER period
                        >= CASE metric WHEN 'ctr' THEN 48 WHEN 'views' THEN 192 ELSE 96 END
                   THEN avg(value) OVER period END AS trend
    FROM points
    WINDOW period AS (PARTITION BY metric ORDER BY ts ROWS if(metric = 'views', 191, 95) PRECEDING)
),
{limits_ctes(sigma_k=_SIGMA_K, iqr_k=_IQR_K)}
SELECT metric, ts, value, expected, expected - {_SIGMA_K} * sigma AS sigma_low,
       expected + {_SIGMA_K} * sigma AS sigma_high, iqr_low, iqr_high, score,
       least(points, CASE WHEN score = 0 THEN 0 WHEN metric = 'views' THEN 576
                          WHEN metric = 'messages_android' THEN 96 ELSE 288 END) AS chart_points
FROM latest
"""

MONITOR_ALERT_OUTBOX = f"""
WITH {_SCORED_CTES}, {ALERTS}
SELECT metric, ts, score, value, previous, direction, deviation, text FROM alerts
"""

MONITOR_ALERT_CHARTS = f"""
WITH {_SCORED_CTES}, {ALERTS}
SELECT metric, 'forecast' AS chart,
       unnest(['value', 'trend', 'expected', 'sigma_low', 'sigma_high']) AS series, ts AS x,
       unnest([value, trend, expected, expected - 2 * sigma, expected + 2 * sigma]) AS y
FROM charted
UNION ALL
SELECT metric, 'residual',
       unnest(['residual', 'sigma_low', 'sigma_high', 'iqr_low', 'iqr_high']), ts,
       unnest([residual, -2 * sigma, 2 * sigma, iqr_low, iqr_high])
FROM charted
"""

DELIVERY_MANIFEST = f"""
WITH captions(part, item, position, kind, title, y_label, legend) AS (VALUES
    ('feed', 'feed_dau', 2, 'line', 'Daily users of the feed', 'DAU', 'dau'),
    ('feed', 'feed_views_likes', 3, 'line', 'Views and likes', 'Actions', 'views,likes'),
    ('feed', 'feed_ctr', 4, 'line', 'Likes per view', 'CTR', 'ctr'),
    ('messages', 'message_dau', 2, 'line', 'Daily users of the messenger', 'DAU', 'dau'),
    ('messages', 'message_count', 3, 'line', 'Messages sent', 'messages_sent', 'messages_sent'),
    ('shares', 'action_share_by_service', 1, 'stacked', 'Share of actions by service',
     'Actions', 'feed,messages'),
    ('shares', 'dau_share_by_service', 2, 'stacked', 'Share of the audience by service',
     'DAU', 'feed,messages'),
    ('shares', 'dau_share_by_source', 3, 'stacked',
     'Share of the audience by service and traffic source',
     'Actions', 'feed_organic,feed_ads,messages_organic,messages_ads'),
    ('shares', 'action_share_by_os', 4, 'stacked',
     'Share of actions by service and operating system',
     'Actions', 'feed_iOS,feed_Android,messages_iOS,messages_Android'),
    ('@', 'forecast', 2, 'line', '@ against its expected range',
     '@', 'value,trend,expected,sigma_high,sigma_low'),
    ('@', 'residual', 3, 'line', 'What trend and season leave of @',
     'Reset', 'residual,sigma_high,sigma_low,iqr_high,iqr_low')
),
drawn AS (
    SELECT '' AS metric, chart AS item, count(*) AS points FROM ({DAILY_REPORT}) GROUP BY chart
    UNION ALL
    SELECT metric, chart, count(*) FROM ({MONITOR_ALERT_CHARTS}) GROUP BY ALL
),
written AS (
    (WITH {EVENTS} SELECT service AS part FROM timed WHERE event_date = {TODAY} - 1)
    UNION
    SELECT metric FROM drawn WHERE metric <> ''
)
SELECT replace(part, '@', metric) AS part, item, position, kind,
       replace(title, '@', metric) AS title, replace(y_label, '@', metric) AS y_label,
       legend, points
FROM drawn JOIN captions USING (item)
UNION ALL
SELECT part, 'text', 1, 'text', NULL, NULL, NULL, NULL FROM written
"""

OUTAGE_MONITOR = f"""
WITH {_single_run_ctes("TIMESTAMP '2025-03-12 14:07:00'")},
{GAP_FILL_CTES},
{series("gapless")}, {detector_ctes()}
SELECT metric, ts, value, filled, expected, score FROM latest
"""

EQUAL_AGE_MONITOR = f"""
WITH {_single_run_ctes(CLOCK, "ingested_at <= ts + INTERVAL 22 MINUTE")}, {series()}, {detector_ctes()}
SELECT metric, ts, value, expected, score FROM latest
"""

SEGMENT_MONITOR = f"""
WITH {EVENTS},
buckets AS (
    SELECT city, os, ts, {BUCKET_MEASURES} FROM identified
    WHERE service = 'feed' AND city IS NOT NULL AND os IS NOT NULL
      AND time >= {TODAY} - 21 AND time < {floor_to_quarter_hour(CLOCK)}
    GROUP BY city, os, ts
),
points AS (
    SELECT city, os, ts, unnest(['feed_users', 'views', 'likes']) AS metric,
           unnest([users, views, likes]::DOUBLE[]) AS value
    FROM buckets
),
{detector_ctes("city, os, metric")}
SELECT city, os, metric, ts, value, points, score FROM latest
"""

ALERT_DRILLDOWN = f"""
WITH {EVENTS},
slot AS (
    SELECT service, event_date = {TODAY} AS is_current,
           unnest(['os', 'source', 'city']) AS dimension, unnest([os, source, city]) AS segment
    FROM identified
    WHERE ts::TIME = ({floor_to_quarter_hour(CLOCK)} - INTERVAL 15 MINUTE)::TIME
      AND event_date BETWEEN {TODAY} - 7 AND {TODAY}
),
counts AS (
    SELECT service, dimension, segment,
           count(*) FILTER (is_current) AS actions, count(*) FILTER (NOT is_current) AS earlier
    FROM slot GROUP BY ALL
)
SELECT service, dimension, segment, actions, earlier / 7 AS baseline, actions - baseline AS excess,
       excess / nullif(sum(7 * actions - earlier) OVER (PARTITION BY service, dimension) / 7, 0)
           AS contribution
FROM counts
"""

SAME_SLOT_COMPARISON = f"""
WITH {EVENTS},
buckets AS (SELECT service, ts, count(DISTINCT user_id) AS users FROM identified GROUP BY ALL)
SELECT b.*, d.users AS users_day_ago, w.users AS users_week_ago,
       b.users / d.users - 1 AS day_deviation, b.users / w.users - 1 AS week_deviation
FROM buckets b
LEFT JOIN buckets d ON d.service = b.service AND d.ts = b.ts - INTERVAL 24 HOUR
LEFT JOIN buckets w ON w.service = b.service AND w.ts = b.ts - INTERVAL 168 HOUR
"""

REPORT_SCHEDULE_REPLAY = f"""
WITH {EVENTS}, {_scheduled_runs_cte("report")},
reports AS (
    SELECT *, unnest(['feed', 'messages']) AS service, clock::DATE - 1 AS event_date FROM runs
)
SELECT run AS scheduled_at, service, event_date,
       count(DISTINCT user_id) FILTER (ingested_at <= clock) AS dau,
       count(user_id) FILTER (ingested_at <= clock) AS actions,
       count(DISTINCT user_id) AS final_dau, count(user_id) AS final_actions
FROM reports LEFT JOIN timed USING (service, event_date) GROUP BY ALL
"""

MONITOR_SCHEDULE_REPLAY = f"""
WITH {EVENTS}, {_scheduled_runs_cte("monitor")}, {run_buckets_ctes("ingested_at <= clock")},
{series()}, {detector_ctes("run, metric")}
SELECT run AS scheduled_at, metric, ts, value, expected, score FROM latest
"""
