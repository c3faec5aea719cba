"""Reference SQL for the streaming queries: their expected final results, computed in batch."""

from kpiwatch.queries.dataset_sql import (
    CLOCK,
    CTR,
    EVENTS,
    POINTS,
    TODAY,
    detector_ctes,
    events,
    in_new_york,
)
from kpiwatch.queries.loading_sql import PARSED_LINES
from kpiwatch.queries.monitor_sql import BUCKET_MEASURES, run_buckets_ctes, series

STREAM_FEED_BUCKETS = f"""
WITH {EVENTS},
buckets AS (SELECT ts, {BUCKET_MEASURES} FROM timed WHERE service = 'feed' GROUP BY ts)
SELECT ts, users AS feed_users, views, likes, ios AS actions_ios, android AS actions_android, ctr
FROM buckets WHERE ts + INTERVAL 15 MINUTE <= {CLOCK}
"""

STREAM_MESSAGE_BUCKETS = f"""
WITH {EVENTS},
buckets AS (
    SELECT ts, {BUCKET_MEASURES} FROM timed
    WHERE service = 'messages' AND ingested_at < ts + INTERVAL 25 MINUTE GROUP BY ts
)
SELECT ts, users AS message_users, ios AS messages_ios, android AS messages_android FROM buckets
WHERE ts + INTERVAL 25 MINUTE <= (SELECT max(ingested_at) FROM activity WHERE service = 'messages')
"""

STREAM_BUCKET_RESTATEMENTS = f"""
WITH {EVENTS},
sent AS (
    SELECT *, ingested_at >= ts + INTERVAL 25 MINUTE AS late FROM timed WHERE service = 'messages'
)
SELECT ts, count(DISTINCT user_id) AS message_users,
       count(user_id) FILTER (os = 'iOS') AS messages_ios,
       count(user_id) FILTER (os = 'Android') AS messages_android, count(*) AS log_rows,
       message_users - count(DISTINCT user_id) FILTER (NOT late) AS missed_users,
       count(user_id) FILTER (late AND os = 'iOS') AS missed_ios,
       count(user_id) FILTER (late AND os = 'Android') AS missed_android,
       count(*) FILTER (late) AS late_rows
FROM sent GROUP BY ts HAVING late_rows > 0
"""

STREAM_BACKLOG_ACCOUNTING = f"""
WITH {EVENTS},
sent AS (
    SELECT ts, ingested_at >= ts + INTERVAL 25 MINUTE AS late,
           max(ingested_at) OVER () >= ts + INTERVAL 25 MINUTE AS closed
    FROM activity WHERE service = 'messages'
)
SELECT ts, count(*) FILTER (closed AND NOT late) AS closed_rows,
       count(*) FILTER (NOT closed) AS open_rows, count(*) FILTER (late) AS late_rows
FROM sent WHERE ts IS NOT NULL GROUP BY ts
"""

STREAM_DAILY_KPIS = f"""
WITH {EVENTS}
SELECT event_date, count(DISTINCT user_id) AS dau, count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (action = 'view') AS views, {CTR} AS ctr
FROM timed WHERE service = 'feed' GROUP BY event_date
"""

STREAM_LOCAL_AUDIENCE = f"""
WITH {events(in_new_york)},
visits AS (SELECT DISTINCT event_date AS visited, user_id FROM identified WHERE service = 'feed'),
users AS (
    SELECT event_date, user_id, bool_or(visited = event_date) AS today,
           bool_or(visited = event_date - 1) AS day_before
    FROM (SELECT DISTINCT visited AS event_date FROM visits)
    JOIN visits ON visited BETWEEN event_date - 6 AND event_date GROUP BY event_date, user_id
)
SELECT event_date, count(*) FILTER (today) AS dau,
       count(*) FILTER (today AND day_before) AS retained, count(*) AS wau
FROM users GROUP BY event_date
"""

STREAM_SERVICE_SHARES = f"""
WITH {EVENTS},
users AS (
    SELECT date_trunc('hour', time) AS hour, user_id, count(*) FILTER (service = 'feed') AS feed,
           count(*) FILTER (service = 'messages') AS messages
    FROM identified GROUP BY ALL
)
SELECT hour AS ts, sum(feed)::BIGINT AS feed_rows, sum(messages)::BIGINT AS message_rows,
       feed_rows / (feed_rows + message_rows) AS feed_share,
       count(*) FILTER (feed > 0 AND messages > 0) AS both_users
FROM users GROUP BY hour
"""

STREAM_MONITOR = f"""
WITH {EVENTS},
runs AS (
    SELECT run, run AS clock
    FROM generate_series({TODAY}::TIMESTAMP, {CLOCK}, INTERVAL 15 MINUTE) g(run)
),
{run_buckets_ctes("ingested_at < clock")}, {series()}, {detector_ctes("run, metric")}
SELECT run AS checked_at, metric, ts, value, expected, score FROM latest
"""

STREAM_SERIES_SCORES = f"""
WITH whole AS (WITH {POINTS} FROM points),
points AS (FROM whole QUALIFY ts >= (max(ts) OVER (PARTITION BY metric))::DATE - 21),
{detector_ctes()}
SELECT metric, ts, value, points, score FROM latest
"""

STREAM_EXPORT_LOAD = f"""
WITH {PARSED_LINES}
SELECT file_name, status, count(*) AS line_count, min(line_id) AS first_line_id,
       max(time) AS latest_time
FROM parsed GROUP BY ALL
"""
