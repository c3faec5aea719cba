"""Reference SQL for the exact audience queries."""

from kpiwatch.queries.dataset_sql import EVENTS, TODAY

APP_AUDIENCE_OVERLAP = f"""
WITH {EVENTS},
users AS (
    SELECT event_date, user_id, list_sort(list(DISTINCT service)) AS used
    FROM identified GROUP BY ALL
)
SELECT event_date, count(*) FILTER (used = ['feed']) AS feed_only,
       count(*) FILTER (used = ['messages']) AS messages_only,
       count(*) FILTER (len(used) = 2) AS both_services, count(*) AS app_dau
FROM users GROUP BY event_date
"""

ROLLING_ACTIVE_USERS = f"""
WITH {EVENTS},
visits AS (SELECT DISTINCT unnest([service, 'app']) AS scope, event_date, user_id FROM identified),
days AS (SELECT scope, event_date, count(*) AS dau FROM visits GROUP BY ALL)
SELECT days.*, count(DISTINCT user_id) AS wau, dau / wau AS stickiness
FROM days JOIN visits
  ON visits.scope = days.scope AND visits.event_date BETWEEN days.event_date - 6 AND days.event_date
GROUP BY days.scope, days.event_date, dau
"""

AUDIENCE_GROWTH = f"""
WITH {EVENTS},
visits AS (
    SELECT DISTINCT user_id, event_date, min(event_date) OVER (PARTITION BY user_id) AS first_day
    FROM identified
),
earlier AS (SELECT user_id, event_date + 1 AS event_date, true AS was_active FROM visits)
SELECT event_date, count(first_day) AS dau, count(*) FILTER (first_day = event_date) AS new,
       count(first_day) FILTER (was_active) AS retained,
       count(*) FILTER (first_day < event_date AND was_active IS NULL) AS returned,
       count(*) FILTER (first_day IS NULL) AS lost
FROM visits FULL JOIN earlier USING (user_id, event_date)
WHERE event_date < {TODAY} GROUP BY event_date
"""

APP_SESSIONS = f"""
WITH {EVENTS},
marked AS (
    SELECT *, time >= lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE
              AS after_pause
    FROM identified
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY time) AS visit
    FROM marked
),
visits AS (
    SELECT user_id, min(event_date) AS event_date, count(*) AS actions,
           count(DISTINCT service) AS services,
           (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS seconds
    FROM numbered GROUP BY user_id, visit
)
SELECT event_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
       sum(actions)::BIGINT AS actions, count(*) FILTER (services = 2) AS both_services,
       avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
FROM visits GROUP BY event_date
"""

RETENTION_BY_SOURCE = f"""
WITH {EVENTS},
used AS (FROM identified WHERE time >= DATE '2025-03-01' AND time < {TODAY}),
members AS (
    SELECT user_id, event_date AS cohort_date, source FROM used
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS LAST) = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_date, source) AS cohort_users FROM members)
SELECT cohort_date, sized.source, (event_date - cohort_date)::INT AS day_number,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM sized JOIN used USING (user_id) GROUP BY cohort_date, sized.source, day_number, cohort_users
"""

TOP_DAILY_USERS = f"""
WITH {EVENTS},
users AS (
    SELECT event_date, user_id, count(*) AS actions,
           count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views
    FROM identified WHERE service = 'feed' GROUP BY ALL
)
SELECT event_date, (row_number() OVER (day ORDER BY actions DESC, user_id))::INT AS position,
       user_id, actions, actions / sum(actions) OVER day AS share,
       (sum(likes) OVER day - likes) / nullif(sum(views) OVER day - views, 0) AS ctr_without
FROM users WINDOW day AS (PARTITION BY event_date) QUALIFY position <= 10
"""

USER_ACTIVITY_STORE = f"""
WITH {EVENTS}
SELECT user_id, min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT event_date) FILTER (service = 'feed') AS feed_days,
       count(DISTINCT event_date) FILTER (service = 'messages') AS message_days,
       count(DISTINCT event_date) AS active_days,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (service = 'messages') AS messages_sent
FROM identified GROUP BY user_id
"""

STORED_AUDIENCES = f"""
WITH {EVENTS}
SELECT days, count(DISTINCT user_id) FILTER (service = 'feed') AS feed_users,
       count(DISTINCT user_id) FILTER (service = 'messages') AS message_users,
       count(DISTINCT user_id) AS app_users
FROM unnest([1, 7, 28]) spans(days)
LEFT JOIN identified ON event_date BETWEEN {TODAY} - days AND {TODAY} - 1
GROUP BY days
"""
