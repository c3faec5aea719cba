"""Reference SQL for the loading and data quality queries, each a full recompute over all rows."""

from kpiwatch.queries.dataset_sql import CTR, EVENTS, POINTS, TODAY, utc

PARSED_LINES = r"""
trimmed AS (SELECT *, if(suffix(line, chr(13)), left(line, -1), line) AS text FROM export_lines),
split AS (
    SELECT *, [nullif(field, '\N') FOR field IN string_split(text, chr(9))] AS fields FROM trimmed
),
checked AS (
    SELECT *, try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') AS moment,
           CASE WHEN service IS NULL OR service NOT IN ('feed', 'messages') THEN 'bad_service'
                WHEN coalesce(text, '') = '' THEN 'empty'
                WHEN fields[1] = 'time' THEN 'header'
                WHEN len(fields) <> if(service = 'feed', 5, 4) THEN 'bad_field_count'
                WHEN moment IS NULL OR NOT isfinite(moment) OR year(moment) < 1970
                     OR strftime(moment, '%Y-%m-%d %H:%M:%S') <> fields[1] THEN 'bad_time'
                WHEN NOT regexp_full_match(fields[2], '[0-9]+')
                     OR (fields[2] IS NOT NULL AND try_cast(fields[2] AS BIGINT) IS NULL)
                THEN 'bad_user'
                ELSE 'ok' END AS status
    FROM split
),
parsed AS (
    SELECT file_name, line_id, status, if(status = 'ok', moment, NULL) AS time,
           if(status = 'ok', try_cast(fields[2] AS BIGINT), NULL) AS user_id,
           if(status = 'ok' AND service = 'feed', fields[3], NULL) AS action,
           if(status = 'ok', fields[-2], NULL) AS os, if(status = 'ok', fields[-1], NULL) AS source
    FROM checked
)
"""

EXPORT_LOAD = f"WITH {PARSED_LINES} SELECT * EXCLUDE (file_name) FROM parsed"

LOG_FILE_SOURCES = f"""
WITH {EVENTS}
SELECT format, city, source, os, count(*) AS row_count, count(DISTINCT user_id) AS users,
       min(time) AS first_time, max(time) AS last_time
FROM activity, unnest(['csv', 'json', 'orc']) f(format) WHERE service = 'messages' GROUP BY ALL
"""

LOG_PARTITIONED_STORE = f"""
WITH {EVENTS}
SELECT service, event_date, count(*) AS row_count, count(DISTINCT user_id) AS users,
       max(ingested_at) AS last_ingested_at
FROM activity GROUP BY ALL
"""

LOG_EXPIRY = f"""
WITH {EVENTS}
SELECT service, event_date,
       coalesce(event_date < {TODAY} - if(service = 'feed', 21, 14), false) AS archived,
       if(archived, 0, count(*)) AS raw_rows,
       count(DISTINCT user_id) AS dau, count(user_id) AS actions,
       if(service = 'feed', count(*) FILTER (action = 'like'), NULL) AS likes,
       if(service = 'feed', count(*) FILTER (action = 'view'), NULL) AS views
FROM activity GROUP BY service, event_date
"""

DAILY_KPI_UPSERT = f"""
WITH {EVENTS}
SELECT service, event_date, count(DISTINCT user_id) AS dau, count(user_id) AS actions,
       CASE WHEN service = 'feed' THEN count(*) FILTER (action = 'like') END AS likes,
       CASE WHEN service = 'feed' THEN count(*) FILTER (action = 'view') END AS views,
       {CTR} AS ctr,
       max(CASE WHEN ingested_at < TIMESTAMP '2025-03-21 11:00:00' THEN 1
                WHEN ingested_at < TIMESTAMP '2025-03-22 11:00:00' THEN 2 ELSE 3 END) AS last_load
FROM timed GROUP BY service, event_date
"""

BUCKET_LATE_REPAIR = f"""
WITH {EVENTS},
feed AS (
    SELECT *, ingested_at < ts + INTERVAL 15 MINUTE AS timely FROM identified WHERE service = 'feed'
)
SELECT ts, count(*) FILTER (NOT timely) AS late_rows,
       count(DISTINCT user_id) FILTER (timely) AS users_before,
       count(*) FILTER (timely AND action = 'view') AS views_before,
       count(*) FILTER (timely AND action = 'like') AS likes_before,
       count(DISTINCT user_id) AS users_after,
       count(*) FILTER (action = 'view') AS views_after,
       count(*) FILTER (action = 'like') AS likes_after
FROM feed GROUP BY ts HAVING late_rows > 0
"""

METRIC_REVISION_MERGE = f"""
WITH {POINTS},
winners AS (
    SELECT metric, {utc("ts")} AS ts, CASE WHEN isfinite(value) THEN value END AS value,
           revision_id, deleted
    FROM metric_revisions
    QUALIFY row_number()
            OVER (PARTITION BY metric, ts ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT * EXCLUDE (deleted) FROM winners WHERE NOT deleted
UNION ALL
SELECT *, NULL FROM points ANTI JOIN winners USING (metric, ts)
"""

LOG_QUALITY_AUDIT = f"""
WITH {EVENTS}
SELECT service, ingested_at::DATE AS arrival_date, count(*) AS row_count,
       count(*) - count(time) AS null_time, count(*) - count(user_id) AS null_user,
       count(*) FILTER (service = 'feed' AND coalesce(action, '') NOT IN ('view', 'like'))
           AS unknown_action,
       count(*) FILTER (coalesce(os, '') NOT IN ('iOS', 'Android')) AS unknown_os,
       count(*) FILTER (coalesce(source, '') NOT IN ('organic', 'ads')) AS unknown_source,
       count(*) FILTER (time > ingested_at) AS future_time,
       count(*) - count(DISTINCT (time, user_id, action, os, source, city, ingested_at)) AS repeats
FROM activity GROUP BY ALL
"""

LATENESS_LOSS = f"""
WITH {EVENTS},
tried AS (
    SELECT service, ts, wait_minutes, ingested_at >= ts + to_minutes(15 + wait_minutes) AS missed
    FROM timed, unnest([0, 1, 5, 15, 60, 360, 1440]) w(wait_minutes)
)
SELECT service, wait_minutes, count(*) FILTER (missed) AS missed_rows,
       missed_rows / count(*) AS missed_share,
       count(DISTINCT ts) FILTER (missed) AS affected_buckets
FROM tried GROUP BY service, wait_minutes
"""
