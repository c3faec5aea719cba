"""Reference SQL for the rerun, correction, delivery and local time zone queries."""

from kpiwatch.queries.dataset_sql import (
    CLOCK,
    EVENTS,
    detector_ctes,
    events,
    round_to_hundredths,
    in_new_york,
)
from kpiwatch.queries.monitor_sql import DELIVERY_MANIFEST, run_buckets_ctes, series
from kpiwatch.queries.reports_sql import report_charts_sql


def _attempt_sql(attempt_number: int, ingested_before: str) -> str:
    input_ctes = f"""{EVENTS}, used AS (
        FROM timed WHERE event_date BETWEEN DATE '2025-03-14' AND DATE '2025-03-20'
        AND ingested_at < TIMESTAMP '{ingested_before}'
    )"""
    return (
        f"SELECT *, {attempt_number} AS attempt FROM ({report_charts_sql(input_ctes)})"
    )


REPORT_RERUN = f"""
WITH drawn AS (
    {_attempt_sql(1, "2025-03-19 12:00:00")} UNION ALL {_attempt_sql(2, "2025-03-21 11:12:00")}
    UNION ALL {_attempt_sql(3, "infinity")} UNION ALL {_attempt_sql(4, "infinity")}
),
landed AS (
    SELECT attempt FROM drawn WHERE chart IN ('feed_dau', 'message_dau')
    GROUP BY ALL HAVING count(*) = 2 * 7
),
issued AS (
    SELECT attempt, row_number() OVER (ORDER BY attempt)::INT AS revision FROM landed
    WHERE attempt = 4 OR attempt = (SELECT min(attempt) FROM landed)
)
SELECT revision, drawn.*, attempt = 4 AS is_current FROM drawn JOIN issued USING (attempt)
"""

REPORT_RESTATEMENTS = f"""
SELECT chart, series, event_date, sent.y AS y_before, rerun.y,
       {round_to_hundredths("(rerun.y - sent.y) / nullif(sent.y, 0) * 100")} AS change_pct
FROM ({_attempt_sql(1, "2025-03-21 11:07:00")}) sent
FULL JOIN ({_attempt_sql(2, "infinity")}) rerun USING (chart, series, event_date)
WHERE rerun.y IS DISTINCT FROM sent.y
"""


def _prior_week_sql(report_date: str, as_of_date: str) -> str:
    return f"""
FROM timed WHERE event_date BETWEEN DATE '{report_date}' - 7 AND DATE '{report_date}' - 1
AND ingested_at < TIMESTAMP '{as_of_date} 11:07:00'
"""


def _report_revision_sql(
    report_date: str, as_of_date: str, revision: int, is_current: str
) -> str:
    charts_sql = report_charts_sql(
        f"{EVENTS}, used AS ({_prior_week_sql(report_date, as_of_date)})"
    )
    return f"""
SELECT strftime(DATE '{report_date}', 'report-%Y%m%d') AS run_id, {revision} AS revision, charts.*,
       {is_current} AS is_current
FROM ({charts_sql}) charts, verdict
"""


def _daily_counts_sql(report_date: str, as_of_date: str) -> str:
    return f"""
UNPIVOT (
    SELECT service, event_date, count(DISTINCT user_id) AS dau, count(user_id) AS actions,
           count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views
    {_prior_week_sql(report_date, as_of_date)} GROUP BY ALL
) ON dau, actions, likes, views
"""


REPORT_REFRESH = f"""
WITH {EVENTS},
compared AS (
    SELECT coalesce(sent.value, 0) AS reported, coalesce(later.value, 0) AS present
    FROM ({_daily_counts_sql("2025-03-23", "2025-03-23")}) sent
    FULL JOIN ({_daily_counts_sql("2025-03-23", "2025-03-24")}) later USING (service, event_date, name)
),
verdict AS (
    SELECT count(*) > 0 AS stale FROM compared
    WHERE abs(present - reported) / nullif(greatest(present, reported), 0) > 0.001
)
{_report_revision_sql("2025-03-24", "2025-03-24", 1, "true")}
UNION ALL {_report_revision_sql("2025-03-23", "2025-03-23", 1, "NOT stale")}
UNION ALL {_report_revision_sql("2025-03-23", "2025-03-24", 2, "true")} WHERE stale
"""

LANDED_MONITOR = f"""
WITH {EVENTS},
tries(run, seen) AS (
    VALUES (1, TIMESTAMP '2025-03-24 10:50:00'), (2, TIMESTAMP '2025-03-24 11:12:00'),
           (3, TIMESTAMP 'infinity')
),
runs AS (
    SELECT run, seen, {CLOCK} AS clock FROM tries
    WHERE run = 3 OR 2 = (
        SELECT count(DISTINCT service) FROM timed
        WHERE ingested_at >= TIMESTAMP '2025-03-24 10:55:00' AND ingested_at < seen
          AND time < TIMESTAMP '2025-03-24 11:00:00'
          AND event_date >= DATE '2025-03-24' - if(service = 'feed', 21, 14)
    )
    ORDER BY run LIMIT 1
),
{run_buckets_ctes("ingested_at < seen")}, {series()}, {detector_ctes("run, metric")}
SELECT run AS attempt, metric, ts, value, expected, score FROM latest
"""

ALERT_CORRECTIONS = f"""
WITH {EVENTS},
runs AS (SELECT unnest([1, 2, 3]) AS run, {CLOCK} AS clock),
{run_buckets_ctes("(run > 1 OR ingested_at < TIMESTAMP '2025-03-24 10:50:00')")}, {series()},
{detector_ctes("run, metric", sigma_k="if(run = 3, 4, 2)", iqr_k="if(run = 3, 3, 1.5)")}
SELECT now.run AS revision, now.metric, now.ts, now.value, now.expected, now.score,
       CASE WHEN now.score > 0 THEN if(earlier.score > 0, 'kept', 'raised')
            ELSE if(earlier.score > 0, 'withdrawn', 'none') END AS alert_change,
       now.run = 3 AS is_current
FROM latest now
LEFT JOIN latest earlier ON earlier.metric = now.metric AND earlier.run = now.run - 1
"""

# Each chart uses up one of its part's attempts, so an item's retry count is the running count of
# charts in that part, including the item itself.
ACKNOWLEDGED_DELIVERY = f"""
WITH items AS (
    SELECT *, (kind <> 'text')::INT AS refusals,
           sum(refusals) OVER (PARTITION BY part ORDER BY position)::INT AS retries
    FROM ({DELIVERY_MANIFEST})
)
SELECT part, item, position,
       CASE WHEN retries <= 2 THEN 'sent' WHEN retries - refusals <= 2 THEN 'failed'
            ELSE 'waiting' END AS status,
       CASE status WHEN 'sent' THEN refusals + 1 WHEN 'failed' THEN 1 ELSE 0 END AS offers,
       CASE status WHEN 'sent' THEN {CLOCK} + retries * INTERVAL 5 MINUTE END AS sent_at
FROM items
"""


def _local_run_sql(clock: str) -> str:
    event_ctes = events(in_new_york)
    today = f"{in_new_york(clock)}::DATE"
    week_ctes = f"{event_ctes}, used AS (FROM timed WHERE event_date BETWEEN {today} - 7 AND {today} - 1)"
    return f"""
SELECT {clock} AS run_at, chart, series, event_date, y,
       NULL::TIMESTAMP AS ts, NULL::DOUBLE AS expected, NULL::INT AS score
FROM ({report_charts_sql(week_ctes)})
UNION ALL (
    WITH {event_ctes}, runs AS (SELECT 1 AS run, {clock} AS clock), {run_buckets_ctes(today=today)},
    {series()}, {detector_ctes(wall_time=in_new_york("ts"))}
    SELECT {clock}, 'monitor', metric, {in_new_york("ts")}::DATE, value, ts, expected, score
    FROM latest
)
"""


LOCAL_TIME_RUN = f"""
SELECT *, ((epoch(timezone('America/New_York', (event_date + 1)::TIMESTAMP))
            - epoch(timezone('America/New_York', event_date::TIMESTAMP))) / 900)::INT
          AS day_quarters
FROM ({_local_run_sql("TIMESTAMP '2025-03-17 02:07:00'")} UNION ALL {_local_run_sql(CLOCK)})
"""
