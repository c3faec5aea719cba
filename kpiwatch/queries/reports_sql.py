"""The report queries in plain SQL."""

from kpiwatch.queries.dataset_sql import CTR, EVENTS, TODAY, round_to_hundredths

_WEEK_CTES = f"{EVENTS}, used AS (FROM timed WHERE event_date BETWEEN {TODAY} - 7 AND {TODAY} - 1)"
_HISTORY_CTES = f"{EVENTS}, used AS (FROM timed)"

_LIKE_VIEW_COUNTS = """
count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views
"""

_DAILY_CTES = f"""
feed_daily AS (
    SELECT event_date, count(DISTINCT user_id) AS dau, {_LIKE_VIEW_COUNTS}, {CTR} AS ctr
    FROM used WHERE service = 'feed' GROUP BY event_date
),
message_daily AS (
    SELECT event_date, count(DISTINCT user_id) AS dau, count(user_id) AS messages_sent
    FROM used WHERE service = 'messages' GROUP BY event_date
),
lines (chart, series, event_date, y) AS (
    SELECT 'feed_dau', 'dau', event_date, dau::DOUBLE FROM feed_daily
    UNION ALL SELECT 'feed_views_likes', 'views', event_date, views FROM feed_daily
    UNION ALL SELECT 'feed_views_likes', 'likes', event_date, likes FROM feed_daily
    UNION ALL SELECT 'feed_ctr', 'ctr', event_date, ctr FROM feed_daily
    UNION ALL SELECT 'message_dau', 'dau', event_date, dau FROM message_daily
    UNION ALL SELECT 'message_count', 'messages_sent', event_date, messages_sent FROM message_daily
)
"""

_SEGMENTS_CTES = """
segments AS (
    SELECT service, event_date, source, os,
           count(user_id) AS actions, count(DISTINCT user_id) AS dau
    FROM used GROUP BY ALL
),
shared_days AS (SELECT event_date FROM segments GROUP BY ALL HAVING count(DISTINCT service) = 2)
"""

_STACKED_CTES = """
paired AS (
    SELECT own.* FROM segments own
    JOIN segments other ON own.event_date = other.event_date AND own.service <> other.service
),
layers (chart, place, layer, of_service, counted) AS (
    VALUES ('action_share_by_service', 1, 'feed', 'feed', ['organic', 'ads']),
           ('action_share_by_service', 2, 'messages', 'messages', ['organic', 'ads']),
           ('dau_share_by_service', 1, 'feed', 'feed', ['organic', 'ads']),
           ('dau_share_by_service', 2, 'messages', 'messages', ['organic', 'ads']),
           ('dau_share_by_source', 1, 'feed_organic', 'feed', ['organic']),
           ('dau_share_by_source', 2, 'feed_ads', 'feed', ['ads']),
           ('dau_share_by_source', 3, 'messages_organic', 'messages', ['organic']),
           ('dau_share_by_source', 4, 'messages_ads', 'messages', ['ads']),
           ('action_share_by_os', 1, 'feed_iOS', 'feed', ['iOS']),
           ('action_share_by_os', 2, 'feed_Android', 'feed', ['Android']),
           ('action_share_by_os', 3, 'messages_iOS', 'messages', ['iOS']),
           ('action_share_by_os', 4, 'messages_Android', 'messages', ['Android'])
),
amounts AS (
    SELECT chart, event_date, place, layer,
           sum(CASE WHEN service = of_service AND if(chart LIKE '%os', os, source) IN counted
                    THEN if(chart LIKE 'dau%', dau, actions) ELSE 0 END)::BIGINT AS amount
    FROM paired, layers GROUP BY ALL
),
stacked AS (
    SELECT chart, event_date, layer, amount,
           amount / nullif(sum(amount) OVER day, 0) AS share,
           (sum(amount) OVER so_far - amount) / nullif(sum(amount) OVER day, 0) AS y_low,
           sum(amount) OVER so_far / nullif(sum(amount) OVER day, 0) AS y_high
    FROM amounts
    WINDOW day AS (PARTITION BY chart, event_date), so_far AS (day ORDER BY place)
)
"""


def _percent_change_sql(current: str, previous: str) -> str:
    return round_to_hundredths(
        f"({current} - {previous}) / nullif({previous}, 0) * 100"
    )


def _shares_sql(measure: str, dimension: str, split: bool) -> str:
    dimension_values = {"source": "['organic', 'ads']", "os": "['iOS', 'Android']"}[
        dimension
    ]
    return f"""
WITH {_HISTORY_CTES}, {_SEGMENTS_CTES},
cells AS (
    FROM shared_days, unnest(['feed', 'messages']) s(service), unnest({dimension_values}) d({dimension})
),
amounts AS (
    SELECT event_date, service, {f"{dimension}," if split else ""}
           coalesce(sum({measure}), 0)::BIGINT AS amount
    FROM cells LEFT JOIN segments USING (event_date, service, {dimension}) GROUP BY ALL
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY event_date), 0) AS share FROM amounts
"""


FEED_DAILY = f"WITH {_WEEK_CTES}, {_DAILY_CTES} SELECT * FROM feed_daily"

MESSAGE_DAILY = f"WITH {_WEEK_CTES}, {_DAILY_CTES} SELECT * FROM message_daily"

FEED_REPORT = f"""
WITH {_WEEK_CTES}, {_DAILY_CTES}
SELECT *, CASE WHEN event_date = {TODAY} - 1 THEN
    printf('Feed report for %s\nDAU: %d\nLikes: %d\nViews: %d\nCTR: %s',
           event_date::VARCHAR, dau, likes, views, coalesce(printf('%.2f', ctr), 'n/a'))
END AS summary
FROM feed_daily
"""

MESSAGE_REPORT = f"""
WITH {_WEEK_CTES}, {_DAILY_CTES},
changes AS (
    SELECT day.*, {_percent_change_sql("day.dau", "earlier.dau")} AS dau_change_pct,
           {_percent_change_sql("day.messages_sent", "earlier.messages_sent")} AS messages_change_pct
    FROM message_daily day
    LEFT JOIN message_daily earlier ON earlier.event_date = day.event_date - 1
)
SELECT *, CASE WHEN event_date = {TODAY} - 1 THEN
    printf('Messenger report for %s\nDAU: %d (%s)\nMessages sent: %d (%s)', event_date::VARCHAR,
           dau, coalesce(printf('%+.2f%%', dau_change_pct), 'n/a'),
           messages_sent, coalesce(printf('%+.2f%%', messages_change_pct), 'n/a'))
END AS summary
FROM changes
"""

FEED_SUMMARY = f"SELECT * FROM ({FEED_REPORT}) WHERE summary IS NOT NULL"

MESSAGE_SUMMARY = f"SELECT * FROM ({MESSAGE_REPORT}) WHERE summary IS NOT NULL"

_LINES = f"WITH {_WEEK_CTES}, {_DAILY_CTES} SELECT chart, series, event_date::TIMESTAMP AS x, y FROM lines"

LINE_SERIES = f"{_LINES} WHERE chart <> 'feed_views_likes'"

PAIRED_SERIES = f"{_LINES} WHERE chart = 'feed_views_likes'"

SHARE_REPORT = (
    f"WITH {_WEEK_CTES}, {_SEGMENTS_CTES}, {_STACKED_CTES} SELECT * FROM stacked"
)


def report_charts_sql(input_ctes: str) -> str:
    """Build the query for the nine charts; ``input_ctes`` must define the events as ``used``."""
    return f"""
WITH {input_ctes}, {_DAILY_CTES}, {_SEGMENTS_CTES}, {_STACKED_CTES}
SELECT chart, layer AS series, event_date, share AS y, y_low, y_high FROM stacked
UNION ALL SELECT *, NULL, NULL FROM lines
"""


DAILY_REPORT = report_charts_sql(_WEEK_CTES)

_WEEK_SEGMENTS = (
    f"WITH {_WEEK_CTES}, {_SEGMENTS_CTES} SELECT * EXCLUDE (service) FROM segments"
)

FEED_SEGMENTS = f"{_WEEK_SEGMENTS} WHERE service = 'feed'"

MESSAGE_SEGMENTS = f"{_WEEK_SEGMENTS} WHERE service = 'messages'"

COMBINED_SEGMENTS = f"""
WITH {_WEEK_CTES}, {_SEGMENTS_CTES}
SELECT event_date, f.source AS feed_source, f.os AS feed_os,
       m.source AS message_source, m.os AS message_os,
       f.actions, f.dau AS feed_dau, m.actions AS messages_sent, m.dau AS message_dau
FROM segments f JOIN segments m USING (event_date)
WHERE f.service = 'feed' AND m.service = 'messages'
"""

SEGMENT_PIVOT = f"""
WITH {_WEEK_CTES}, days AS (SELECT {TODAY} - back::INT AS event_date FROM range(1, 8) r(back))
SELECT event_date, strftime(event_date, '%Y-%m-%d') AS label,
       count(user_id) FILTER (service = 'feed' AND source = 'organic') AS feed_organic,
       count(user_id) FILTER (service = 'feed' AND source = 'ads') AS feed_ads,
       count(user_id) FILTER (service = 'feed' AND os = 'iOS') AS feed_ios,
       count(user_id) FILTER (service = 'feed' AND os = 'Android') AS feed_android,
       count(user_id) FILTER (service = 'messages' AND source = 'organic') AS messages_organic,
       count(user_id) FILTER (service = 'messages' AND source = 'ads') AS messages_ads,
       count(user_id) FILTER (service = 'messages' AND os = 'iOS') AS messages_ios,
       count(user_id) FILTER (service = 'messages' AND os = 'Android') AS messages_android
FROM days LEFT JOIN used USING (event_date) GROUP BY event_date
"""

DAY_OVER_DAY = f"""
WITH {_HISTORY_CTES}, {_DAILY_CTES},
figures AS (
    SELECT event_date, if(series = 'dau', chart, series) AS metric, y AS value
    FROM lines WHERE series <> 'ctr'
)
SELECT day.*, earlier.value AS previous, {_percent_change_sql("day.value", "earlier.value")} AS change_pct
FROM figures day
LEFT JOIN figures earlier ON earlier.metric = day.metric AND earlier.event_date = day.event_date - 1
"""

ACTION_SHARE_BY_SERVICE = _shares_sql("actions", "source", split=False)
ACTION_SHARE_BY_SOURCE = _shares_sql("actions", "source", split=True)
ACTION_SHARE_BY_OS = _shares_sql("actions", "os", split=True)
DAU_SHARE_BY_SERVICE = _shares_sql("dau", "source", split=False)
DAU_SHARE_BY_SOURCE = _shares_sql("dau", "source", split=True)

ACTIONS_BY_CITY_SERIES = f"""
WITH {EVENTS},
cells AS (
    SELECT event_date, city, count(*) AS actions
    FROM identified WHERE service = 'feed' AND city IS NOT NULL GROUP BY ALL
),
layers AS (
    SELECT city, (row_number() OVER (ORDER BY sum(actions) DESC, city))::INT AS position
    FROM cells GROUP BY city
),
grid AS (FROM (SELECT DISTINCT event_date FROM cells), layers),
amounts AS (
    SELECT grid.*, coalesce(actions, 0) AS amount FROM grid LEFT JOIN cells USING (event_date, city)
)
SELECT *, (sum(amount) OVER so_far - amount) / sum(amount) OVER day AS y_low,
       sum(amount) OVER so_far / sum(amount) OVER day AS y_high
FROM amounts WINDOW day AS (PARTITION BY event_date), so_far AS (day ORDER BY position)
"""

KPI_SEGMENT_TOTALS = f"""
WITH {EVENTS}
SELECT grouping(event_date, source, os)::INT AS level, event_date, source, os,
       count(DISTINCT user_id) AS users, {_LIKE_VIEW_COUNTS}, {CTR} AS ctr
FROM timed WHERE service = 'feed' GROUP BY CUBE (event_date, source, os) HAVING count(*) > 0
"""

CTR_CHANGE_BREAKDOWN = f"""
WITH {EVENTS},
cells AS (
    SELECT event_date, source, os, {_LIKE_VIEW_COUNTS}, likes / nullif(views, 0) AS rate
    FROM timed WHERE service = 'feed' GROUP BY event_date, source, os
),
days AS (SELECT event_date, sum(likes) / nullif(sum(views), 0) AS ctr FROM cells GROUP BY ALL),
compared AS (
    SELECT cell.event_date, day.ctr, old_day.ctr AS previous_ctr,
           sum(cell.views * coalesce(old.rate, old_day.ctr)) / sum(cell.views) AS at_old_rates
    FROM cells cell JOIN days day USING (event_date)
    LEFT JOIN days old_day ON old_day.event_date = cell.event_date - 1
    LEFT JOIN cells old ON old.event_date = cell.event_date - 1
         AND old.source IS NOT DISTINCT FROM cell.source AND old.os IS NOT DISTINCT FROM cell.os
    WHERE day.ctr IS NOT NULL GROUP BY ALL
)
SELECT event_date, ctr, previous_ctr, at_old_rates - previous_ctr AS mix_effect,
       ctr - at_old_rates AS rate_effect
FROM compared
"""
