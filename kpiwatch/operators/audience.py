"""Exact audience metrics: service overlap, rolling active users, growth, retention and top users.

Every operator first aggregates the logs to about one row per user and day. Per-user window
partitions are then bounded by the number of days, regardless of how many events a user has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    first,
    lag,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
)

from kpiwatch.clock import TimeRange
from kpiwatch.domain import APP, FEED, MESSAGES, SERVICES
from kpiwatch.functions import measures
from kpiwatch.functions.columns import as_map, alias_columns
from kpiwatch.operators.activity import with_event_date, drop_null_users


def aggregate_user_days(events: DataFrame) -> DataFrame:
    """Return one row per user and active day, with a boolean activity column for each service."""
    service_flags = {
        service: bool_or(col("service") == service) for service in SERVICES
    }
    return (
        with_event_date(drop_null_users(events))
        .groupBy("user_id", "event_date")
        .agg(*alias_columns(service_flags))
    )


def compute_overlap(events: DataFrame) -> DataFrame:
    """Count daily users of the feed only, the messenger only and both services, plus the total."""
    used_feed = col(FEED)
    used_messages = col(MESSAGES)
    return (
        aggregate_user_days(events)
        .groupBy("event_date")
        .agg(
            count_if(used_feed & ~used_messages).alias("feed_only"),
            count_if(used_messages & ~used_feed).alias("messages_only"),
            count_if(used_feed & used_messages).alias("both_services"),
            F.count("*").alias("app_dau"),
        )
    )


def count_rolling_active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Return ``dau``, ``wau`` over ``window_days`` and their ratio, per service and for the app.

    A visit counts its user in the next ``window_days`` rolling windows, except those already
    covered by the previous visit. Grouping visits by days since the previous visit gives exact
    distinct counts without replicating each user to every window.
    """
    day = unix_date("event_date")
    history_window = Window.partitionBy("user_id").orderBy("event_date")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    activity_flags = {FEED: col(FEED), MESSAGES: col(MESSAGES), APP: lit(True)}
    gap_days = {
        scope: when(
            is_active,
            least(
                day - F.max(when(is_active, day)).over(history_window), lit(window_days)
            ),
        )
        for scope, is_active in activity_flags.items()
    }
    visit_counts = (
        aggregate_user_days(events)
        .select("event_date", as_map(gap_days).alias("scopes"))
        .select("event_date", explode("scopes").alias("scope", "away"))
        .where(col("away").isNotNull())
        .groupBy("scope", "event_date", "away")
        .agg(F.count("*").alias("users"))
    )
    day_offset, users = col("ahead"), col("users")
    return (
        visit_counts.withColumn(
            "ahead", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy("scope", date_add("event_date", day_offset).alias("event_date"))
        .agg(
            F.sum(when(day_offset == 0, users)).alias("dau"),
            F.sum(when(day_offset + col("away") >= window_days, users)).alias("wau"),
        )
        .where(col("dau").isNotNull())
        .withColumn("stickiness", col("dau") / col("wau"))
    )


def growth(events: DataFrame, last_day: date) -> DataFrame:
    """Compute daily growth accounting, where ``dau`` changes by ``new + returned - lost``.

    A user is ``new`` on their first day, ``retained`` if also active the previous day, and
    otherwise ``returned``. ``lost`` counts the previous day's users who are now inactive. Days up
    to ``last_day`` with active or lost users get a row; all-zero days are omitted.
    """
    previous_visit = lag("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    gap_days = col("away")
    statuses = {
        "new": gap_days.isNull(),
        "retained": gap_days == 1,
        "returned": gap_days > 1,
    }
    is_current_day = col("ahead") == 0
    return (
        aggregate_user_days(events.where(col("time") < TimeRange.of_day(last_day).end))
        .withColumn("away", datediff("event_date", previous_visit))
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy(date_add("event_date", "ahead").alias("event_date"))
        .agg(
            count_if(is_current_day).alias("dau"),
            *[
                count_if(is_current_day & condition).alias(name)
                for name, condition in statuses.items()
            ],
            (
                count_if(~is_current_day)
                - count_if(is_current_day & statuses["retained"])
            ).alias("lost"),
        )
        .where(col("event_date") <= last_day)
    )


def retention(events: DataFrame) -> DataFrame:
    """Return the fraction of each cohort that is active ``day_number`` days after its first day.

    A user's cohort is defined by the date and traffic source of their earliest event.
    """
    visits = (
        with_event_date(drop_null_users(events))
        .groupBy("user_id", "event_date", "source")
        .agg(F.min("time").alias("time"))
    )
    user_window = Window.partitionBy("user_id").orderBy(
        "time", asc_nulls_last("source")
    )
    cohort_visits = visits.select(
        "event_date",
        first("event_date").over(user_window).alias("cohort_date"),
        first("source").over(user_window).alias("source"),
        lag("event_date")
        .over(user_window)
        .eqNullSafe(col("event_date"))
        .alias("counted"),
    )
    day_number = datediff("event_date", "cohort_date").alias("day_number")
    # Every member is active on day 0, so the maximum active user count is the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("cohort_date", "source")
    )
    return (
        cohort_visits.where(~col("counted"))
        .groupBy("cohort_date", "source", day_number)
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def get_top_users(feed: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's most active users, their ``share`` of actions and the CTR excluding each.

    Daily totals are included as a row with a null ``user_id``, which ranks first. Spark applies the
    rank limit within each task, so only the top rows of each day are shuffled for the window.
    """
    aggregates = {"actions": F.count("*")} | measures.reaction_counts()
    grouping_sets = [["event_date", "user_id"], ["event_date"]]
    counts = (
        with_event_date(drop_null_users(feed))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*alias_columns(aggregates))
    )
    rank_window = Window.partitionBy("event_date").orderBy(desc("actions"), "user_id")
    ranked = counts.withColumn("rank", row_number().over(rank_window))
    totals = {name: first(name).over(rank_window) for name in aggregates}
    ctr_without_user = try_divide(
        totals["likes"] - col("likes"), totals["views"] - col("views")
    )
    return (
        ranked.where(col("rank") <= count + 1)
        .select(
            "event_date",
            (col("rank") - 1).alias("position"),
            "user_id",
            "actions",
            (col("actions") / totals["actions"]).alias("share"),
            ctr_without_user.alias("ctr_without"),
        )
        .where(col("position") > 0)
    )
