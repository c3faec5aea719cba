"""Full history of daily KPIs for both services, updated incrementally with each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from kpiwatch.domain import FEED
from kpiwatch.functions import measures
from kpiwatch.functions.columns import alias_columns
from kpiwatch.operators.activity import with_event_date
from kpiwatch.sinks.tables import Table


class KpiHistory:
    """A daily KPI table, backed by a per-user ledger that keeps incremental updates exact.

    Distinct user counts are not additive across loads, so each load writes one ledger row per
    service, user and day. Affected days are then rebuilt from the ledger, without rereading earlier
    loads. Both writes overwrite any previous attempt, so a load is safe to retry after any failure.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.ledger = Table(
            spark,
            f"{base_path}/ledger",
            "service string, user_id long, actions long, likes long, views long, "
            "event_date date, load int",
            ("event_date", "load"),
        )
        self.figures = Table(
            spark,
            f"{base_path}/figures",
            "service string, event_date date, dau long, actions long, likes long, views long, "
            "ctr double, last_load int",
            ("event_date",),
        )

    def apply(self, events: DataFrame, load: int) -> None:
        """Record a numbered load in the ledger and recompute KPIs for the affected days."""
        dated_events = with_event_date(events)
        aggs = {"actions": measures.count_user_actions()} | measures.reaction_counts()
        per_user = dated_events.groupBy("service", "event_date", "user_id").agg(
            *alias_columns(aggs)
        )
        self.ledger.replace_partitions(per_user.withColumn("load", lit(load)))

        affected_dates = dated_events.agg(collect_set("event_date")).first()[0]
        is_feed = col("service") == FEED
        daily_metrics = (
            self.ledger.read(affected_dates)
            .groupBy("service", "event_date")
            .agg(
                measures.count_distinct_users().alias("dau"),
                F.sum("actions").alias("actions"),
                when(is_feed, F.sum("likes")).alias("likes"),
                when(is_feed, F.sum("views")).alias("views"),
                F.max("load").alias("last_load"),
            )
        )
        self.figures.replace_partitions(
            daily_metrics.withColumn("ctr", measures.click_through_rate())
        )
