"""Dispatches a destination's texts and charts in order, recording each attempt in a delivery log.

The sender is called on the driver, never in a task, because Spark may run a task twice. The load on
the driver is small: a run has a fixed number of fixed-size items, regardless of input volume.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, fields
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    sort_array,
    struct,
    to_json,
    when,
)

from kpiwatch.clock import MINUTE, as_utc
from kpiwatch.folders import Folder
from kpiwatch.functions.columns import alias_columns, union_all
from kpiwatch.functions.timegrid import utc_date
from kpiwatch.operators.manifest import TEXT
from kpiwatch.runtime import empty_dataframe
from kpiwatch.sinks.delivery import MANIFEST_SCHEMA, REVISION_KEY, Destination
from kpiwatch.sinks.revisions import REVISION_SCHEMA
from kpiwatch.sinks.snapshots import SnapshotTable
from kpiwatch.streaming.job import HeartbeatStreamJob

DEFAULT_RETRIES = 2
DEFAULT_DELAY = 5 * MINUTE

_LOG = logging.getLogger(__name__)
_CHART_POINT_COLUMNS = ("series", "x", "y", "y_low", "y_high")
_QUEUE_SCHEMA = (
    f"{MANIFEST_SCHEMA}, id string, text string, "
    "chart array<struct<series: string, x: timestamp, y: double, y_low: double, y_high: double>>"
)
# A delivery log entry is either a send result or a number of failures exempt from the retry limit.
_SEND_ATTEMPT_SCHEMA = "id string, offer int, offered_at timestamp, accepted boolean, error string, excused int"


@dataclass(frozen=True)
class OutboxItem:
    """An outgoing ``text`` or ``chart`` (points sorted by series and time), with its labels.

    ``id`` is an idempotency key, stable across attempts. If the job crashes after a successful send
    but before logging it, only that item is resent, and the receiver can deduplicate on ``id``.
    """

    id: str
    offer: int
    channel: str
    run_id: str
    revision: int
    part: str
    item: str
    position: int
    kind: str
    text: str | None
    chart: list[dict] | None
    title: str | None
    x_label: str | None
    y_label: str | None
    legend: str | None


# Returns whether the item was sent. An ``OSError``, such as a lost connection, is also a failure.
Sender = Callable[[OutboxItem], bool]


class OutboxDispatcher(HeartbeatStreamJob):
    """Streams completed revisions for the destination's channel and sends their items.

    Each attempt sends a part's unsent items in order and stops at the first failure. The part is
    retried after ``delay``, up to ``retries`` times, and is then considered failed. Parts never
    block each other. When a rerun supersedes a part, the older version's unsent items are skipped.
    A pending retraction is therefore still sent after a later rerun, unless that rerun alerts again.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: Destination,
        folder: str,
        sender: Sender,
        retries: int = DEFAULT_RETRIES,
        delay: timedelta = DEFAULT_DELAY,
    ) -> None:
        super().__init__(spark, folder)
        self.destination = destination
        self.sender = sender
        self.retries, self.delay = retries, delay
        self.queue = SnapshotTable(
            spark, f"{folder}/queue", _QUEUE_SCHEMA, ("run_id", "id"), col("run_id")
        )

    def stream(self) -> DataFrame:
        Folder(self.spark, self.destination.revisions_folder).create()
        revisions_df = self.spark.readStream.json(
            self.destination.revisions_folder, REVISION_SCHEMA
        )
        return revisions_df.where(col("channel") == self.destination.channel)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Enqueue the items of new revisions, replacing older versions of each part."""
        (run_ids,) = batch_df.agg(collect_set("run_id")).first()
        if run_ids and batch_id > self.queue.snapshot().last_batch:
            self._enqueue(batch_df, run_ids, batch_id)

    def act(self, now: datetime | None) -> bool:
        """Send the parts that are due, and dequeue runs whose parts are all sent or failed."""
        run_ids = self.queue.partitions() if now else []
        if finished_run_ids := [
            run_id for run_id in run_ids if self._work_on(run_id, as_utc(now))
        ]:
            self.queue.replace(
                finished_run_ids, empty_dataframe(self.spark, _QUEUE_SCHEMA)
            )
        return True

    def read(self) -> DataFrame:
        """Return the items of completed revisions with status ``sent``, ``failed`` or ``waiting``."""
        manifest_df = self.destination.manifest(self.spark).read()
        items_df = _with_id(manifest_df.join(self._revisions(), list(REVISION_KEY)))
        unsent_status = when(col("offers") > 0, "failed").otherwise("waiting")
        status = (
            when(isnotnull("sent_at"), "sent").otherwise(unsent_status).alias("status")
        )
        item_cols = (
            "id",
            "run_id",
            "revision",
            "is_current",
            "part",
            "item",
            "position",
        )
        delivery_df = self._with_offers(items_df, f"{self.folder}/offers")
        return delivery_df.select(
            *item_cols, status, "offers", "refusals", "excused", "sent_at", "error"
        )

    def failed_parts(self) -> DataFrame:
        """Return parts that exhausted their retries, with the failing ``item`` and its last error."""
        attempted_position = when(col("offers") > 0, col("position"))
        last_item_aggs = {
            name: max_by(name, attempted_position)
            for name in ("item", "id", "offers", "error")
        }
        by_part = self.read().groupBy("run_id", "revision", "part")
        parts_df = by_part.agg(
            _count_failed_attempts().alias("tries"), *alias_columns(last_item_aggs)
        )
        return parts_df.where(col("tries") > self.retries)

    def requeue_failed(self) -> int:
        """Requeue failed parts with their retry count reset, and return how many were requeued.

        Call this before ``follow``, once the receiver has recovered. Each part resumes at the
        failing item, and past failures stay in the delivery log. Superseded parts remain failed.
        """
        failed_df = self.failed_parts()
        (run_ids,) = failed_df.agg(collect_set("run_id")).first()
        if not run_ids:
            return 0
        self._enqueue(self._revisions(), run_ids)
        requeued_items = failed_df.join(
            self.queue.read(run_ids), "id", "left_semi"
        ).collect()
        for item in requeued_items:
            entry = json.dumps({"id": item.id, "excused": item.tries})
            delivery_log = Folder(self.spark, self._offers_folder(item.run_id))
            delivery_log.publish_text(f"{item.id}-{item.offers}-excused.json", entry)
        return len(requeued_items)

    def _revisions(self) -> DataFrame:
        revisions_df = self.destination.revisions(self.spark)
        return revisions_df.where(col("channel") == self.destination.channel)

    def _enqueue(
        self, revisions_df: DataFrame, run_ids: list[str], batch_id: int | None = None
    ) -> None:
        manifest_df = self.destination.manifest(self.spark).read(run_ids)
        new_df = self._with_content(manifest_df, run_ids).join(
            revisions_df, list(REVISION_KEY), "left_semi"
        )
        latest_revision = F.max("revision").over(Window.partitionBy("run_id", "part"))
        items_df = union_all([self.queue.read(run_ids), new_df]).withColumn(
            "newest", latest_revision
        )
        deduplicated_df = items_df.where("revision = newest").dropDuplicates(
            ["run_id", "part", "id"]
        )
        self.queue.replace(run_ids, deduplicated_df, batch_id)

    def _with_content(self, manifest_df: DataFrame, run_ids: list[str]) -> DataFrame:
        join_keys = [*REVISION_KEY, "subject", "item"]
        (days,) = manifest_df.agg(collect_set(utc_date("ts"))).first()
        published_df = self.destination.texts_of_days(self.spark, days)
        texts_df = published_df.withColumn("item", lit(TEXT)).select(*join_keys, "text")
        points_df = (
            self.destination.charts(self.spark)
            .read(run_ids)
            .withColumnRenamed("chart", "item")
        )
        sorted_points = sort_array(collect_list(struct(*_CHART_POINT_COLUMNS)))
        charts_df = points_df.groupBy(*join_keys).agg(sorted_points.alias("chart"))
        return (
            _with_id(manifest_df)
            .join(texts_df, join_keys, "left")
            .join(charts_df, join_keys, "left")
        )

    def _with_offers(self, items_df: DataFrame, folder: str) -> DataFrame:
        Folder(self.spark, folder).create()
        attempts_df = self.spark.read.json(
            folder, _SEND_ATTEMPT_SCHEMA, recursiveFileLookup=True
        )
        accepted = col("accepted")
        attempted_at = col("offered_at")
        attempt_aggs = {
            "offers": F.max("offer"),
            "refusals": count_if(~accepted),
            "excused": F.sum("excused"),
            "sent_at": F.max(when(accepted, attempted_at)),
            "refused_at": F.max(when(~accepted, attempted_at)),
            "error": max_by("error", "offer"),
        }
        joined_df = items_df.join(
            attempts_df.groupBy("id").agg(*alias_columns(attempt_aggs)), "id", "left"
        )
        return joined_df.fillna(0, ["offers", "refusals", "excused"])

    def _work_on(self, run_id: str, now: datetime) -> bool:
        """Send a run's due parts, and return whether every part is sent or out of retries."""
        items_df = self._with_offers(
            self.queue.read([run_id]), self._offers_folder(run_id)
        )
        items_df = items_df.withColumn("offer", col("offers") + 1)
        item = struct(
            "position",
            struct(*[field.name for field in fields(OutboxItem)]).alias("item"),
        )
        part_aggs = {
            "tries": _count_failed_attempts(),
            "refused_at": F.max("refused_at"),
            "unsent": sort_array(collect_list(when(isnull("sent_at"), item)))["item"],
        }
        parts = (
            items_df.groupBy("part")
            .agg(*alias_columns(part_aggs))
            .toArrow()
            .sort_by("part")
            .to_pylist()
        )
        return all([self._try(now, **part) for part in parts])

    def _try(
        self,
        now: datetime,
        part: str,
        tries: int,
        refused_at: datetime | None,
        unsent: list[dict],
    ) -> bool:
        """Send one part if it is due, and return whether it is fully sent or out of retries."""
        if not unsent or tries > self.retries:
            return True
        if refused_at and now < refused_at + self.delay:
            return False
        if all(self._offer(OutboxItem(**item), now) for item in unsent):
            return True
        if tries == self.retries:
            _LOG.error(
                "part %s of %s has failed its last try", part, unsent[0]["run_id"]
            )
        return tries == self.retries

    def _offer(self, item: OutboxItem, now: datetime) -> bool:
        try:
            accepted, error = bool(self.sender(item)), None
        except OSError as exc:
            accepted, error = False, repr(exc)
        outcome = {"offered_at": now.isoformat(), "accepted": accepted, "error": error}
        entry = json.dumps({"id": item.id, "offer": item.offer, **outcome})
        delivery_log = Folder(self.spark, self._offers_folder(item.run_id))
        delivery_log.publish_text(f"{item.id}-{item.offer}.json", entry)
        return accepted

    def _offers_folder(self, run_id: str) -> str:
        return f"{self.folder}/offers/{run_id}"


def _count_failed_attempts() -> Column:
    """Sum the failed attempts across a part's items that count toward its retry limit."""
    return F.sum("refusals") - F.sum("excused")


def _with_id(items_df: DataFrame) -> DataFrame:
    return items_df.withColumn(
        "id", md5(to_json(struct(*REVISION_KEY, "part", "item")))
    )
