"""Run versioning that distinguishes retries from reruns and retains every delivered revision.

A revision's results and settings are persisted before anything is delivered. Retries reuse those
results, so messages and charts stay consistent even if new data arrives. Only an explicit rerun
reads the logs again, and its revision supersedes the previous one as soon as it completes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kpiwatch.folders import Folder
from kpiwatch.sinks.records import AtomicTable

REVISION_SCHEMA = "run_id string, channel string, revision int, attempt int, rerun string, settings string"

_SETTINGS_FILE = "settings.json"


class SettingsChanged(ValueError):
    """Raised when a retry or restart uses different settings from the original run."""


@dataclass(frozen=True)
class Attempt:
    """A single execution attempt of a job.

    Attributes:
        number: The scheduler's attempt number, stored with the revision for information only.
        rerun: A label not yet used for this run, such as a ticket ID, that requests a new revision.
            Retries of a rerun pass the same label; retries of the original run pass ``None``.
    """

    number: int = 1
    rerun: str | None = None


FIRST_ATTEMPT = Attempt()


@dataclass(frozen=True)
class Revision:
    """One version of a run's output, numbered from 1, and the attempt that computed it."""

    run_id: str
    channel: str
    revision: int = 1
    attempt: int = 1
    rerun: str | None = None
    settings: str = "{}"

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the ``run_id`` and ``revision`` columns to ``df``."""
        return df.withColumns(
            {"run_id": lit(self.run_id), "revision": lit(self.revision)}
        )


def serialize_settings(settings: Mapping[str, object]) -> str:
    """Serialize settings to JSON. Values may be dataclasses."""
    return json.dumps(settings, default=asdict, sort_keys=True)


def pin_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Save the settings that the tables in ``folder`` depend on, and raise if they later change."""
    root = Folder(spark, folder)
    settings_json = serialize_settings(settings)
    if not root.exists(_SETTINGS_FILE):
        root.publish_text(_SETTINGS_FILE, settings_json)
    if diff := _describe_settings_diff(root.read_text(_SETTINGS_FILE), settings_json):
        raise SettingsChanged(
            f"{folder} was begun with {diff}. Start anew in another folder."
        )


class Run:
    """The revision history of one scheduled run on one channel.

    Results are stored in ``results_dir``. A marker file in ``commits_dir`` makes a revision current.
    """

    def __init__(
        self,
        spark: SparkSession,
        run_id: str,
        channel: str,
        results_dir: str,
        commits_dir: str,
    ) -> None:
        self.spark = spark
        self.run_id = run_id
        self.channel = channel
        self._name = f"{run_id}-{uuid.uuid5(uuid.NAMESPACE_OID, channel)}"
        self._records = f"{results_dir}/{self._name}"
        self._completed = Folder(spark, commits_dir)

    def open(
        self,
        attempt: Attempt,
        settings: Mapping[str, object],
        compute: Callable[[], DataFrame],
        validate: Callable[[], None] | None = None,
    ) -> Revision:
        """Get or create the revision for ``attempt``, computing results only for a new revision.

        If ``validate`` raises, the results are discarded, so a retry recomputes them.
        """
        revisions = self.recorded()
        settings_json = serialize_settings(settings)
        for revision in revisions:
            if attempt.rerun in (None, revision.rerun):
                _require_same_settings(revision, settings_json)
                return revision
        number = len(revisions) + 1
        revision = Revision(
            self.run_id,
            self.channel,
            number,
            attempt.number,
            attempt.rerun,
            settings_json,
        )
        if self._is_complete(revision):
            raise FileNotFoundError(
                f"{self.run_id} cannot run again, as its records were removed"
            )
        self._record(number).write(compute(), asdict(revision), validate)
        return revision

    def recorded(self) -> list[Revision]:
        """Return all revisions in order, including incomplete ones."""
        tables = takewhile(AtomicTable.exists, map(self._record, count(1)))
        return [Revision(**table.about()) for table in tables]

    def current(self) -> Revision | None:
        """Return the latest completed revision, if any."""
        return next(filter(self._is_complete, reversed(self.recorded())), None)

    def figures(self, revision: Revision) -> DataFrame:
        """Read the persisted results of a revision."""
        return self._record(revision.revision).read()

    def is_pending(self, revision: Revision) -> bool:
        """Return whether a revision is still undelivered and not superseded by a rerun."""
        return (
            not self._is_complete(revision)
            and not self._record(revision.revision + 1).exists()
        )

    def complete(self, revision: Revision) -> None:
        """Commit a revision, making it current. Call only after all its output is written."""
        if not self._is_complete(revision):
            self._completed.publish_text(
                self._file_name(revision), json.dumps(asdict(revision))
            )

    def _is_complete(self, revision: Revision) -> bool:
        return self._completed.exists(self._file_name(revision))

    def _file_name(self, revision: Revision) -> str:
        return f"{self._name}-{revision.revision}.json"

    def _record(self, number: int) -> AtomicTable:
        return AtomicTable(self.spark, f"{self._records}/{number}")


def _require_same_settings(revision: Revision, settings: str) -> None:
    if diff := _describe_settings_diff(revision.settings, settings):
        raise SettingsChanged(
            f"revision {revision.revision} of {revision.run_id} was made with {diff}. "
            "Ask for a rerun under a new name to apply other settings."
        )


def _describe_settings_diff(previous_settings: str, settings: str) -> str:
    old = json.loads(previous_settings)
    new = json.loads(settings)
    changed_keys = sorted(key for key in old | new if old.get(key) != new.get(key))
    return "; ".join(
        f"{key} {old.get(key)}, not {new.get(key)}" for key in changed_keys
    )
