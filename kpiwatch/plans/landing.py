"""Completeness and freshness checks that fail a job if its input data has not landed yet."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from statistics import median

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from kpiwatch.clock import from_micros
from kpiwatch.domain import SERVICES
from kpiwatch.functions.columns import alias_columns


class MissingDaysError(RuntimeError):
    """Raised when a required day is missing or incomplete in a log."""


class StalledLogError(RuntimeError):
    """Raised when log ingestion has stalled, so the latest metrics would show a false drop."""


@dataclass(frozen=True)
class CompletenessCheck:
    """Requires each day to have rows and at least ``min_share`` of the median DAU.

    A threshold such as 0.5 also catches a load that stalled in the morning.
    """

    min_share: float = 0.0

    def faults(self, dau_by_day: Mapping[date, int | None]) -> Iterator[str]:
        """Yield error messages for one log, given its DAU per day (None for days without rows)."""
        present = {day: dau for day, dau in dau_by_day.items() if dau is not None}
        if missing_days := dau_by_day.keys() - present.keys():
            yield f"has no rows on {', '.join(map(str, sorted(missing_days)))}"
        for day, dau in sorted(present.items()):
            if dau < self.min_share * (median_dau := median(present.values())):
                yield f"has only {dau / median_dau:.0%} of its usual audience on {day}"


class CompletenessObserver:
    """Collects each service's DAU on ``days`` with a Spark observation, avoiding a second scan."""

    def __init__(
        self, check: CompletenessCheck, services: Sequence[str], days: Sequence[date]
    ) -> None:
        self.landed = check
        self.services = services
        self.days = days
        self._observation = Observation()

    def watch(self, metrics: DataFrame) -> DataFrame:
        """Attach the observation. Needs ``event_date, dau``, and ``service`` if multi-service."""
        service_col = (
            col("service") if len(self.services) > 1 else lit(self.services[0])
        )
        service_dau = {
            name: when(service_col == name, col("dau")) for name in self.services
        }
        dau_aggs = [
            F.sum(when(col("event_date") == day, service_dau[service])).alias(
                f"{service} {day}"
            )
            for service in self.services
            for day in self.days
        ]
        return metrics.observe(self._observation, *dau_aggs)

    def require(self) -> None:
        """Raise if any days are incomplete, listing each. Call after the observed query has run."""
        observed = _get_observed_metrics(self._observation)
        errors = []
        for service in self.services:
            dau_by_day = {day: observed.get(f"{service} {day}") for day in self.days}
            errors += [
                f"the {service} log {error}" for error in self.landed.faults(dau_by_day)
            ]
        if errors:
            raise MissingDaysError("; ".join(errors))


class FreshnessObserver:
    """Observes each log's latest arrival time, which must be at or after ``min_arrival_time``."""

    def __init__(self, min_arrival_time: datetime) -> None:
        self.needed = min_arrival_time
        self._observation = Observation()

    def watch(self, metrics: DataFrame) -> DataFrame:
        """Attach the observation and drop ``arrived``, each row's latest log arrival time."""
        arrival_micros = unix_micros("arrived")
        aggs = {
            name: F.max(when(col("service") == name, arrival_micros))
            for name in SERVICES
        }
        return metrics.observe(self._observation, *alias_columns(aggs)).drop("arrived")

    def require(self) -> None:
        """Raise if any logs are empty or stale, listing each. Call after the observed query has run."""
        observed = _get_observed_metrics(self._observation)
        errors = []
        for service in SERVICES:
            if observed.get(service) is None:
                errors.append(f"the {service} log has no rows")
            elif (last_arrival := from_micros(observed[service])) < self.needed:
                errors.append(
                    f"the {service} log has stalled at {last_arrival:%Y-%m-%d %H:%M:%S} UTC"
                )
        if errors:
            raise StalledLogError("; ".join(errors))


def _get_observed_metrics(observation: Observation) -> dict[str, int | None]:
    """Return the observed metrics, or ``{}`` if Spark pruned the observation from an empty plan."""
    try:
        return observation.get
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        return {}
