"""Parsing and validation of tab-separated database dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    left,
    length,
    lit,
    nullif,
    size,
    split,
    when,
)

from kpiwatch.clock import EPOCH
from kpiwatch.domain import FEED, MESSAGES, SERVICES
from kpiwatch.sources.schemas import log_schema

OK = "ok"
HEADER = "header"

# Dump format: first header field, null marker, and patterns for timestamps and user IDs.
FIRST_HEADER_FIELD = "time"
NULL_FIELD = "\\N"
TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
USER_PATTERN = r"\A[0-9]+\z"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``status`` and the typed log columns to each dump line.

    The status is the first check that a line fails: ``bad_service``, ``empty``, ``header``,
    ``bad_field_count``, ``bad_time`` or ``bad_user``. Valid lines are ``ok``; all others have null
    log columns. Apart from one trailing carriage return, nothing is trimmed or repaired.
    """
    columns = log_schema(FEED).names
    line = col("line")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    fields = split(stripped_line, "\t")
    split_df = lines_df.withColumn("fields", fields).withColumns(
        {name: _field(name) for name in columns}
    )

    raw_time = col("time")
    raw_user_id = col("user_id")
    timestamp = when(
        raw_time.rlike(TIME_PATTERN), concat(raw_time, lit("Z")).try_cast("timestamp")
    )
    user_id = when(raw_user_id.rlike(USER_PATTERN), raw_user_id.try_cast("long"))
    typed_df = split_df.withColumns(
        {"time": timestamp, "user_id": user_id, "names_user": raw_user_id.isNotNull()}
    )

    is_valid = col("status") == OK
    return typed_df.withColumn("status", _status()).select(
        *lines_df.columns,
        "status",
        *[when(is_valid, col(name)).alias(name) for name in columns],
    )


def header_lines(lines_df: DataFrame) -> DataFrame:
    """Return the header lines, prefiltering by prefix to avoid parsing every line."""
    candidates_df = lines_df.where(col("line").startswith(FIRST_HEADER_FIELD))
    return parse_lines(candidates_df).where(col("status") == HEADER)


def _per_service(feed_value: int | None, messages_value: int | None) -> Column:
    return when(col("service") == FEED, feed_value).otherwise(messages_value)


def _field(name: str) -> Column:
    """Extract a log column as a raw string. Dump fields follow the service's schema order."""
    column_lists = [log_schema(service).names for service in SERVICES]
    field_index = _per_service(
        *[names.index(name) if name in names else None for names in column_lists]
    )
    return nullif(get("fields", field_index), lit(NULL_FIELD))


def _status() -> Column:
    service = col("service")
    time = col("time")
    first_field = get("fields", 0)
    expected_field_count = _per_service(
        len(log_schema(FEED)), len(log_schema(MESSAGES))
    )
    return (
        when(service.isNull() | ~service.isin(*SERVICES), "bad_service")
        .when(col("line").isNull() | col("line").isin("", "\r"), "empty")
        .when(first_field == FIRST_HEADER_FIELD, HEADER)
        .when(size("fields") != expected_field_count, "bad_field_count")
        .when(time.isNull() | (time < EPOCH), "bad_time")
        .when(col("names_user") & col("user_id").isNull(), "bad_user")
        .otherwise(OK)
    )
