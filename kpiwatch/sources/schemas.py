"""Input schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from kpiwatch.domain import FEED, MESSAGES

_TIME = TimestampType()
_TEXT = StringType()
_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LOG_COLUMNS = {
    FEED: dict(time=_TIME, user_id=_LONG, action=_TEXT, os=_TEXT, source=_TEXT),
    MESSAGES: dict(time=_TIME, user_id=_LONG, os=_TEXT, source=_TEXT),
}
# Optional columns that jobs request explicitly. The report and the monitor do not need them.
EXTRA_LOG_COLUMNS = dict(city=_TEXT, ingested_at=_TIME)
# Virtual column, not stored in any input. When requested, it holds each row's source file path.
SOURCE_FILE_COLUMN = "source_file"

EXPORT_LINES = _schema(line_id=_LONG, service=_TEXT, file_name=_TEXT, line=_TEXT)
METRIC_POINTS = _schema(metric=_TEXT, ts=_TIME, value=_DOUBLE)
METRIC_REVISIONS = _schema(
    revision_id=_LONG,
    metric=_TEXT,
    ts=_TIME,
    value=_DOUBLE,
    deleted=_BOOLEAN,
    revised_at=_TIME,
)
MONITOR_RULES = _schema(
    metric=_TEXT,
    period=_INT,
    min_periods=_INT,
    periods=_INT,
    iqr_k=_DOUBLE,
    sigma_k=_DOUBLE,
    channel=_TEXT,
)
INCIDENT_LABELS = _schema(
    incident_id=_LONG, metric=_TEXT, started_at=_TIME, ended_at=_TIME
)
JOB_RUNS = _schema(job=_TEXT, scheduled_at=_TIME, started_at=_TIME, state=_TEXT)

# Source types that can be cast losslessly to each declared type. TimestampNTZ values are
# interpreted in the session time zone.
_CONVERTIBLE = {
    _LONG: (ByteType, ShortType, IntegerType),
    _INT: (ByteType, ShortType),
    _DOUBLE: (ByteType, ShortType, IntegerType, FloatType),
    _TIME: (TimestampNTZType,),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def log_schema(service: str, *extra: str) -> StructType:
    """Return the schema of a service's activity log, with the ``extra`` columns appended."""
    optional_columns = EXTRA_LOG_COLUMNS | {SOURCE_FILE_COLUMN: _TEXT}
    return _schema(
        **_LOG_COLUMNS[service], **{name: optional_columns[name] for name in extra}
    )


def conform(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select and cast the declared columns, or raise a ``SchemaError`` listing every mismatch."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual is None:
            errors.append(f"column '{field.name}' is missing")
        elif actual != expected and not isinstance(
            actual, _CONVERTIBLE.get(expected, ())
        ):
            errors.append(
                f"column '{field.name}' is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )
