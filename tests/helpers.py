"""Helpers for building small test inputs and comparing results."""

import io
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kpiwatch.clock import QUARTER_HOUR, as_utc
from kpiwatch.domain import FEED, MESSAGES
from kpiwatch.folders import Folder
from kpiwatch.runtime import shared_folder
from kpiwatch.sources.logs import Logs
from kpiwatch.sources.readers import Source
from kpiwatch.sources.schemas import METRIC_POINTS, log_schema


class Stopped(Exception):
    """Simulates a crash in the middle of a job."""


def stop(*args, **kwargs):
    raise Stopped


@contextmanager
def setting(spark, name, value):
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def tables_left(spark):
    """Yield a list that is filled on exit with the entries the block left in the shared folder."""
    folder = Folder(spark, shared_folder(spark))
    leftover_names = []
    initial_names = set(folder.names())
    yield leftover_names
    leftover_names.extend(set(folder.names()) - initial_names)


def physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def rows_scanned(df):
    """Return the number of rows read by the file scans of a shuffle-free plan."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def at(iso_timestamp):
    return as_utc(datetime.fromisoformat(iso_timestamp))


def arrow_table(rows, schema):
    """Build an Arrow table from tuples, padding rows shorter than the schema with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r)) for r in rows], to_arrow_schema(schema)
    )


def make_dataframe(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def series_rows(values, metric="m", start=at("2024-01-01"), step=QUARTER_HOUR):
    return [
        (metric, start + i * step, v if v is None else float(v))
        for i, v in enumerate(values)
    ]


def points(spark, *series):
    return make_dataframe(
        spark, [row for rows in series for row in rows], METRIC_POINTS
    )


def add_file(folder, rows, schema):
    Path(folder).mkdir(parents=True, exist_ok=True)
    path = Path(folder) / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(arrow_table(rows, schema), path)
    return path


def write_logs(folder, feed=(), messages=()):
    """Add a file to each log under ``folder``. Rows may end with ``ingested_at`` and ``city``."""
    for service, rows in {FEED: feed, MESSAGES: messages}.items():
        add_file(folder / service, rows, log_schema(service, "ingested_at", "city"))
    return Logs(Source(str(folder / FEED)), Source(str(folder / MESSAGES)))


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql, folder):
    """Run a DuckDB query over the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def as_pandas(table, sort_cols=None):
    """Convert Arrow to pandas with naive UTC timestamps, sorted by ``sort_cols`` or all columns."""
    timestamp_cols = [
        field.name for field in table.schema if pa.types.is_timestamp(field.type)
    ]
    naive_fields = [
        f.with_type(pa.timestamp("us")) if f.name in timestamp_cols else f
        for f in table.schema
    ]
    pdf = table.cast(pa.schema(naive_fields)).to_pandas(integer_object_nulls=True)
    default_sort_cols = sorted(pdf.columns, key=lambda name: pdf[name].dtype == float)
    return pdf.sort_values(sort_cols or default_sort_cols, ignore_index=True)


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, within float tolerance."""
    pd.testing.assert_frame_equal(
        as_pandas(actual), as_pandas(expected), rtol=1e-9, atol=1e-7
    )
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
