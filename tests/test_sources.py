import pytest
from pyspark.sql.functions import col, lit

from kpiwatch.domain import FEED, MESSAGES
from kpiwatch.plans.monitor import run_monitor
from kpiwatch.sources.exports import parse_lines
from kpiwatch.sources.formats import write_files
from kpiwatch.sources.logs import Logs
from kpiwatch.sources.readers import Source
from kpiwatch.sources.schemas import EXPORT_LINES, SchemaError, log_schema
from tests import odd_tables
from tests.helpers import at, make_dataframe, collect_sorted_rows
from tests.small_logs import CLOCK

FORMATS = ["csv", "json", "orc", "parquet"]
SCHEMA = log_schema(MESSAGES)


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_edge_case_values(spark, tmp_path, file_format):
    texts = [
        *odd_tables.CITIES,
        '"',
        '""',
        "\x00",
        "a\x00b",
        "\ufeffbom",
        " ",
        "\n",
        "x" * 50_000,
    ]
    timestamps = [
        None,
        at("2024-11-03 04:00:00.000001"),
        at("1960-05-05 23:59:59.999999"),
    ]
    rows = [(ts, -(2**63), text, text) for ts in timestamps for text in texts] + [
        ()
    ] * 2
    log_df = make_dataframe(spark, rows, SCHEMA)
    write_files(log_df, str(tmp_path / "log"), file_format)
    assert collect_sorted_rows(
        Source(str(tmp_path / "log"), file_format).read(spark, SCHEMA)
    ) == collect_sorted_rows(log_df)


@pytest.mark.parametrize("file_format", FORMATS)
def test_schema_error_names_missing_column(spark, logs, tmp_path, file_format):
    source = Source(str(tmp_path / "log"), file_format)
    write_files(logs.read(spark, MESSAGES).drop("os"), source.location, file_format)
    for read in (source.read, source.stream):
        with pytest.raises(SchemaError, match="column 'os' is missing"):
            read(spark, SCHEMA)


def test_type_mismatch_fails_job_before_writing(spark, logs, tmp_path, destination):
    invalid_source = Source(str(tmp_path / "log"))
    feed_df = logs.read(spark, FEED).withColumn(
        "user_id", col("user_id").cast("string")
    )
    feed_df.write.parquet(invalid_source.location)
    with pytest.raises(SchemaError, match="column 'user_id' is string, not bigint"):
        run_monitor(spark, CLOCK, Logs(invalid_source, logs.messages), destination)
    assert not (tmp_path / "out").exists()


def test_accepts_narrower_types_and_extra_columns(spark, logs, tmp_path):
    messages_df = logs.read(spark, MESSAGES)
    stored_df = messages_df.withColumns(
        {"user_id": col("user_id").cast("int"), "more": lit(1)}
    )
    stored_df.withColumnRenamed("os", "OS").write.parquet(str(tmp_path / "log"))
    result_df = Source(str(tmp_path / "log")).read(spark, SCHEMA)
    assert (result_df.dtypes, collect_sorted_rows(result_df)) == (
        messages_df.dtypes,
        collect_sorted_rows(messages_df),
    )


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "source,note,os,user_id,time\nads,hi,,7,2024-01-09 10:00:00\n"
    )
    rows = collect_sorted_rows(Source(str(tmp_path), "csv").read(spark, SCHEMA))
    assert rows == [(at("2024-01-09 10:00"), 7, None, "ads")]


def test_omitted_json_fields_are_read_as_null(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"user_id": 7}\n{"time": null, "os": "iOS", "source": ""}\n'
    )
    rows = collect_sorted_rows(Source(str(tmp_path), "json").read(spark, SCHEMA))
    assert rows == [(None, None, "iOS", ""), (None, 7, None, None)]


@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        # Synthetic files with a deliberately malformed user ID.
        ("csv", "time,user_id,os,source\n,seven,iOS,ads\n"),
        ("json", '{"time": null, "user_id": "seven", "os": "iOS", "source": "ads"}\n'),
    ],
)
def test_malformed_value_fails_instead_of_becoming_null(
    spark, tmp_path, file_format, content
):
    (tmp_path / "log").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        Source(str(tmp_path), file_format).read(spark, SCHEMA).collect()


@pytest.mark.parametrize("file_format", FORMATS)
def test_empty_directory_returns_empty_dataframe(spark, tmp_path, file_format):
    log_df = Source(str(tmp_path), file_format).read(spark, SCHEMA)
    assert (log_df.columns, log_df.count()) == (SCHEMA.names, 0)


def test_export_line_status_reports_first_validation_error(spark):
    parsed_df = parse_lines(
        make_dataframe(spark, odd_tables.EXPORT_LINES, EXPORT_LINES)
    )
    expected_statuses = [status for _, _, status in odd_tables.DUMP_LINES]
    assert collect_sorted_rows(parsed_df, "line_id", "status") == list(
        enumerate(expected_statuses)
    )
    assert collect_sorted_rows(
        parsed_df.where("line_id = 2"), *log_schema(FEED).names
    ) == [(at(odd_tables.GOOD_TIME), None, "", None, " ads")]
