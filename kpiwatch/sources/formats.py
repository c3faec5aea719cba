"""Reader and writer options for lossless round trips of logs through CSV and JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame

_CSV = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_STRICT = {"mode": "FAILFAST", "timeZone": "UTC"}
_MICROSECONDS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# In CSV an empty field is null and "" is the empty string. Spark distinguishes them only if
# nullValue is non-empty, so use Unicode noncharacters, which are reserved for internal use.
_NULL_SENTINEL = "\ufdd0null\ufdd0"

READ_OPTIONS = {
    "csv": {
        **_CSV,
        **_STRICT,
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": _NULL_SENTINEL,
    },
    "json": _STRICT,
}
WRITE_OPTIONS = {
    "csv": {**_CSV, **_MICROSECONDS},
    "json": {**_MICROSECONDS, "ignoreNullFields": "false"},
}


def write_files(df: DataFrame, folder: str, file_format: str) -> None:
    """Write ``df`` to a new folder so that a ``Source`` of that format reads it back unchanged."""
    df.write.format(file_format).options(**WRITE_OPTIONS.get(file_format, {})).save(
        folder
    )
