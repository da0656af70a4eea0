"""Readers and writers for external CSV, JSON Lines and Parquet files. Strings and microseconds are preserved."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from shopfloor.operators.cleaning import enforce_types, normalize_column_names
from shopfloor.sources.folders import Folder

FORMATS = ("csv", "json", "parquet")

# Corrupt record column: holds the raw text of records that fail to parse, and is null otherwise.
MALFORMED = "_malformed"

ISO_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NULL_SENTINEL = "\uffff"
_MAX_HEADER_BYTES = 1 << 16
_HEADER_LINE = re.compile(rb"[\t\x20-\xff]+(\r\n|\n|\r)")


def write_dataset(
    df: DataFrame,
    path: str,
    file_format: str,
    mode: str = "errorifexists",
    gzip_text: bool = False,
) -> None:
    """Write a DataFrame as CSV with a header, JSON Lines with explicit nulls, or Parquet."""
    text_options = {**ISO_TIMES, **(_FAST_GZIP if gzip_text else {})}
    options = {
        "csv": {**text_options, **CSV_DIALECT, "quoteAll": True, "lineSep": "\n"},
        "json": {**text_options, "ignoreNullFields": False},
        "parquet": {},
    }
    df.write.format(file_format).options(**options[file_format]).mode(mode).save(path)


def read_dataset(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read a dataset written by ``write_dataset``, failing fast on records that do not match the schema."""
    options = {
        "csv": {**CSV_DIALECT, "multiLine": True, "lineSep": "\n", "mode": "FAILFAST"},
        "json": {"mode": "FAILFAST"},
        "parquet": {},
    }
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**options[file_format])
        .load(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_end: str | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Read external CSV files with an explicit schema, plus the ``MALFORMED`` column.

    Columns are matched by normalised header name, in any order. Values that cannot be cast become null, as do
    empty strings, unless they are quoted and ``keep_empty`` is set. Missing files, missing columns and headers
    that differ between files raise an error.

    ``line_end`` defaults to the header's line separator (uncompressed files only). Line breaks in values are preserved.
    """
    line_end = line_end or _detect_line_separator(spark, path)
    options = {
        **CSV_DIALECT,
        "multiLine": True,
        **({"lineSep": line_end} if line_end else {}),
    }
    options |= {"nullValue": _NULL_SENTINEL} if keep_empty else {}
    headers = spark.read.options(**options).csv(path).columns
    raw_schema = StructType(
        [StructField(name, StringType()) for name in [*headers, MALFORMED]]
    )
    reader = spark.read.schema(raw_schema).options(
        **options, enforceSchema=False, columnNameOfCorruptRecord=MALFORMED
    )
    df = normalize_column_names(reader.csv(path))
    if missing_columns := [name for name in schema.names if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return enforce_types(
        df.select(*schema.names, MALFORMED),
        {field.name: field.dataType for field in schema},
    )


def read_with_inferred_schema(
    spark: SparkSession, path: str, file_format: str
) -> DataFrame:
    """Read files that have no declared schema. Schema inference requires an extra pass over the data."""
    options = (
        {**CSV_DIALECT, "multiLine": True, "inferSchema": True}
        if file_format == "csv"
        else {}
    )
    return normalize_column_names(
        spark.read.format(file_format).options(**options, timeZone="UTC").load(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema, plus the ``MALFORMED`` column. A missing file raises an error."""
    read_schema = StructType([*schema, StructField(MALFORMED, StringType())])
    return (
        spark.read.schema(read_schema)
        .options(timeZone="UTC", columnNameOfCorruptRecord=MALFORMED)
        .json(path)
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str | None:
    """Detect the header's line separator. The parser's auto-detection would also convert it to LF inside values."""
    for file in spark.read.text(path).inputFiles():
        if header_match := _HEADER_LINE.match(
            Folder(spark, unquote(file)).first_bytes(_MAX_HEADER_BYTES)
        ):
            return header_match[1].decode()
    return None
