"""Readers for raw review files: CSV with a header, or tab-separated lines without one."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from sentimill.errors import MalformedFileError
from sentimill.functions import csv_text
from sentimill.functions.text import null_if_missing
from sentimill.operators.ordering import with_row_numbers
from sentimill.sources.tables import REQUIRED_COLUMNS, REVIEW_COLUMNS, require_columns

# Holds the raw text of a record whose field count does not match the header.
_CORRUPT_RECORD_COLUMN = "_ragged_record"

# RFC 4180 input. Multiline CSV is not splittable, so supply large datasets as multiple files.
_CSV_OPTIONS = {
    "multiLine": True,
    "escape": '"',
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def read_review_csv(
    spark: SparkSession, path: str, markers_as_null: bool = False
) -> DataFrame:
    """Read CSV files that share a header as string columns, adding ``record_no`` in file order.

    By default, blank fields are empty strings and "NA" is literal text. With ``markers_as_null``,
    blank fields and missing-value markers become null. Optional columns missing from the header are
    null, and short records are padded with blank fields. Malformed quoting or a record with more
    fields than the header would lose data, so either raises ``MalformedFileError`` with the
    location of the problem. In files with CRLF line endings, Spark reads CRLF inside a field as LF.
    """
    _require_closed_quotes(spark, path)
    try:
        records_df = _read_numbered_records(spark, path, markers_as_null)
    except Py4JJavaError as error:
        if "TextParsingException" not in str(error):
            raise
        reason = "broken_quoting: a quoted field goes on after its closing quote"
        raise MalformedFileError(f"Cannot read {path} ({reason})") from error

    malformed_df = records_df.where(isnotnull("overlong_in"))
    if first_malformed := malformed_df.agg(
        F.min(struct("record_no", "overlong_in"))
    ).first()[0]:
        reason = f"too_many_fields: record {first_malformed.record_no} of the delivery"
        raise MalformedFileError(
            f"Cannot read {first_malformed.overlong_in} ({reason})"
        )
    return records_df.drop("overlong_in")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read LF- or CRLF-delimited text files as ``line_text``, adding ``line_no`` in file order."""
    lines_df = spark.read.option("lineSep", "\n").text(path)
    line_text = regexp_replace("value", r"\r\z", "").alias("line_text")
    return _add_row_numbers(lines_df.select(line_text, "_metadata"), "line_no")


def _require_closed_quotes(spark: SparkSession, path: str) -> None:
    """Raise on an unclosed quote, which the CSV parser would silently read through to EOF."""
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    counts_df = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(F.sum(n_quotes).alias("n"))
    )
    if file := counts_df.where("n % 2 = 1").agg(F.min("file_path")).first()[0]:
        raise MalformedFileError(
            f"Cannot read {file} (broken_quoting: a quote is never closed)"
        )


def _read_numbered_records(
    spark: SparkSession, path: str, markers_as_null: bool
) -> DataFrame:
    header = spark.read.csv(path, **_CSV_OPTIONS).first() or ()
    schema = StructType(
        [
            StructField(name or "", StringType())
            for name in (*header, _CORRUPT_RECORD_COLUMN)
        ]
    )
    # With ``enforceSchema`` disabled, Spark fails on any file whose header differs from the schema.
    raw_df = spark.read.csv(
        path, schema, header=True, enforceSchema=False, **_CSV_OPTIONS
    )
    require_columns(raw_df, REQUIRED_COLUMNS, path)

    columns = []
    for name in REVIEW_COLUMNS:
        if name not in raw_df.columns:
            columns.append(lit(None).cast("string").alias(name))
        elif markers_as_null:
            columns.append(null_if_missing(raw_df[name]).alias(name))
        else:
            columns.append(coalesce(raw_df[name], lit("")).alias(name))
    n_fields = size(csv_text.raw_fields(btrim(_CORRUPT_RECORD_COLUMN, lit("\r\n"))))
    overlong_in = when(n_fields > len(header), col("_metadata.file_path")).alias(
        "overlong_in"
    )
    return _add_row_numbers(
        raw_df.select(*columns, overlong_in, "_metadata"), "record_no"
    )


def _add_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    data_columns = [name for name in df.columns if name != "_metadata"]
    keyed_df = df.select(
        *data_columns,
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
    )
    result = with_row_numbers(
        keyed_df, ["file_path", "file_block_start", "read_order"], output_col
    )
    return result.select(output_col, *data_columns)
