"""Parse uploaded CSV files and tab-separated lines into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
)

from sentimill.execution import with_columns_evaluated_once
from sentimill.functions import csv_text
from sentimill.functions.text import null_if_missing
from sentimill.sources.stored_table import column_names
from sentimill.sources.tables import LINE_SCHEMA, REQUIRED_COLUMNS, REVIEW_COLUMNS


def missing_header_columns(
    header_col: str, required: tuple[str, ...] = REQUIRED_COLUMNS
) -> Column:
    """Return the required column names missing from the header, preserving their order."""
    return array_except(lit(list(required)), header_col)


def with_header(uploads: DataFrame) -> DataFrame:
    """Add ``header``, the column names in a file's first non-empty line; empty if unparseable."""
    first_line = csv_text.first_line(csv_text.strip_bom(col("file_text")))
    is_parseable = (col("line") != "") & csv_text.has_valid_quoting("line")
    names = transform(csv_text.raw_fields("line"), csv_text.unquoted)
    header = when(is_parseable, names).otherwise(array())
    return with_columns_evaluated_once(
        with_columns_evaluated_once(uploads, line=first_line), header=header
    ).drop("line")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Add each file's ``header``, raw ``records`` and rejection ``reason``.

    For valid files, ``reason`` is null and ``file_text`` is set to null.
    """
    text = csv_text.strip_bom(coalesce("file_text", lit("")))
    rows = when(
        csv_text.has_valid_quoting("text"),
        transform(csv_text.records("text"), csv_text.raw_fields),
    )
    tokenized = with_columns_evaluated_once(uploads.withColumn("text", text), rows=rows)
    parsed = tokenized.withColumn(
        "header", transform(get("rows", 0), csv_text.unquoted)
    )
    reason = (
        when(isnull("rows"), "broken_quoting")
        .when(size("rows") == 0, "empty_file")
        .when(size(missing_header_columns("header")) > 0, "missing_columns")
        .when(exists("rows", lambda row: size(row) > size("header")), "too_many_fields")
    )
    records = F.slice("rows", 2, size("rows")).alias("records")
    return (
        with_columns_evaluated_once(parsed, reason=reason)
        .select(*uploads.columns, "header", records, "reason")
        .withColumn("file_text", when(isnotnull("reason"), col("file_text")))
    )


def extract_upload_records(parsed_uploads: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode valid parsed uploads into numbered records with the review columns."""
    positions = {
        f"{name}_at": array_position("header", name).cast("int")
        for name in REVIEW_COLUMNS
    }
    valid_uploads = parsed_uploads.where(isnull("reason")).withColumns(positions)
    records = valid_uploads.select(
        *keep_cols, *positions, posexplode("records").alias("index", "fields")
    )

    def extract_field(name: str) -> Column:
        position = col(f"{name}_at")
        field = coalesce(get("fields", position - 1), lit(""))
        return when(position > 0, csv_text.unquoted(field)).alias(name)

    record_no = (col("index") + 1).alias("record_no")
    return records.select(*keep_cols, record_no, *map(extract_field, REVIEW_COLUMNS))


def split_lines(lines: DataFrame) -> DataFrame:
    """Split non-empty lines into ``review`` and ``label`` strings and add a ``malformed`` flag.

    A line with more than two fields is malformed and gets null in both columns. A field is also
    null if it is absent, empty or a missing-value marker.
    """
    names = column_names(LINE_SCHEMA)
    fields = split("line_text", "\t", len(names) + 1)
    tokenized = with_columns_evaluated_once(
        lines.where(col("line_text") != ""), fields=fields
    )
    is_malformed = size("fields") > len(names)
    return tokenized.select(
        *lines.columns,
        *[
            when(~is_malformed, null_if_missing(get("fields", index))).alias(name)
            for index, name in enumerate(names)
        ],
        is_malformed.alias("malformed"),
    )
