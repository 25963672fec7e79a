"""Jobs that ingest review files into tables and export reviews back to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, isnotnull, lit, size

from sentimill.errors import ConfigurationError
from sentimill.execution import (
    cached,
    run_in_parallel,
    materialize,
    repartition_if_small,
)
from sentimill.functions.dates import utc_date
from sentimill.functions.labels import numeric_label
from sentimill.operators.ordering import limit_by_key, with_row_numbers
from sentimill.operators.parsing import (
    missing_header_columns,
    parse_uploads,
    split_lines,
    extract_upload_records,
    with_header,
)
from sentimill.sources.location import Location
from sentimill.sources.review_files import read_lines, read_review_csv
from sentimill.sources.sinks import append_new_rows, publish_table, overwrite_csv
from sentimill.sources.tables import (
    PROFILE_COLUMNS,
    RAW_REVIEWS,
    REQUIRED_COLUMNS,
    REVIEW_COLUMNS,
    read_table,
    stored_table,
)
from sentimill.sources.workspace import resolve_output_folder

# Each delivery has its own row number range, so it can be numbered without reading the others.
_ROW_NUMBERS_PER_DELIVERY = 10**12

_RECORD_KEY = ["upload_id", "record_no"]


def load_review_delivery(
    spark: SparkSession, data_dir: str, *, csv_path: str, data_version: int
) -> DataFrame:
    """Load CSV files into the data folder's ``raw_reviews`` table as one delivery.

    Deliveries are immutable: load a corrected file under a new ``data_version``. Returns the
    delivery's rows.
    """
    table = stored_table(Location(spark, str(data_dir)), RAW_REVIEWS)
    if not table.read_where("data_version", [data_version]).isEmpty():
        raise ConfigurationError(f"Delivery {data_version} has been loaded already")
    table.append(
        _as_delivery(read_review_csv(spark, csv_path), "record_no", data_version)
    )
    return table.read_where("data_version", [data_version])


def load_labelled_file(
    spark: SparkSession, data_dir: str, *, text_path: str
) -> DataFrame:
    """Load headerless TSV files into a new ``labelled_lines`` table in the data folder."""
    table = stored_table(Location(spark, str(data_dir)), "labelled_lines")
    if any(part.children() for part in table.parts()):
        raise ConfigurationError(
            f"The labelled lines of {data_dir} have been loaded already"
        )
    table.append(read_lines(spark, text_path))
    return table.read()


def append_upload_delivery(records_df: DataFrame, folder: Location) -> DataFrame:
    """Append ingested records not yet in the folder's ``raw_reviews`` table as the next delivery.

    Returns all rows in the table that came from uploads, with ``upload_id`` and ``record_no``.
    """
    table = stored_table(folder, RAW_REVIEWS, "upload_id bigint, record_no int")
    table.create()
    existing_df = table.read()
    data_version = (existing_df.agg(F.max("data_version")).first()[0] or 0) + 1
    new_records_df = with_row_numbers(
        records_df.join(existing_df, _RECORD_KEY, "left_anti"), _RECORD_KEY, "number"
    )
    table.append(_as_delivery(new_records_df, "number", data_version))
    return table.read().where(isnotnull("upload_id"))


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of every uploaded CSV file before any records are loaded.

    Returns one row per upload with its missing required columns and whether it has the columns
    needed for validation and for profiling. Column order and extra columns do not affect validity.
    """
    uploads_df = with_header(read_table(spark, data_dir, "review_uploads"))
    extra_cols = F.filter("header", lambda name: ~name.isin(*REQUIRED_COLUMNS))
    return uploads_df.select(
        "upload_id",
        size("header").alias("n_columns"),
        array_join(missing_header_columns("header"), ",").alias("missing_required"),
        size(extra_cols).alias("n_extra"),
        (size(missing_header_columns("header")) == 0).alias("valid_for_validation"),
        (size(missing_header_columns("header", PROFILE_COLUMNS)) == 0).alias(
            "valid_for_profile"
        ),
    )


def ingest_review_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded CSV files into the ``uploaded_reviews`` table and return that table.

    A file that is empty, has invalid quoting, lacks a required column or has an overlong record is
    rejected entirely and recorded in ``rejected_uploads`` with the reason. Values are kept as raw
    strings. The job is idempotent: reruns append only new rows.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    uploads_df = repartition_if_small(
        read_table(spark, data_dir, "review_uploads"), "upload_id"
    )
    with cached(
        parse_uploads(uploads_df.withColumn("upload_day", utc_date("uploaded_at")))
    ) as parsed_df:
        records_df = extract_upload_records(parsed_df, "upload_id", "upload_day")
        rejected_df = parsed_df.where(isnotnull("reason")).drop("records")
        reviews_df, _ = run_in_parallel(
            spark,
            [
                lambda: append_new_rows(
                    records_df,
                    output_folder / "uploaded_reviews",
                    _RECORD_KEY,
                    "upload_day",
                ),
                lambda: append_new_rows(
                    rejected_df,
                    output_folder / "rejected_uploads",
                    ["upload_id"],
                    "upload_day",
                ),
            ],
        )
    return reviews_df.drop("upload_day")


def parse_labelled_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each line of a TSV file into a ``review`` and a numeric ``label``.

    Publishes and returns ``labelled_reviews``, one row per non-empty line. Lines with more than two
    fields are flagged as malformed, and their raw text is written to ``malformed_lines``.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    lines_df = split_lines(read_table(spark, data_dir, "labelled_lines"))
    parsed_df = lines_df.select(
        "line_no", "review", numeric_label("label").alias("label"), "malformed"
    )
    malformed_df = lines_df.where("malformed").select("line_no", "line_text")
    published_df, _ = run_in_parallel(
        spark,
        [
            lambda: publish_table(parsed_df, output_folder / "labelled_reviews"),
            lambda: publish_table(malformed_df, output_folder / "malformed_lines"),
        ],
    )
    return published_df


def trim_review_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = 3_500,
) -> DataFrame:
    """Export the first ``limit`` reviews, by arrival order, as a small CSV dataset.

    The rows are written unchanged to ``trimmed_reviews`` with a zero-based ``row_index``.
    """
    limited_df = limit_by_key(
        read_table(spark, data_dir, "raw_reviews"), "row_no", limit
    )
    row_index = (col("position") - 1).cast("bigint").alias("row_index")
    trimmed_df = materialize(limited_df.select(row_index, "row_no", *REVIEW_COLUMNS))
    overwrite_csv(
        trimmed_df, resolve_output_folder(spark, output_dir) / "trimmed_reviews"
    )
    return trimmed_df


def _as_delivery(
    records_df: DataFrame, sequence_col: str, data_version: int
) -> DataFrame:
    row_no = col(sequence_col) + data_version * _ROW_NUMBERS_PER_DELIVERY
    key_cols = row_no.alias("row_no"), lit(data_version).alias("data_version")
    return records_df.select(*key_cols, *records_df.drop(sequence_col).columns)
