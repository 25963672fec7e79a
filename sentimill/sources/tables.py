"""Schemas and readers for job input tables.

A data folder stores each table as ``<name>.parquet``, either a single file or a folder of files.
Jobs write their tables in the same layout, so one folder can serve as both input and output.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, struct, when
from pyspark.sql.types import StructField, StructType

from sentimill.errors import ConfigurationError, MissingInputError
from sentimill.operators.groups import union_all
from sentimill.sources.location import Location
from sentimill.sources.stored_table import StoredTable, column_names
from sentimill.sources.versioned_table import VersionedTable

SCHEMAS = {
    "raw_reviews": """row_no bigint, data_version int, review_id string, reviewer_name string,
        rating string, title string, review_text string, sentiment string""",
    "review_uploads": "upload_id bigint, file_name string, uploaded_at timestamp, file_text string",
    "labelled_lines": "line_no bigint, line_text string",
    "pages": "page_id bigint, url string, html string",
    "review_features": """feature_id bigint, review_id string, clean_doc string, n_words int,
        n_chars int, sentiment int""",
    "golden_reviews": "case_id bigint, title string, review_text string, expected_sentiment string",
    "score_requests": """request_id bigint, sent_at timestamp, title string, review_text string,
        traffic_batch string""",
    "batch_calls": "call_id bigint, sent_at timestamp, traffic_batch string, body_json string",
    "prediction_log": """log_id bigint, logged_at timestamp, title string, review_text string,
        clean_doc string, n_words int, n_chars int, oov_rate double, sentiment string,
        positive_probability double, confidence double, latency_ms double, model_version string,
        traffic_batch string""",
    "audit_labels": "log_id bigint, expected_sentiment string, labelled_at timestamp",
    "run_records": """run_id string, sweep_id bigint, entry_kind string, entry_name string,
        text_value string, metric_value double, logged_at timestamp""",
    "model_store": """model_name string, frozen_at timestamp, intercept double, meta_json string,
        legacy_meta_json string""",
    "model_terms": "model_name string, term string, idf double, coef double",
}

# Schema of a labelled line. The label stays a string so that invalid values can be reported.
LINE_SCHEMA = "review string, label string"

# All raw review columns, those required in every input, and those required for profiling.
REVIEW_COLUMNS = (
    "review_id",
    "reviewer_name",
    "rating",
    "title",
    "review_text",
    "sentiment",
)
REQUIRED_COLUMNS = ("review_id", "review_text", "sentiment", "title")
PROFILE_COLUMNS = ("review_text", "sentiment", "title")

# Source tables for building features: raw, validated and cleaned reviews.
RAW_REVIEWS = "raw_reviews"
VALID_REVIEWS = "valid_reviews"
CLEANED_REVIEWS = "cleaned_reviews"

# SQL literals, by data type, that fall outside the range of real values.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff\U0010ffff absent'",
    "int": str(-(2**31)),
    "bigint": str(-(2**63)),
}


def stored_table(
    folder: Location, name: str, extra_columns: str | None = None
) -> StoredTable:
    """Return the named table in ``folder`` with its declared schema plus any extra columns."""
    return StoredTable(folder, name, _extend_schema(SCHEMAS[name], extra_columns))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema. Missing columns are null."""
    return stored_table(Location(spark, str(data_dir)), name).read()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read the named table as a stream that processes each file once."""
    # A stream's schema is fixed at startup, when the log may not have any partitions yet.
    partition_ddl = "sent_day date" if name == "prediction_log" else None
    table = stored_table(Location(spark, str(data_dir)), name, partition_ddl)
    return table.read_stream(files_per_batch).select(*column_names(SCHEMAS[name]))


def read_reviews_as_stored(
    spark: SparkSession,
    data_dir: str,
    required: Iterable[str],
    source: str = RAW_REVIEWS,
) -> DataFrame:
    """Read reviews with an inferred schema, checking that every file has the required columns."""
    folder = Location(spark, str(data_dir))
    if source == RAW_REVIEWS:
        parts = stored_table(folder, source).existing_parts()
    elif source == CLEANED_REVIEWS:
        parts = [VersionedTable(folder / source).folder()]
    elif source == VALID_REVIEWS and (folder / source).exists():
        parts = [folder / source]
    else:
        raise ConfigurationError(
            f"There is no table of reviews named '{source}' in {folder}"
        )
    return union_all(
        _cast_fields_to_string(part, ["row_no", *required]) for part in parts
    )


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise ``MissingInputError`` if any required columns are missing, listing all of them."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingInputError(
            f"{source} lacks the required columns {', '.join(missing)}"
        )


def feature_store(folder: Location, extra_columns: str | None = None) -> VersionedTable:
    """Return the versioned feature table in a data or output folder."""
    schema = _extend_schema(SCHEMAS["review_features"], extra_columns)
    return VersionedTable(folder / "review_features", schema)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest published features, falling back to unversioned ``review_features``."""
    store = feature_store(Location(spark, str(data_dir)))
    return (
        store.read()
        if store.newest()
        else read_table(spark, data_dir, "review_features")
    )


def _extend_schema(schema: str, extra_columns: str | None) -> str:
    return ", ".join(filter(None, [schema, extra_columns]))


def _cast_fields_to_string(location: Location, required: list[str]) -> DataFrame:
    df = location.spark.read.parquet(location.uri)
    require_columns(df, required, location.uri)
    if not location.is_file():
        _require_columns_in_every_file(location, [df.schema[name] for name in required])
    columns = [name for name in REVIEW_COLUMNS if name in df.columns]
    return df.withColumns({name: df[name].cast("string") for name in columns})


def _require_columns_in_every_file(
    location: Location, fields: list[StructField]
) -> None:
    """Raise ``MissingInputError`` if any Parquet file is missing a required column.

    Spark infers a folder's schema from one file and reads columns missing from other files as null.
    This check defaults missing columns to a sentinel instead. In files that have the columns,
    Parquet statistics rule out the sentinel, so only their footers are read.
    """
    defaults = {
        field.name: _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString(), "NULL")
        for field in fields
    }
    schema = StructType()
    for field in fields:
        schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": defaults[field.name]},
        )
    predicates = {
        name: f"`{name}` = {default}" for name, default in sorted(defaults.items())
    }
    missing = concat_ws(
        ", ", *[when(expr(sql), name) for name, sql in predicates.items()]
    )
    invalid_df = location.read_parquet(schema).where(" OR ".join(predicates.values()))
    if violation := invalid_df.agg(
        F.min(struct("_metadata.file_path", missing))
    ).first()[0]:
        raise MissingInputError(
            f"{violation[0]} lacks the required columns {violation[1]}"
        )
