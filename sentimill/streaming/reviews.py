"""Streaming validation and feature upserts for incoming review deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from sentimill.execution import run_in_parallel
from sentimill.functions.rules import failed_rules, quarantine_rules, validation_status
from sentimill.functions.text import has_non_ascii
from sentimill.operators.documents import newest_versions, review_features
from sentimill.operators.groups import union_all
from sentimill.operators.quality import split_by_validity
from sentimill.plans.training import train_candidate
from sentimill.sources.location import Location
from sentimill.sources.sinks import append_new_rows
from sentimill.sources.tables import feature_store, read_stream
from sentimill.sources.workspace import resolve_output_folder
from sentimill.streaming.keyed_table import KeyedTable
from sentimill.streaming.runner import (
    FILES_PER_BATCH,
    with_materialized_batch,
    deduplicate_stream,
    run_stream,
)

_STATUS_SCHEMA = """data_version int, n_rows bigint, valid_rows bigint, quarantined_rows bigint,
    duplicates bigint, non_ascii_rows bigint, status string"""
_STATUS_COUNTS = (
    "n_rows",
    "valid_rows",
    "quarantined_rows",
    "duplicates",
    "non_ascii_rows",
)

_FEATURE_SCHEMA = """feature_id bigint, review_id string, data_version int, row_no bigint,
    clean_doc string, n_words int, n_chars int, sentiment int"""
_FEATURE_BUCKETS = 16

# Live feature table names: one for all reviews with an id, one for those that pass validation.
LIVE_FEATURES = "live_features"
LIVE_VALID_FEATURES = "live_valid_features"


def stream_validate_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Validate incoming reviews and return the cumulative validation status of each delivery.

    Valid rows are appended to ``validated_arrivals``, and invalid rows to ``quarantined_arrivals``
    with their failure reasons. Each delivery's ids are kept in streaming state, so duplicates are
    counted however far apart they arrive.
    """
    out = resolve_output_folder(spark, output_dir)
    table = KeyedTable(
        out / "delivery_status",
        _STATUS_SCHEMA,
        ["data_version"],
        _aggregate_status_counts,
    )
    reviews = read_stream(spark, data_dir, "raw_reviews", files_per_batch)
    # Each batch contains the incoming reviews plus a marker row (null ``row_no``) per new id.
    events = union_all(
        [reviews, deduplicate_stream(reviews, ["data_version", "review_id"])]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        valid, invalid = split_by_validity(batch.where(isnotnull("row_no")))
        partition = f"batch_id={batch_id}"
        run_in_parallel(
            spark,
            [
                lambda: append_new_rows(
                    valid, out / "validated_arrivals" / partition, ["row_no"]
                ),
                lambda: append_new_rows(
                    invalid, out / "quarantined_arrivals" / partition, ["row_no"]
                ),
                lambda: table.merge(
                    _aggregate_status_counts(_status_increments(batch)), batch_id
                ),
            ],
        )

    run_stream(
        events,
        with_materialized_batch(process_batch),
        out,
        "validation",
        poll_seconds,
        large_state=True,
    )
    return table.read()


def stream_feature_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert new, redelivered and edited reviews into ``live_features`` and return its rows.

    A late-arriving older version never overwrites a newer one or restores a review whose latest
    version has no words.
    """
    out = resolve_output_folder(spark, output_dir)
    table = _live_feature_table(out, LIVE_FEATURES)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(_build_feature_updates(batch), batch_id)

    reviews = read_stream(spark, data_dir, "raw_reviews", files_per_batch)
    run_stream(reviews, process_batch, out, "feature_upserts", poll_seconds)
    return read_live_features(spark, out.uri).drop("feature_id")


def train_from_review_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the available reviews and fit the word model on a snapshot of the valid ones.

    Invalid rows go to ``quarantined_versions`` with their failure reasons and never overwrite valid
    versions. Valid rows are upserted into ``live_valid_features``. The model is saved as the
    candidate, and its lineage records the snapshot and the training outcome. Returns the model's
    terms, or no rows if a class is missing.
    """
    out = resolve_output_folder(spark, output_dir)
    table = _live_feature_table(out, LIVE_VALID_FEATURES)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _, invalid = split_by_validity(batch)
        append_new_rows(
            invalid, out / "quarantined_versions" / f"batch_id={batch_id}", ["row_no"]
        )
        valid = batch.where(failed_rules(quarantine_rules()) == "")
        table.merge(_build_feature_updates(valid), batch_id)

    reviews = read_stream(spark, data_dir, "raw_reviews", files_per_batch)
    run_stream(reviews, process_batch, out, "valid_features")
    snapshot = snapshot_live_features(spark, out.uri, table=LIVE_VALID_FEATURES)
    return train_candidate(snapshot, feature_store(out).folder().uri, out)


def read_live_features(
    spark: SparkSession, data_dir: str, *, table: str = LIVE_FEATURES
) -> DataFrame:
    """Read the current rows of a live feature table in ``data_dir``."""
    # Versions without words stay in the table as tombstones that supersede late older versions.
    return (
        _live_feature_table(Location(spark, str(data_dir)), table)
        .read()
        .where("n_words > 0")
    )


def snapshot_live_features(
    spark: SparkSession, data_dir: str, *, table: str = LIVE_FEATURES
) -> DataFrame:
    """Publish the current live features as a new version of the training feature store."""
    store = feature_store(Location(spark, str(data_dir)))
    return store.read(store.publish(read_live_features(spark, data_dir, table=table)))


def _live_feature_table(folder: Location, name: str) -> KeyedTable:
    keys = ["review_id"]
    return KeyedTable(
        folder / name, _FEATURE_SCHEMA, keys, newest_versions, _FEATURE_BUCKETS
    )


def _build_feature_updates(reviews: DataFrame) -> DataFrame:
    keys = col("row_no").alias("feature_id"), "review_id", "data_version", "row_no"
    return review_features(newest_versions(reviews), *keys)


def _status_increments(events: DataFrame) -> DataFrame:
    is_review = isnotnull("row_no")
    is_valid = failed_rules(quarantine_rules()) == ""
    increments = {
        "n_rows": is_review,
        "valid_rows": is_review & is_valid,
        "quarantined_rows": is_review & ~is_valid,
        # Duplicates = reviews - distinct ids: add 1 per review, subtract 1 per new-id marker.
        "duplicates": when(is_review, 1).otherwise(-1),
        "non_ascii_rows": has_non_ascii("review_text"),
    }
    counts = [
        increment.cast("bigint").alias(name) for name, increment in increments.items()
    ]
    return events.select("data_version", *counts)


def _aggregate_status_counts(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy("data_version").agg(
        *[F.sum(name).alias(name) for name in _STATUS_COUNTS]
    )
    return totals.withColumn("status", validation_status(col("quarantined_rows") > 0))
