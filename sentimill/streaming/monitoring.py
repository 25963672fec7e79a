"""Streaming metrics and alerts for production traffic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, isnull, lit

from sentimill.functions.dates import utc_hour_start
from sentimill.functions.scores import sentiment_counts, round_for_comparison
from sentimill.functions.text import is_token
from sentimill.operators.drift import tagged_traffic_statistics
from sentimill.operators.groups import latest_per_key, union_all
from sentimill.operators.quality import is_dominant_class
from sentimill.operators.requests import get_accepted_requests
from sentimill.operators.terms import term_counts
from sentimill.operators.vocabulary import filter_oov_terms
from sentimill.sources.location import Location
from sentimill.sources.model_registry import DEPLOYED, ModelRegistry
from sentimill.sources.tables import read_stream
from sentimill.sources.workspace import resolve_output_folder
from sentimill.streaming.keyed_table import KeyedTable
from sentimill.streaming.runner import (
    FILES_PER_BATCH,
    with_materialized_batch,
    deduplicate_stream,
    run_stream,
)
from sentimill.thresholds import HIGH_OOV_RATE, LOW_MEAN_CONFIDENCE

_REGISTER_SCHEMA = """word string, occurrences bigint, n_requests bigint, first_seen timestamp,
    last_seen timestamp"""
_REGISTER_BUCKETS = 8


def stream_traffic_batch_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain and return ``traffic_batch_stats``: volume and mean metrics per traffic tag."""
    log = read_stream(spark, data_dir, "prediction_log", files_per_batch)
    out = resolve_output_folder(spark, output_dir)
    statistics = tagged_traffic_statistics(log)
    return _upsert_stream_aggregate(
        statistics, "traffic_batch", out, "traffic_batch_stats", poll_seconds
    )


def stream_hourly_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain and return ``hourly_alerts``, with one row per UTC hour.

    An hour is flagged for a high out-of-vocabulary (OOV) rate, low confidence or imbalanced
    predictions. Late rows update their event-time hour, which needs one small state row per hour.
    """
    log = read_stream(spark, data_dir, "prediction_log", files_per_batch)
    hourly_stats = log.groupBy(utc_hour_start("logged_at").alias("hour_start")).agg(
        count("*").alias("requests"),
        avg("oov_rate").alias("mean_oov"),
        avg("confidence").alias("mean_confidence"),
        *sentiment_counts(),
    )
    n_requests = col("requests")
    alerts = hourly_stats.withColumns(
        {
            "oov_alert": round_for_comparison("mean_oov") > HIGH_OOV_RATE,
            "confidence_alert": round_for_comparison("mean_confidence")
            < LOW_MEAN_CONFIDENCE,
            "mix_alert": is_dominant_class("n_positive", n_requests)
            | is_dominant_class("n_negative", n_requests),
        }
    )
    out = resolve_output_folder(spark, output_dir)
    return _upsert_stream_aggregate(
        alerts, "hour_start", out, "hourly_alerts", poll_seconds
    )


def stream_unseen_words(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain and return ``unseen_words``, the deployed model's out-of-vocabulary word counts.

    Redelivered requests are deduplicated, so each accepted request counts once. This keeps every
    request id in streaming state. Each batch writes updates only for the words it contains.
    """
    out = resolve_output_folder(spark, output_dir)
    oov_table = KeyedTable(
        out / "unseen_words",
        _REGISTER_SCHEMA,
        ["word"],
        _aggregate_word_counts,
        _REGISTER_BUCKETS,
    )
    vocabulary = ModelRegistry(spark, data_dir).vocabulary(DEPLOYED)
    requests = read_stream(spark, data_dir, "score_requests", files_per_batch)
    # Each batch contains the incoming requests plus a marker row (null ``sent_at``) per new id.
    events = union_all([requests, deduplicate_stream(requests, ["request_id"])])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_ids = batch.where(isnull("sent_at")).select("request_id")
        accepted = get_accepted_requests(batch.where(isnotnull("sent_at")), "sent_at")
        counts = term_counts(accepted.join(new_ids, "request_id", "left_semi"))
        oov_counts = filter_oov_terms(
            counts.where(is_token("term")), vocabulary
        ).select(
            col("term").alias("word"),
            "occurrences",
            lit(1).alias("n_requests"),
            col("sent_at").alias("first_seen"),
            col("sent_at").alias("last_seen"),
        )
        oov_table.merge(_aggregate_word_counts(oov_counts), batch_id)

    handler = with_materialized_batch(process_batch)
    run_stream(events, handler, out, "unseen_words", poll_seconds, large_state=True)
    return oov_table.read()


def _upsert_stream_aggregate(
    aggregate: DataFrame, key: str, out: Location, name: str, poll_seconds: int | None
) -> DataFrame:
    """Upsert a streaming aggregation into a table, keeping the latest row for each key."""
    keep_latest = partial(latest_per_key, keys=[key], order=["batch_id"])
    table = KeyedTable(
        out / name, f"{aggregate.schema.toDDL()}, batch_id bigint", [key], keep_latest
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            batch.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    run_stream(
        aggregate, with_materialized_batch(process_batch), out, name, poll_seconds
    )
    return table.read().drop("batch_id")


def _aggregate_word_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("n_requests").alias("n_requests"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
