"""Incremental accuracy metrics over streams of predictions and audit labels.

A stream-stream join would either drop late rows at its watermark or hold the whole log in executor
state indefinitely. Instead, the few columns needed for the join are appended to a table partitioned
by week and sorted by ``log_id``. Each batch reads only its own and adjacent week partitions, and
within those only the relevant id ranges. Its cost therefore does not grow with history, and
late-arriving rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from sentimill.execution import cached
from sentimill.functions.dates import MICROS_PER_HOUR, periods_since_epoch, utc_date
from sentimill.functions.labels import is_sentiment_name
from sentimill.operators.groups import salted_join, union_all
from sentimill.operators.ordering import build_range_filter
from sentimill.sources.location import Location
from sentimill.sources.sinks import distinct_values, read_partitions
from sentimill.sources.tables import read_stream
from sentimill.sources.workspace import resolve_output_folder
from sentimill.streaming.keyed_table import KeyedTable
from sentimill.streaming.runner import (
    FILES_PER_BATCH,
    with_materialized_batch,
    run_stream,
)

# A label matches only if it is assigned within a week after the prediction (bounds inclusive).
MATCH_WINDOW_MICROS = 168 * MICROS_PER_HOUR

_EVENT_SCHEMA = """log_id bigint, micros bigint, is_label boolean, sentiment string,
    model_version string, batch_id bigint, week bigint"""
_ACCURACY_SCHEMA = """log_day date, model_version string, n_predictions bigint, n_labels bigint,
    n_agree bigint, accuracy double"""
_GROUP = ("log_day", "model_version")


def stream_live_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain and return ``live_accuracy`` per UTC day and model version as audit labels arrive.

    Predictions and labels may arrive in either order. Identical labels are deduplicated; distinct
    labels for the same prediction each count.
    """
    out = resolve_output_folder(spark, output_dir)
    history = out / "accuracy_events"
    table = KeyedTable(
        out / "live_accuracy", _ACCURACY_SCHEMA, _GROUP, _aggregate_accuracy
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with_batch_id = batch.withColumn("batch_id", lit(batch_id))
        sorted_events = with_batch_id.sortWithinPartitions("week", "log_id")
        sorted_events.write.mode("append").partitionBy("week").parquet(history.uri)
        with cached(_filter_history_for_batch(history, batch)) as related_events:
            table.merge(
                _aggregate_accuracy(_count_new_matches(related_events, batch_id)),
                batch_id,
            )

    events = _build_events(
        read_stream(spark, data_dir, "prediction_log", files_per_batch),
        read_stream(spark, data_dir, "audit_labels", files_per_batch),
    )
    run_stream(
        events,
        with_materialized_batch(process_batch),
        out,
        "live_accuracy",
        poll_seconds,
    )
    return table.read()


def _build_events(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    streams = [
        predictions.select(
            "log_id",
            unix_micros("logged_at").alias("micros"),
            lit(False).alias("is_label"),
            "sentiment",
            "model_version",
        ),
        labels.where(is_sentiment_name("expected_sentiment")).select(
            "log_id",
            unix_micros("labelled_at").alias("micros"),
            lit(True).alias("is_label"),
            col("expected_sentiment").alias("sentiment"),
        ),
    ]
    return union_all(streams).withColumn(
        "week", periods_since_epoch(col("micros"), MATCH_WINDOW_MICROS)
    )


def _filter_history_for_batch(history: Location, batch: DataFrame) -> DataFrame:
    weeks = {
        week + offset
        for week in distinct_values(batch, "week")
        for offset in (-1, 0, 1)
    }
    events = read_partitions(history, _EVENT_SCHEMA, "week", weeks)
    log_ids = batch.select("log_id").distinct()
    return events.where(build_range_filter(batch, "log_id")).join(
        log_ids, "log_id", "left_semi"
    )


def _count_new_matches(events: DataFrame, batch_id: int) -> DataFrame:
    """Count new label matches per prediction, attributing each to the batch that completes it."""
    labels = (
        events.where("is_label")
        .groupBy(
            "log_id",
            col("micros").alias("label_micros"),
            col("sentiment").alias("label"),
        )
        .agg(F.min("batch_id").alias("label_batch"))
    )
    # Deduplicate, because a batch retried after a failure appends its events again.
    predictions = events.where(~col("is_label")).dropDuplicates(["log_id"])
    matches = salted_join(labels, predictions, "log_id", spread_by="label_micros")

    delay = col("label_micros") - col("micros")
    is_new = greatest("batch_id", "label_batch") == batch_id
    log_day = utc_date(timestamp_micros("micros")).alias("log_day")
    return (
        matches.where(delay.between(0, MATCH_WINDOW_MICROS))
        .groupBy("log_id", log_day, "model_version")
        .agg(
            bool_and(is_new).cast("bigint").alias("n_predictions"),
            count_if(is_new).alias("n_labels"),
            count_if(is_new & (col("label") == col("sentiment"))).alias("n_agree"),
        )
        .where(col("n_labels") > 0)
    )


def _aggregate_accuracy(rows: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("n_predictions", "n_labels", "n_agree")
    ]
    totals = rows.groupBy(*_GROUP).agg(*sums)
    return totals.withColumn("accuracy", col("n_agree") / col("n_labels"))
