"""Read-only reports on the prediction log. Values are used as logged, without recomputation."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    percentile_approx,
    row_number,
    when,
)

from sentimill.execution import materialize
from sentimill.functions.arithmetic import percentage, zero_if_null
from sentimill.functions.labels import POSITIVE
from sentimill.functions.rules import prediction_rules
from sentimill.functions.scores import (
    prediction_warnings,
    sentiment_counts,
    traffic_means,
)
from sentimill.operators.drift import class_mix, traffic_sums
from sentimill.operators.groups import row_count
from sentimill.operators.ordering import limit_by_key, with_row_numbers
from sentimill.operators.quality import count_violations
from sentimill.operators.quantiles import SKETCH_ACCURACY, compute_exact_quantiles
from sentimill.sources.tables import read_table

logger = logging.getLogger(__name__)

UNTAGGED = "(untagged)"

_OUTCOME = ("sentiment", "positive_probability", "oov_rate", "confidence", "latency_ms")


def summarize_prediction_log(
    spark: SparkSession, data_dir: str, *, traffic_batch: str | None = None
) -> DataFrame:
    """Aggregate request counts, metric averages and sentiment counts per traffic tag.

    Includes untagged traffic and logs the totals across all tags.
    """
    tag = coalesce("traffic_batch", lit(UNTAGGED)).alias("traffic_batch")
    log_df = _read_log(spark, data_dir, traffic_batch)
    summary_df = materialize(
        log_df.groupBy(tag).agg(*traffic_means(), *sentiment_counts())
    )
    totals = [
        zero_if_null(F.sum(name)) for name in ("requests", "n_positive", "n_negative")
    ]
    logger.info(
        "%d predictions: %d positive, %d negative",
        *summary_df.agg(*totals).collect()[0],
    )
    return summary_df


def tail_prediction_log(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 10,
    traffic_batch: str | None = None
) -> DataFrame:
    """Return the latest ``limit`` predictions, oldest first, with the total matching row count."""
    log_df = _read_log(spark, data_dir, traffic_batch)
    return limit_by_key(log_df, "log_id", limit, highest=True).select(
        col("position").alias("line_no"),
        "log_id",
        "logged_at",
        "title",
        *_OUTCOME,
        "traffic_batch",
        row_count(log_df).alias("total_rows"),
    )


def export_traffic_batch(
    spark: SparkSession, data_dir: str, *, traffic_batch: str = "drifted"
) -> DataFrame:
    """Return all predictions for one traffic tag, numbered in write order."""
    columns = (
        "log_id",
        "logged_at",
        "title",
        "review_text",
        *_OUTCOME,
        "model_version",
    )
    batch_df = _read_log(spark, data_dir, traffic_batch).select(*columns)
    return with_row_numbers(batch_df, ["log_id"], "line_no").select("line_no", *columns)


def prediction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions flagged for a high out-of-vocabulary rate or low confidence."""
    positive_prob = col("positive_probability")
    class_prob = when(col("sentiment") == POSITIVE, positive_prob).otherwise(
        1 - positive_prob
    )
    flagged_df = _read_log(spark, data_dir).select(
        "log_id",
        "model_version",
        "traffic_batch",
        "sentiment",
        class_prob.alias("class_probability"),
        *[warning.alias(name) for name, warning in prediction_warnings().items()],
    )
    return flagged_df.where(col("high_oov") | col("low_confidence"))


def log_output_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions with out-of-range or inconsistent fields, per model version and rule."""
    log_df = _read_log(spark, data_dir)
    return count_violations(log_df, prediction_rules(), "log_id", by=["model_version"])


def prediction_mix(
    spark: SparkSession, data_dir: str, *, traffic_batch: str | None = None
) -> DataFrame:
    """Return the predicted class distribution, to detect skew toward a single class.

    An extra row with a null ``sentiment`` holds the totals for the whole log or the selected tag.
    """
    return class_mix(traffic_sums(_read_log(spark, data_dir, traffic_batch)))


def sentiment_mix_by_tag(
    spark: SparkSession, data_dir: str, *, traffic_batch: str | None = None
) -> DataFrame:
    """Rank predicted labels by count per traffic tag, including null tags and unexpected labels."""
    counts_df = (
        _read_log(spark, data_dir, traffic_batch)
        .groupBy("traffic_batch", "sentiment")
        .count()
    )
    # After aggregation, each window partition has only one row per distinct label.
    tag_window = Window.partitionBy("traffic_batch")
    return counts_df.select(
        "traffic_batch",
        "sentiment",
        row_number()
        .over(tag_window.orderBy(desc("count"), "sentiment"))
        .alias("class_rank"),
        col("count").alias("n_rows"),
        percentage("count", F.sum("count").over(tag_window)).alias("pct"),
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median, p95 and maximum latency per model version and overall (null version).

    Uses percentiles because a few cold starts would inflate the mean.
    """
    keys = ["model_version", "latency_ms"]
    histogram_df = (
        _read_log(spark, data_dir).groupingSets([keys, ["latency_ms"]], *keys).count()
    )
    quantiles = {"median_ms": 0.5, "p95_ms": 0.95, "max_ms": 1.0}
    return compute_exact_quantiles(
        histogram_df, ["model_version"], "latency_ms", quantiles
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and p95 latency per traffic tag, with at most 0.1% rank error."""
    percentiles = percentile_approx("latency_ms", [0.5, 0.95], SKETCH_ACCURACY)
    return (
        _read_log(spark, data_dir)
        .groupBy("traffic_batch")
        .agg(
            count("*").alias("n_rows"),
            percentiles[0].alias("median_ms"),
            percentiles[1].alias("p95_ms"),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def _read_log(
    spark: SparkSession, data_dir: str, traffic_batch: str | None = None
) -> DataFrame:
    log_df = read_table(spark, data_dir, "prediction_log")
    return (
        log_df
        if traffic_batch is None
        else log_df.where(col("traffic_batch") == traffic_batch)
    )
