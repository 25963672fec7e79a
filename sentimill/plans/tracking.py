"""Experiment tracking jobs: training run summaries and the lineage of stored models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    when,
)

from sentimill.execution import materialize, with_columns_evaluated_once
from sentimill.functions.json_text import (
    integer_value,
    number_value,
    parse_object,
    string_value,
)
from sentimill.operators.groups import merge_aggregates, top_per_group
from sentimill.operators.scoring import UNKNOWN_VERSION, VERSION_KEYS
from sentimill.plans.model_selection import REPORTED_DECIMALS
from sentimill.sources.model_registry import LINEAGE_SCHEMA, ModelRegistry, lineage_text
from sentimill.sources.run_table import summarize_runs
from sentimill.sources.sinks import publish_csv
from sentimill.sources.tables import read_table
from sentimill.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

_HEADLINE_METRICS = ("accuracy", "roc_auc", "f1_score")
_IDENTITY = ("run_id", "run_name", "model_type")


def experiment_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the tracking store as one row per run, and write it as CSV to ``run_history``."""
    runs = summarize_runs(
        read_table(spark, data_dir, "run_records"),
        params=["run_name", "model_type", "ngram_max"],
        metrics=["vocab_size", *_HEADLINE_METRICS],
    )
    rounded_metrics = {
        name: F.round(name, REPORTED_DECIMALS) for name in _HEADLINE_METRICS
    }
    comparison = materialize(runs.withColumns(rounded_metrics))
    publish_csv(comparison, resolve_output_folder(spark, output_dir) / "run_history")
    return comparison


def best_run_per_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep's best run by ROC-AUC and its margin over the runner-up.

    Ties are broken by the earliest start time.
    """
    group_keys = ["sweep_id"]
    runs = summarize_runs(
        read_table(spark, data_dir, "run_records"), ["run_name"], ["roc_auc"]
    )
    runs = materialize(runs)
    sort_order = [desc("roc_auc"), "started_at", "run_id"]
    top_two = top_per_group(
        runs.where(isnotnull("roc_auc")), group_keys, sort_order, 2, "place"
    )
    aggregates = [
        runs.groupBy(*group_keys).agg(
            count("*").alias("n_runs"), count("roc_auc").alias("n_scored")
        ),
        top_two.groupBy(*group_keys).agg(
            *[
                min_by(name, "place").alias(name)
                for name in ("run_id", "run_name", "roc_auc")
            ],
            when(count("*") == 2, F.max("roc_auc") - F.min("roc_auc")).alias("margin"),
        ),
    ]
    return merge_aggregates(aggregates, group_keys)


def load_model_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every stored model with its lineage and the prediction count for its version.

    ``status`` is "missing" or "corrupt" if the lineage cannot be read. Such models, and those
    without terms, cannot be served; they are written to ``reports/unservable_models``.
    """
    lineage = col("lineage")
    version_candidates = [
        nullif(string_value(lineage[key]), lit("")) for key in VERSION_KEYS
    ]
    served_version = when(
        lineage.isNotNull(), coalesce(*version_candidates, lit(UNKNOWN_VERSION))
    )
    models = _read_stored_models(spark, data_dir).select(
        "model_name",
        "status",
        served_version.alias("served_version"),
        *[string_value(lineage[name]).alias(name) for name in _IDENTITY],
        *[
            number_value(lineage["metrics"][name]).alias(name)
            for name in _HEADLINE_METRICS
        ],
        "n_terms",
    )

    log = read_table(spark, data_dir, "prediction_log")
    prediction_counts = log.groupBy(
        col("model_version").alias("served_version")
    ).count()
    n_predictions = coalesce("count", lit(0)).alias("n_predictions")
    joined = models.join(prediction_counts, "served_version", "left")
    model_lineage = materialize(joined.select(*models.columns, n_predictions))

    unservable = model_lineage.where((col("status") != "ok") | (col("n_terms") == 0))
    target = resolve_output_folder(spark, output_dir) / "reports" / "unservable_models"
    publish_csv(unservable.select("model_name", "status", "n_terms"), target)
    logger.info("Models that cannot be served are listed in %s", target)
    return model_lineage


def describe_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's training metadata and whether its term count matches its lineage.

    Lineage fields that are missing or have the wrong type are returned as null.
    """
    lineage = col("lineage")
    integer_fields = ("vocab_size", "ngram_max", "max_features", "random_state")
    model_metadata = _read_stored_models(spark, data_dir).select(
        "model_name",
        "status",
        *[
            string_value(lineage[name]).alias(name)
            for name in ("experiment_name", "trained_on")
        ],
        *[integer_value(lineage[name]).alias(name) for name in integer_fields],
        number_value(lineage["metrics"]["precision"]).alias("precision_score"),
        number_value(lineage["metrics"]["recall"]).alias("recall_score"),
        "n_terms",
    )
    return model_metadata.withColumn(
        "vocab_matches", col("vocab_size") == col("n_terms")
    )


def _read_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model inventory, adding each model's parsed ``lineage`` and its parse ``status``."""
    inventory = ModelRegistry(spark, data_dir).inventory()
    parsed = with_columns_evaluated_once(
        inventory, lineage=parse_object(lineage_text(), LINEAGE_SCHEMA)
    )
    error_status = when(lineage_text().isNull(), "missing").when(
        isnull("lineage"), "corrupt"
    )
    return parsed.withColumn("status", error_status.otherwise("ok"))
