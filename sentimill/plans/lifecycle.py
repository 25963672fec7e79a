"""Multi-stage pipelines, from raw input to a saved model or a retraining recommendation."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from sentimill.errors import ConfigurationError
from sentimill.execution import cached, run_in_parallel, repartition_if_small
from sentimill.functions.rules import failed_rules, quarantine_rules
from sentimill.functions.text import text_features
from sentimill.operators.documents import stored_documents
from sentimill.operators.groups import union_all
from sentimill.operators.requests import validate_review_inputs, is_accepted
from sentimill.operators.scoring import score
from sentimill.operators.stratify import count_rows_by_class, with_split
from sentimill.operators.sweep import has_min_class_size
from sentimill.plans.drift import analyze_drift
from sentimill.plans.features import build_feature_store
from sentimill.plans.ingestion import append_upload_delivery, ingest_review_uploads
from sentimill.plans.model_selection import train_and_select_model
from sentimill.plans.profiling import profile_reviews
from sentimill.plans.validation import quarantine_invalid_reviews, validate_reviews
from sentimill.sources.literal_rows import create_empty_dataframe
from sentimill.sources.location import Location
from sentimill.sources.model_registry import DEPLOYED, ModelRegistry
from sentimill.sources.prediction_log import PredictionLog, ScoringTask
from sentimill.sources.tables import VALID_REVIEWS, read_features, read_table
from sentimill.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

GOLDEN_TAG = "golden"


def run_review_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage: str | None = None,
) -> DataFrame:
    """Run the validate, profile, features, train, score and drift stages, or only ``stage``.

    Completed stages are checkpointed under ``lifecycle``, so an interrupted job resumes at the
    first pending stage. Running a stage by name invalidates the downstream stages. Returns the
    current best model's logged predictions for the golden set.
    """
    output_root = resolve_output_folder(spark, output_dir)
    stages: dict[str, Callable[[], object]] = {
        "validate": lambda: validate_reviews(spark, data_dir, output_root.uri),
        "profile": lambda: profile_reviews(spark, data_dir, output_root.uri),
        "features": lambda: build_feature_store(spark, data_dir, output_root.uri),
        "train": lambda: train_and_select_model(
            spark, output_root.uri, output_root.uri
        ),
        "score": lambda: _score_test_cases(spark, data_dir, output_root),
        "drift": lambda: analyze_drift(spark, output_root.uri, output_root.uri),
    }
    if stage is not None and stage not in stages:
        raise ConfigurationError(
            f"Unknown stage '{stage}'; choose from {', '.join(stages)}"
        )

    checkpoint_dir = output_root / "lifecycle"
    for name in (
        [stage]
        if stage
        else _get_pending_stages(list(stages), checkpoint_dir.children())
    ):
        logger.info("Starting the stage %s", name)
        stages[name]()
        filename = f"{len(checkpoint_dir.children()):06d}.{name}.json"
        checkpoint_dir.add_record(
            filename, {"stage": name, "finished_at": datetime.now(UTC)}
        )

    lineage = ModelRegistry(spark, output_root).lineage(DEPLOYED) or {}
    return (
        PredictionLog(output_root)
        .predictions(_golden_source_name(lineage.get("run_id")))
        .select(
            col("request_id").alias("case_id"),
            "n_words",
            lit(lineage.get("run_name")).cast("string").alias("run_name"),
            "positive_probability",
            "sentiment",
            "confidence",
            "oov_rate",
        )
    )


def train_from_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    freeze_as: str = DEPLOYED,
) -> DataFrame:
    """Train and save a model from uploaded CSV files, and return each record's outcome.

    New records are appended to the output folder's ``raw_reviews`` as the next delivery. That table
    is validated and profiled, invalid rows are quarantined, and the four tracked models are trained
    on features built from the rest. ``outcome`` is "quarantined", "no_words" or "featured".
    If a class has fewer than five feature rows, training is skipped and all scores are null.
    """
    output_root = resolve_output_folder(spark, output_dir)
    records_df = append_upload_delivery(
        ingest_review_uploads(spark, data_dir, output_root.uri), output_root
    )
    checks = (validate_reviews, profile_reviews, quarantine_invalid_reviews)
    run_in_parallel(
        spark,
        [partial(check, spark, output_root.uri, output_root.uri) for check in checks],
    )
    build_feature_store(spark, output_root.uri, output_root.uri, source=VALID_REVIEWS)

    scored_df = _train_and_score(output_root, freeze_as).withColumnRenamed(
        "feature_id", "row_no"
    )
    outcome = (
        when(col("invalid"), "quarantined")
        .when(isnull("n_words"), "no_words")
        .otherwise("featured")
    )
    keys = ("upload_id", "record_no", "row_no")
    flagged_df = records_df.select(
        *keys, (failed_rules(quarantine_rules()) != "").alias("invalid")
    )
    return flagged_df.join(scored_df, "row_no", "left").select(
        *keys,
        outcome.alias("outcome"),
        "n_words",
        "split_name",
        "run_name",
        "positive_probability",
    )


def _train_and_score(out: Location, freeze_as: str) -> DataFrame:
    """Train on the features in ``out``; return each row's split and the best model's score."""
    features_df = read_features(out.spark, out.uri)
    class_counts = count_rows_by_class(features_df)
    if not has_min_class_size(class_counts):
        logger.warning(
            "Too few features to train on; the class sizes are %s", class_counts
        )
        score_schema = "split_name string, run_name string, positive_probability double"
        return union_all([features_df, create_empty_dataframe(out.spark, score_schema)])

    train_and_select_model(out.spark, out.uri, out.uri, freeze_as=freeze_as)
    best_model = ModelRegistry(out.spark, out).load_for_serving(freeze_as)
    split_df = with_split(features_df, "feature_id", class_counts)
    scored_df = score(
        stored_documents(split_df, "feature_id", "n_words", "split_name"), best_model
    )
    return scored_df.withColumn("run_name", lit(best_model.lineage["run_name"]))


def _get_pending_stages(stages: list[str], checkpoints: list[str]) -> list[str]:
    """Return the first stage with a missing or stale checkpoint, and all downstream stages."""
    last_completed = {
        entry.split(".")[1]: position for position, entry in enumerate(checkpoints)
    }
    upstream_position = -1
    for index, name in enumerate(stages):
        if last_completed.get(name, -1) <= upstream_position:
            return stages[index:]
        upstream_position = last_completed[name]
    return []


def _golden_source_name(run_id: str | None) -> str:
    # Use one source per run so a new model does not skip cases already logged by an earlier one.
    return f"golden_reviews/{run_id}"


def _score_test_cases(spark: SparkSession, data_dir: str, out: Location) -> None:
    best_model = ModelRegistry(spark, out).load_for_serving(DEPLOYED)
    cases_df = validate_review_inputs(
        repartition_if_small(read_table(spark, data_dir, "golden_reviews"), "case_id")
    )
    request_cols = {
        "request_id": col("case_id"),
        "sent_at": lit(best_model.frozen_at),
        "traffic_batch": lit(GOLDEN_TAG),
    }
    accepted_df = (
        cases_df.where(is_accepted())
        .withColumns(text_features() | request_cols)
        .drop("words")
    )
    with cached(accepted_df) as reviews_df:
        source = _golden_source_name(best_model.lineage["run_id"])
        PredictionLog(out).score_and_append(
            ScoringTask(reviews_df, source, best_model, DEPLOYED)
        )
