"""Offline evaluation of stored models. These jobs never write to the prediction log."""

import logging
from collections.abc import Iterator, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, try_divide, when

from sentimill.execution import materialize, repartition_if_small
from sentimill.functions.dates import utc_date, utc_midnight
from sentimill.functions.scores import (
    confidence,
    predicted_sentiment,
    predicts_positive,
)
from sentimill.operators.documents import review_documents
from sentimill.operators.groups import join_aggregate, top_per_group
from sentimill.operators.requests import (
    get_accepted_requests,
    validate_review_inputs,
    is_accepted,
)
from sentimill.operators.scoring import SentimentModel, score, score_with_models
from sentimill.operators.tfidf import compute_tfidf_weights
from sentimill.sources.literal_rows import create_dataframe
from sentimill.sources.model_registry import CANDIDATE, DEPLOYED, ModelRegistry
from sentimill.sources.sinks import (
    publish_table,
    read_partitions,
    partition_overwrite_writer,
)
from sentimill.sources.tables import read_table
from sentimill.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

_RESCORED_SCHEMA = """log_id bigint, new_probability double, new_sentiment string,
    new_oov_rate double, changed boolean, log_day date"""


def evaluate_golden_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = DEPLOYED,
) -> DataFrame:
    """Evaluate a model on the hand-labelled golden set and return a one-row summary.

    Cases that fail production input validation count as rejected and lower the accuracy. ``status``
    is "success" only if every case passes. Per-case results go to ``reports/golden/cases``.
    """
    model = ModelRegistry(spark, data_dir).load_for_serving(model_name)
    model_metadata = {
        "model_version": model.version,
        "vocab_size": model.vocabulary.size,
    }
    logger.info("Testing %s", model_metadata)

    outcomes_df = _score_golden_cases(spark, data_dir, model)
    report_dir = resolve_output_folder(spark, output_dir) / "reports" / "golden"
    summary_df = _summarize_outcomes(publish_table(outcomes_df, report_dir / "cases"))
    metrics = summary_df.collect()[0].asDict()
    (report_dir / "summary.json").write_json({**model_metadata, **metrics})
    return create_dataframe(spark, [metrics], summary_df.schema)


def failing_golden_cases(
    spark: SparkSession, data_dir: str, *, model_name: str = DEPLOYED
) -> DataFrame:
    """Return the misclassified and rejected golden cases that cause a "partial" status."""
    outcomes_df = _score_golden_cases(
        spark, data_dir, ModelRegistry(spark, data_dir).load(model_name)
    )
    return outcomes_df.where(~_has_passed())


def compare_candidate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deployed and candidate model predictions on pending requests, per traffic tag."""
    registry = ModelRegistry(spark, data_dir)
    requests_df = get_accepted_requests(
        read_table(spark, data_dir, "score_requests"), "traffic_batch"
    )
    models = {name: registry.load(name) for name in (DEPLOYED, CANDIDATE)}
    scored_df = score_with_models(requests_df, models)
    deployed_col = f"{DEPLOYED}.positive_probability"
    candidate_col = f"{CANDIDATE}.positive_probability"
    was_positive = predicts_positive(deployed_col)
    is_positive = predicts_positive(candidate_col)
    return scored_df.groupBy("traffic_batch").agg(
        F.count("*").alias("n_requests"),
        count_if(was_positive).alias("deployed_positive"),
        count_if(is_positive).alias("candidate_positive"),
        count_if(is_positive & ~was_positive).alias("to_positive"),
        count_if(was_positive & ~is_positive).alias("to_negative"),
        avg(F.abs(col(candidate_col) - col(deployed_col))).alias("mean_abs_change"),
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, *, limit: int = 3
) -> DataFrame:
    """Return each accepted request's top contributing terms; values above 0 favour positive."""
    vocabulary = ModelRegistry(spark, data_dir).vocabulary(DEPLOYED)
    requests_df = get_accepted_requests(read_table(spark, data_dir, "score_requests"))
    contributions_df = compute_tfidf_weights(
        requests_df, "request_id", vocabulary, "coef"
    ).select("request_id", "term", (col("weight") * col("coef")).alias("contribution"))
    sort_order = [F.abs("contribution").desc(), "term"]
    ranked_df = top_per_group(
        contributions_df, ["request_id"], sort_order, limit, "term_rank"
    )
    return ranked_df.select("request_id", "term_rank", "term", "contribution")


def minmax_decision_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale golden set decision scores to [0, 1), for use when no probability exists."""
    model = ModelRegistry(spark, data_dir).load(DEPLOYED)
    cases_df = repartition_if_small(
        read_table(spark, data_dir, "golden_reviews"), "case_id"
    )
    scored_df = score(review_documents(cases_df, "case_id"), model)
    raw_scores_df = materialize(scored_df.select("case_id", "decision_score"))
    raw_score = col("decision_score")
    bounds_df = raw_scores_df.agg(
        F.min(raw_score).alias("lowest"), F.max(raw_score).alias("highest")
    )
    scaled_score = (raw_score - col("lowest")) / (col("highest") - col("lowest") + 1e-8)
    return join_aggregate(raw_scores_df, bounds_df).select(
        "case_id", raw_score, scaled_score.alias("scaled_score")
    )


def rescore_prediction_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    redo_day: str | None = None,
    rows_per_commit: int = 2_000_000_000,
) -> DataFrame:
    """Rescore the full prediction log with the deployed model and flag changed predictions.

    Results go to ``rescored_log``, partitioned by UTC day. Days are committed in batches of about
    ``rows_per_commit`` rows. Reruns skip a completed day unless its row count or the model has
    changed, or it is passed as ``redo_day`` (YYYY-MM-DD).
    """
    output_root = resolve_output_folder(spark, output_dir)
    table_dir = output_root / "rescored_log"
    checkpoint_dir = output_root / "rescoring_progress"
    model = ModelRegistry(spark, data_dir).load(DEPLOYED)
    log_df = read_table(spark, data_dir, "prediction_log").withColumn(
        "log_day", utc_date("logged_at")
    )

    daily_counts = dict(log_df.groupBy("log_day").count().collect())
    # A day is complete if its latest commit matches the current row count and model.
    model_id = f"model {model.version} of {model.frozen_at}"
    fingerprints = {
        day: f"{count} rows, {model_id}" for day, count in daily_counts.items()
    }
    commits = checkpoint_dir.children()
    completed = {
        day: fingerprint
        for name in commits
        for day, fingerprint in (checkpoint_dir / name).read_json()
    }
    completed.pop(redo_day, None)
    pending = {
        day: count
        for day, count in daily_counts.items()
        if completed.get(str(day)) != fingerprints[day]
    }

    for commit_id, days in enumerate(
        _batch_days_by_row_count(pending, rows_per_commit), len(commits)
    ):
        # The timestamp range enables row group pruning; isin() selects the exact days.
        start = utc_midnight(days[0])
        end = utc_midnight(days[-1] + timedelta(days=1))
        batch_df = log_df.where(
            col("logged_at").between(start, end) & col("log_day").isin(days)
        )
        rescored_df = _rescore(repartition_if_small(batch_df, "log_id"), model).hint(
            "rebalance", "log_day"
        )
        partition_overwrite_writer(rescored_df, "log_day").parquet(table_dir.uri)
        checkpoint_dir.add_record(
            f"{commit_id:08d}.json", [(day, fingerprints[day]) for day in days]
        )

    return read_partitions(table_dir, _RESCORED_SCHEMA, "log_day", daily_counts).select(
        "log_id",
        "log_day",
        "new_probability",
        "new_sentiment",
        "new_oov_rate",
        "changed",
    )


def _score_golden_cases(
    spark: SparkSession, data_dir: str, model: SentimentModel
) -> DataFrame:
    cases_df = validate_review_inputs(
        repartition_if_small(read_table(spark, data_dir, "golden_reviews"), "case_id")
    )
    scored_df = score(
        cases_df.select("case_id", "expected_sentiment", "reasons", "words"), model
    )
    prediction_cols = {
        "predicted_sentiment": predicted_sentiment(),
        "confidence": confidence(),
        "oov_rate": col("oov_rate"),
    }
    return scored_df.select(
        "case_id",
        "expected_sentiment",
        *[
            when(is_accepted(), expr).alias(name)
            for name, expr in prediction_cols.items()
        ],
        "reasons",
    )


def _has_passed() -> Column:
    return coalesce(col("predicted_sentiment") == col("expected_sentiment"), lit(False))


def _summarize_outcomes(outcomes_df: DataFrame) -> DataFrame:
    n_total = F.count("*")
    n_passed = count_if(_has_passed())
    n_rejected = count_if(~is_accepted())
    return outcomes_df.agg(
        n_total.alias("total"),
        n_passed.alias("passed"),
        (n_total - n_passed - n_rejected).alias("misclassified"),
        n_rejected.alias("rejected"),
        try_divide(n_passed, n_total).alias("accuracy"),
        avg("confidence").alias("avg_confidence"),
        avg("oov_rate").alias("avg_oov"),
        when(n_passed == n_total, "success").otherwise("partial").alias("status"),
    )


def _rescore(log: DataFrame, model: SentimentModel) -> DataFrame:
    scored_df = score(review_documents(log, "log_id", "log_day", "sentiment"), model)
    return scored_df.select(
        "log_id",
        col("positive_probability").alias("new_probability"),
        predicted_sentiment().alias("new_sentiment"),
        col("oov_rate").alias("new_oov_rate"),
        (predicted_sentiment() != col("sentiment")).alias("changed"),
        "log_day",
    )


def _batch_days_by_row_count(
    daily_counts: Mapping[date, int], rows_per_batch: int
) -> Iterator[list[date]]:
    batch, n_rows = [], 0
    for day in sorted(daily_counts):
        batch.append(day)
        n_rows += daily_counts[day]
        if n_rows >= rows_per_batch:
            yield batch
            batch, n_rows = [], 0
    if batch:
        yield batch
