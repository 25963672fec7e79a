"""Streaming request scoring and model promotion for a running service."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sentimill.operators.scoring import SentimentModel
from sentimill.plans.scoring import (
    FROM_REQUESTS,
    SCORE_COLUMNS,
    ModelAssignment,
    serve_requests,
)
from sentimill.sources.location import Location
from sentimill.sources.model_registry import CANDIDATE, DEPLOYED, ModelRegistry
from sentimill.sources.prediction_log import PredictionLog
from sentimill.sources.tables import SCHEMAS, read_stream
from sentimill.sources.workspace import resolve_output_folder
from sentimill.streaming.runner import FILES_PER_BATCH, run_stream


def score_reviews_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Score incoming requests with the deployed model and return the logged predictions.

    The prediction log tracks processed requests, so the stream is stateless and can alternate
    with ``score_reviews_batch`` on the same log. Invalid requests go to ``refused_requests``.
    """
    out = resolve_output_folder(spark, output_dir)
    model = ModelRegistry(spark, data_dir).load_for_serving(DEPLOYED)
    requests = read_stream(spark, data_dir, "score_requests", files_per_batch)
    log = PredictionLog(out)
    _run_scoring_stream(
        requests, [ModelAssignment(DEPLOYED, model)], log, out, poll_seconds
    )
    return log.predictions(FROM_REQUESTS).select(
        "request_id",
        "sent_at",
        "traffic_batch",
        "clean_doc",
        "n_words",
        "n_chars",
        *SCORE_COLUMNS,
    )


def promote_model_and_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    justification: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Promote the candidate to the deployed model in the output folder and resume scoring.

    The cutover is the candidate's ``frozen_at`` time. The candidate scores requests sent at or
    after it, and the previous model scores earlier ones, even if they arrive after the promotion.
    The old stream first processes the available pre-cutover requests and stops. Then the previous
    model is archived, the decision is recorded under ``promotions``, and the stream resumes from
    the same checkpoint. Returns the logged predictions with the model that produced each one.
    """
    out = resolve_output_folder(spark, output_dir)
    source_registry = ModelRegistry(spark, data_dir)
    target_registry = ModelRegistry(spark, out)
    requests = read_stream(spark, data_dir, "score_requests", files_per_batch)
    log = PredictionLog(out)
    candidate = source_registry.load_for_serving(CANDIDATE)
    cutover = candidate.frozen_at

    promotion_id = f"{cutover:%Y%m%dT%H%M%S_%f}"
    promotions = out / "promotions"
    archive_name = f"archive_before_{promotion_id}"
    if (promotions / f"{promotion_id}.json").exists():
        previous = target_registry.load_for_serving(archive_name)
    else:
        previous = source_registry.load_for_serving(DEPLOYED)
        _run_scoring_stream(
            requests, [ModelAssignment(DEPLOYED, previous, end=cutover)], log, out
        )
        target_registry.save({archive_name: previous})
        record = _build_promotion_record(candidate, previous, justification)
        promotions.add_record(
            f"{promotion_id}.json", record | {"replaced_kept_as": archive_name}
        )

    if target_registry.lineage(DEPLOYED) != candidate.lineage:
        target_registry.save({DEPLOYED: candidate})
    assignments = [
        ModelAssignment(DEPLOYED, previous, end=cutover),
        ModelAssignment(CANDIDATE, candidate, start=cutover),
    ]
    _run_scoring_stream(requests, assignments, log, out, poll_seconds)
    return log.predictions(FROM_REQUESTS).select(
        "request_id", "model_name", "positive_probability", "sentiment"
    )


def _build_promotion_record(
    promoted: SentimentModel, previous: SentimentModel, justification: str | None
) -> dict[str, object]:
    """Build a promotion record. The default justification cites both models' lineage metrics."""
    new, old = (model.lineage.get("metrics") for model in (promoted, previous))
    return {
        "decided_at": datetime.now(UTC),
        "justification": justification
        or f"Promoted on request, with metrics {new} against {old}.",
        "effective_from": promoted.frozen_at,
        "promoted_version": promoted.version,
        "replaced_version": previous.version,
    }


def _run_scoring_stream(
    requests: DataFrame,
    assignments: Sequence[ModelAssignment],
    log: PredictionLog,
    out: Location,
    poll_seconds: int | None = None,
) -> None:
    """Run the scoring stream with models assigned to consecutive time ranges.

    Requests sent at or after the end of the last range are buffered in ``held_requests`` for a
    later run that covers them.
    """
    pending_dir = out / "held_requests"
    cutoff = assignments[-1].end

    def process_batch(batch: DataFrame, _: int) -> None:
        if cutoff is not None:
            batch.where(batch["sent_at"] >= cutoff).write.mode("append").parquet(
                pending_dir.uri
            )
            batch = batch.where(batch["sent_at"] < cutoff)
        serve_requests(batch, assignments, log, out)

    if cutoff is None and pending_dir.exists():
        pending = out.spark.readStream.schema(SCHEMAS["score_requests"]).parquet(
            pending_dir.uri
        )
        run_stream(pending, process_batch, out, "held_requests")
    run_stream(requests, process_batch, out, "scoring", poll_seconds)
