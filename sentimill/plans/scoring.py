"""Production scoring jobs that log every prediction and quarantine every rejected input."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from sentimill.execution import cached, run_in_parallel, meanwhile, repartition_if_small
from sentimill.functions.dates import utc_date
from sentimill.functions.text import text_features
from sentimill.operators.requests import (
    explode_call_reviews,
    validate_calls,
    validate_review_inputs,
    deduplicate_requests,
    is_accepted,
)
from sentimill.operators.scoring import SentimentModel
from sentimill.sources.location import Location
from sentimill.sources.model_registry import DEPLOYED, ModelRegistry
from sentimill.sources.prediction_log import PredictionLog, ScoringTask
from sentimill.sources.sinks import append_new_rows, distinct_values, publish_table
from sentimill.sources.tables import read_table
from sentimill.sources.workspace import resolve_output_folder

# Values of the prediction log's ``source`` column.
FROM_REQUESTS = "score_requests"
FROM_CALLS = "batch_calls"

SCORE_COLUMNS = ("sentiment", "positive_probability", "confidence", "oov_rate")


@dataclass(frozen=True)
class ModelAssignment:
    """A model and the ``sent_at`` interval it serves (start inclusive, end exclusive)."""

    model_name: str
    model: SentimentModel
    start: datetime | None = None
    end: datetime | None = None

    def task(self, requests: DataFrame) -> ScoringTask:
        """Build a scoring task for the requests sent within this model's interval."""
        if self.start:
            requests = requests.where(col("sent_at") >= self.start)
        if self.end:
            requests = requests.where(col("sent_at") < self.end)
        return ScoringTask(requests, FROM_REQUESTS, self.model, self.model_name)


def request_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate pending requests without scoring them, and return the rejected ones with reasons.

    Each distinct request is published in full to ``request_check/accepted`` or ``refused``.
    """
    validation_dir = resolve_output_folder(spark, output_dir) / "request_check"
    requests = deduplicate_requests(read_table(spark, data_dir, "score_requests"))
    with cached(validate_review_inputs(requests).drop("words")) as validated:
        accepted = (
            validated.where(is_accepted())
            .drop("reasons", "deliveries")
            .fillna({"title": ""})
        )
        rejected, _ = run_in_parallel(
            spark,
            [
                lambda: publish_table(
                    validated.where(~is_accepted()), validation_dir / "refused"
                ),
                lambda: publish_table(accepted, validation_dir / "accepted"),
            ],
        )
    return rejected.select("request_id", "traffic_batch", "reasons", "deliveries")


def score_reviews_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score pending requests with the deployed model and append them to the prediction log.

    Invalid requests are quarantined in ``refused_requests`` with their reasons. The job is
    idempotent: duplicate deliveries and reruns never log a request twice. Returns the unrounded
    scores of the logged requests.
    """
    out = resolve_output_folder(spark, output_dir)
    model = ModelRegistry(spark, data_dir).load_for_serving(DEPLOYED)
    log = PredictionLog(out)
    requests = read_table(spark, data_dir, "score_requests")
    serve_requests(requests, [ModelAssignment(DEPLOYED, model)], log, out)
    return log.predictions(FROM_REQUESTS).select(
        "request_id", "traffic_batch", *SCORE_COLUMNS
    )


def score_batch_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the reviews in raw JSON calls, log them, and write one response per call.

    Any validation error quarantines the entire call in ``refused_calls``. Each valid call gets a
    row in ``call_responses`` with its results in request order. Returns one row per scored review.
    """
    out = resolve_output_folder(spark, output_dir)
    model = ModelRegistry(spark, data_dir).load_for_serving(DEPLOYED)
    log = PredictionLog(out)
    calls = read_table(spark, data_dir, "batch_calls")
    with _route_calls(calls, out) as reviews:
        log.score_and_append(ScoringTask(reviews, FROM_CALLS, model, DEPLOYED))
    return (
        _write_call_responses(calls, log, out)
        .select("*", inline("results"))
        .select(
            "call_id",
            "review_no",
            "traffic_batch",
            "sentiment",
            "positive_probability",
            "result_count",
        )
    )


def extend_prediction_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score pending requests and calls, append them to the existing log, and return the full log.

    If the output directory differs from the data directory, the log is initialized as a copy of the
    data directory's log. New predictions continue the id sequence in send order, and each records
    its share of the scoring time as latency. Rejected inputs and responses are written as in
    ``score_reviews_batch`` and ``score_batch_calls``.
    """
    out = resolve_output_folder(spark, output_dir)
    model = ModelRegistry(spark, data_dir).load_for_serving(DEPLOYED)
    log = PredictionLog(out)
    log.start_from(Location(spark, str(data_dir)))
    calls = read_table(spark, data_dir, "batch_calls")
    with (
        _route_requests(read_table(spark, data_dir, "score_requests"), out) as requests,
        _route_calls(calls, out) as reviews,
    ):
        log.score_and_append(
            ScoringTask(requests, FROM_REQUESTS, model, DEPLOYED),
            ScoringTask(reviews, FROM_CALLS, model, DEPLOYED),
        )
    _write_call_responses(calls, log, out)

    source = col("source")
    latency = col("latency_ms")
    origin = when(source == FROM_REQUESTS, "request").when(source == FROM_CALLS, "call")
    return log.read().select(
        "log_id",
        origin.otherwise("history").alias("origin"),
        when(origin.isNotNull(), col("request_id")).alias("source_id"),
        when(origin.isNotNull(), col("review_no")).alias("review_no"),
        "traffic_batch",
        "model_version",
        "sentiment",
        "positive_probability",
        coalesce((latency >= 0) & (latency < math.inf), lit(False)).alias(
            "latency_valid"
        ),
    )


def serve_requests(
    requests: DataFrame,
    assignments: Sequence[ModelAssignment],
    log: PredictionLog,
    out: Location,
) -> None:
    """Score and log valid requests, and quarantine the rest. This operation is idempotent."""
    with _route_requests(requests, out) as accepted:
        log.score_and_append(*[assignment.task(accepted) for assignment in assignments])


@contextmanager
def _route_requests(requests: DataFrame, out: Location) -> Iterator[DataFrame]:
    """Yield deduplicated valid requests; write rejects to ``refused_requests`` concurrently."""
    validated = validate_review_inputs(deduplicate_requests(requests)).withColumns(
        text_features()
    )
    with cached(validated.drop("words"), keep_partitioning=True) as prepared:
        rejected = prepared.where(~is_accepted()).select(*requests.columns, "reasons")
        quarantine_dir = out / "refused_requests"
        with meanwhile(
            out.spark, lambda: _append_if_absent(rejected, quarantine_dir, "request_id")
        ):
            yield prepared.where(is_accepted())


@contextmanager
def _route_calls(calls: DataFrame, out: Location) -> Iterator[DataFrame]:
    """Yield the reviews of valid calls; write rejected calls to ``refused_calls`` concurrently."""
    with cached(validate_calls(repartition_if_small(calls, "call_id"))) as validated:
        request_id = col("call_id").alias("request_id")
        reviews = explode_call_reviews(
            validated, request_id, "sent_at", "traffic_batch"
        )
        rejected = validated.where(~is_accepted()).drop("reviews")
        with meanwhile(
            out.spark,
            lambda: _append_if_absent(rejected, out / "refused_calls", "call_id"),
        ):
            yield reviews.withColumns(text_features()).drop("words")


def _write_call_responses(
    calls: DataFrame, log: PredictionLog, out: Location
) -> DataFrame:
    # Build responses from the log so that none are lost if the job fails between the two writes.
    days = distinct_values(calls.select(utc_date("sent_at").alias("day")), "day")
    responses = _build_responses(log.predictions(FROM_CALLS, days))
    return _append_if_absent(responses, out / "call_responses", "call_id")


def _append_if_absent(rows: DataFrame, target: Location, key: str) -> DataFrame:
    """Append the requests or calls not already in the target table, and return the table."""
    return append_new_rows(
        rows.withColumn("sent_day", utc_date("sent_at")), target, [key], "sent_day"
    )


def _build_responses(predictions: DataFrame) -> DataFrame:
    # collect_list is bounded because an accepted call has at most MAX_REVIEWS_PER_CALL reviews.
    result = struct("review_no", *SCORE_COLUMNS, "model_version", "latency_ms")
    call_id = col("request_id").alias("call_id")
    return predictions.groupBy(call_id, "sent_at", "traffic_batch").agg(
        sort_array(collect_list(result)).alias("results"),
        count("*").cast("int").alias("result_count"),
        F.sum("latency_ms").alias("total_latency_ms"),
    )
