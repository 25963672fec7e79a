"""Check that appends preserve existing rows in every layout and log rows get IDs and latencies."""

import json
import random
import string

import pyarrow.parquet as pq
import pytest

from sentimill.errors import ConfigurationError
from sentimill.plans import ingestion, scoring, validation
from sentimill.plans.log_reports import latency_percentiles
from sentimill.sources.location import Location
from sentimill.sources.model_registry import ModelRegistry
from sentimill.sources.run_table import RunRecord, append_sweep
from sentimill.sources.stored_table import StoredTable
from sentimill.sources.tables import read_stream, read_table
from sentimill.streaming import serving
from sentimill.streaming.runner import run_stream
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.tables import (
    MODELS,
    at,
    make_prediction,
    request,
    review,
    write_tables,
)
from tests.support.work import recorded_work

LAYOUTS = ["one file", "flat", "partitioned"]


def write_with_layout(folder, name, rows, layout, partition_col=None):
    """Write a table as a single file, a flat directory, or partitioned by ``partition_col``."""
    staging_dir = write_tables(folder.with_name("staged"), **{name: rows})
    table = pq.read_table(f"{staging_dir}/{name}.parquet")
    target = folder / f"{name}.parquet"
    folder.mkdir(exist_ok=True)
    if layout == "one file":
        pq.write_table(table, target)
    else:
        pq.write_to_dataset(
            table, target, [partition_col] if layout == "partitioned" else None
        )


def read_new_stream_rows(spark, folder, name, *columns):
    """Stream the table and return the rows added since the last checkpoint."""
    rows = []
    stream_df = read_stream(spark, folder, name, 100).select(*columns)
    run_stream(
        stream_df,
        lambda batch_df, _: rows.extend(collect_rows(batch_df)),
        Location(spark, str(folder)),
        "test",
    )
    return rows


def call(call_id, *texts, **fields):
    body = json.dumps({"reviews": [{"review_text": text} for text in texts]})
    return {"call_id": call_id, "sent_at": at(), "body_json": body} | fields


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "job",
    [
        scoring.score_reviews_batch,
        scoring.score_batch_calls,
        serving.score_reviews_stream,
        serving.promote_model_and_resume,
    ],
)
def test_scoring_preserves_existing_log_rows(spark, data, job, layout):
    history = [make_prediction(log_id, traffic_batch="old") for log_id in (4, 70)]
    write_with_layout(data, "prediction_log", history, layout, "traffic_batch")
    new_inputs = {
        "score_requests": [request(1, traffic_batch="new")],
        "batch_calls": [call(1, "good", traffic_batch="new")],
    }
    write_tables(data, **new_inputs, **MODELS)
    columns = ("log_id", "traffic_batch")
    existing = [(4, "old"), (70, "old")]
    assert_same_rows(
        read_new_stream_rows(spark, data, "prediction_log", *columns), existing
    )

    assert job(spark, data, data).count() == 1
    assert_same_rows(
        read_table(spark, data, "prediction_log")[columns], [*existing, (71, "new")]
    )
    assert read_new_stream_rows(spark, data, "prediction_log", *columns) == [
        (71, "new")
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_ingestion_preserves_existing_reviews(spark, data, tmp_path, layout):
    write_with_layout(
        data,
        "raw_reviews",
        [review(1), review(2, data_version=3)],
        layout,
        "data_version",
    )
    csv_file = tmp_path / "delivery.csv"
    csv_file.write_text("review_id,title,review_text,sentiment\nnew,t,b,0\n")
    ingestion.load_review_delivery(spark, data, csv_path=str(csv_file), data_version=4)
    with pytest.raises(ConfigurationError, match="already"):
        ingestion.load_review_delivery(
            spark, data, csv_path=str(csv_file), data_version=3
        )

    columns = ("data_version", "review_id")
    expected = [(1, "r1"), (3, "r2"), (4, "new")]
    assert_same_rows(read_table(spark, data, "raw_reviews")[columns], expected)
    assert_same_rows(
        read_new_stream_rows(spark, data, "raw_reviews", *columns), expected
    )
    assert validation.validate_reviews(spark, data).first().n_rows == 3


def test_models_and_runs_can_be_added_to_single_file_tables(spark, data):
    for name, rows in (MODELS | {"run_records": [{"run_id": "old"}]}).items():
        write_with_layout(data, name, rows, "one file")
    registry = ModelRegistry(spark, data)
    registry.save({"deployed": registry.load("candidate")})
    append_sweep(registry.folder, [RunRecord({"C": 1}, {}, {}, "new")])

    assert_same_rows(
        registry.inventory()["model_name", "n_terms"],
        [("candidate", 4), ("deployed", 4)],
    )
    assert_same_rows(
        read_table(spark, data, "run_records")[["run_id"]], [("new",), ("old",)]
    )


@pytest.mark.parametrize("layout", [*LAYOUTS, "copied"])
def test_requests_and_calls_continue_log_id_sequence_in_sent_at_order(
    spark, data, out, many_partitions, layout
):
    history = [make_prediction(9, latency_ms=-1.0, model_version="old")]
    write_with_layout(data, "prediction_log", history, layout, "sentiment")
    requests = [
        request(2),
        request(1, "good", sent_at=at(40)),
        request(3, ""),
        request(2),
        request(7, sent_at=at(-1)),
    ]
    calls = [call(2, "bad", "good"), call(5, "fine", "")]
    write_tables(data, score_requests=requests, batch_calls=calls, **MODELS)
    out = out if layout == "copied" else data
    for _ in range(2):
        result_df = scoring.extend_prediction_log(spark, data, out)

    assert_same_rows(
        result_df[
            "log_id",
            "origin",
            "source_id",
            "review_no",
            "positive_probability",
            "latency_valid",
        ],
        [
            (9, "history", None, None, 0.1, False),
            (10, "request", 7, 1, 0.8585, True),
            (11, "call", 2, 1, 0.1192, True),
            (12, "call", 2, 2, 0.8808, True),
            (13, "request", 2, 1, 0.8585, True),
            (14, "request", 1, 1, 0.8808, True),
        ],
    )
    assert read_table(spark, data, "prediction_log").count() == (
        1 if layout == "copied" else 6
    )
    latency_stats = (
        latency_percentiles(spark, out).where("model_version = '1.0'").first()
    )
    assert latency_stats.n_rows == 5 and latency_stats.median_ms > 0
    (response,) = spark.read.parquet(str(out / "call_responses")).collect()
    assert (
        response.total_latency_ms
        == sum(result.latency_ms for result in response.results)
        > 0
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_log_ids_stay_contiguous_after_interrupted_append(
    spark, data, out, monkeypatch, after_writing
):
    def fail_append(*args, original_append=StoredTable.append):
        if after_writing:
            original_append(*args)
        raise RuntimeError("crashed")

    write_tables(data, score_requests=[request(1), request(2, sent_at=at(1))], **MODELS)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crashed"):
        patch.setattr(StoredTable, "append", fail_append)
        scoring.score_reviews_batch(spark, data, out)
    scoring.score_reviews_batch(
        spark, write_tables(data, score_requests=[request(3)]), out
    )

    (out / "prediction_log.state" / "ids.json").unlink()
    scoring.score_reviews_batch(
        spark, write_tables(data, score_requests=[request(4)]), out
    )
    assert_same_rows(
        read_table(spark, out, "prediction_log")[["log_id"]], [(1,), (2,), (3,), (4,)]
    )


@pytest.mark.parametrize(
    "job", [scoring.score_reviews_batch, scoring.score_batch_calls]
)
def test_append_shuffles_text_at_most_twice_and_scans_only_affected_dates(
    spark, data, out, configure, job
):
    def write_and_score(folder, ids, texts, day):
        rows = list(zip(ids, texts))
        for shard in range(spark.sparkContext.defaultParallelism):
            shard_rows = rows[shard :: spark.sparkContext.defaultParallelism]
            write_tables(
                data / folder,
                score_requests=[request(*row, sent_at=at(day)) for row in shard_rows],
                batch_calls=[call(*row, sent_at=at(day)) for row in shard_rows],
            )
        job(spark, write_tables(data / folder, **MODELS), out)

    write_and_score("long ago", range(3_000), ["good"] * 3_000, day=0)
    write_and_score("today", [3_000], ["good"], day=9)
    # Use incompressible noise that yields no tokens, so each text shuffle shows up in the metrics.
    rng, noise_chars = random.Random(1), string.digits + "!#$%()*+,-./:;=?@"
    texts = ["good " + "".join(rng.choices(noise_chars, k=4_000)) for _ in range(200)]
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with recorded_work(spark) as tracker:
        write_and_score("now", range(4_000, 4_200), texts, day=9)

    assert 1 < tracker.shuffled_bytes() / sum(map(len, texts)) < 2.6
    assert 0 < tracker.rows_scanned("prediction_log") < 1_000
