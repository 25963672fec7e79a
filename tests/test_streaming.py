"""Streams give the same result whatever the arrival order, and wherever they stop or fail."""

import json
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sentimill.plans.scoring import score_reviews_batch
from sentimill.sources.location import Location
from sentimill.sources.model_registry import ModelRegistry
from sentimill.sources.prediction_log import PredictionLog
from sentimill.sources.tables import read_table
from sentimill.streaming import live_accuracy, monitoring, reviews, serving
from sentimill.streaming.keyed_table import KeyedTable
from tests.support.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.odd_rows import EDGE_CASE_TABLES
from tests.support.restated import get_reference_sql
from tests.support.tables import (
    CUTOVER,
    MODELS,
    at,
    make_audit_label,
    make_prediction,
    request,
    review,
    write_tables,
)
from tests.support.work import recorded_work

# Each stream with the tables it reads and the method through which it commits a batch.
STREAMS = [
    (reviews.stream_validate_reviews, ["raw_reviews"], (KeyedTable, "merge")),
    (reviews.stream_feature_upserts, ["raw_reviews"], (KeyedTable, "merge")),
    (monitoring.stream_traffic_batch_stats, ["prediction_log"], (KeyedTable, "merge")),
    (monitoring.stream_hourly_alerts, ["prediction_log"], (KeyedTable, "merge")),
    (monitoring.stream_unseen_words, ["score_requests"], (KeyedTable, "merge")),
    (
        live_accuracy.stream_live_accuracy,
        ["prediction_log", "audit_labels"],
        (KeyedTable, "merge"),
    ),
    (
        serving.score_reviews_stream,
        ["score_requests"],
        (PredictionLog, "score_and_append"),
    ),
    (
        serving.promote_model_and_resume,
        ["score_requests"],
        (PredictionLog, "score_and_append"),
    ),
]


def inject_failure(patch, owner, method, after_writing):
    original = getattr(owner, method)

    def crash(*arguments):
        if after_writing:
            original(*arguments)
        raise RuntimeError("crashed")

    patch.setattr(owner, method, crash)


@pytest.mark.parametrize(
    ("job", "tables", "commit"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_shuffled_arrivals_with_stops_and_crashes(
    spark, data, out, monkeypatch, job, tables, commit
):
    generator = random.Random(6)
    rows = {
        name: generator.sample(EDGE_CASE_TABLES[name], len(EDGE_CASE_TABLES[name]))
        for name in tables
    }

    def deliver(part):
        write_tables(data, **{name: rows[name][part::4] for name in tables})

    write_tables(data, **MODELS)
    deliver(0)
    job(spark, data, out)
    for part, after_writing in ((1, False), (2, True)):
        deliver(part)
        with monkeypatch.context() as patch:
            inject_failure(patch, *commit, after_writing)
            with pytest.raises(StreamingQueryException, match="crashed"):
                job(spark, data, out)
    deliver(3)

    assert_matches_sql(
        job(spark, data, out, files_per_batch=1), get_reference_sql(job), data
    )
    assert_matches_sql(job(spark, data, out), get_reference_sql(job), data)


def test_a_polling_stream_follows_a_log_that_was_empty_at_its_start(spark, data, out):
    score_reviews_batch(spark, write_tables(data, score_requests=[], **MODELS), out)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            monitoring.stream_traffic_batch_stats, spark, out, out, poll_seconds=1
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for request_id in (1, 2):
                write_tables(
                    data, score_requests=[request(request_id, traffic_batch="feed")]
                )
                score_reviews_batch(spark, data, out)
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_rows(job.result().select("traffic_batch", "requests")) == [
        ("feed", 2)
    ]


def test_validated_and_quarantined_arrivals_make_up_the_input(
    spark, data, out, monkeypatch
):
    rows = EDGE_CASE_TABLES["raw_reviews"]
    write_tables(data, raw_reviews=rows[::2])
    with monkeypatch.context() as patch:
        inject_failure(patch, KeyedTable, "merge", after_writing=True)
        with pytest.raises(StreamingQueryException):
            reviews.stream_validate_reviews(spark, data, out)
    write_tables(data, raw_reviews=rows[1::2])
    reviews.stream_validate_reviews(spark, data, out)

    valid = spark.read.parquet(str(out / "validated_arrivals")).select("row_no")
    invalid = spark.read.parquet(str(out / "quarantined_arrivals")).where(
        "reasons <> ''"
    )
    assert_same_rows(
        valid.union(invalid.select("row_no")), [(row["row_no"],) for row in rows]
    )


def test_labels_may_come_before_their_prediction_or_long_after(spark, data, out):
    arrivals = [
        ([], [make_audit_label(1, "negative", at(7))]),
        ([make_prediction(2, logged_at=at(400))], []),
        ([make_prediction(1)], []),
        (
            [],
            [
                make_audit_label(1, "negative", at(7)),
                make_audit_label(1, "positive", at(0)),
            ],
        ),
    ]
    for log, labels in arrivals:
        write_tables(data, prediction_log=log, audit_labels=labels)
        result = live_accuracy.stream_live_accuracy(spark, data, out)
    assert collect_rows(result) == [(at().date(), "1.0", 1, 2, 1, 0.5)]


def test_batch_scoring_stream_scoring_and_monitoring_share_one_log(spark, data, out):
    first = request(1, traffic_batch="feed")
    second = request(3, traffic_batch="feed")
    write_tables(data, score_requests=[first, request(2, None)], **MODELS)
    score_reviews_batch(spark, data, out)
    write_tables(data, score_requests=[second])

    assert_same_rows(
        serving.score_reviews_stream(spark, data, out)[["request_id"]], [(1,), (3,)]
    )
    assert spark.read.parquet(str(out / "refused_requests")).count() == 1
    assert monitoring.stream_traffic_batch_stats(spark, out, out).first().requests == 2


def test_a_promotion_in_place_is_recorded_and_keeps_the_old_model(
    spark, odd_data, data
):
    source = ModelRegistry(spark, odd_data)
    registry = ModelRegistry(spark, data)
    registry.save({name: source.load(name) for name in ("deployed", "candidate")})
    write_tables(data, score_requests=[request(1), request(2, sent_at=CUTOVER)])
    serving.promote_model_and_resume(spark, data, data, justification="Better on pairs")
    write_tables(data, score_requests=[request(3), request(4, sent_at=at(50))])
    result = (
        serving.promote_model_and_resume(spark, data, data)
        .orderBy("request_id")
        .collect()
    )

    assert [row.model_name for row in result] == ["deployed", "candidate"] * 2
    old, new, late, later = (row.positive_probability for row in result)
    assert old == late != new == later
    versions = (
        read_table(spark, data, "prediction_log").groupBy("model_version").count()
    )
    assert_same_rows(versions, [("1.0", 2), ("bb", 2)])

    (record,) = (data / "promotions").glob("[0-9]*.json")
    decision = json.loads(record.read_text())
    assert (decision["justification"], decision["promoted_version"]) == (
        "Better on pairs",
        "bb",
    )
    assert registry.version("deployed") == "bb"
    assert registry.version(decision["replaced_kept_as"]) == "1.0"


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def count_rows_per_file(folder):
    """The number of rows in each Parquet file below a folder."""
    return {file: pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")}


def count_rows_written(folder, before):
    return sum(
        n_rows
        for file, n_rows in count_rows_per_file(folder).items()
        if file not in before
    )


@pytest.mark.parametrize("n_buckets", [1, 3])
def test_a_keyed_table_applies_each_batch_once_and_frees_old_versions(
    spark, out, n_buckets
):
    table = KeyedTable(
        Location(spark, str(out)), "id bigint, n bigint", ["id"], add_up, n_buckets
    )
    assert table.read().isEmpty()
    for batch_id in range(8):
        for _ in range(2):
            table.merge(spark.range(batch_id + 1).withColumn("n", col("id")), batch_id)
        expected = [(key, key * (batch_id + 1 - key)) for key in range(batch_id + 1)]
        assert_same_rows(table.read(), expected)
    assert len(list(out.iterdir())) <= 2 * n_buckets


def test_a_keyed_table_rewrites_old_rows_only_once_changes_have_piled_up(spark, out):
    table = KeyedTable(
        Location(spark, str(out)), "id bigint, n bigint", ["id"], add_up, 2
    )
    expected, written = Counter(), []
    for batch_id, keys in enumerate(
        [range(5_000), range(9), range(4_990, 5_005), range(2_000)]
    ):
        before = count_rows_per_file(out)
        table.merge(
            spark.range(keys.start, keys.stop).selectExpr("id", "1L AS n"), batch_id
        )
        written.append(count_rows_written(out, before))
        expected.update(keys)
        assert_same_rows(table.read(), expected.items())
    assert written[0] == 5_000 and max(written[1:3]) <= 24 and written[3] == 5_005


def make_unique_word(number):
    """A different word for every number."""
    return "word" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (
            reviews.stream_feature_upserts,
            "raw_reviews",
            lambda n: review(n, review_id=f"r{n % 5_001}"),
        ),
        (
            monitoring.stream_unseen_words,
            "score_requests",
            lambda n: request(n, make_unique_word(n % 5_001)),
        ),
    ],
    ids=["features", "unseen words"],
)
def test_a_small_batch_leaves_a_long_history_alone(spark, data, out, job, table, row):
    job(
        spark,
        write_tables(data, **{table: list(map(row, range(5_000)))}, **MODELS),
        out,
    )
    before = count_rows_per_file(out)
    with recorded_work(spark) as work:
        result = job(
            spark, write_tables(data, **{table: [row(5_000), row(5_001)]}), out
        )
    assert count_rows_written(out, before) == 2 and work.rows_read() < 200
    assert result.count() == 5_001


def test_scattered_late_labels_read_little_of_a_long_history(spark, data, out):
    n_rows = 400_000
    log = spark.range(n_rows).withColumnsRenamed({"id": "log_id"})
    constants = {"logged_at": at(), "sentiment": "negative", "model_version": "1.0"}
    log.withColumns(
        {name: lit(value) for name, value in constants.items()}
    ).write.parquet(str(data / "prediction_log.parquet"))
    live_accuracy.stream_live_accuracy(spark, write_tables(data, audit_labels=[]), out)

    write_tables(
        data,
        audit_labels=[
            make_audit_label(3, "negative"),
            make_audit_label(n_rows - 3, "positive"),
        ],
    )
    with recorded_work(spark) as work:
        result = live_accuracy.stream_live_accuracy(spark, data, out)
    assert work.rows_read() < n_rows / 4
    assert collect_rows(result) == [(at().date(), "1.0", 2, 2, 1, 0.5)]
