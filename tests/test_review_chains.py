"""End-to-end tests of the training pipelines for uploaded, cleaned and streamed reviews."""

import json

import numpy as np
import pytest

from sentimill.plans import features, lifecycle, training, validation
from sentimill.sources.model_registry import ModelRegistry
from sentimill.sources.sinks import read_published
from sentimill.sources.tables import read_table
from sentimill.streaming import reviews
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.tables import at, golden, make_prediction, review, write_tables
from tests.test_appending import LAYOUTS, write_with_layout
from tests.test_training import assert_minimises_objective


def make_upload(upload_id, *records):
    text = "\n".join(["review_id,title,review_text,sentiment", *records])
    return {
        "upload_id": upload_id,
        "file_name": "f.csv",
        "uploaded_at": at(),
        "file_text": text,
    }


def test_train_from_uploads_deploys_model_and_reports_outcome_per_record(
    spark, data, out
):
    initial_uploads = [
        make_upload(5, "a,,bad lamp,0", ",,no id,1", "b,,123,1"),
        make_upload(6, 'c,,"cut off'),
    ]
    result_df = lifecycle.train_from_uploads(
        spark, write_tables(data, review_uploads=initial_uploads), out
    )
    assert_same_rows(
        result_df.drop("row_no"),
        [
            (5, 1, "featured", 2, None, None, None),
            (5, 2, "quarantined", None, None, None, None),
            (5, 3, "no_words", None, None, None, None),
        ],
    )
    initial_dtypes = result_df.dtypes
    row_numbers = collect_rows(result_df["record_no", "row_no"])

    write_tables(
        data,
        review_uploads=[
            make_upload(2, *["d,,bad lamp,0"] * 4, *["e,Good,lamp,1.0"] * 5)
        ],
    )
    result_df = lifecycle.train_from_uploads(spark, data, out)
    assert result_df.dtypes == initial_dtypes
    assert_same_rows(
        result_df.where("upload_id = 5")["record_no", "row_no"], row_numbers
    )
    featurized_df = result_df.where("outcome = 'featured'")
    split_counts_df = featurized_df.groupBy(
        "run_name", "split_name", featurized_df["positive_probability"] > 0.5
    ).count()
    lineage = ModelRegistry(spark, out).lineage("deployed")
    sizes = [("test", 1), ("train", 4)]
    assert_same_rows(
        split_counts_df,
        [
            (lineage["run_name"], split, pred, n)
            for split, n in sizes
            for pred in (False, True)
        ],
    )
    assert lineage["trained_on"].startswith(str(out / "review_features"))
    version_counts_df = (
        read_table(spark, out, "raw_reviews").groupBy("data_version").count()
    )
    assert_same_rows(version_counts_df, [(1, 3), (2, 9)])

    profile = (out / "reports" / "profile" / "summary.txt").read_text()
    assert "10 columns" in profile and "1: 7 (58.33%)" in profile


def test_cleaning_keeps_latest_valid_row_and_feeds_feature_store(spark, data):
    rows = [
        review(1, review_id="a", data_version=2, sentiment="1.0", title=None),
        review(2, review_id="a"),
        review(3, review_id="a", data_version=3, sentiment="yes"),
        review(4, review_id="A"),
    ]
    write_tables(data, raw_reviews=rows)
    for _ in range(2):
        summary_df = validation.clean_and_revalidate_reviews(spark, data, data)
    assert_same_rows(
        summary_df,
        [
            ("before", 0, 0, 4, 1, 1, 2, 0, 0, 0, 3, False, "FAILED", True),
            ("after", 1, 1, 2, 0, 1, 0, 0, 0, 0, 2, False, "PASSED", True),
        ],
    )
    cleaned_df = read_published(spark, data / "cleaned_reviews")
    assert_same_rows(cleaned_df, [tuple(rows[index].values()) for index in (0, 3)])
    assert len(list((data / "cleaned_reviews").iterdir())) == 2
    removed_df = read_published(spark, data / "removed_reviews")
    assert_same_rows(
        removed_df["row_no", "reasons"], [(2, "superseded"), (3, "label_invalid")]
    )
    features_df = features.build_feature_store(
        spark, data, data, source="cleaned_reviews"
    )
    assert_same_rows(features_df["row_no", "sentiment"], [(1, 1), (4, 0)])


def test_candidate_is_trained_on_snapshot_of_streamed_reviews(spark, data, out):
    def make_version(row_no, review_id, text, label, **fields):
        return review(
            row_no,
            review_id=review_id,
            title="",
            review_text=text,
            sentiment=label,
            **fields
        )

    write_tables(
        data, raw_reviews=[make_version(1, "a", "bad lamp", "0", data_version=2)]
    )
    assert reviews.train_from_review_stream(spark, data, out).isEmpty()
    updates = [
        make_version(2, "a", "an older version", "1"),
        make_version(3, "a", "a newer but invalid one", "?", data_version=3),
        make_version(4, "b", "good lamp", "1"),
        make_version(5, "c", "good good", "1.0"),
        make_version(6, "d", "bad", "0"),
        make_version(7, "d", "123", "0"),
    ]
    result_df = reviews.train_from_review_stream(
        spark, write_tables(data, raw_reviews=updates), out
    )

    idf = dict.fromkeys(["good", "lamp"], 1 + np.log(4 / 3))
    expected = [
        *((term, 3, 2, value) for term, value in idf.items()),
        ("(intercept)", 3, None, None),
    ]
    assert_same_rows(result_df.drop("coef"), expected)
    documents = [["bad", "lamp"], ["good", "lamp"], ["good", "good"]]
    assert_minimises_objective(
        dict(collect_rows(result_df["term", "coef"])),
        documents,
        np.array([0, 1, 1]),
        idf,
    )
    quarantined_df = spark.read.parquet(str(out / "quarantined_versions"))
    assert collect_rows(quarantined_df["row_no", "reasons"]) == [(3, "label_invalid")]

    lineage = ModelRegistry(spark, out).lineage("candidate")
    assert lineage["stopped_by"] == "convergence"
    reviews.train_from_review_stream(
        spark, write_tables(data, raw_reviews=[review(8)]), out
    )
    assert_same_rows(
        spark.read.parquet(lineage["trained_on"])[["feature_id"]], [(1,), (4,), (5,)]
    )


def test_training_jobs_can_read_streamed_features(spark, data, out):
    write_tables(data, raw_reviews=[review(1), review(2), review(3, sentiment="1")])
    reviews.stream_feature_upserts(spark, data, out)
    reviews.snapshot_live_features(spark, out)
    weights_df = training.balanced_class_weights(spark, out)
    assert_same_rows(weights_df, [(1, 0, 2, 0.75), (2, 0, 2, 0.75), (3, 1, 1, 1.5)])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_lifecycle_appends_to_existing_log_and_reports_latency(
    spark, odd_data, data, layout
):
    write_with_layout(
        data,
        "prediction_log",
        [make_prediction(7, model_version="old")],
        layout,
        "sentiment",
    )
    write_tables(
        data, raw_reviews=[review(1)], golden_reviews=[golden(1, "good", "positive")]
    )
    ModelRegistry(spark, data).save(
        {"deployed": ModelRegistry(spark, odd_data).load("deployed")}
    )
    for stage in ("features", "score", "drift"):
        lifecycle.run_review_lifecycle(spark, data, data, stage=stage)

    latency_df = read_published(spark, data / "reports" / "drift" / "latency").where(
        "p95_ms > 0"
    )
    assert_same_rows(
        latency_df["model_version", "n_rows"], [("old", 1), ("1.0", 1), (None, 2)]
    )
    assert (
        json.loads((data / "prediction_log.state" / "ids.json").read_text())["last_id"]
        == 8
    )
