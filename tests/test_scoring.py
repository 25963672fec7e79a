"""Tests for batch scoring, the prediction log and the model registry."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from sentimill.errors import MissingInputError
from sentimill.plans import model_analysis, scoring
from sentimill.plans.features import training_serving_skew_audit
from sentimill.plans.log_reports import log_output_rule_check, tail_prediction_log
from sentimill.plans.tracking import load_model_lineage
from sentimill.sources.model_registry import ModelRegistry
from sentimill.sources.sinks import read_published
from sentimill.sources.tables import read_table
from tests.support import brute_force
from tests.support.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.restated import get_reference_sql
from tests.support.tables import (
    MODELS,
    at,
    load_deployed_terms,
    golden,
    load_rows,
    make_prediction,
    request,
    make_stored_model,
    write_tables,
)

VALID_REVIEW_JSON = '{"review_text": "good"}'

# Synthetic invalid request bodies, each paired with its expected rejection reason.
INVALID_BODIES = [
    (None, "not_a_json_object"),
    (f'{{"reviews": [{VALID_REVIEW_JSON}]', "not_a_json_object"),
    (f'{{"reviews": [{VALID_REVIEW_JSON}]}}]', "not_a_json_object"),
    (f'{{"reviews": [{VALID_REVIEW_JSON}]}}, {{}}', "not_a_json_object"),
    (f"{{'reviews': [{VALID_REVIEW_JSON}]}}", "not_a_json_object"),
    (f'[{{"reviews": [{VALID_REVIEW_JSON}]}}]', "not_a_json_object"),
    (f'{{"reviews": {VALID_REVIEW_JSON}}}', "wrong_shape"),
    (f'{{"reviews": [{VALID_REVIEW_JSON}, "text"]}}', "wrong_shape"),
    ('{"reviews": []}', "no_reviews"),
    (VALID_REVIEW_JSON, "no_reviews"),
    (f'{{"reviews": [{", ".join([VALID_REVIEW_JSON] * 101)}]}}', "too_many_reviews"),
    (f'{{"reviews": [{VALID_REVIEW_JSON}, null]}}', "review 2: text_missing"),
    ('{"reviews": [{"title": "good", "review_text": 5}]}', "review 1: text_missing"),
    (
        '{"reviews": [{"title": null, "review_text": "good"}]}',
        "review 1: title_not_text",
    ),
    (
        '{"reviews": [{"title": true, "review_text": "good"}]}',
        "review 1: title_not_text",
    ),
    ('{"reviews": [{"title": "good", "review_text": " \\n"}]}', "review 1: text_blank"),
    ('{"reviews": [{"review_text": "123"}]}', "review 1: no_usable_words"),
]
VALID_BODIES = [
    f'{{"reviews": [{", ".join([VALID_REVIEW_JSON] * 100)}]}}',
    ' {"extra": [1], "reviews": [{"title": "b\\u0061d", "review_text": "123", "stars": 1}]}\n',
]


def make_calls(bodies):
    return [
        {
            "call_id": call_id,
            "sent_at": at(call_id),
            "traffic_batch": "feed",
            "body_json": body,
        }
        for call_id, body in enumerate(bodies)
    ]


def parse_reviews(body):
    """Return (title, text) for each review in a request body, or an empty list if it is invalid."""
    try:
        entries = json.loads(body)["reviews"]
        reviews = [(entry.get("title", ""), entry["review_text"]) for entry in entries]
    except (TypeError, ValueError, KeyError, AttributeError):
        return []
    matches_schema = len(reviews) <= 100 and all(
        isinstance(field, str) for row in reviews for field in row
    )
    return (
        reviews
        if matches_schema and all(brute_force.is_valid_review(*row) for row in reviews)
        else []
    )


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def test_batch_calls_match_brute_force(spark, large_data, data):
    model_tables = {
        name: load_rows(large_data, name) for name in ("model_store", "model_terms")
    }
    calls = load_rows(large_data, "batch_calls")
    calls += make_calls([*VALID_BODIES, *(body for body, _ in INVALID_BODIES)])
    write_tables(data, batch_calls=calls, **model_tables)

    terms = load_deployed_terms(data)
    (model_row,) = [
        row for row in model_tables["model_store"] if row["model_name"] == "deployed"
    ]
    idf = {row["term"]: row["idf"] for row in terms}
    coef = np.array([row["coef"] for row in terms])
    expected = []
    for call in calls:
        documents = [
            brute_force.tokenize_review(*review)
            for review in parse_reviews(call["body_json"])
        ]
        matrix = brute_force.design_matrix(documents, idf)
        scores = brute_force.predict_probabilities(
            matrix, coef, model_row["intercept"]
        ).tolist()
        for review_no, p in enumerate(scores, 1):
            sentiment = "positive" if p > 0.5 else "negative"
            key = call["call_id"], review_no
            expected.append((*key, call["traffic_batch"], sentiment, p, len(scores)))
    assert_same_rows(scoring.score_batch_calls(spark, data), expected)


def test_each_call_is_scored_or_rejected_exactly_once(spark, data, out):
    bodies = [*(body for body, _ in INVALID_BODIES), *VALID_BODIES]
    write_tables(data, batch_calls=make_calls(bodies), **MODELS)
    for _ in range(2):
        assert scoring.score_batch_calls(spark, data, out).count() == 101

    rejected_df = spark.read.parquet(str(out / "refused_calls"))
    assert_same_rows(rejected_df.select("body_json", "reasons"), INVALID_BODIES)
    responses_df = spark.read.parquet(str(out / "call_responses")).select(
        "results.review_no"
    )
    assert_same_rows(responses_df, [(list(range(1, 101)),), ([1],)])
    batch_counts_df = (
        read_table(spark, out, "prediction_log").groupBy("traffic_batch").count()
    )
    assert collect_rows(batch_counts_df) == [("feed", 101)]


def test_empty_calls_table_returns_no_rows(spark, empty_data):
    assert scoring.score_batch_calls(spark, empty_data).isEmpty()


def test_reruns_log_only_new_requests_with_increasing_ids(spark, data, out):
    write_tables(
        data, score_requests=[request(5), request(5), request(6, "")], **MODELS
    )
    scoring.score_reviews_batch(spark, data, out)
    write_tables(
        data,
        score_requests=[request(5), request(1, "bad", title="Late", sent_at=at(-3))],
    )
    for _ in range(2):
        result_df = scoring.score_reviews_batch(spark, data, out)

    assert_same_rows(result_df.select("request_id"), [(1,), (5,)])
    assert_same_rows(
        tail_prediction_log(spark, out)["line_no", "title"], [(1, None), (2, "Late")]
    )
    rejected_df = spark.read.parquet(str(out / "refused_requests"))
    assert collect_rows(rejected_df.select("request_id", "reasons")) == [
        (6, "text_blank")
    ]


def test_call_and_request_with_same_id_are_both_logged(spark, data, out):
    write_tables(
        data,
        score_requests=[request(0)],
        batch_calls=make_calls(VALID_BODIES[1:]),
        **MODELS,
    )
    scoring.score_reviews_batch(spark, data, out)
    scoring.score_batch_calls(spark, data, out)
    assert (
        read_table(spark, out, "prediction_log").select("log_id").distinct().count()
        == 2
    )


def test_prediction_log_is_rounded_and_passes_audits(spark, odd_data, out):
    scores_df = scoring.score_reviews_batch(spark, odd_data, out)
    log_df = read_table(spark, out, "prediction_log")
    numeric_cols = ("positive_probability", "confidence", "oov_rate")
    rounded_df = scores_df.select(*[F.round(name, 4) for name in numeric_cols])
    assert_same_rows(log_df.select(*numeric_cols), collect_rows(rounded_df))
    assert set(collect_rows(log_df.select("model_version", isnull("logged_at")))) == {
        ("1.0", False)
    }
    assert log_output_rule_check(spark, out).where("violations > 0").isEmpty()
    assert training_serving_skew_audit(spark, out).first().skewed_rows == 0


def test_each_request_is_either_accepted_or_rejected(spark, odd_data, out):
    rejected_df = scoring.request_quarantine(spark, odd_data, out)
    accepted_df = read_published(spark, out / "request_check" / "accepted")
    all_ids_df = (
        read_table(spark, odd_data, "score_requests").select("request_id").distinct()
    )
    assert_same_rows(
        accepted_df[["request_id"]].union(rejected_df[["request_id"]]),
        collect_rows(all_ids_df),
    )
    assert accepted_df.where("title IS NULL").isEmpty()


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"model_store": []}, "no model 'deployed'"),
        ({"model_terms": []}, "no vocabulary"),
        ({"model_store": [make_stored_model("deployed", None)]}, "no readable lineage"),
        (
            {"model_store": [make_stored_model("deployed", '{"run_id"')]},
            "no readable lineage",
        ),
    ],
)
def test_incomplete_model_is_not_served(spark, data, changes, message):
    write_tables(data, score_requests=[request(1)], **MODELS | changes)
    with pytest.raises(MissingInputError, match=message):
        scoring.score_reviews_batch(spark, data)


def test_model_name_resolves_to_latest_save_without_affecting_loaded_model(
    spark, odd_data, out
):
    source_registry = ModelRegistry(spark, odd_data)
    registry = ModelRegistry(spark, out)
    old_model = source_registry.load("deployed")
    new_model = source_registry.load("candidate")
    registry.save({"deployed": old_model})
    loaded_model = registry.load("deployed")
    registry.save({"deployed": new_model})

    latest_model = registry.load("deployed")
    assert (latest_model.version, latest_model.intercept) == ("bb", -0.25)
    assert latest_model.frozen_at == new_model.frozen_at
    assert_same_rows(
        latest_model.vocabulary.terms, collect_rows(new_model.vocabulary.terms)
    )
    assert_same_rows(
        loaded_model.vocabulary.terms, collect_rows(old_model.vocabulary.terms)
    )
    lineage_df = load_model_lineage(spark, write_tables(out, prediction_log=[]))
    assert collect_rows(lineage_df["model_name", "served_version", "n_terms"]) == [
        ("deployed", "bb", 4)
    ]


def test_each_golden_case_is_written_with_its_outcome(spark, data, out):
    cases = [(1, "good", "positive"), (2, "good", "negative"), (3, "", "negative")]
    write_tables(data, golden_reviews=[golden(*case) for case in cases], **MODELS)
    model_analysis.evaluate_golden_set(spark, data, out)
    report_dir = out / "reports" / "golden"
    assert_same_rows(
        read_published(spark, report_dir / "cases")[
            "expected_sentiment", "predicted_sentiment"
        ],
        [("positive", "positive"), ("negative", "positive"), ("negative", None)],
    )
    summary = json.loads((report_dir / "summary.json").read_text())
    assert (summary["model_version"], summary["vocab_size"], summary["passed"]) == (
        "1.0",
        5,
        1,
    )


def test_rescoring_resumes_and_reprocesses_individual_day_partitions(
    spark, data, out, monkeypatch
):
    job = model_analysis.rescore_prediction_log
    table_path = out / "rescored_log"
    log_rows = [make_prediction(day, logged_at=at(day)) for day in range(3)]
    write_tables(data, prediction_log=log_rows, **MODELS)

    def run_and_get_written_days(**options):
        files_before = list_parquet_files(table_path)
        assert_matches_sql(
            job(spark, data, out, **options), get_reference_sql(job), data
        )
        return sorted(
            file.parent.name[-2:]
            for file in list_parquet_files(table_path) - files_before
        )

    def fail_after_first_day(df, model, original_rescore=model_analysis._rescore):
        if table_path.exists():
            raise RuntimeError("stopped")
        return original_rescore(df, model)

    with monkeypatch.context() as patch:
        patch.setattr(model_analysis, "_rescore", fail_after_first_day)
        with pytest.raises(RuntimeError, match="stopped"):
            job(spark, data, out, rows_per_commit=1)

    assert run_and_get_written_days() == ["02", "03"]
    assert run_and_get_written_days() == []
    assert run_and_get_written_days(redo_day="2025-03-02") == ["02"]
    write_tables(data, prediction_log=[make_prediction(9, logged_at=at(0))])
    assert run_and_get_written_days() == ["01"]
