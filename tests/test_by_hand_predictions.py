"""Test metrics, log reports and model metadata against hand-computed results."""

import json
from math import exp, nan, sqrt

import pytest

from sentimill.plans import (
    drift,
    evaluation,
    language,
    log_reports,
    model_analysis,
    scoring,
    tracking,
)
from sentimill.streaming import monitoring
from tests.support.comparison import assert_same_rows
from tests.support.tables import (
    MODELS,
    at,
    make_audit_label,
    feature,
    golden,
    make_prediction,
    request,
    make_stored_model,
    write_tables,
)


def sigmoid(score):
    return 1 / (1 + exp(-score))


@pytest.fixture(scope="module")
def audited(tmp_path_factory):
    """Version 1.0 has positives at 0.9, 0.55 and 0.2, and negatives at 0.55 and 0.1."""
    predictions = [
        make_prediction(1, 0.9, review_text="good"),
        make_prediction(2, 0.55, review_text="bad bad"),
        make_prediction(3, 0.2, review_text="good", oov_rate=0.36),
        make_prediction(4, 0.55, review_text="not good"),
        make_prediction(5, 0.1, review_text="bad", oov_rate=0.35),
        make_prediction(
            6, 1.5, review_text="123", model_version="2.0", sentiment="Positive"
        ),
        make_prediction(7, 0.9),
    ]
    labels = [
        *(make_audit_label(log_id, "positive") for log_id in (1, 1, 2, 4, 404)),
        *(make_audit_label(log_id, "negative") for log_id in (3, 4, 5, 6)),
        make_audit_label(3, "positive", at(2)),
        make_audit_label(3, "unsure", at(3)),
        make_audit_label(7, "Positive"),
    ]
    data_dir = tmp_path_factory.mktemp("audited")
    return write_tables(
        data_dir, prediction_log=predictions, audit_labels=labels, **MODELS
    )


def test_classification_metrics(spark, audited):
    assert_same_rows(
        evaluation.classification_metrics(spark, audited),
        [
            ("1.0", 5, 2, 1, 1, 1, 0.6, 2 / 3, 2 / 3, 2 / 3),
            ("2.0", 1, 0, 0, 0, 1, 1.0, 0.0, 0.0, 0.0),
        ],
    )


def test_roc_auc_counts_ties_as_half(spark, audited):
    expected = [("1.0", 3, 2, 4.5 / 6), ("2.0", 0, 1, None), (None, 3, 3, 4.5 / 9)]
    assert_same_rows(evaluation.roc_auc_by_model(spark, audited), expected)


def test_threshold_sweep_groups_tied_scores(spark, audited):
    assert_same_rows(
        evaluation.threshold_sweep(spark, audited),
        [
            ("1.0", 0.1, 3, 1, 1.0, 0.5, 0.75),
            ("1.0", 0.2, 2, 1, 2 / 3, 0.5, 2 / 3),
            ("1.0", 0.55, 1, 0, 1 / 3, 0.0, 1.0),
            ("1.0", 0.9, 0, 0, 0.0, 0.0, 0.0),
            ("2.0", 1.5, 0, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_calibration_bins(spark, audited):
    assert_same_rows(
        evaluation.calibration_bins(spark, audited),
        [
            ("1.0", 1, 1, 0, 0.1, 0.0, 0.01),
            ("1.0", 2, 1, 1, 0.2, 1.0, 0.64),
            ("1.0", 5, 2, 1, 0.55, 0.5, 0.2525),
            ("1.0", 9, 1, 1, 0.9, 1.0, 0.01),
            ("2.0", 9, 1, 0, 1.5, 0.0, 2.25),
        ],
    )


def test_accuracy_by_alert(spark, audited):
    assert_same_rows(
        evaluation.accuracy_by_alert(spark, audited),
        [
            (False, False, 3, 1, 2 / 3, 1 / 3),
            (False, True, 2, 1, 0.5, 1 / 3),
            (True, False, 1, 1, 0.0, 1 / 3),
        ],
    )


def test_backtest_rescores_raw_text(spark, audited, out):
    assert_same_rows(
        evaluation.backtest_stored_models(spark, audited, out),
        [
            ("deployed", 6, 4 / 6, 2 / 3, 2 / 3, 2 / 3, 6.5 / 9, False),
            ("candidate", 6, 1.0, 1.0, 1.0, 1.0, 1.0, True),
        ],
    )
    assert len(list(out.rglob("*.csv"))) == 1


def test_inconclusive_backtest_prefers_deployed_model(spark, data, empty_data):
    write_tables(
        data,
        prediction_log=[make_prediction(1)],
        audit_labels=[make_audit_label(1, "negative")],
        **MODELS,
    )
    write_tables(data, model_store=[make_stored_model("without terms", None)])
    result_df = evaluation.backtest_stored_models(spark, data)[
        "model_name", "roc_auc", "is_best"
    ]
    assert_same_rows(result_df, [("candidate", None, False), ("deployed", None, True)])
    assert evaluation.backtest_stored_models(spark, empty_data).isEmpty()


@pytest.fixture(scope="module")
def logged(tmp_path_factory):
    """Four predictions, plus training rows with word counts 2 and 4 and OOV rates 0 and 1/4."""
    drifted_fields = {
        "traffic_batch": "drifted",
        "clean_doc": "meh a meh lol lamp",
        "n_words": 5,
    }
    predictions = [
        make_prediction(1, 0.25, latency_ms=1.0, oov_rate=0.35),
        make_prediction(
            2, 0.45, latency_ms=2.0, traffic_batch="(untagged)", oov_rate=0.05
        ),
        make_prediction(
            8, 0.75, latency_ms=3.0, logged_at=at(7), oov_rate=0.8, **drifted_fields
        ),
        make_prediction(
            9,
            1.25,
            latency_ms=-6.0,
            logged_at=at(6),
            oov_rate=0.8,
            sentiment="Positive",
            **drifted_fields,
        ),
    ]
    baseline = [feature(1, "bad lamp", 0), feature(2, "good good good thing", 1)]
    data_dir = tmp_path_factory.mktemp("logged")
    return write_tables(
        data_dir, prediction_log=predictions, review_features=baseline, **MODELS
    )


def test_summaries_per_tag(spark, logged):
    drifted_stats = ("drifted", 2, 5.0, 0.8, 1.0, 1.0)
    assert_same_rows(
        log_reports.summarize_prediction_log(spark, logged),
        [("(untagged)", 2, 2.0, 0.2, 0.3, 0.35, 0, 2), (*drifted_stats, 1, 0)],
    )
    expected = [("(untagged)", 1, 2.0, 0.05, 0.1, 0.45, at()), (*drifted_stats, at(7))]
    assert_same_rows(drift.traffic_batch_statistics(spark, logged), expected)
    assert_same_rows(monitoring.stream_traffic_batch_stats(spark, logged), expected)


def test_log_is_ordered_by_id_not_timestamp(spark, logged):
    tail_df = log_reports.tail_prediction_log(spark, logged, limit=3)
    assert_same_rows(
        tail_df["line_no", "log_id", "total_rows"], [(1, 2, 4), (2, 8, 4), (3, 9, 4)]
    )
    exported_df = log_reports.export_traffic_batch(spark, logged)
    assert_same_rows(
        exported_df["line_no", "log_id", "logged_at"], [(1, 8, at(7)), (2, 9, at(6))]
    )


def test_alerts_and_rule_violations(spark, logged):
    assert_same_rows(
        log_reports.prediction_alerts(spark, logged),
        [
            (2, "1.0", "(untagged)", "negative", 0.55, False, True),
            (8, "1.0", "drifted", "positive", 0.75, True, False),
            (9, "1.0", "drifted", "Positive", -0.25, True, False),
        ],
    )
    failed_rules = (
        "probability_range",
        "confidence_range",
        "latency_negative",
        "label_unknown",
    )
    passed_rules = ("oov_range", "label_mismatch", "confidence_mismatch")
    assert_same_rows(
        log_reports.log_output_rule_check(spark, logged),
        [
            *(("1.0", rule, 4, 1, 9) for rule in failed_rules),
            *(("1.0", rule, 4, 0, None) for rule in passed_rules),
        ],
    )
    assert_same_rows(
        monitoring.stream_hourly_alerts(spark, logged),
        [
            (at(), 2, 0.2, 0.3, 0, 2, False, True, True),
            (at(6), 1, 0.8, 1.5, 0, 0, True, False, False),
            (at(7), 1, 0.8, 0.5, 1, 0, True, False, True),
        ],
    )


def test_class_distribution_overall_and_per_tag(spark, logged):
    assert_same_rows(
        log_reports.prediction_mix(spark, logged),
        [
            ("negative", 1, 2, 50.0, 0.3, 0.35, False),
            ("Positive", 2, 1, 25.0, 1.5, 1.25, False),
            ("positive", 3, 1, 25.0, 0.5, 0.75, False),
            (None, None, 4, 100.0, 0.65, 0.675, False),
        ],
    )
    single_tag_df = log_reports.prediction_mix(
        spark, logged, traffic_batch="(untagged)"
    )
    assert_same_rows(
        single_tag_df["sentiment", "dominant"], [("negative", True), (None, False)]
    )

    drifted_rows = [
        ("drifted", "Positive", 1, 1, 50.0),
        ("drifted", "positive", 2, 1, 50.0),
    ]
    other_rows = [(tag, "negative", 1, 1, 100.0) for tag in (None, "(untagged)")]
    assert_same_rows(
        log_reports.sentiment_mix_by_tag(spark, logged), drifted_rows + other_rows
    )
    assert_same_rows(
        log_reports.sentiment_mix_by_tag(spark, logged, traffic_batch="drifted"),
        drifted_rows,
    )


def test_latency_percentiles_are_interpolated(spark, logged):
    expected = [(version, 4, 1.5, 2.85, 3.0) for version in ("1.0", None)]
    assert_same_rows(log_reports.latency_percentiles(spark, logged), expected)


def test_drift_is_measured_in_training_standard_deviations(spark, logged):
    words_shift = 0.5 / (sqrt(2) + 1e-9)
    oov_shift = 0.375 / (sqrt(1 / 32) + 1e-9)
    assert_same_rows(
        drift.numeric_drift(spark, logged),
        [
            ("n_words", 3.0, sqrt(2), 3.5, sqrt(3), words_shift, False),
            ("n_chars", 14.0, sqrt(72), 8.0, 0.0, 6 / (sqrt(72) + 1e-9), False),
            ("oov_rate", 0.125, sqrt(1 / 32), 0.5, sqrt(0.135), oov_shift, True),
        ],
    )
    assert_same_rows(
        drift.retraining_evidence(spark, logged)["signal", "observed_value", "fired"],
        [
            ("oov_shifted", oov_shift, True),
            ("oov_high", 0.5, True),
            ("length_shifted", words_shift, False),
            ("confidence_low", 0.65, False),
            ("mix_skewed", 50.0, False),
        ],
    )


def test_seven_day_rolling_window_ends_on_current_day(spark, logged):
    assert_same_rows(
        drift.daily_drift_trend(spark, logged).drop("oov_shift"),
        [
            (at(0).date(), 2, 2, 0.2, 2, "collect_more_data"),
            (at(6).date(), 1, 3, 0.4, 2, "collect_more_data"),
            (at(7).date(), 1, 2, 0.8, 3, "retrain"),
        ],
    )


def test_unseen_words_exclude_single_letters(spark, logged):
    expected = [("drifted", "meh", 1, 4, 2, at(6)), ("drifted", "lol", 2, 2, 2, at(6))]
    assert_same_rows(language.top_unseen_words(spark, logged), expected)


def test_request_quarantine_explanations_and_model_comparison(spark, data):
    valid_requests = [
        request(1, "not good bad lamp"),
        request(2, "Not good"),
        request(3, "so so"),
    ]
    invalid_requests = [
        request(4, " " * 5_001, title="t" * 501),
        request(5, "123"),
        request(5, "123"),
    ]
    write_tables(data, score_requests=valid_requests + invalid_requests, **MODELS)
    assert_same_rows(
        scoring.request_quarantine(spark, data),
        [
            (4, None, "text_blank,text_too_long,title_too_long", 1),
            (5, None, "no_usable_words", 2),
        ],
    )
    assert_same_rows(
        model_analysis.explain_predictions(spark, data),
        [
            (1, 1, "bad", -3 / sqrt(9.5)),
            (1, 2, "good", 3 / sqrt(9.5)),
            (1, 3, "not", -1 / sqrt(9.5)),
            (2, 1, "good", 1.2),
            (2, 2, "not", -0.4),
        ],
    )
    deployed_logits = [-0.75 / sqrt(9.5), 0.8, 0]
    candidate_logits = [-0.25 - 10.25 / sqrt(11.5625), -0.25 - 10.125 / 3.25, -0.25]
    mean_change = (
        sum(
            sigmoid(old) - sigmoid(new)
            for old, new in zip(deployed_logits, candidate_logits)
        )
        / 3
    )
    assert_same_rows(
        model_analysis.compare_candidate_model(spark, data),
        [(None, 3, 1, 0, 0, 1, mean_change)],
    )
    assert_same_rows(
        monitoring.stream_unseen_words(spark, data), [("so", 2, 1, at(), at())]
    )


def test_golden_set_evaluation_and_rescoring(spark, data):
    cases = [
        golden(1, "good", "positive"),
        golden(2, "so bad", None),
        golden(3, None, "negative"),
    ]
    write_tables(
        data,
        golden_reviews=cases,
        prediction_log=[make_prediction(1, review_text="so good")],
        **MODELS,
    )
    confidence = 2 * sigmoid(2) - 1
    assert_same_rows(
        model_analysis.evaluate_golden_set(spark, data),
        [(3, 1, 1, 1, 1 / 3, confidence, 0.25, "partial")],
    )
    failing_df = model_analysis.failing_golden_cases(spark, data)
    assert_same_rows(
        failing_df["case_id", "predicted_sentiment"], [(2, "negative"), (3, None)]
    )
    assert_same_rows(
        model_analysis.minmax_decision_scores(spark, data),
        [(1, 2.0, 4 / (4 + 1e-8)), (2, -2.0, 0.0), (3, 0.0, 2 / (4 + 1e-8))],
    )
    rescored_row = (1, at().date(), sigmoid(2), "positive", 0.5, True)
    assert_same_rows(model_analysis.rescore_prediction_log(spark, data), [rescored_row])


def test_tracking_uses_latest_valid_value_and_breaks_ties_by_earliest_run(spark, data):
    def make_run_record(sweep_id, run_id, day, name, value):
        kind, column = (
            ("param", "text_value")
            if isinstance(value, str)
            else ("metric", "metric_value")
        )
        base_fields = {"sweep_id": sweep_id, "run_id": run_id, "logged_at": at(day)}
        return base_fields | {"entry_kind": kind, "entry_name": name, column: value}

    records = [
        make_run_record(1, "b", 0, "run_name", "first"),
        make_run_record(1, "b", 1, "roc_auc", 0.99),
        make_run_record(1, "b", 2, "roc_auc", 0.8125),
        make_run_record(1, "b", 3, "roc_auc", nan),
        make_run_record(1, "a", 1, "roc_auc", 0.5),
        make_run_record(1, "a", 1, "roc_auc", 0.8125),
        make_run_record(2, "a", 4, "ngram_max", "2"),
    ]
    write_tables(data, run_records=records)
    assert_same_rows(
        tracking.experiment_comparison(spark, data),
        [
            (1, "b", "first", None, None, None, None, 0.813, None, at(0)),
            (1, "a", None, None, None, None, None, 0.813, None, at(1)),
            (2, "a", None, None, "2", None, None, None, None, at(4)),
        ],
    )
    best_runs = [
        (1, 2, 2, "b", "first", 0.8125, 0.0),
        (2, 1, 0, None, None, None, None),
    ]
    assert_same_rows(tracking.best_run_per_sweep(spark, data), best_runs)


def test_lineage_type_mismatch_nulls_only_affected_field(spark, data):
    valid_lineage = {
        "model_version": "1.0",
        "trained_on": "",
        "vocab_size": 5,
        "ngram_max": 1,
        "metrics": {"recall": 1},
    }
    # Synthetic lineage records with deliberately invalid or edge-case values.
    invalid_lineage_json = """{"metrics": [1], "experiment_name": 7, "ngram_max": 2.0, "max_features": 1e3,
        "random_state": 9223372036854775808, "vocab_size": -1, "model_version": "",
        "run_id": "r"}"""
    stored_models = [
        make_stored_model("deployed", None, legacy_meta_json=json.dumps(valid_lineage)),
        make_stored_model("candidate", invalid_lineage_json),
        make_stored_model("cut off", "{", legacy_meta_json=json.dumps(valid_lineage)),
        make_stored_model("bare", None),
    ]
    write_tables(
        data,
        model_store=stored_models,
        model_terms=MODELS["model_terms"],
        prediction_log=[make_prediction(1)],
    )
    assert_same_rows(
        tracking.describe_stored_models(spark, data),
        [
            ("deployed", "ok", None, "", 5, 1, None, None, None, 1.0, 5, True),
            ("candidate", "ok", None, None, -1, None, None, None, None, None, 4, False),
            ("cut off", "corrupt", *[None] * 8, 0, None),
            ("bare", "missing", *[None] * 8, 0, None),
        ],
    )
    assert_same_rows(
        tracking.load_model_lineage(spark, data)[
            "model_name", "served_version", "n_predictions"
        ],
        [
            ("deployed", "1.0", 1),
            ("candidate", "r", 0),
            ("cut off", None, 0),
            ("bare", None, 0),
        ],
    )
