"""Test the retraining recommendation and the drift report."""

import pytest

from sentimill import reports
from sentimill.errors import MissingInputError
from sentimill.plans import drift
from sentimill.sources.sinks import read_published
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.tables import (
    MODELS,
    feature,
    load_rows,
    make_prediction,
    write_tables,
)
from tests.support.work import recorded_work

# Word counts of 2 and 4, and out-of-vocabulary (OOV) rates of 0 and 0.25.
BASELINE = [feature(1, "bad lamp", 0), feature(2, "good good good thing", 1)]


def make_traffic_batch(tag, first_id, probabilities=(0.1, 0.9), **fields):
    return [
        make_prediction(first_id + index, probability, traffic_batch=tag, **fields)
        for index, probability in enumerate(probabilities)
    ]


def test_decision_depends_on_triggered_signal_count(spark, data):
    predictions = [
        *make_traffic_batch("calm", 0),
        *make_traffic_batch("on the limits", 10, (0.25, 0.25, 0.25, 0.25, 0.75)),
        *make_traffic_batch("long", 20, n_words=9),
        *make_traffic_batch("slang", 30, oov_rate=0.6),
        *make_traffic_batch("slang and unsure", 40, (0.45, 0.55), oov_rate=0.6),
        *make_traffic_batch("everything", 50, (0.45, 0.45), oov_rate=0.6, n_words=9),
    ]
    write_tables(data, review_features=BASELINE, prediction_log=predictions, **MODELS)
    assert_same_rows(
        drift.drift_by_traffic_batch(spark, data).select(
            "traffic_batch", "triggered", "decision"
        ),
        [
            ("calm", 0, "no_retrain"),
            ("on the limits", 0, "no_retrain"),
            ("long", 1, "monitor"),
            ("slang", 2, "collect_more_data"),
            ("slang and unsure", 3, "retrain"),
            ("everything", 5, "retrain"),
        ],
    )


def test_analysis_reports_evidence_without_retraining(spark, data, out):
    predictions = [
        row
        for n in range(40)
        for row in make_traffic_batch(f"tag{n}", 2 * n, (0.45, 0.55), oov_rate=0.6)
    ]
    write_tables(data, review_features=BASELINE, prediction_log=predictions, **MODELS)
    drift.analyze_drift(spark, data, out)

    report = (out / "reports" / "drift" / "report.txt").read_text()
    for text in (
        "retrain (3 of 5 signals)",
        "oov_high",
        "mean_probability",
        "p95_ms",
        "tag0",
    ):
        assert text in report
    assert "confidence_low: Scores crowd" in report and "mix_skewed: " not in report
    assert (
        read_published(spark, out / "reports" / "drift" / "traffic_batches").count()
        == 40
    )
    assert [entry.name for entry in out.iterdir()] == ["reports"]


@pytest.mark.parametrize(
    "missing", ["review_features", "prediction_log", "model_terms"]
)
def test_missing_input_error_includes_table_name(spark, data, missing):
    tables = {
        "review_features": BASELINE,
        "prediction_log": make_traffic_batch("calm", 0),
        **MODELS,
    }
    del tables[missing]
    with pytest.raises(MissingInputError, match=missing):
        drift.analyze_drift(spark, write_tables(data, **tables))


def test_baseline_write_is_idempotent_and_records_model_version(spark, data, out):
    write_tables(data, review_features=BASELINE, **MODELS)
    for _ in range(2):
        drift.baseline_oov_rates(spark, data, out)
    saved_df = read_published(spark, out / "oov_baseline")
    assert_same_rows(saved_df, [(1, 0, 0, 0.0, "1.0"), (2, 1, 1, 0.25, "1.0")])


def test_only_per_tag_report_rounds_before_threshold_check(spark, data):
    predictions = make_traffic_batch("feed", 0, oov_rate=0.3500000004)
    write_tables(data, review_features=BASELINE, prediction_log=predictions, **MODELS)
    overall_df = drift.analyze_drift(spark, data)
    per_tag_df = drift.drift_by_traffic_batch(spark, data)
    assert collect_rows(overall_df["oov_high", "triggered"]) == [(True, 2)]
    assert per_tag_df.first().triggered == 1


def test_analysis_scans_log_twice_and_matches_standalone_statistics(
    spark, sample_data, out
):
    with recorded_work(spark) as metrics:
        drift.analyze_drift(spark, sample_data, out)
    assert metrics.rows_scanned("prediction_log") == 2 * len(
        load_rows(sample_data, "prediction_log")
    )

    report = (out / "reports" / "drift" / "report.txt").read_text()
    assert all(
        line in report
        for line in reports.table(drift.numeric_drift(spark, sample_data).collect())
    )
    saved_df = read_published(spark, out / "reports" / "drift" / "traffic_batches")
    assert_same_rows(
        saved_df, collect_rows(drift.traffic_batch_statistics(spark, sample_data))
    )


def test_saved_baseline_is_reused_until_features_or_vocabulary_change(spark, data):
    def get_baseline_mean_and_text_scan_flag():
        with recorded_work(spark) as metrics:
            oov_drift = (
                drift.numeric_drift(spark, data).where("feature = 'oov_rate'").first()
            )
        return oov_drift.train_mean, metrics.rows_scanned("clean_doc") > 0

    write_tables(
        data,
        review_features=BASELINE,
        prediction_log=make_traffic_batch("calm", 0),
        **MODELS,
    )
    drift.baseline_oov_rates(spark, data, data)
    assert get_baseline_mean_and_text_scan_flag() == (0.125, False)
    write_tables(
        data, model_terms=[{"model_name": "deployed", "term": "thing", "idf": 1.0}]
    )
    assert get_baseline_mean_and_text_scan_flag() == (0.0, True)

    drift.baseline_oov_rates(spark, data, data)
    write_tables(
        data, review_features=[feature(3, "so new", 0), feature(4, "so new", 0)]
    )
    assert get_baseline_mean_and_text_scan_flag() == (0.5, True)
