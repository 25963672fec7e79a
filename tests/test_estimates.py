"""Test that approximate jobs match exact results within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from sentimill.plans.evaluation import approx_roc_auc, bootstrap_auc_interval
from sentimill.plans.evaluation_sql import AUDITED_PREDICTIONS, roc_auc_by
from sentimill.plans.language import approx_distinct_words, approx_frequent_terms
from sentimill.plans.log_reports import approx_latency_percentiles
from tests.support import brute_force
from tests.support.comparison import assert_same_rows, collect_rows, run_sql
from tests.support.tables import (
    MODELS,
    make_audit_label,
    load_deployed_terms,
    load_rows,
    make_prediction,
    write_tables,
)

APPROXIMATE_JOBS = [
    approx_roc_auc,
    bootstrap_auc_interval,
    approx_distinct_words,
    approx_frequent_terms,
    approx_latency_percentiles,
]


@pytest.fixture(scope="module")
def awkward_scores(tmp_path_factory):
    """Audited predictions with tightly clustered, heavily tied or perfectly separable scores."""
    rng = random.Random(5)
    distributions = {
        "crowded": (6_000, 0.3, lambda label: 0.5 + rng.gauss(label) * 1e-9),
        "tied": (3_000, 0.5, lambda label: round(rng.gauss(label)) / 10),
        "constant": (200, 0.5, lambda label: 0.5),
        "perfect": (200, 0.5, lambda label: label + rng.random() / 2),
        "rare": (4_000, 0.01, lambda label: rng.gauss(2 * label)),
        "few": (70, 0.5, lambda label: rng.gauss(label)),
    }
    predictions, labels = [], []
    for name, (size, positive_rate, sample_score) in distributions.items():
        for index in range(size):
            is_positive = index < size * positive_rate
            labels.append(
                make_audit_label(
                    len(predictions), "positive" if is_positive else "negative"
                )
            )
            predictions.append(
                make_prediction(
                    len(predictions),
                    sample_score(is_positive),
                    traffic_batch=name,
                    model_version=name,
                )
            )
    data_dir = tmp_path_factory.mktemp("awkward")
    return write_tables(
        data_dir, prediction_log=predictions, audit_labels=labels, **MODELS
    )


@pytest.fixture(params=["large_data", "odd_data", "awkward_scores"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("job", APPROXIMATE_JOBS)
def test_empty_log_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()


def test_roc_auc_per_tag(spark, folder):
    exact = {
        tag: rest
        for tag, *rest in collect_rows(run_sql(roc_auc_by("traffic_batch"), folder))
    }
    estimates = {
        tag: rest for tag, *rest in collect_rows(approx_roc_auc(spark, folder))
    }
    assert estimates.keys() == exact.keys()
    for tag, metrics in exact.items():
        assert estimates[tag] == pytest.approx(metrics, abs=0.01), tag


def test_bootstrap_interval_matches_delong_standard_error(spark, folder):
    audited_rows = collect_rows(
        run_sql(f"SELECT model_version, p, actual FROM {AUDITED_PREDICTIONS}", folder)
    )
    rows_by_version = group_pairs(
        (version, outcome) for version, *outcome in audited_rows
    )
    concordance = {
        version: brute_force.pairwise_concordance(*zip(*rows))
        for version, rows in rows_by_version.items()
    }
    intervals = {
        row.model_version: row
        for row in bootstrap_auc_interval(spark, folder).collect()
    }

    assert set(intervals) == {
        version for version, pairs in concordance.items() if min(pairs.shape) >= 30
    }
    for version, row in intervals.items():
        pairs = concordance[version]
        placements = pairs.mean(axis=0), pairs.mean(axis=1)
        std_error = math.sqrt(
            sum(values.var(ddof=1) / len(values) for values in placements)
        )
        assert (row.n_positive, row.n_negative) == pairs.shape
        assert row.roc_auc == pytest.approx(pairs.mean(), abs=1e-12)
        assert 0 <= row.auc_low <= row.auc_high <= 1
        expected = pairs.mean() - 1.96 * std_error, pairs.mean() + 1.96 * std_error
        assert (row.auc_low, row.auc_high) == pytest.approx(
            expected, abs=0.6 * std_error + 1e-9
        )


def test_interval_width_matches_reference_bootstrap_on_well_separated_scores(
    spark, data
):
    rng = np.random.default_rng(8)
    y_true = np.arange(4_000) % 2 == 0
    scores = rng.normal(5 * y_true, 1)
    predictions = [
        make_prediction(log_id, score) for log_id, score in enumerate(scores)
    ]
    labels = [
        make_audit_label(log_id, "positive" if label else "negative")
        for log_id, label in enumerate(y_true)
    ]
    write_tables(data, prediction_log=predictions, audit_labels=labels)

    def compute_auc(indices):
        negatives, positives = (
            np.sort(scores[indices[y_true[indices] == label]])
            for label in (False, True)
        )
        return negatives.searchsorted(positives).mean() / len(negatives)

    bootstrap_aucs = [
        compute_auc(rng.integers(4_000, size=4_000)) for _ in range(4_000)
    ]
    interval = bootstrap_auc_interval(spark, data).first()
    expected_width = np.ptp(np.percentile(bootstrap_aucs, [2.5, 97.5]))
    assert interval.auc_high - interval.auc_low == pytest.approx(
        expected_width, rel=0.1
    )


def test_bootstrap_is_deterministic_regardless_of_partitioning(
    spark, sample_data, configure
):
    expected = collect_rows(bootstrap_auc_interval(spark, sample_data))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(bootstrap_auc_interval(spark, sample_data), expected)


def test_latency_percentiles_per_tag(spark, folder):
    predictions = load_rows(folder, "prediction_log")
    latencies = group_pairs(
        (row["traffic_batch"], row["latency_ms"]) for row in predictions
    )
    estimates = approx_latency_percentiles(spark, folder).collect()
    assert len(estimates) == len(latencies)
    for row in estimates:
        values = sorted(latencies[row.traffic_batch])
        assert (row.n_rows, row.max_ms) == (len(values), values[-1])
        for quantile, estimate in ((0.5, row.median_ms), (0.95, row.p95_ms)):
            min_rank = max(1, math.floor((quantile - 0.002) * len(values)))
            max_rank = min(len(values), math.ceil((quantile + 0.002) * len(values)) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_distinct_words_per_day(spark, folder):
    deployed_vocab = {row["term"] for row in load_deployed_terms(folder)}
    predictions = load_rows(folder, "prediction_log")
    docs_by_day = group_pairs(
        (row["logged_at"].date(), row["clean_doc"]) for row in predictions
    )
    estimates = approx_distinct_words(spark, folder).orderBy("log_day").collect()

    assert [row[:2] for row in estimates] == [
        (day, len(docs_by_day[day])) for day in sorted(docs_by_day)
    ]
    cumulative_oov_words = set()
    for row in estimates:
        words = set(brute_force.tokenize_clean_doc(" ".join(docs_by_day[row.log_day])))
        cumulative_oov_words |= words - deployed_vocab
        exact = len(words), len(words - deployed_vocab), len(cumulative_oov_words)
        assert row[2:] == pytest.approx(exact, rel=0.03, abs=1)


def test_frequent_terms(spark, folder):
    counts = Counter()
    for row in load_rows(folder, "prediction_log"):
        counts.update(
            brute_force.count_terms(
                brute_force.tokenize_clean_doc(row["clean_doc"]), True
            )
        )
    counts_by_ngram = group_pairs(
        (len(term.split()), count) for term, count in counts.items()
    )
    totals = {ngram: sum(values) for ngram, values in counts_by_ngram.items()}
    estimates = approx_frequent_terms(spark, folder).collect()

    required_terms = {
        term for term, n in counts.items() if n >= 0.0005 * totals[len(term.split())]
    }
    assert required_terms <= {row.term for row in estimates}
    assert len({row.term for row in estimates}) == len(estimates)
    for row in estimates:
        assert row.total_occurrences == totals[row.ngram]
        assert counts[row.term] >= 0.00025 * row.total_occurrences
        assert (
            abs(row.estimated_count - counts[row.term])
            <= 0.000125 * row.total_occurrences
        )
