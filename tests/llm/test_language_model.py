"""Test the maximum-entropy language model's counts, numerical accuracy and held-out perplexity."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from sentimill.llm import maxent
from sentimill.llm.language_model import (
    MAX_WEIGHT_BYTES,
    fit_language_model,
    score_documents,
)
from sentimill.llm.maxent import ClassTree, MaxentWeights
from sentimill.llm.queries import language_model_scores
from tests.llm import brute_force
from tests.llm.rows import (
    EDGE_CASE_DOCS,
    documents,
    load_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.work import recorded_work

SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score"]
N_SYMBOLS = 5_000


@pytest.fixture
def random_weights():
    rng = np.random.default_rng(1)
    groups = np.sort(rng.integers(0, 40, N_SYMBOLS // 2))
    sizes = [1, 3] * (N_SYMBOLS // 4)
    tree = ClassTree.of_runs(groups, 0.5 + rng.pareto(1, len(groups)), np.array(sizes))
    weights = MaxentWeights.untrained(tree, hash_bits=6)
    weights.hashed[:] = rng.normal(0, 0.5, weights.hashed.shape)
    return weights


def test_next_token_probabilities_sum_to_one(random_weights):
    texts = np.array(
        [[5, 900, 33, next_token] for next_token in range(N_SYMBOLS)], np.int16
    )
    scores = random_weights.log10_probabilities(
        texts.ravel(), 4 * np.arange(N_SYMBOLS + 1)
    )
    assert (10 ** scores[3::4]).sum() == pytest.approx(1, abs=1e-5)
    assert (
        np.ptp(scores[0::4]) == 0
    ), "a text's beginning must not depend on the text before"


def test_untrained_weights_return_unigram_probabilities():
    masses = np.array([1e6, 0.5, 1.5, 90.5, 0.5, 2.5])
    sizes = np.array([1, 1, 70_000, 3, 1, 9])
    tree = ClassTree.of_runs(np.array([0, 1, 1, 1, 2, 2]), masses, sizes)
    ids = np.arange(sizes.sum())
    offsets = np.array([0, sizes.sum()])
    scores = MaxentWeights.untrained(tree, hash_bits=6).log10_probabilities(
        ids, offsets
    )
    np.testing.assert_allclose(
        10**scores, np.repeat(masses, sizes) / (masses @ sizes), rtol=1e-5
    )


def test_gradient_equals_observed_minus_expected_counts(random_weights):
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, N_SYMBOLS, 60, np.int16)
    offsets = np.array([0, 25, 60])
    counts = np.zeros((2, *random_weights.hashed.shape))
    random_weights.add_counts(counts, symbols, offsets)
    direction = rng.normal(0, 0.01, random_weights.hashed.shape).astype(np.float32)

    def log_likelihood(step):
        perturbed = MaxentWeights(
            random_weights.prior, random_weights.hashed + step * direction
        )
        return np.log(10) * perturbed.log10_probabilities(symbols, offsets).sum()

    slope = (log_likelihood(1) - log_likelihood(-1)) / 2
    assert slope == pytest.approx(((counts[0] - counts[1]) * direction).sum(), rel=0.01)


def test_batched_counts_and_scores_match_per_text_results(random_weights, monkeypatch):
    monkeypatch.setattr(maxent, "_POSITIONS_PER_BATCH", 50)
    rng = np.random.default_rng(3)
    texts = [rng.choice([0, 7, N_SYMBOLS - 1], 1 + n % 9) for n in range(60)]
    unbatched_counts = random_weights.zero_counts()
    batched_counts = random_weights.zero_counts()
    scores = []
    for text in texts:
        random_weights.add_counts(unbatched_counts, text, np.array([0, len(text)]))
        scores.extend(
            random_weights.log10_probabilities(text, np.array([0, len(text)]))
        )

    ids = np.concatenate(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    random_weights.add_counts(batched_counts, ids, offsets)
    np.testing.assert_allclose(batched_counts, unbatched_counts, rtol=1e-6)
    np.testing.assert_allclose(
        random_weights.log10_probabilities(ids, offsets), scores, rtol=1e-6
    )


def test_repeated_context_token_pairs_are_computed_once(random_weights, monkeypatch):
    original_row_sums = maxent._row_sums
    row_counts = []

    def row_sums_spy(values):
        row_counts.append(len(values))
        return original_row_sums(values)

    def count_normalised_rows(n_copies):
        row_counts.clear()
        ids = np.tile([5, 900, 33, 71, 4_000], n_copies)
        offsets = np.array([0, 5 * n_copies])
        random_weights.add_counts(random_weights.zero_counts(), ids, offsets)
        random_weights.log10_probabilities(ids, offsets)
        return sum(row_counts)

    monkeypatch.setattr(maxent, "_row_sums", row_sums_spy)
    assert count_normalised_rows(500) == count_normalised_rows(2)


def test_blocks_are_not_exploded_into_one_row_per_token(spark):
    n_words = 2_000
    docs = [(n, " ".join(map(str, range(2_000)))) for n in range(16)]
    docs_df = documents(spark, docs).repartitionByRange(len(docs), "doc_id")
    with recorded_work(spark) as metrics:
        result = score_documents(docs_df, fit_language_model(docs_df, steps=0))
    assert max(n_rows for _, n_rows in metrics.operators("Generate")) <= n_words + 1
    assert_same_rows(result[SCORE_COLUMNS], brute_force.unigram_scores(docs, docs))


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_data):
    docs = load_documents(sample_data)
    training = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 5 != 1]
    result = language_model_scores(spark, sample_data)
    assert_same_rows(result[SCORE_COLUMNS], brute_force.unigram_scores(training, docs))

    totals = result.groupBy("held_out", "train_tokens").sum(
        "n_tokens", "base_score", "score"
    )
    (_, n_train, n_tokens, _, _), (_, _, n_held_out, base_score, score) = sorted(
        collect_rows(totals)
    )
    assert n_train == n_tokens
    assert (
        10 ** ((base_score - score) / n_held_out) < 0.6
    ), "the perplexity should fall by over 40%"


def test_distinguishes_rare_words_with_same_suffix_as_target_and_context(spark):
    # The words are synthetic. Each filler word is more frequent than any word in the phrases.
    filler = " ".join(f"w{index}" for index in range(1_100))
    phrases = ["balon firon", "celon guron"]
    docs = list(enumerate([filler] * 50 + phrases * 40))
    eval_df = documents(spark, enumerate([*phrases, "balon guron", "celon firon"]))
    result = score_documents(
        eval_df, fit_language_model(documents(spark, docs), steps=2)
    )
    scores = [score for _, score in sorted(collect_rows(result["doc_id", "score"]))]
    assert min(scores[:2]) > max(scores[2:]) + 0.3


def test_weight_table_scales_with_corpus_up_to_broadcast_limit(spark):
    small, larger, largest = (
        fit_language_model(
            documents(spark, [(1, random_text(1, n_words))]), steps=0
        ).weights.hashed
        for n_words in (10_000, 80_000, 640_000)
    )
    assert larger.nbytes == 8 * small.nbytes
    assert MAX_WEIGHT_BYTES / 2 < largest.nbytes <= MAX_WEIGHT_BYTES


@pytest.mark.parametrize(
    "training", [EDGE_CASE_DOCS[::2], []], ids=["odd rows", "no rows"]
)
def test_edge_case_rows_match_brute_force(spark, many_partitions, training):
    model = fit_language_model(
        with_conflicting_columns(documents(spark, training)), steps=1
    )
    result = score_documents(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)), model
    )
    assert_same_rows(
        result[SCORE_COLUMNS], brute_force.unigram_scores(training, EDGE_CASE_DOCS)
    )
    assert result.where(col("score").between(-1e9, 1e-9)).count() == len(EDGE_CASE_DOCS)
    assert score_documents(documents(spark, []), model).isEmpty()
