"""Hyperparameter sweeps that share text processing across model configurations.

Term statistics and feature vectors are computed once for all vocabularies. The models are then
fitted in parallel and evaluated together.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sentimill.errors import NotEnoughDataError
from sentimill.execution import run_in_parallel, materialize, repartition_if_small
from sentimill.operators.documents import stored_documents
from sentimill.operators.groups import union_all
from sentimill.operators.logistic import fit_logistic
from sentimill.operators.metrics import compute_binary_metrics
from sentimill.operators.naive_bayes import (
    build_naive_bayes_model,
    fit_naive_bayes_parameters,
)
from sentimill.operators.scoring import SentimentModel, predict_probabilities_by_model
from sentimill.operators.stratify import (
    ClassSizes,
    compute_fold_sizes,
    compute_holdout_sizes,
    with_folds,
    with_split,
)
from sentimill.operators.terms import compute_term_statistics
from sentimill.operators.tfidf import FeatureVectors, feature_vectors
from sentimill.operators.vocabulary import (
    WORDS,
    WORDS_AND_PAIRS,
    TermSettings,
    choose_vocabulary,
)

MIN_CLASS_SIZE = 5


@dataclass(frozen=True)
class Logistic:
    """Class-balanced logistic regression. A smaller ``c`` regularises more strongly."""

    terms: TermSettings
    c: float = 1.0

    def params(self) -> dict[str, Any]:
        """Return the hyperparameters, keyed by the names used in the run table and lineage."""
        return {"model_type": "logistic_regression", "C": self.c, **asdict(self.terms)}

    def fit(self, vectors: FeatureVectors, class_sizes: ClassSizes) -> SentimentModel:
        """Fit the model on labelled feature vectors."""
        return fit_logistic(vectors, class_sizes, self.c).model()


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial naive Bayes with additive smoothing."""

    terms: TermSettings
    alpha: float = 1.0

    def params(self) -> dict[str, Any]:
        """Return the hyperparameters, keyed by the names used in the run table and lineage."""
        return {
            "model_type": "multinomial_nb",
            "alpha": self.alpha,
            **asdict(self.terms),
        }

    def fit(self, vectors: FeatureVectors, class_sizes: ClassSizes) -> SentimentModel:
        """Fit the model on labelled feature vectors."""
        parameters = fit_naive_bayes_parameters(vectors, class_sizes, self.alpha)
        return build_naive_bayes_model(parameters, vectors.vocabulary, class_sizes)


Experiment = Logistic | NaiveBayes

# Tracked experiments by run name. Their order is used to break ties.
EXPERIMENTS: Mapping[str, Experiment] = {
    "run1_logreg_baseline": Logistic(WORDS, c=1.0),
    "run2_logreg_strong_reg": Logistic(WORDS, c=0.1),
    "run3_logreg_baseline": Logistic(WORDS_AND_PAIRS, c=1.0),
    "run4_naive_bayes": NaiveBayes(WORDS_AND_PAIRS, alpha=1.0),
}


def has_min_class_size(class_sizes: ClassSizes, min_size: int = MIN_CLASS_SIZE) -> bool:
    """Return whether both classes have at least ``min_size`` rows."""
    return all(class_sizes.get(label, 0) >= min_size for label in (0, 1))


def run_holdout_sweep(
    examples: DataFrame, class_sizes: ClassSizes, experiments: Mapping[str, Experiment]
) -> tuple[dict[str, SentimentModel], DataFrame]:
    """Fit and evaluate each experiment on an 80/20 train/test split of the labelled features.

    Returns the models and their holdout metrics by ``run_name``. To avoid data leakage, both the
    models and the vocabularies are fitted on the training rows only.
    """
    if not has_min_class_size(class_sizes):
        raise NotEnoughDataError(
            f"Each class needs {MIN_CLASS_SIZE} rows; the sizes are {class_sizes}"
        )
    spark = examples.sparkSession
    split_df = repartition_if_small(
        with_split(examples, "feature_id", class_sizes), "feature_id"
    )
    train_df = stored_documents(
        split_df.where(col("split_name") == "train"), "sentiment"
    )
    test_df = stored_documents(
        split_df.where(col("split_name") == "test"), "feature_id", "sentiment"
    )
    train_sizes = _subtract_class_sizes(class_sizes, compute_holdout_sizes(class_sizes))

    term_settings = _distinct_term_settings(experiments.values())
    statistics = _materialize_shared_statistics(
        compute_term_statistics(train_df, _max_ngram_size(term_settings)), term_settings
    )
    build_vocabulary = partial(choose_vocabulary, statistics, sum(train_sizes.values()))
    vocabularies = run_in_parallel(
        spark, [partial(build_vocabulary, settings) for settings in term_settings]
    )

    with feature_vectors(train_df, vocabularies) as vectors:
        vectors_by_settings = dict(zip(term_settings, vectors))
        fit_tasks = [
            partial(experiment.fit, vectors_by_settings[experiment.terms], train_sizes)
            for experiment in experiments.values()
        ]
        models = dict(zip(experiments, run_in_parallel(spark, fit_tasks)))

    predictions = predict_probabilities_by_model(test_df, models, "run_name")
    return models, compute_binary_metrics(_with_is_positive(predictions), ["run_name"])


def cross_validate(
    examples: DataFrame,
    class_sizes: ClassSizes,
    param_grid: Sequence[Logistic],
    n_folds: int,
) -> DataFrame:
    """Return validation metrics per ``setting_no`` (the index in ``param_grid``) and ``fold``.

    Each fold gets its own vocabulary, fitted on the other folds only.
    """
    spark = examples.sparkSession
    folds_df = repartition_if_small(
        with_folds(examples, "feature_id", class_sizes, n_folds), "feature_id"
    )
    documents = stored_documents(folds_df, "sentiment", "fold")
    train_sizes = [
        _subtract_class_sizes(class_sizes, holdout_sizes)
        for holdout_sizes in compute_fold_sizes(class_sizes, n_folds)
    ]

    term_settings = _distinct_term_settings(param_grid)
    statistics = _compute_out_of_fold_statistics(documents, term_settings, n_folds)
    fold_settings = [
        (fold, settings) for fold in range(n_folds) for settings in term_settings
    ]
    vocabularies = run_in_parallel(
        spark,
        [
            partial(
                choose_vocabulary,
                statistics[fold],
                sum(train_sizes[fold].values()),
                settings,
            )
            for fold, settings in fold_settings
        ],
    )

    with feature_vectors(documents, vocabularies) as all_vectors:
        vectors_by_fold_settings = dict(zip(fold_settings, all_vectors))

        def fit_and_score_fold(setting_no: int, fold: int) -> DataFrame:
            experiment = param_grid[setting_no]
            vectors = vectors_by_fold_settings[fold, experiment.terms]
            is_holdout = col("fold") == fold
            fit_result = fit_logistic(
                vectors.where(~is_holdout), train_sizes[fold], experiment.c
            )
            predictions = fit_result.with_probability(vectors.where(is_holdout))
            return predictions.withColumn("setting_no", lit(setting_no))

        trials = [
            (setting_no, fold)
            for setting_no in range(len(param_grid))
            for fold in range(n_folds)
        ]
        trial_predictions = run_in_parallel(
            spark, [partial(fit_and_score_fold, *trial) for trial in trials]
        )
        return materialize(
            compute_binary_metrics(
                _with_is_positive(union_all(trial_predictions)), ["setting_no", "fold"]
            )
        )


def _compute_out_of_fold_statistics(
    documents: DataFrame, term_settings: Sequence[TermSettings], n_folds: int
) -> list[DataFrame]:
    """For each fold, compute term statistics over all other folds, scanning the text only once."""
    count_columns = ("occurrences", "doc_count")
    out_of_fold_sums = [
        F.sum(when(col("fold") != fold, col(name))).alias(f"{name}_{fold}")
        for name in count_columns
        for fold in range(n_folds)
    ]
    fold_statistics = compute_term_statistics(
        documents, _max_ngram_size(term_settings), by=["fold"]
    )
    term_statistics = fold_statistics.groupBy("term").agg(
        F.sum("doc_count").alias("doc_count"), *out_of_fold_sums
    )
    shared_statistics = _materialize_shared_statistics(term_statistics, term_settings)
    return [
        shared_statistics.select(
            "term", *[col(f"{name}_{fold}").alias(name) for name in count_columns]
        )
        for fold in range(n_folds)
    ]


def _materialize_shared_statistics(
    statistics: DataFrame, term_settings: Sequence[TermSettings]
) -> DataFrame:
    min_df = min(settings.min_df for settings in term_settings)
    return materialize(statistics.where(col("doc_count") >= min_df))


def _distinct_term_settings(experiments: Sequence[Experiment]) -> list[TermSettings]:
    return list(dict.fromkeys(experiment.terms for experiment in experiments))


def _max_ngram_size(term_settings: Sequence[TermSettings]) -> int:
    return max(settings.ngram_max for settings in term_settings)


def _subtract_class_sizes(
    class_sizes: ClassSizes, holdout_sizes: ClassSizes
) -> dict[int, int]:
    return {label: size - holdout_sizes[label] for label, size in class_sizes.items()}


def _with_is_positive(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("is_positive", col("sentiment") == 1)
