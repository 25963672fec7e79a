"""Model selection by ROC-AUC, which is independent of the decision threshold and class balance."""

import logging
from statistics import mean
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from sentimill.errors import ConfigurationError
from sentimill.execution import run_in_parallel, repartition_if_small
from sentimill.functions.labels import POSITIVE, is_sentiment_name
from sentimill.operators.documents import filter_labelled
from sentimill.operators.metrics import compute_binary_metrics
from sentimill.operators.requests import validate_review_inputs, is_accepted
from sentimill.operators.scoring import SentimentModel, predict_probabilities_by_model
from sentimill.operators.stratify import (
    HOLDOUT_DIVISOR,
    SEED,
    count_rows_by_class,
    compute_split_sizes,
)
from sentimill.operators.sweep import (
    EXPERIMENTS,
    Logistic,
    cross_validate,
    has_min_class_size,
    run_holdout_sweep,
)
from sentimill.operators.vocabulary import WORDS, WORDS_AND_PAIRS
from sentimill.plans.features import build_feature_store
from sentimill.plans.validation import validate_reviews
from sentimill.sources.literal_rows import create_empty_dataframe, create_dataframe
from sentimill.sources.model_registry import CANDIDATE, DEPLOYED, ModelRegistry
from sentimill.sources.run_table import RunRecord, append_sweep
from sentimill.sources.sinks import publish_csv
from sentimill.sources.tables import read_features, read_table
from sentimill.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

EXPERIMENT_NAME = "shop_reviews"
MODEL_VERSION = "3.0.0"
REPORTED_DECIMALS = 3

# Listed in tie-break order: fewer terms first, then weaker regularisation.
GRID = tuple(
    Logistic(terms, c) for terms in (WORDS, WORDS_AND_PAIRS) for c in (1.0, 0.1)
)

# Maps metric names in the run table and lineage to result column names.
_METRICS = {
    "accuracy": "accuracy",
    "precision": "precision_score",
    "recall": "recall_score",
    "f1_score": "f1_score",
    "roc_auc": "roc_auc",
}

_COMPARISON_SCHEMA = """run_name string, model_type string, ngram_max int, n_train bigint,
    n_test bigint, vocab_size int, accuracy double, precision_score double, recall_score double,
    f1_score double, roc_auc double, is_best boolean"""
_GRID_SCHEMA = """ngram_max int, c_value double, n_rows bigint, mean_auc double, min_auc double,
    max_auc double, is_best boolean"""
_CHALLENGE_SCHEMA = """model_role string, n_cases bigint, accuracy double, roc_auc double,
    recommended boolean"""


def train_and_select_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    freeze_as: str = DEPLOYED,
    model_version: str = MODEL_VERSION,
) -> DataFrame:
    """Train the four tracked models, evaluate them on a holdout set and select the best.

    Every run is appended to ``run_records`` and its model saved as ``run_<run id>``. The best model
    is also saved under ``freeze_as``. The comparison is returned unrounded, and published as CSV in
    ``experiment_comparison``.
    """
    output_root = resolve_output_folder(spark, output_dir)
    labelled_df = filter_labelled(read_features(spark, data_dir))
    class_counts = count_rows_by_class(labelled_df)
    models, metrics_df = run_holdout_sweep(labelled_df, class_counts, EXPERIMENTS)
    metrics_by_run = {row.run_name: row for row in metrics_df.collect()}
    best_name = max(EXPERIMENTS, key=lambda name: metrics_by_run[name].roc_auc)

    runs = {
        name: _build_run_record(
            name,
            model,
            metrics_by_run[name],
            compute_split_sizes(class_counts),
            data_dir,
        )
        for name, model in models.items()
    }
    models_to_save = {
        f"run_{run.run_id}": _with_lineage(models[name], run)
        for name, run in runs.items()
    }
    models_to_save[freeze_as] = models_to_save[
        f"run_{runs[best_name].run_id}"
    ].described(model_version=model_version)

    rows = [
        _build_comparison_row(run) | {"is_best": name == best_name}
        for name, run in runs.items()
    ]
    comparison_df = create_dataframe(spark, rows, _COMPARISON_SCHEMA).coalesce(1)
    rounded_cols = {
        column: F.round(column, REPORTED_DECIMALS) for column in _METRICS.values()
    }
    run_in_parallel(
        spark,
        [
            lambda: ModelRegistry(spark, output_root).save(models_to_save),
            lambda: append_sweep(output_root, list(runs.values())),
            lambda: publish_csv(
                comparison_df.withColumns(rounded_cols),
                output_root / "experiment_comparison",
            ),
        ],
    )
    return comparison_df.drop("model_type", "ngram_max")


def cross_validate_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, folds: int = 5
) -> DataFrame:
    """Grid-search regularisation and n-gram settings with stratified k-fold cross-validation.

    Averaging over folds avoids relying on a single split. Returns one row per configuration, or
    no rows if a class has fewer rows than there are folds. Each configuration is appended to
    ``run_records`` with its per-fold ROC-AUC.
    """
    if folds < 2:
        raise ConfigurationError("Cross-validation needs at least two folds")
    labelled_df = filter_labelled(read_features(spark, data_dir))
    class_counts = count_rows_by_class(labelled_df)
    if not has_min_class_size(class_counts, folds):
        return create_empty_dataframe(spark, _GRID_SCHEMA)
    metrics_df = cross_validate(labelled_df, class_counts, GRID, folds).select(
        "setting_no", "fold", "roc_auc"
    )
    auc_scores = {
        (config_index, fold): auc for config_index, fold, auc in metrics_df.collect()
    }

    rows, runs = [], []
    for config_index, config in enumerate(GRID):
        fold_aucs = [auc_scores[config_index, fold] for fold in range(folds)]
        rows.append(_build_grid_row(config, sum(class_counts.values()), fold_aucs))
        runs.append(_build_grid_run_record(config, fold_aucs, data_dir))
    append_sweep(resolve_output_folder(spark, output_dir), runs)

    best_row = max(rows, key=lambda row: row["mean_auc"])
    return create_dataframe(
        spark, [row | {"is_best": row is best_row} for row in rows], _GRID_SCHEMA
    )


def retrain_and_compare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_version: str = "",
) -> DataFrame:
    """Retrain on the raw deliveries and compare the best model with the deployed model.

    The best model is saved as the candidate, versioned by its run id unless ``model_version`` is
    set. Both are evaluated on the golden set, which neither was trained on. The two-row comparison
    is returned and written to ``reports/retraining/comparison.json`` for manual approval; this job
    does not promote the candidate.
    """
    output_root = resolve_output_folder(spark, output_dir)
    deployed_model, validation, _ = run_in_parallel(
        spark,
        [
            lambda: ModelRegistry(spark, data_dir).load(DEPLOYED),
            lambda: validate_reviews(spark, data_dir, output_root.uri).first(),
            lambda: build_feature_store(spark, data_dir, output_root.uri),
        ],
    )
    if validation.status != "PASSED":
        logger.warning(
            "Retraining although %d rows break the schema", validation.schema_error_rows
        )
    train_and_select_model(
        spark,
        output_root.uri,
        output_root.uri,
        freeze_as=CANDIDATE,
        model_version=model_version,
    )
    models = {
        "deployed": deployed_model,
        "retrained": ModelRegistry(spark, output_root).load(CANDIDATE),
    }

    rows = _compare_models_on_golden_set(
        repartition_if_small(read_table(spark, data_dir, "golden_reviews"), "case_id"),
        models,
    )
    (output_root / "reports" / "retraining" / "comparison.json").write_json(
        {
            "approval": "pending",
            "validation_status": validation.status,
            "models": [
                {**row, "version": models[row["model_role"]].version} for row in rows
            ],
        }
    )
    return create_dataframe(spark, rows, _CHALLENGE_SCHEMA)


def _compare_models_on_golden_set(
    golden_df: DataFrame, models: dict[str, SentimentModel]
) -> list[dict[str, Any]]:
    """Evaluate models on valid cases and recommend the best by ROC-AUC; ties go to the first."""
    valid_df = validate_review_inputs(golden_df).where(
        is_accepted() & is_sentiment_name("expected_sentiment")
    )
    is_positive = (col("expected_sentiment") == POSITIVE).alias("is_positive")
    scored_df = predict_probabilities_by_model(
        valid_df.select("case_id", is_positive, "words"), models, "role"
    )
    n_cases = (col("n_positive") + col("n_negative")).alias("n_cases")
    metrics_df = compute_binary_metrics(scored_df, ["role"])
    metrics_by_role = dict(
        metrics_df.select("role", struct(n_cases, "accuracy", "roc_auc")).collect()
    )

    empty_metrics = Row(n_cases=0, accuracy=None, roc_auc=None)
    results = {role: metrics_by_role.get(role, empty_metrics) for role in models}
    best_role = max(results, key=lambda role: results[role].roc_auc or 0)
    return [
        {"model_role": role, **result.asDict(), "recommended": role == best_role}
        for role, result in results.items()
    ]


def _build_run_tags(data_dir: str) -> dict[str, str]:
    return {"dataset": EXPERIMENT_NAME, "feature_source": f"{data_dir}/review_features"}


def _build_run_record(
    run_name: str,
    model: SentimentModel,
    metrics_row: Row,
    split_sizes: dict[str, int],
    data_dir: str,
) -> RunRecord:
    params = {"run_name": run_name, **EXPERIMENTS[run_name].params(), **split_sizes}
    params |= {"random_state": SEED, "test_size": 1 / HOLDOUT_DIVISOR}
    metrics = {name: metrics_row[column] for name, column in _METRICS.items()}
    return RunRecord(
        params,
        {"vocab_size": model.vocabulary.size, **metrics},
        _build_run_tags(data_dir),
    )


def _build_comparison_row(run: RunRecord) -> dict[str, Any]:
    metrics = {column: run.metrics[name] for name, column in _METRICS.items()}
    return {**run.params, "vocab_size": run.metrics["vocab_size"], **metrics}


def _build_grid_row(
    config: Logistic, n_rows: int, fold_aucs: list[float]
) -> dict[str, Any]:
    return {
        "ngram_max": config.terms.ngram_max,
        "c_value": config.c,
        "n_rows": n_rows,
        "mean_auc": mean(fold_aucs),
        "min_auc": min(fold_aucs),
        "max_auc": max(fold_aucs),
    }


def _build_grid_run_record(
    config: Logistic, fold_aucs: list[float], data_dir: str
) -> RunRecord:
    params = {
        "run_name": f"cv_ngram{config.terms.ngram_max}_c{config.c}",
        **config.params(),
        "random_state": SEED,
        "folds": len(fold_aucs),
    }
    fold_metrics = {f"roc_auc_fold_{fold}": auc for fold, auc in enumerate(fold_aucs)}
    return RunRecord(
        params, {"roc_auc": mean(fold_aucs), **fold_metrics}, _build_run_tags(data_dir)
    )


def _with_lineage(model: SentimentModel, run: RunRecord) -> SentimentModel:
    return model.described(
        run_id=run.run_id,
        experiment_name=EXPERIMENT_NAME,
        **run.params,
        vocab_size=model.vocabulary.size,
        metrics={
            name: round(run.metrics[name], REPORTED_DECIMALS) for name in _METRICS
        },
        trained_on=run.tags["feature_source"],
    )
