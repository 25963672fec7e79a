"""Evaluation of logged predictions against human audit labels.

A prediction's ground truth is its latest audit label that is exactly "positive" or "negative".
Predictions without such a label are excluded.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from sentimill.execution import cached, run_in_parallel
from sentimill.functions.arithmetic import ratio_or_zero, zero_if_null
from sentimill.functions.labels import NEGATIVE, POSITIVE
from sentimill.functions.scores import prediction_warnings, predicts_positive
from sentimill.operators.bootstrap import RESAMPLES, roc_auc_interval
from sentimill.operators.documents import review_documents
from sentimill.operators.groups import union_all
from sentimill.operators.metrics import (
    compute_binary_metrics,
    confusion_counts,
    confusion_ratios,
    compute_curve_metrics,
    estimate_roc_auc,
    build_score_curve,
    join_audit_labels,
)
from sentimill.operators.scoring import SentimentModel, predict_probabilities_by_model
from sentimill.sources.literal_rows import create_dataframe
from sentimill.sources.model_registry import DEPLOYED, ModelRegistry
from sentimill.sources.prediction_log import LOGGED_DECIMALS
from sentimill.sources.sinks import distinct_values, publish_csv
from sentimill.sources.tables import read_table
from sentimill.sources.workspace import resolve_output_folder

CALIBRATION_BINS = 10

# Minimum number of audited rows per class for a reliable bootstrap confidence interval.
MIN_ROWS_FOR_INTERVAL = 30

_SCORE_KEY = ("model_version", "positive_probability")
_BACKTEST_SCHEMA = """model_name string, n_rows bigint, accuracy double, precision_score double,
    recall_score double, f1_score double, roc_auc double, is_best boolean"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per model version."""
    return (
        _read_audited_predictions(spark, data_dir)
        .groupBy("model_version")
        .agg(
            count("*").alias("n_rows"), *confusion_counts(col("sentiment") == POSITIVE)
        )
        .withColumns(confusion_ratios())
    )


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC per model version, plus an overall row with a null version."""
    curve_df = build_score_curve(
        _read_audited_predictions(spark, data_dir), ["model_version"], with_overall=True
    )
    # Add a placeholder curve point so the overall row exists even with no audited predictions.
    placeholder_df = create_dataframe(spark, [{}], "model_version string")
    metrics_df = compute_curve_metrics(
        union_all([curve_df, placeholder_df]), ["model_version"]
    )
    count_cols = [
        zero_if_null(name).alias(name) for name in ("n_positive", "n_negative")
    ]
    return metrics_df.select("model_version", *count_cols, "roc_auc")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall curves per model version, one row per logged probability.

    Rows with a probability strictly above the threshold count as predicted positive.
    """
    curve_df = build_score_curve(
        _read_audited_predictions(spark, data_dir), ["model_version"]
    )
    tp = col("n_positive_total") - col("n_positive_through")
    fp = col("n_negative_total") - col("n_negative_through")
    return curve_df.select(
        "model_version",
        col("positive_probability").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        ratio_or_zero(tp, "n_positive_total").alias("recall_score"),
        ratio_or_zero(fp, "n_negative_total").alias("false_positive_rate"),
        ratio_or_zero(tp, tp + fp).alias("precision_score"),
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean probability with the observed positive rate per version and 0.1-wide bin."""
    probability = col("positive_probability")
    label = col("is_positive").cast("double")
    scaled_probability = greatest(CALIBRATION_BINS * probability, lit(0))
    bin_no = floor(least(scaled_probability, lit(CALIBRATION_BINS - 1))).cast("int")
    return (
        _read_audited_predictions(spark, data_dir)
        .groupBy("model_version", bin_no.alias("bin_no"))
        .agg(
            count("*").alias("n_rows"),
            count_if("is_positive").alias("n_positive"),
            avg(probability).alias("mean_probability"),
            avg(label).alias("positive_rate"),
            avg((probability - label) ** 2).alias("brier_score"),
        )
    )


def accuracy_by_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per combination of the two warning flags to check if they predict errors."""
    true_label = when(col("is_positive"), POSITIVE).otherwise(NEGATIVE)
    warning_flags = prediction_warnings()
    # The unpartitioned window covers at most four rows, one per combination of warning flags.
    total_errors = F.sum("n_wrong").over(Window.partitionBy())
    return (
        _read_audited_predictions(spark, data_dir)
        .withColumns(warning_flags)
        .groupBy(*warning_flags)
        .agg(
            count("*").alias("n_rows"),
            count_if(col("sentiment") != true_label).alias("n_wrong"),
        )
        .withColumn("accuracy", (col("n_rows") - col("n_wrong")) / col("n_rows"))
        .withColumn("error_share", try_divide("n_wrong", total_errors))
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC per traffic batch to within 0.01 to find where the model ranks poorly."""
    return estimate_roc_auc(
        _read_audited_predictions(spark, data_dir), ["traffic_batch"]
    )


def bootstrap_auc_interval(
    spark: SparkSession, data_dir: str, *, resamples: int = RESAMPLES
) -> DataFrame:
    """Bootstrap a 95% ROC-AUC confidence interval for versions with 30+ audited rows per class."""
    audited_df = _read_audited_predictions(spark, data_dir).select(
        "log_id", *_SCORE_KEY, "is_positive"
    )
    # Co-locate rows with the same score before replicating them, so their draws aggregate locally.
    rebalanced_df = audited_df.hint("rebalance", *_SCORE_KEY)
    intervals_df = roc_auc_interval(
        rebalanced_df, "log_id", ["model_version"], resamples
    )
    return intervals_df.where(
        least("n_positive", "n_negative") >= MIN_ROWS_FOR_INTERVAL
    )


def backtest_stored_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest and rank every stored model with a non-empty vocabulary on all audited traffic.

    ROC-AUC uses probabilities rounded to the logged precision. The deployed model wins ties. The
    comparison is published as CSV to ``reports/backtest``; no model is promoted.
    """
    registry = ModelRegistry(spark, data_dir)
    model_names = distinct_values(
        registry.inventory().where("n_terms > 0"), "model_name"
    )
    models = dict(
        zip(
            model_names,
            run_in_parallel(
                spark, [partial(registry.load, name) for name in model_names]
            ),
        )
    )
    metric_rows = (
        _run_backtest(_read_audited_predictions(spark, data_dir), models)
        if models
        else []
    )

    def sort_key(row: Row) -> tuple:
        return -(row.roc_auc or 0), row.model_name != DEPLOYED, row.model_name

    ranked_rows = sorted(metric_rows, key=sort_key)
    comparison_rows = [
        row.asDict() | {"is_best": row is ranked_rows[0]} for row in ranked_rows
    ]
    comparison_df = create_dataframe(spark, comparison_rows, _BACKTEST_SCHEMA).coalesce(
        1
    )
    publish_csv(
        comparison_df, resolve_output_folder(spark, output_dir) / "reports" / "backtest"
    )
    return comparison_df


def _run_backtest(
    audited_df: DataFrame, models: Mapping[str, SentimentModel]
) -> list[Row]:
    documents_df = review_documents(audited_df, "log_id", "is_positive")
    group_cols = ["model_name"]
    rounded_probability = F.round("positive_probability", LOGGED_DECIMALS)
    with cached(
        predict_probabilities_by_model(documents_df, models, *group_cols)
    ) as scored_df:
        count_exprs = count("*").alias("n_rows"), *confusion_counts(predicts_positive())
        confusion_df = (
            scored_df.groupBy(*group_cols)
            .agg(*count_exprs)
            .withColumns(confusion_ratios())
        )
        auc_df = compute_binary_metrics(
            scored_df.withColumn("positive_probability", rounded_probability),
            group_cols,
        )
        return confusion_df.join(
            auc_df.select(*group_cols, "roc_auc"), group_cols
        ).collect()


def _read_audited_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_audit_labels(
        read_table(spark, data_dir, "prediction_log"),
        read_table(spark, data_dir, "audit_labels"),
    )
