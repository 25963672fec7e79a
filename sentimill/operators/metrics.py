"""Binary classification metrics, with ground truth in the boolean column ``is_positive``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    percentile_approx,
    try_divide,
    unix_micros,
    when,
)

from sentimill.functions.arithmetic import ratio_or_zero, zero_if_null
from sentimill.functions.labels import NEGATIVE, POSITIVE, is_sentiment_name
from sentimill.functions.scores import predicts_positive
from sentimill.operators.groups import aggregate_by_name
from sentimill.operators.ordering import with_running_totals
from sentimill.operators.quantiles import SKETCH_ACCURACY

# ``estimate_roc_auc`` reduces each class to this many evenly spaced quantiles.
_NUM_QUANTILES = 160


def join_audit_labels(log: DataFrame, audit_labels: DataFrame) -> DataFrame:
    """Inner join log rows to their latest valid audit label, adding ``is_positive``.

    Timestamp ties resolve to the negative label.
    """
    # Pack the timestamp and label into one integer to keep this a hash aggregation.
    negative_bit = (col("expected_sentiment") == NEGATIVE).cast("bigint")
    latest_packed = F.max(2 * unix_micros("labelled_at") + negative_bit)
    latest_labels = (
        audit_labels.where(is_sentiment_name("expected_sentiment"))
        .groupBy("log_id")
        .agg((latest_packed % 2 == 0).alias("is_positive"))
    )
    return log.join(latest_labels, "log_id")


def actual_class_counts() -> list[Column]:
    """Return aggregates that count the rows of each true class."""
    return [
        count_if("is_positive").alias("n_positive"),
        count_if(~col("is_positive")).alias("n_negative"),
    ]


def confusion_counts(predicted_positive: Column) -> list[Column]:
    """Return aggregates for the four cells of the confusion matrix."""
    actual = col("is_positive")
    return [
        count_if(predicted_positive & actual).alias("tp"),
        count_if(predicted_positive & ~actual).alias("fp"),
        count_if(~predicted_positive & actual).alias("fn"),
        count_if(~predicted_positive & ~actual).alias("tn"),
    ]


def confusion_ratios() -> dict[str, Column]:
    """Return accuracy, precision, recall and F1 from the confusion counts; 0 where undefined."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def build_score_curve(
    scored: DataFrame, by: Sequence[str], with_overall: bool = False
) -> DataFrame:
    """Compute class counts and their running totals per group and distinct probability.

    ``with_overall`` adds a grand total group whose ``by`` columns are null.
    """
    keys = [*by, "positive_probability"]
    if with_overall:
        grouped = scored.groupingSets([keys, ["positive_probability"]], *keys)
    else:
        grouped = scored.groupBy(*keys)
    histogram = grouped.agg(*actual_class_counts())
    return with_running_totals(
        histogram, by, "positive_probability", ["n_positive", "n_negative"]
    )


def concordant_pairs() -> Column:
    """Count the concordant pairs for a row of ``build_score_curve``. Ties count as 0.5."""
    return col("n_positive") * (col("n_negative_through") - col("n_negative") / 2)


def compute_curve_metrics(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class sizes, exact ``roc_auc``, and confusion counts and ratios per group."""
    n_positive = F.sum("n_positive")
    n_negative = F.sum("n_negative")

    def sum_if(count_col: str, condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col(count_col))))

    totals = curve.groupBy(*by).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        try_divide(F.sum(concordant_pairs()), 1.0 * n_positive * n_negative).alias(
            "roc_auc"
        ),
        sum_if("n_positive", predicts_positive()).alias("tp"),
        sum_if("n_negative", predicts_positive()).alias("fp"),
        sum_if("n_positive", ~predicts_positive()).alias("fn"),
        sum_if("n_negative", ~predicts_positive()).alias("tn"),
    )
    return totals.withColumns(confusion_ratios())


def compute_binary_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run ``compute_curve_metrics`` for rows with ``positive_probability`` and ``is_positive``."""
    return compute_curve_metrics(build_score_curve(scored, by), by)


def estimate_roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact class sizes and ``roc_auc`` to within 0.01 per group, in one unsorted pass.

    Each class is reduced to evenly spaced quantiles of a mergeable sketch. The CDF error is at most
    1/320 + 1/1000 per class, and the AUC error is at most the sum over both classes. Unlike with
    fixed-width bins, this bound holds however tightly the scores are clustered.
    """
    percentiles_sql = ", ".join(
        f"{(i + 0.5) / _NUM_QUANTILES}D" for i in range(_NUM_QUANTILES)
    )

    def summarize_class(in_class: Column) -> list[Column]:
        scores = when(in_class, col("positive_probability"))
        quantiles = percentile_approx(
            scores, expr(f"array({percentiles_sql})"), SKETCH_ACCURACY
        )
        return [count(scores).alias("class_size"), quantiles.alias("points")]

    is_positive = col("is_positive")
    is_negative = ~col("is_positive")
    class_aggs = {
        POSITIVE: summarize_class(is_positive),
        NEGATIVE: summarize_class(is_negative),
    }
    quantiles_df = aggregate_by_name(scored, "class", class_aggs, by).select(
        *by,
        "class_size",
        (col("class") == POSITIVE).alias("is_positive"),
        explode_outer("points").alias("point"),
    )

    # Each group has at most 2 * _NUM_QUANTILES rows from here on.
    cumulative_negatives = count_if(is_negative).over(
        Window.partitionBy(*by).orderBy("point")
    )
    tied_negatives = count_if(is_negative).over(Window.partitionBy(*by, "point"))
    ranked = quantiles_df.withColumn(
        "beaten", (cumulative_negatives - tied_negatives / 2) / _NUM_QUANTILES
    )
    n_positive = F.max(when(is_positive, col("class_size")))
    n_negative = F.max(when(is_negative, col("class_size")))
    auc = avg(when(is_positive, col("beaten")))
    return ranked.groupBy(*by).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        when((n_positive > 0) & (n_negative > 0), auc).alias("roc_auc"),
    )
