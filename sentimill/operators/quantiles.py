"""Quantiles and IQR-based outlier detection. Exact quantiles use linear interpolation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    isnotnull,
    percentile,
    sqrt,
    try_divide,
    when,
)

from sentimill.functions.arithmetic import zero_if_null
from sentimill.operators.groups import join_aggregate
from sentimill.operators.ordering import with_running_totals
from sentimill.thresholds import OUTLIER_IQR_FACTOR

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000


def compute_exact_quantiles(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``n_rows`` and the named quantiles per group from ``value_col`` and its ``count``.

    Use this for high-cardinality values. Spark's built-in ``percentile`` holds a group's distinct
    values in one task, which only suits low-cardinality values such as text lengths.
    """
    ranked = with_running_totals(histogram, by, value_col, ["count"])

    def interpolate_quantile(probability: float) -> Column:
        position = (col("count_total") - 1) * probability
        lower = F.min(when(col("count_through") > floor(position), col(value_col)))
        upper = F.min(when(col("count_through") > ceil(position), col(value_col)))
        return lower + F.max(position - floor(position)) * (upper - lower)

    return ranked.groupBy(*by).agg(
        F.sum("count").alias("n_rows"),
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
    )


def build_length_histogram(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each non-null ``text_length`` per group.

    Texts of k distinct lengths total at least about k^2/2 characters, so a group's histogram stays
    small enough for ``percentile`` regardless of table size.
    """
    return df.where(isnotnull("text_length")).groupBy(*by, "text_length").count()


def describe_lengths(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of text length per group."""
    length = col("text_length")
    count = col("count")
    # Use exact decimal sums to avoid catastrophic cancellation in the variance.
    exact_count = count.cast("decimal(38, 0)")
    n = F.sum(exact_count)
    total = F.sum(exact_count * length)
    sum_squares = F.sum(exact_count * length * length)
    variance = try_divide((n * sum_squares - total * total).cast("double"), n * (n - 1))
    quartiles = percentile(length, [0.25, 0.5, 0.75], count)
    return histogram.groupBy(*by).agg(
        F.sum(count).alias("n_rows"),
        (total.cast("double") / n).alias("mean_value"),
        sqrt(variance).alias("std_value"),
        F.min(length).alias("min_value"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("median_value"),
        quartiles[2].alias("q3"),
        F.max(length).alias("max_value"),
    )


def compute_length_fences(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute quartiles and Tukey's fences per group from a length histogram."""
    quartiles = percentile("text_length", [0.25, 0.75], col("count"))
    q1, q3 = quartiles[0], quartiles[1]
    margin = OUTLIER_IQR_FACTOR * (q3 - q1)
    return histogram.groupBy(*by).agg(
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - margin).alias("lower_fence"),
        (q3 + margin).alias("upper_fence"),
    )


def outlier_type() -> Column:
    """Classify ``text_length`` as "short" or "long" if outside the row's fences, otherwise null."""
    length = col("text_length")
    return when(length < col("lower_fence"), "short").when(
        length > col("upper_fence"), "long"
    )


def count_length_outliers(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_texts``, the fences and the short and long outlier counts per group."""
    fences = compute_length_fences(histogram, by)

    def count_outliers(kind: str) -> Column:
        return zero_if_null(F.sum(when(outlier_type() == kind, col("count"))))

    return (
        join_aggregate(histogram, fences, by)
        .groupBy(*by)
        .agg(
            F.sum("count").alias("n_texts"),
            *[F.max(name).alias(name) for name in fences.columns if name not in by],
            count_outliers("short").alias("short_outliers"),
            count_outliers("long").alias("long_outliers"),
        )
    )
