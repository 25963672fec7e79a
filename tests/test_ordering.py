"""Tests for row numbering, running totals, quantiles and splits across many partitions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from sentimill.operators.ordering import (
    limit_by_key,
    with_row_numbers,
    with_running_totals,
)
from sentimill.operators.quantiles import compute_exact_quantiles
from sentimill.operators.stratify import (
    count_rows_by_class,
    compute_fold_sizes,
    compute_holdout_sizes,
    with_folds,
    with_split,
)
from sentimill.sources.literal_rows import create_dataframe
from tests.support.comparison import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def examples(spark, n_rows, partitions=4):
    sentiment = (col("id") % 7 == 0).cast("int").alias("sentiment")
    return spark.range(0, 3 * n_rows, 3, partitions).select("id", sentiment)


def test_rows_are_numbered_without_gaps(spark):
    numbered_df = with_row_numbers(
        spark.range(5_000).repartition(5), [desc("id")], "number"
    )
    assert_same_rows(numbered_df, [(value, 5_000 - value) for value in range(5_000)])


def test_running_totals_match_window_function_with_skewed_null_key(spark):
    group_key = when(col("id") % 3 == 0, col("id") % 50)
    df = spark.range(4_000).select(
        group_key.alias("group"), "id", (col("id") % 5).alias("n")
    )
    window = Window.partitionBy("group")
    expected_df = df.select(
        "*", F.sum("n").over(window.orderBy("id")), F.sum("n").over(window)
    )
    assert_same_rows(
        with_running_totals(df, ["group"], "id", ["n"]), collect_rows(expected_df)
    )


def test_exact_quantiles_match_numpy_interpolation(spark):
    rng = random.Random(3)
    groups = {
        size: [round(rng.gauss(), 2) for _ in range(size)] for size in (1, 2, 7, 3_000)
    }
    rows = [
        {"size": size, "value": value}
        for size, values in groups.items()
        for value in values
    ]
    histogram_df = (
        create_dataframe(spark, rows, "size int, value double")
        .groupBy("size", "value")
        .count()
    )
    probabilities = {"low": 0.0, "median": 0.5, "p95": 0.95, "high": 1.0}
    expected = [
        (size, size, *np.quantile(values, list(probabilities.values())).tolist())
        for size, values in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(histogram_df, ["size"], "value", probabilities),
        expected,
    )


def test_limit_by_key_returns_lowest_or_highest_keys(spark):
    df = spark.range(100).repartition(4)
    assert_same_rows(limit_by_key(df, "id", 2), [(0, 1), (1, 2)])
    assert_same_rows(limit_by_key(df, "id", 2, highest=True), [(98, 1), (99, 2)])
    assert limit_by_key(df, "id", 500).count() == 100


def test_holdout_sizes_preserve_class_proportions_within_one_row():
    for n_negative in range(1, 40):
        for n_positive in range(1, 40):
            counts, total = {0: n_negative, 1: n_positive}, n_negative + n_positive
            holdout_sizes, n_test = compute_holdout_sizes(counts), -(-total // 5)
            assert sum(holdout_sizes.values()) == n_test
            assert all(
                abs(holdout_sizes[label] - n_test * counts[label] / total) < 1
                for label in counts
            )


@pytest.mark.parametrize("size", [0, 1, 2, 11, 200_003])
def test_stratified_split_has_exact_class_counts(spark, size):
    df = examples(spark, size)
    class_counts = count_rows_by_class(df)
    holdout_df = with_split(df, "id", class_counts).where("split_name = 'test'")
    assert Counter(count_rows_by_class(holdout_df)) == Counter(
        compute_holdout_sizes(class_counts)
    )


def test_split_depends_on_seed_but_not_on_partitioning_or_id_order(spark):
    def get_holdout_ids(df, **options):
        split_df = with_split(df, "id", count_rows_by_class(df), **options)
        return sorted(row.id for row in split_df.where("split_name = 'test'").collect())

    holdout_ids = get_holdout_ids(examples(spark, 5_000))
    assert holdout_ids == get_holdout_ids(
        examples(spark, 5_000, partitions=1).orderBy(desc("id"))
    )
    assert holdout_ids != get_holdout_ids(examples(spark, 5_000), seed=7)
    assert np.mean(holdout_ids) == pytest.approx(7_500, rel=0.07)


def test_folds_differ_by_at_most_one_row_per_class(spark):
    df = examples(spark, 50_003)
    class_counts = count_rows_by_class(df)
    folds_df = with_folds(df, "id", class_counts, 5)
    fold_sizes = [
        count_rows_by_class(folds_df.where(col("fold") == fold)) for fold in range(5)
    ]
    assert fold_sizes == compute_fold_sizes(class_counts, 5)
    assert all(
        np.ptp([fold[label] for fold in fold_sizes]) <= 1 for label in class_counts
    )


def test_split_rejects_duplicate_keys(spark):
    df = examples(spark, 50).withColumn("id", lit(1))
    with pytest.raises(ValueError, match="same key"):
        with_split(df, "id", count_rows_by_class(df))
