"""Poisson bootstrap confidence intervals for ROC-AUC.

Each resample gives every row a Poisson(1) weight, independently of the other rows. Weights are
summed per score before the shuffle, and each resample's AUC is exact.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    min_by,
    percentile,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from sentimill.operators.metrics import compute_curve_metrics
from sentimill.operators.ordering import with_running_totals
from sentimill.operators.stratify import SEED

RESAMPLES = 500

# The Poisson(1) CDF, truncated where it becomes indistinguishable from 1 in double precision.
_POISSON_CDF = list(
    accumulate(1 / (math.e * math.factorial(count)) for count in range(18))
)


def roc_auc_interval(
    scored: DataFrame,
    unique_key: str,
    by: Sequence[str],
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute class counts, the exact ``roc_auc`` and its 95% confidence interval per group."""
    # Resample 0 is the original data and provides the point estimate.
    exploded = scored.withColumn("resample", explode(sequence(lit(0), lit(resamples))))
    weight = _poisson(xxhash64(lit(seed), unique_key, "resample"))
    weighted = exploded.withColumn(
        "times", when(col("resample") == 0, 1).otherwise(weight)
    )

    group_cols = [*by, "resample"]
    is_positive = col("is_positive").cast("int")
    histogram = weighted.groupBy(*group_cols, "positive_probability").agg(
        F.sum(col("times") * is_positive).alias("n_positive"),
        F.sum(col("times") * (1 - is_positive)).alias("n_negative"),
    )
    count_cols = ["n_positive", "n_negative"]
    nonempty_bins = histogram.where("n_positive + n_negative > 0")
    curves = with_running_totals(
        nonempty_bins, group_cols, "positive_probability", count_cols
    )

    bounds = percentile(when(col("resample") > 0, col("roc_auc")), [0.025, 0.975])
    return (
        compute_curve_metrics(curves, group_cols)
        .groupBy(*by)
        .agg(
            *[
                min_by(name, "resample").alias(name)
                for name in (*count_cols, "roc_auc")
            ],
            bounds[0].alias("auc_low"),
            bounds[1].alias("auc_high"),
        )
    )


def _poisson(random_bits: Column) -> Column:
    """Sample Poisson(1) by inverse CDF. The input is a hash, so retries are deterministic."""
    uniform = shiftrightunsigned(random_bits, 11) / 2.0**53
    sample = when(uniform < _POISSON_CDF[0], 0)
    for count, bound in enumerate(_POISSON_CDF[1:], start=1):
        sample = sample.when(uniform < bound, count)
    return sample.otherwise(len(_POISSON_CDF))
