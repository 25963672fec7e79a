"""Approximate counting with mergeable sketches, which avoids shuffling every rare value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# 2^14 HyperLogLog buckets give distinct counts a standard error of about 0.8%.
HLL_PRECISION = 14

_NUM_SALT_BUCKETS = 512


def merge_salt() -> Column:
    """Return a salt for two-stage merging, so that no single task receives every partial sketch.

    Any bucket assignment is valid, so it is safe for a retried task to produce a different salt.
    """
    return spark_partition_id() % _NUM_SALT_BUCKETS


def estimate_frequent_items(
    df: DataFrame, item_col: str, by: Sequence[str], min_support: float
) -> DataFrame:
    """Return each group's frequent items with their ``estimated_count`` and the exact ``n_rows``.

    Every item whose relative frequency in its group is at least ``min_support`` is returned, and
    none below half of that. A frequent-items sketch with m slots overestimates by at most
    3.5 n / m, so it is sized for a quarter of ``min_support`` and filtered at three quarters.
    """
    max_items_tracked = lit(math.ceil(0.75 * 3.5 / (min_support / 4)))
    max_frequent_items = lit(math.ceil(2 / min_support))

    partial_sketches = (
        df.withColumn("lane", merge_salt())
        .groupBy(*by, "lane")
        .agg(
            call_function(
                "approx_top_k_accumulate", col(item_col), max_items_tracked
            ).alias("sketch"),
            count("*").alias("n_rows"),
        )
    )
    merged = partial_sketches.groupBy(*by).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("n_rows").alias("n_rows"),
    )
    estimates = call_function(
        "approx_top_k_estimate", col("sketch"), max_frequent_items
    )
    candidates = merged.select(
        *by, "n_rows", inline(estimates).alias(item_col, "estimated_count")
    )
    return candidates.where(
        col("estimated_count") >= 0.75 * min_support * col("n_rows")
    )
