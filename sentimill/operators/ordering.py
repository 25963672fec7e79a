"""Row numbers and running totals without sorting a whole table, or a whole group, in one task.

Rows are range-partitioned by the sort key. Each partition is processed by its own task, then
offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc_nulls_first,
    col,
    first,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from sentimill.execution import materialize
from sentimill.functions.arithmetic import zero_if_null
from sentimill.operators.groups import union_all

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33

_BUCKETS_PER_ROW = 4
_MAX_RANGES = 64


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers in the given order."""
    position = monotonically_increasing_id() % _ROWS_PER_PARTITION
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = _materialize_range_partitions(
        ordered.withColumn("_position", position)
    )

    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[col("_range")]
    return partitioned.select(
        *df.columns, (offset + col("_position")).alias(output_col)
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``<count>_through`` and ``<count>_total`` for each column in ``count_cols``.

    These are the group's inclusive running total by ascending ``order`` and the group's overall
    total. ``order`` must be non-null and unique within each group.
    """
    partitioned = _materialize_range_partitions(df.repartitionByRange(*by, order))
    partition_sums = partitioned.groupBy(*by, "_range").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )

    # Seed each partition with an offset row holding the sum of the preceding partitions. It sorts
    # first because its ``order`` is null.
    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_sums.select(
        *by,
        "_range",
        *[
            zero_if_null(F.sum(name).over(preceding_window)).alias(name)
            for name in count_cols
        ],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in count_cols],
    )

    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(asc_nulls_first(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = union_all([partitioned, offsets]).select(
        *df.columns,
        *[
            F.sum(name).over(running_window).alias(f"{name}_through")
            for name in count_cols
        ],
        *[
            first(f"{name}_total").over(running_window).alias(f"{name}_total")
            for name in count_cols
        ],
    )
    return running_totals.where(isnotnull(order))


def limit_by_key(
    df: DataFrame, unique_key: str, limit: int, highest: bool = False
) -> DataFrame:
    """Return the ``limit`` lowest- or highest-key rows, with ``position`` in ascending key order.

    A bound is computed from the key column alone and pushed down to the scan, so wide columns are
    read only from row groups near the result. To find it, keys are hashed into a few buckets per
    requested row. The top keys of ``limit`` buckets cover ``limit`` rows, so no task needs more.
    """
    key = col(unique_key)
    bucket_agg, bound_agg, order = (
        (F.max, F.min, key.desc()) if highest else (F.min, F.max, key.asc())
    )
    bucket = pmod(xxhash64(key), lit(_BUCKETS_PER_ROW * limit + 1))
    candidate_keys = (
        df.groupBy(bucket)
        .agg(bucket_agg(key).alias(unique_key))
        .orderBy(order)
        .limit(limit)
    )
    bound = candidate_keys.agg(bound_agg(key)).scalar()
    limited = (
        df.where(key >= bound if highest else key <= bound).orderBy(order).limit(limit)
    )
    return limited.withColumn("position", row_number().over(Window.orderBy(key)))


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate of a few narrow ranges that cover all values of an integer column.

    Unlike a join, it can be pushed down to a scan to skip the data between the ranges.
    """
    shifts = range(4, 64, 4)
    counts = df.agg(
        *[approx_count_distinct(shiftright(column, shift)) for shift in shifts]
    )
    shift = next(
        shift for shift, count in zip(shifts, counts.first()) if count <= _MAX_RANGES
    )
    ranges = (
        df.groupBy(shiftright(column, shift))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return reduce(
        or_, (col(column).between(low, high) for _, low, high in ranges), lit(False)
    )


def _materialize_range_partitions(partitioned: DataFrame) -> DataFrame:
    # Range boundaries are sampled. Materialize so that downstream readers and retried tasks all
    # see the same partitions.
    return materialize(partitioned.withColumn("_range", spark_partition_id()))
