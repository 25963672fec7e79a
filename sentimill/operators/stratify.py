"""Exact stratified splits that never shuffle the rows.

Each row's key is hashed with the seed. A few histogram passes over the key column find the hash
thresholds for each class, and rows are assigned to splits by comparing against them. Assignment is
independent of row order and file layout, and deterministic across task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftleft, shiftright, when, xxhash64

SEED = 42
HOLDOUT_DIVISOR = 5

# Each histogram pass resolves up to 12 more leading bits of the 64-bit hashes, so it returns at
# most 4,096 counts per split point.
_SHIFTS = (52, 40, 28, 16, 4, 0)

ClassSizes = Mapping[int, int]


def count_rows_by_class(rows: DataFrame) -> dict[int, int]:
    """Count rows per ``sentiment``. Expects rows labelled 0 or 1."""
    return dict(sorted(rows.groupBy("sentiment").count().collect()))


def compute_holdout_sizes(sizes: ClassSizes) -> dict[int, int]:
    """Allocate 20% of all rows, rounded up, across classes by the largest remainder method."""
    total = sum(sizes.values())
    n_holdout = -(-total // HOLDOUT_DIVISOR)
    holdout_sizes = {label: n_holdout * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_holdout * sizes[label] % total), label)
    )
    for label in by_remainder[: n_holdout - sum(holdout_sizes.values())]:
        holdout_sizes[label] += 1
    return holdout_sizes


def compute_split_sizes(sizes: ClassSizes) -> dict[str, int]:
    """Return the total ``n_train`` and ``n_test`` of the split."""
    n_test = sum(compute_holdout_sizes(sizes).values())
    return {"n_train": sum(sizes.values()) - n_test, "n_test": n_test}


def compute_fold_sizes(sizes: ClassSizes, n_folds: int) -> list[dict[int, int]]:
    """Return the class sizes of each fold. Within a class they differ by at most one."""
    return [
        {
            label: size * (fold + 1) // n_folds - size * fold // n_folds
            for label, size in sizes.items()
        }
        for fold in range(n_folds)
    ]


def with_split(
    rows: DataFrame, unique_key: str, sizes: ClassSizes, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` ("train" or "test"), with test sizes from ``compute_holdout_sizes``."""
    split_points = {
        label: [size] for label, size in compute_holdout_sizes(sizes).items()
    }
    split_index = _assign_split_index(rows, unique_key, split_points, seed)
    return rows.withColumn(
        "split_name", when(split_index == 0, "test").otherwise("train")
    )


def with_folds(
    rows: DataFrame, unique_key: str, sizes: ClassSizes, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold`` index, with fold sizes exactly matching ``compute_fold_sizes``."""
    split_points = {
        label: [size * fold // n_folds for fold in range(1, n_folds)]
        for label, size in sizes.items()
    }
    return rows.withColumn(
        "fold", _assign_split_index(rows, unique_key, split_points, seed)
    )


def _assign_split_index(
    rows: DataFrame,
    unique_key: str,
    split_points: Mapping[int, Sequence[int]],
    seed: int,
) -> Column:
    """Return each row's 0-based split index. Split points are row offsets within each class."""
    # xxhash64 is a bijection on 64-bit integers, so distinct keys never collide.
    key_hash = xxhash64(lit(seed), col(unique_key).cast("bigint"))
    targets = [
        (label, offset) for label, offsets in split_points.items() for offset in offsets
    ]
    thresholds = _find_split_thresholds(
        rows.select("sentiment", key_hash.alias("draw")), targets
    )
    conditions = [
        (col("sentiment") == label) & (key_hash >= threshold)
        for label, threshold in thresholds
    ]
    return sum((condition.cast("int") for condition in conditions), lit(0))


def _find_split_thresholds(
    hashes: DataFrame, split_points: Sequence[tuple[int, int]]
) -> list[tuple[int, int]]:
    """For each (label, n), find a threshold with exactly n of the class's hashes below it.

    A split point after the last row of its class has no effect and is omitted from the result.
    """
    thresholds = []
    searches = [
        (label, n_before, -(1 << 63), (1 << 63) - 1) for label, n_before in split_points
    ]
    for shift in _SHIFTS:
        if not searches:
            break
        in_search_range = lit(False)
        for label, _, low, high in searches:
            in_search_range |= (col("sentiment") == label) & col("draw").between(
                low, high
            )
        bucket_key = shiftleft(shiftright("draw", shift), shift)
        buckets = sorted(
            hashes.where(in_search_range)
            .groupBy("sentiment", bucket_key)
            .count()
            .collect()
        )

        next_searches = []
        for label, n_before, low, high in searches:
            for bucket_label, bucket_start, size in buckets:
                if bucket_label != label or not low <= bucket_start <= high:
                    continue
                if n_before >= size:
                    n_before -= size
                    continue
                if n_before == 0:
                    thresholds.append((label, bucket_start))
                else:
                    bucket_end = bucket_start + (1 << shift) - 1
                    next_searches.append((label, n_before, bucket_start, bucket_end))
                break
        searches = next_searches
    if searches:
        raise ValueError("Rows with the same key cannot be split apart")
    return thresholds
