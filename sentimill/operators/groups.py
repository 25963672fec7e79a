"""Skew-resistant helpers for grouping, joining and aggregating."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    inline,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

_N_SALTS = 1_024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_aggregates(
    aggregates: Sequence[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Merge DataFrames that each have one row per group, combining their columns.

    Unlike chained outer joins, this needs a single shuffle and supports null keys or no key.
    """
    unioned = union_all(aggregates)
    value_cols = [name for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(
        *[first(name, True).alias(name) for name in value_cols]
    )


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's aggregate, or to a single-row aggregate if ``by`` is empty."""
    if by:
        return rows.join(aggregate, list(by))
    global_agg = aggregate.select(struct("*")).scalar()
    return rows.select("*", inline(array(global_agg)))


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Perform a many-to-one inner join, salting by ``spread_by`` to distribute hot keys.

    Lookup rows are replicated only for salts that occur for their key, so ordinary keys stay cheap.
    """
    salted = skewed_df.withColumn("_salt", pmod(xxhash64(spread_by), lit(_N_SALTS)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "_salt"]).drop("_salt")


def row_count(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery for use in another DataFrame."""
    return rows.agg(count("*")).scalar()


def aggregate_by_name(
    rows: DataFrame,
    name_column: str,
    aggregates: Mapping[str, Sequence[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute named sets of aggregates in a single pass, returning one row per group and name."""
    structs = [
        struct(lit(name).alias(name_column), *columns)
        for name, columns in aggregates.items()
    ]
    return (
        rows.groupBy(*by)
        .agg(array(*structs).alias("entry"))
        .select(*by, inline("entry"))
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values.

    Partial aggregation drops superseded rows before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("row")
    )
    return latest.select(*keys, "row.*").select(*rows.columns)


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so a group's task receives at most
    that many rows from each upstream partition.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= limit)


def count_duplicates(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``duplicates`` per group, excluding each key's first row. Nulls compare as equal."""
    key_counts = rows.groupBy(*by, *keys).count()
    return key_counts.groupBy(*by).agg(
        coalesce(F.sum(col("count") - 1), lit(0)).alias("duplicates")
    )
