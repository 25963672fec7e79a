"""Data quality checks for labelled text.

The text is scanned once and reduced to a few narrow quality flags per row, which all checks use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    max_by,
    struct,
    when,
)

from sentimill.functions.arithmetic import zero_if_null
from sentimill.functions.labels import binary_label, label_class
from sentimill.functions.rules import (
    Rules,
    failed_rules,
    labelled_text_rules,
    quarantine_rules,
    review_rules,
    validation_status,
)
from sentimill.functions.text import fingerprint, has_non_ascii, is_missing_marker
from sentimill.operators.groups import (
    aggregate_by_name,
    count_duplicates,
    merge_aggregates,
)
from sentimill.operators.quantiles import count_length_outliers, build_length_histogram
from sentimill.thresholds import DOMINANT_CLASS_PCT

# Prefixes for per-rule and per-column flags. As top-level columns, each takes one bit when cached.
_VIOLATION_PREFIX = "broken:"
_NULL_PREFIX = "null:"


def compute_review_quality_flags(reviews: DataFrame, *keep_cols: str) -> DataFrame:
    """Compute quality flags for ingested reviews. Duplicates are identified by ``review_id``."""
    return reviews.select(
        *keep_cols,
        col("row_no").alias("position"),
        col("review_id").alias("identity"),
        lit(False).alias("malformed"),
        *_quality_flag_columns(
            review_rules(), reviews.columns, "review_text", "sentiment"
        ),
    )


def line_rules() -> Rules:
    """Return the strict two-column schema rules. Wider lines violate only ``extra_columns``."""
    is_malformed = col("malformed")
    rules = labelled_text_rules("review", "label")
    # An empty field is read as null, so a review can never be empty.
    del rules["text_empty"]
    return {"extra_columns": is_malformed} | {
        name: ~is_malformed & rules[name] for name in rules
    }


def compute_line_quality_flags(lines: DataFrame) -> DataFrame:
    """Compute quality flags for parsed lines. Duplicates are identified by review and label."""
    return lines.select(
        col("line_no").alias("position"),
        fingerprint("review", "label").alias("identity"),
        "malformed",
        *_quality_flag_columns(line_rules(), ["review", "label"], "review", "label"),
    )


def summarize_quality(flags_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with counts by issue type and the validation status.

    ``violations`` maps each rule, and ``nulls`` each column, to its count. Malformed rows are
    counted only in ``malformed_lines`` and under the rule they violate.
    """
    well_formed = flags_df.where(~col("malformed"))
    class_counts = well_formed.where(isnotnull("label")).groupBy(*by, "label").count()
    aggregates = [
        _aggregate_additive_counts(flags_df, by),
        count_duplicates(well_formed, ["identity"], by),
        count_length_outliers(build_length_histogram(well_formed, by), by),
        class_counts.groupBy(*by).agg(
            count("*").alias("n_classes"),
            F.max("count").alias("top_class_rows"),
            max_by("label", struct("count", "label")).alias("top_class"),
        ),
    ]
    nullable_cols = (
        "duplicates",
        "short_outliers",
        "long_outliers",
        "n_classes",
        "top_class_rows",
    )
    counts = merge_aggregates(aggregates, by).withColumns(
        {name: zero_if_null(name) for name in nullable_cols}
    )
    outliers = col("short_outliers") + col("long_outliers")
    return counts.withColumns(
        {
            "outliers": outliers,
            "imbalanced": is_dominant_class("top_class_rows", col("n_rows")),
            "status": validation_status(
                col("schema_error_rows") + col("malformed_lines") > 0
            ),
            "review_recommended": col("missing_cells") + col("duplicates") + outliers
            > 0,
        }
    )


def is_dominant_class(class_count_col: str, total_count: Column) -> Column:
    """Check whether a class exceeds the imbalance threshold, using integer arithmetic."""
    return col(class_count_col) * 100 > total_count * DOMINANT_CLASS_PCT


def schema_errors(flags_df: DataFrame) -> DataFrame:
    """Return one row per rule violation, with its ``position`` and ``rule_name``."""
    rule_names = [
        when(flag, name)
        for name, flag in _get_flags_by_prefix(flags_df, _VIOLATION_PREFIX).items()
    ]
    errors = flags_df.where(col("invalid") | col("malformed"))
    exploded = errors.select("position", explode(array(*rule_names)).alias("rule_name"))
    return exploded.where(isnotnull("rule_name"))


def count_violations(
    df: DataFrame, rules: Rules, position_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``violations`` and the first failing position per group and rule."""
    aggregates = {
        name: [
            count("*").alias("n_rows"),
            count_if(is_violated).alias("violations"),
            F.min(when(is_violated, col(position_col))).alias(f"first_{position_col}"),
        ]
        for name, is_violated in rules.items()
    }
    return aggregate_by_name(df, "rule_name", aggregates, by)


def split_by_validity(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid reviews with integer labels, and invalid ones unchanged with ``reasons``."""
    reasons = failed_rules(quarantine_rules())
    return (
        reviews.where(reasons == "").withColumn("sentiment", binary_label()),
        reviews.where(reasons != "").withColumn("reasons", reasons),
    )


def missing_value_counts(text: Column) -> list[Column]:
    """Return aggregates that count nulls, empty strings and missing-value markers."""
    return [
        count_if(text.isNull()).alias("n_null"),
        count_if(text == "").alias("n_empty"),
        count_if(is_missing_marker(text)).alias("n_marker"),
    ]


def _quality_flag_columns(
    rules: Rules, columns: Sequence[str], text_col: str, label_col: str
) -> list[Column]:
    violations = {name: coalesce(rule, lit(False)) for name, rule in rules.items()}
    return [
        *[flag.alias(_VIOLATION_PREFIX + name) for name, flag in violations.items()],
        *[_quoted_column(name).isNull().alias(_NULL_PREFIX + name) for name in columns],
        greatest(*violations.values()).alias("invalid"),
        length(text_col).alias("text_length"),
        has_non_ascii(text_col).alias("non_ascii"),
        label_class(label_col).alias("label"),
    ]


def _get_flags_by_prefix(flags_df: DataFrame, prefix: str) -> dict[str, Column]:
    names = [name for name in flags_df.columns if name.startswith(prefix)]
    return {name.removeprefix(prefix): _quoted_column(name) for name in names}


def _quoted_column(name: str) -> Column:
    """Reference a column by its backtick-quoted name, as extra column names may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def _aggregate_additive_counts(flags_df: DataFrame, by: Sequence[str]) -> DataFrame:
    is_well_formed = ~col("malformed")
    violations = {
        name: count_if(flag)
        for name, flag in _get_flags_by_prefix(flags_df, _VIOLATION_PREFIX).items()
    }
    nulls = {
        name: count_if(is_well_formed & flag)
        for name, flag in _get_flags_by_prefix(flags_df, _NULL_PREFIX).items()
    }

    def as_map(counts: dict[str, Column]) -> Column:
        return map_from_arrays(lit(list(counts)), array(*counts.values()))

    return flags_df.groupBy(*by).agg(
        count_if(is_well_formed).alias("n_rows"),
        count_if("malformed").alias("malformed_lines"),
        count_if(is_well_formed & col("invalid")).alias("schema_error_rows"),
        sum(nulls.values()).alias("missing_cells"),
        count_if("non_ascii").alias("non_ascii_rows"),
        as_map(violations).alias("violations"),
        as_map(nulls).alias("nulls"),
    )
