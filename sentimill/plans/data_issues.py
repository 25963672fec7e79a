"""Data quality jobs that each detail one type of issue, for investigating validation failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    length,
    when,
)

from sentimill.execution import materialize
from sentimill.functions.arithmetic import percentage, zero_if_null
from sentimill.functions.labels import label_class, numeric_label
from sentimill.functions.rules import Rules, review_rules
from sentimill.functions.text import (
    fingerprint,
    has_non_ascii,
    is_full_match,
    strip,
    review_without_missing_markers,
)
from sentimill.operators.groups import (
    aggregate_by_name,
    join_aggregate,
    row_count,
    merge_aggregates,
    top_per_group,
)
from sentimill.operators.ordering import with_row_numbers
from sentimill.operators.parsing import split_lines
from sentimill.operators.quality import (
    count_violations,
    is_dominant_class,
    line_rules,
    missing_value_counts,
    compute_review_quality_flags,
    schema_errors,
)
from sentimill.operators.quantiles import (
    count_length_outliers,
    compute_length_fences,
    build_length_histogram,
    outlier_type,
)
from sentimill.plans.validation import LISTED_EXAMPLES
from sentimill.sources.tables import REVIEW_COLUMNS, read_table


def schema_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reviews that violate each schema rule and report the first offending row."""
    return _summarize_violations(
        read_table(spark, data_dir, "raw_reviews"), review_rules(), "row_no"
    )


def labelled_line_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty lines of a tab-separated file that violate each schema rule."""
    lines = split_lines(read_table(spark, data_dir, "labelled_lines"))
    return _summarize_violations(lines, line_rules(), "line_no")


def list_schema_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all schema errors in the raw reviews; the validation report truncates this list."""
    quality_flags = compute_review_quality_flags(
        read_table(spark, data_dir, "raw_reviews")
    )
    return schema_errors(quality_flags).withColumnRenamed("position", "row_no")


def missing_values_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and missing-value markers in each review column that has any."""
    aggregates = {
        name: [*missing_value_counts(col(name)), count("*").alias("n_rows")]
        for name in REVIEW_COLUMNS
    }
    return (
        aggregate_by_name(
            read_table(spark, data_dir, "raw_reviews"), "column_name", aggregates
        )
        .withColumn("n_missing", col("n_null") + col("n_empty") + col("n_marker"))
        .withColumn("missing_pct", percentage("n_missing", "n_rows"))
        .where(col("n_missing") > 0)
        .drop("n_rows")
    )


def column_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each string column per delivery, to detect upstream schema drift.

    ``found_type`` is the widest type present: blank, integer, decimal or text.
    """

    def build_type_aggregates(name: str) -> list[Column]:
        return [
            count("*").alias("n_rows"),
            count_if(isnull(name) | (col(name) == "")).alias("n_blank"),
            count_if(is_full_match(name, "-?[0-9]+")).alias("n_integer"),
            count_if(is_full_match(name, r"-?[0-9]+\.[0-9]+")).alias("n_decimal"),
            F.max(length(name)).alias("max_length"),
        ]

    reviews = read_table(spark, data_dir, "raw_reviews")
    aggregates = {name: build_type_aggregates(name) for name in REVIEW_COLUMNS}
    counts = aggregate_by_name(reviews, "column_name", aggregates, by=["data_version"])
    n_text = col("n_rows") - col("n_blank") - col("n_integer") - col("n_decimal")
    inferred_type = (
        when(n_text > 0, "text")
        .when(col("n_decimal") > 0, "decimal")
        .when(col("n_integer") > 0, "integer")
        .otherwise("blank")
    )
    return counts.select(
        "data_version",
        "column_name",
        "n_rows",
        "n_blank",
        "n_integer",
        "n_decimal",
        n_text.alias("n_text"),
        inferred_type.alias("found_type"),
        "max_length",
    )


def duplicate_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate review IDs. An ``n_versions`` above 1 indicates conflicting content."""
    content_hash = fingerprint("title", "review_text", "sentiment")
    return (
        read_table(spark, data_dir, "raw_reviews")
        .groupBy("review_id")
        .agg(
            count("*").alias("n_rows"),
            (count("*") - 1).alias("duplicates"),
            count_distinct(content_hash).alias("n_versions"),
            count_distinct("data_version").alias("n_deliveries"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
        .where(col("duplicates") > 0)
    )


def duplicate_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reviews with identical combined text and numeric label, regardless of review ID."""
    reviews = read_table(spark, data_dir, "raw_reviews")
    combined_text = strip(review_without_missing_markers())
    # Group by hash to keep text out of both aggregation shuffles; join it back for duplicates only.
    duplicates = (
        reviews.groupBy(fingerprint(combined_text), numeric_label().alias("label"))
        .agg(
            F.min("row_no").alias("first_row_no"),
            count("*").alias("n_rows"),
            (count("*") - 1).alias("duplicates"),
            count_distinct("review_id").alias("n_ids"),
        )
        .where(col("duplicates") > 0)
    )
    texts = reviews.select(
        col("row_no").alias("first_row_no"), combined_text.alias("review")
    )
    return texts.join(duplicates, "first_row_no").select(
        "first_row_no", "review", "label", "n_rows", "duplicates", "n_ids"
    )


def length_outlier_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reviews whose text length is an outlier under the interquartile range (IQR) rule."""
    lengths = _read_text_lengths(spark, data_dir)
    fences = compute_length_fences(build_length_histogram(lengths))
    return (
        join_aggregate(lengths, fences)
        .withColumn("side", outlier_type())
        .where(isnotnull("side"))
        .select(
            "row_no", "review_id", "text_length", "side", "lower_fence", "upper_fence"
        )
    )


def length_fences_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text length quartiles and outlier counts per delivery, without sorting the reviews.

    A length histogram is as compact and mergeable as a quantile sketch, and also provides the
    outlier counts. The text is therefore scanned only once, and the quartiles are exact.
    """
    histogram = build_length_histogram(
        _read_text_lengths(spark, data_dir), ["data_version"]
    )
    return count_length_outliers(histogram, ["data_version"])


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label distribution, flagging class imbalance and a class count other than two."""
    reviews = read_table(spark, data_dir, "raw_reviews")
    labelled_reviews = reviews.where(isnotnull("sentiment"))
    counts = labelled_reviews.groupBy(label_class().alias("label")).agg(
        count("*").alias("n_rows")
    )
    # Misaligned columns can give every review a distinct label, so cardinality may be high.
    classes = with_row_numbers(counts, ["label"], "label_rank")
    total_rows = row_count(reviews)
    return classes.select(
        "label",
        col("label_rank").cast("int"),
        "n_rows",
        percentage("n_rows", total_rows).alias("pct"),
        is_dominant_class("n_rows", total_rows).alias("imbalanced"),
        (row_count(classes) != 2).alias("class_count_warning"),
    )


def non_ascii_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with non-ASCII text per delivery and list the first five row numbers."""
    group_columns = ["data_version"]
    reviews = read_table(spark, data_dir, "raw_reviews")
    non_ascii_df = materialize(
        reviews.where(has_non_ascii("review_text")).select(*group_columns, "row_no")
    )
    example_aggregates = {
        f"example_{rank}": F.max(when(col("rank") == rank, col("row_no")))
        for rank in range(1, LISTED_EXAMPLES + 1)
    }
    first_rows = top_per_group(
        non_ascii_df, group_columns, ["row_no"], LISTED_EXAMPLES, "rank"
    )
    aggregate_dfs = [
        reviews.groupBy(*group_columns).agg(count("*").alias("n_rows")),
        non_ascii_df.groupBy(*group_columns).agg(count("*").alias("non_ascii_rows")),
        first_rows.groupBy(*group_columns).agg(
            *[row_no.alias(name) for name, row_no in example_aggregates.items()]
        ),
    ]
    return (
        merge_aggregates(aggregate_dfs, group_columns)
        .withColumn("non_ascii_rows", zero_if_null("non_ascii_rows"))
        .withColumn("non_ascii_pct", percentage("non_ascii_rows", "n_rows"))
        .select(
            *group_columns,
            "n_rows",
            "non_ascii_rows",
            "non_ascii_pct",
            *example_aggregates,
        )
    )


def _summarize_violations(
    rows: DataFrame, rules: Rules, position_column: str
) -> DataFrame:
    pct = percentage("violations", "n_rows").alias("pct")
    counts = count_violations(rows, rules, position_column)
    return counts.select("rule_name", "violations", pct, f"first_{position_column}")


def _read_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "raw_reviews")
    return reviews.withColumn("text_length", length("review_text"))
