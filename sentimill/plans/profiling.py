"""Exploratory profiling of the raw reviews, before any cleaning."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    percentile,
    posexplode,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from sentimill import reports
from sentimill.execution import (
    cached,
    run_in_parallel,
    materialize,
    repartition_if_small,
    with_columns_evaluated_once,
)
from sentimill.functions.arithmetic import ratio_or_zero
from sentimill.functions.labels import NEGATIVE, POSITIVE, binary_label, numeric_label
from sentimill.functions.text import (
    fingerprint,
    has_non_ascii,
    null_if_missing,
    pieces,
    extract_ascii_words,
    strip,
    review_without_missing_markers,
)
from sentimill.operators.groups import (
    join_aggregate,
    count_duplicates,
    row_count,
    merge_aggregates,
    top_per_group,
)
from sentimill.operators.ordering import limit_by_key
from sentimill.operators.quantiles import describe_lengths, build_length_histogram
from sentimill.sources.literal_rows import create_dataframe
from sentimill.sources.location import Location
from sentimill.sources.sinks import publish_table
from sentimill.sources.tables import PROFILE_COLUMNS, read_reviews_as_stored, read_table
from sentimill.sources.workspace import resolve_output_folder

TOP_WORDS = 20
SHOWN_ROWS = 5
SHOWN_LABELS = 25

_PROFILE_SCHEMA = """n_rows bigint, duplicates bigint, missing_labels bigint, n_negative bigint,
    n_positive bigint, non_ascii_rows bigint, length_mean double, length_std double, length_min int,
    length_q1 double, length_median double, length_q3 double, length_max int, top_words string"""

# Maps each length column of the profile to its source column in ``describe_lengths``.
_LENGTH_COLUMNS = {
    "length_mean": "mean_value",
    "length_std": "std_value",
    "length_min": "min_value",
    "length_q1": "q1",
    "length_median": "median_value",
    "length_q3": "q3",
    "length_max": "max_value",
}


def profile_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a one-row profile of the raw reviews: size, duplicates, labels, lengths and top words.

    Also writes a detailed ``summary.txt``, the two class counts as chart data, and the count of
    each numeric label to ``reports/profile``.
    """
    raw_reviews = read_reviews_as_stored(spark, data_dir, PROFILE_COLUMNS)
    reviews = repartition_if_small(raw_reviews, "row_no")
    preview = _with_text_statistics(limit_by_key(raw_reviews, "row_no", SHOWN_ROWS))
    report_dir = resolve_output_folder(spark, output_dir) / "reports" / "profile"
    with cached(_compute_row_profiles(reviews)) as row_profiles:
        profile = merge_aggregates(
            [
                _aggregate_profile_totals(row_profiles),
                count_duplicates(row_profiles, ["text", "label"]),
            ]
        )
        (totals,), label_counts, length_stats, word_counts, preview_rows = (
            run_in_parallel(
                spark,
                [
                    profile.collect,
                    lambda: _publish_label_counts(
                        row_profiles, report_dir / "label_counts"
                    ),
                    _describe_length_metrics(row_profiles).collect,
                    _get_top_words(reviews, TOP_WORDS).collect,
                    preview.select("row_no", "label", "review")
                    .orderBy("row_no")
                    .collect,
                ],
            )
        )

    report = reports.render_profile_report(
        totals,
        raw_reviews.columns,
        label_counts,
        sorted(length_stats),
        word_counts,
        preview_rows,
    )
    (report_dir / "summary.txt").write_text(report)
    (report_dir / "sentiment_counts.csv").write_text(
        f"sentiment,count\nNegative,{totals.n_negative}\nPositive,{totals.n_positive}\n"
    )

    char_stats = next(
        (row.asDict() for row in length_stats if row.metric == "char_length"), {}
    )
    metrics = {name: char_stats.get(column) for name, column in _LENGTH_COLUMNS.items()}
    metrics["top_words"] = " ".join(row.word for row in word_counts)
    return create_dataframe(spark, [totals.asDict() | metrics], _PROFILE_SCHEMA)


def review_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, word count, mean word length and numeric label of each raw review."""
    reviews = repartition_if_small(read_table(spark, data_dir, "raw_reviews"), "row_no")
    return _with_text_statistics(reviews).select(
        "row_no", "review", "label", "char_length", "word_count", "avg_word_length"
    )


def describe_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length and word count statistics for all, negative and positive reviews."""
    reviews = _with_text_statistics(
        repartition_if_small(read_table(spark, data_dir, "raw_reviews"), "row_no")
    )
    label_segment = when(binary_label() == 0, NEGATIVE).when(
        binary_label() == 1, POSITIVE
    )
    segmented = reviews.select(
        "char_length",
        "word_count",
        explode(array(lit("all"), label_segment)).alias("segment"),
    ).where(isnotnull("segment"))
    return _describe_length_metrics(segmented, "segment")


def top_words(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_WORDS
) -> DataFrame:
    """Rank the most frequent words of three or more letters, including HTML tags and stop words."""
    reviews = repartition_if_small(read_table(spark, data_dir, "raw_reviews"), "row_no")
    rank = row_number().over(Window.orderBy(*_frequency_order()))
    return _get_top_words(reviews, limit).select(
        "word", rank.alias("word_rank"), "occurrences"
    )


def top_words_by_sentiment(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_WORDS
) -> DataFrame:
    """Rank the most frequent words per class and include their counts in the other class."""
    reviews = repartition_if_small(read_table(spark, data_dir, "raw_reviews"), "row_no")
    labelled = reviews.withColumn("label", binary_label()).where(isnotnull("label"))
    counts_by_label = array(*[count_if(col("label") == label) for label in (0, 1)])
    word_counts = materialize(
        _explode_words(labelled, "label")
        .groupBy("word")
        .agg(counts_by_label.alias("both"))
    )

    word_label_counts = word_counts.select(
        "word", "both", posexplode("both").alias("label", "occurrences")
    ).where(col("occurrences") > 0)
    label_totals = word_label_counts.groupBy("label").agg(
        F.sum("occurrences").alias("label_total")
    )
    ranked = top_per_group(
        word_label_counts, ["label"], _frequency_order(), limit, "word_rank"
    )
    return join_aggregate(ranked, label_totals, ["label"]).select(
        "label",
        "word",
        "word_rank",
        "occurrences",
        (col("occurrences") / col("label_total")).alias("word_share"),
        col("both")[1 - col("label")].alias("other_occurrences"),
    )


def rating_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate star ratings and labels to find missing or inconsistent labels."""
    rating = col("rating")
    stars = when(rating.isin("1", "2", "3", "4", "5"), rating.try_cast("int"))
    n_labelled = col("n_negative") + col("n_positive")
    return (
        read_table(spark, data_dir, "raw_reviews")
        .groupBy(stars.alias("stars"))
        .agg(count("*").alias("n_rows"), *_class_counts(binary_label()))
        .withColumn("n_unlabelled", col("n_rows") - n_labelled)
        .withColumn("positive_share", try_divide("n_positive", n_labelled))
    )


def reviewer_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each reviewer name to find those that dominate the data or skew its labels."""
    reviews = read_table(spark, data_dir, "raw_reviews")
    group_keys = ["reviewer_name"]
    # Pre-aggregate duplicates by text and by id to spread a skewed reviewer name across all tasks.
    text_counts = reviews.groupBy(
        *group_keys,
        fingerprint("review_text"),
        length("review_text").alias("text_length"),
    ).agg(count("*").alias("n_rows"), *_class_counts(binary_label()))
    aggregates = [
        text_counts.groupBy(*group_keys).agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_rows", "n_negative", "n_positive")
            ],
            count("text_length").alias("n_texts"),
            percentile("text_length", 0.5, col("n_rows")).alias("median_length"),
        ),
        reviews.groupBy(*group_keys).agg(count_distinct("review_id").alias("n_ids")),
    ]
    return merge_aggregates(aggregates, group_keys).select(
        *group_keys,
        "n_rows",
        (col("n_rows") / row_count(reviews)).alias("row_share"),
        "n_ids",
        "n_texts",
        "n_negative",
        "n_positive",
        "median_length",
    )


def _with_text_statistics(reviews: DataFrame) -> DataFrame:
    with_review = with_columns_evaluated_once(
        reviews, review=strip(review_without_missing_markers())
    )
    word_count = size("pieces")
    return with_review.withColumn("pieces", pieces("review")).withColumns(
        {
            "label": numeric_label(),
            "char_length": length("review"),
            "word_count": word_count,
            "avg_word_length": ratio_or_zero(
                length(concat_ws("", "pieces")), word_count
            ),
        }
    )


def _describe_length_metrics(rows: DataFrame, *by: str) -> DataFrame:
    lengths = rows.unpivot(
        list(by), ["char_length", "word_count"], "metric", "text_length"
    )
    return describe_lengths(
        build_length_histogram(lengths, ["metric", *by]), ["metric", *by]
    )


def _publish_label_counts(row_profiles: DataFrame, target: Location) -> list[Row]:
    """Publish the row count per label and return the most frequent labels for the text report."""
    counts = publish_table(
        row_profiles.where(isnotnull("label")).groupBy("label").count(), target
    )
    return sorted(counts.orderBy(desc("count"), "label").limit(SHOWN_LABELS).collect())


def _compute_row_profiles(reviews: DataFrame) -> DataFrame:
    return _with_text_statistics(reviews).select(
        "label",
        "char_length",
        "word_count",
        fingerprint("review").alias("text"),
        has_non_ascii("review").alias("non_ascii"),
        *[
            null_if_missing(col(name)).isNull().alias(f"no_{name}")
            for name in PROFILE_COLUMNS
        ],
    )


def _aggregate_profile_totals(row_profiles: DataFrame) -> DataFrame:
    missing_counts = [count_if(f"no_{name}").alias(name) for name in PROFILE_COLUMNS]
    return row_profiles.agg(
        count("*").alias("n_rows"),
        count_if(isnull("label")).alias("missing_labels"),
        *_class_counts(col("label")),
        count_if("non_ascii").alias("non_ascii_rows"),
        struct(*missing_counts).alias("missing"),
    )


def _class_counts(label: Column) -> list[Column]:
    return [
        count_if(label == 0).alias("n_negative"),
        count_if(label == 1).alias("n_positive"),
    ]


def _explode_words(reviews: DataFrame, *passthrough_cols: str) -> DataFrame:
    return reviews.select(
        *passthrough_cols,
        explode(extract_ascii_words(review_without_missing_markers())).alias("word"),
    )


def _frequency_order() -> list[Column]:
    return [desc("occurrences"), asc("word")]


def _get_top_words(reviews: DataFrame, limit: int) -> DataFrame:
    counts = (
        _explode_words(reviews).groupBy("word").agg(count("*").alias("occurrences"))
    )
    return counts.orderBy(*_frequency_order()).limit(limit)
