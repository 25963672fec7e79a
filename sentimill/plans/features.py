"""Feature store jobs. The store holds the cleaned review text used for all training."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    try_add,
    try_subtract,
    when,
    xxhash64,
)

from sentimill.execution import (
    run_in_parallel,
    repartition_if_small,
    with_columns_evaluated_once,
)
from sentimill.functions.arithmetic import zero_if_null
from sentimill.functions.text import text_features, words
from sentimill.operators.documents import (
    has_review_id,
    newest_versions,
    review_features,
    with_review_words,
)
from sentimill.operators.groups import latest_per_key, merge_aggregates
from sentimill.sources.tables import (
    RAW_REVIEWS,
    REQUIRED_COLUMNS,
    feature_store,
    read_features,
    read_reviews_as_stored,
    read_table,
)
from sentimill.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

_FEATURES = ("clean_doc", "n_words", "n_chars", "sentiment")


def build_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: str = RAW_REVIEWS
) -> DataFrame:
    """Clean all reviews, publish them as a new feature table version, and return its rows.

    ``source`` is "raw_reviews" or a validation job output: "valid_reviews" or "cleaned_reviews".
    Reviews with no words would produce all-zero vectors, so they are dropped and counted in
    ``reports/features/build.json``. The new version fully replaces the previous one.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    source_df = read_reviews_as_stored(spark, data_dir, REQUIRED_COLUMNS, source)
    reviews_df = source_df.select("row_no", *REQUIRED_COLUMNS)
    feature_id = col("row_no").alias("feature_id")
    features_df = review_features(
        repartition_if_small(reviews_df, "row_no"), feature_id, "review_id"
    )

    store = feature_store(output_folder)
    version = store.publish(features_df.where(col("n_words") > 0))
    published_df = store.read(version)

    n_reviews, n_features = run_in_parallel(
        spark, [reviews_df.count, published_df.count]
    )
    report = {
        "version": version,
        "n_features": n_features,
        "n_dropped": n_reviews - n_features,
    }
    (output_folder / "reports" / "features" / "build.json").write_json(report)
    logger.info("Built the feature table: %s", report)
    return published_df.withColumnRenamed("feature_id", "row_no")


def upsert_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered reviews into the feature store, keeping the latest version of each.

    A review is deleted if its latest version has no words. Rows without an ID cannot be matched and
    are excluded. Both cases are counted in ``reports/features/upsert.json``. The result is published
    as a new version with an ``outcome`` per review; earlier versions remain readable.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    existing_df = read_features(spark, data_dir)
    incoming_df = read_table(spark, data_dir, "raw_reviews")

    store = feature_store(output_folder, extra_columns="outcome string")
    version = store.publish(_merge_features(existing_df, incoming_df))
    published_df = store.read(version)

    counts_df = merge_aggregates(
        [
            existing_df.agg(
                count_if(~has_review_id()).alias("stored_rows_without_id"),
                count_distinct(when(has_review_id(), col("review_id"))).alias(
                    "n_before"
                ),
            ),
            incoming_df.agg(
                count_if(~has_review_id()).alias("delivered_rows_without_id")
            ),
            published_df.agg(
                *[
                    count_if(col("outcome") == outcome).alias(outcome)
                    for outcome in ("inserted", "updated", "kept")
                ]
            ),
        ]
    ).withColumn("removed", col("n_before") - col("updated") - col("kept"))
    report = {"version": version, **counts_df.collect()[0].asDict()}
    (output_folder / "reports" / "features" / "upsert.json").write_json(report)
    logger.info("Merged into the feature table: %s", report)
    return published_df.drop("feature_id")


def feature_yield_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per delivery how many reviews are dropped in cleaning and how many are trainable."""
    reviews_df = repartition_if_small(
        read_table(spark, data_dir, "raw_reviews"), "row_no"
    )
    has_words = col("n_words") > 0
    has_only_single_letters = col("n_chars") == 2 * col("n_words") - 1
    return (
        review_features(reviews_df, "data_version")
        .groupBy("data_version")
        .agg(
            count("*").alias("n_rows"),
            count_if(~has_words).alias("n_dropped"),
            count_if(has_words).alias("n_kept"),
            (100.0 * count_if(~has_words) / count("*")).alias("dropped_pct"),
            count_if(has_only_single_letters).alias("n_without_tokens"),
            count_if(has_words & isnotnull("sentiment")).alias("n_trainable"),
            avg(when(has_words, col("n_words"))).alias("mean_words"),
            avg(when(has_words, col("n_chars"))).alias("mean_chars"),
        )
    )


def clean_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply review text cleaning to HTML pages. Scripts and entities are treated as plain text."""
    pages_df = repartition_if_small(read_table(spark, data_dir, "pages"), "page_id")
    cleaned_df = with_columns_evaluated_once(pages_df, words=words("html")).withColumns(
        text_features()
    )
    return cleaned_df.select("page_id", "clean_doc", "n_words", "n_chars")


def training_serving_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between logged and recomputed training features per model version."""
    log_df = repartition_if_small(
        read_table(spark, data_dir, "prediction_log"), "log_id"
    )
    mismatch_flags = [
        (col(name) != expected).alias(name)
        for name, expected in text_features().items()
    ]
    comparison_df = with_review_words(log_df).select(
        "log_id", "model_version", *mismatch_flags
    )
    is_skewed = col("clean_doc") | col("n_words") | col("n_chars")
    return comparison_df.groupBy("model_version").agg(
        count("*").alias("n_rows"),
        count_if("clean_doc").alias("doc_mismatches"),
        count_if("n_words").alias("word_mismatches"),
        count_if("n_chars").alias("char_mismatches"),
        count_if(is_skewed).alias("skewed_rows"),
        (count_if(is_skewed) / count("*")).alias("skewed_share"),
        F.min(when(is_skewed, col("log_id"))).alias("first_log_id"),
    )


def _merge_features(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge on ``review_id``. Deduplicating both sides first also partitions them for the join."""
    target_df = latest_per_key(
        existing_df.where(has_review_id()), ["review_id"], ["feature_id"]
    )
    source_df = review_features(newest_versions(incoming_df), "review_id", "row_no")
    joined_df = target_df.select(
        "review_id", "feature_id", struct(*_FEATURES).alias("old")
    ).join(
        source_df.select("review_id", "row_no", struct(*_FEATURES).alias("new")),
        "review_id",
        "full",
    )

    # New reviews get IDs above the current maximum, in arrival order. An overflow means the IDs
    # are hashes rather than sequence numbers, so fall back to hashing the review ID.
    next_id = try_add(
        zero_if_null(existing_df.agg(F.max("feature_id")).scalar()), lit(1)
    )
    row_offset = try_subtract("row_no", incoming_df.agg(F.min("row_no")).scalar())
    new_id = coalesce(try_add(next_id, row_offset), xxhash64("review_id"))
    outcome = (
        when(isnull("old"), "inserted").when(isnull("new"), "kept").otherwise("updated")
    )
    return joined_df.where(isnull("new") | (col("new.n_words") > 0)).select(
        coalesce("feature_id", new_id).alias("feature_id"),
        "review_id",
        *[coalesce("new", "old")[name].alias(name) for name in _FEATURES],
        outcome.alias("outcome"),
    )
