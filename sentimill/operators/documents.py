"""Convert reviews to documents: rows with a ``words`` array, the input to all text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from sentimill.execution import with_columns_evaluated_once
from sentimill.functions.labels import binary_label
from sentimill.functions.text import (
    split_clean_doc,
    text_features,
    concat_title_and_body,
    words,
)
from sentimill.operators.groups import latest_per_key


def with_review_words(reviews: DataFrame) -> DataFrame:
    """Add a ``words`` column by tokenizing each review's raw ``title`` and ``review_text``."""
    return with_columns_evaluated_once(reviews, words=words(concat_title_and_body()))


def review_documents(reviews: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols`` and the tokenized ``words`` from raw reviews."""
    return with_review_words(reviews).select(*cols, "words")


def stored_documents(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols`` from feature or log rows, with ``clean_doc`` split into ``words``."""
    return with_columns_evaluated_once(df, words=split_clean_doc()).select(
        *cols, "words"
    )


def review_features(reviews: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols`` with each review's cleaned text, length features and binary label.

    Reviews with no words are retained with ``n_words`` = 0 for the caller to handle.
    """
    cleaned = with_review_words(reviews).withColumns(text_features())
    return cleaned.select(
        *cols, "clean_doc", "n_words", "n_chars", binary_label().alias("sentiment")
    )


def has_review_id() -> Column:
    """Check that the merge key ``review_id`` is neither null nor empty."""
    return coalesce(col("review_id") != "", lit(False))


def newest_versions(reviews: DataFrame) -> DataFrame:
    """Return the latest row per non-empty ``review_id``, by data version and then row number."""
    return latest_per_key(
        reviews.where(has_review_id()), ["review_id"], ["data_version", "row_no"]
    )


def filter_labelled(features: DataFrame) -> DataFrame:
    """Return the feature rows labelled 0 or 1, which can be used for training."""
    return features.where(col("sentiment").isin(0, 1))
