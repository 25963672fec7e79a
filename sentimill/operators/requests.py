"""Validation of scoring requests.

Validated rows have ``reasons``, which is empty if accepted. A rejected row never blocks other rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from sentimill.execution import with_columns_evaluated_once
from sentimill.functions import json_text
from sentimill.functions.rules import request_errors
from sentimill.functions.text import (
    split_clean_doc,
    text_features,
    concat_title_and_body,
    words,
)
from sentimill.operators.documents import with_review_words
from sentimill.thresholds import MAX_REVIEWS_PER_CALL

CALL_BODY_SCHEMA = f"reviews array<struct<title variant, review_text variant>>, {json_text.SHAPE_ERROR} string"


def is_accepted() -> Column:
    """Check whether a row passed validation."""
    return col("reasons") == ""


def validate_review_inputs(reviews: DataFrame) -> DataFrame:
    """Add each review's ``words`` and rejection ``reasons``."""
    errors = request_errors(col("title"), col("review_text"), size("words") > 0)
    return with_review_words(reviews).withColumn("reasons", errors)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id`` and count ``deliveries``, combining duplicates map-side."""
    first_values = [
        first(name).alias(name) for name in requests.columns if name != "request_id"
    ]
    return requests.groupBy("request_id").agg(
        *first_values, count("*").alias("deliveries")
    )


def get_accepted_requests(requests: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``request_id``, ``keep_cols`` and ``words`` for each distinct accepted request."""
    validated = validate_review_inputs(deduplicate_requests(requests))
    return validated.where(is_accepted()).select("request_id", *keep_cols, "words")


def validate_calls(calls: DataFrame) -> DataFrame:
    """Add each call's parsed ``reviews`` with their cleaned text, and its rejection ``reasons``.

    A call is accepted or rejected as a whole, and the reasons identify the first invalid review.
    ``body_json`` is retained only for rejected calls.
    """
    body = json_text.parse_object(col("body_json"), CALL_BODY_SCHEMA)
    parsed = with_columns_evaluated_once(calls, body=body)
    reviews = transform(transform("body.reviews", _parse_review), _with_clean_doc)
    calls_with_reviews = with_columns_evaluated_once(parsed, reviews=reviews)

    errors = F.filter(
        transform("reviews", _review_error_message), lambda error: error.isNotNull()
    )
    reasons = (
        when(isnull("body"), "not_a_json_object")
        .when(isnotnull(f"body.{json_text.SHAPE_ERROR}"), "wrong_shape")
        .when(isnull("reviews") | (size("reviews") == 0), "no_reviews")
        .when(size("reviews") > MAX_REVIEWS_PER_CALL, "too_many_reviews")
        .otherwise(coalesce(get(errors, 0), lit("")))
    )
    validated = with_columns_evaluated_once(calls_with_reviews, reasons=reasons).drop(
        "body"
    )
    return validated.withColumn("body_json", when(~is_accepted(), col("body_json")))


def explode_call_reviews(
    validated_calls: DataFrame, *keep_cols: Column | str
) -> DataFrame:
    """Explode accepted calls into one row per review, with ``words`` and 1-based ``review_no``."""
    accepted = validated_calls.where(is_accepted()).select(*keep_cols, "reviews")
    keep_names = accepted.columns[:-1]
    exploded = accepted.select(
        *keep_names, posexplode("reviews").alias("index", "review")
    )
    review_no = (col("index") + 1).alias("review_no")
    reviews = exploded.select(*keep_names, review_no, "review.*")
    return reviews.withColumn("words", split_clean_doc()).drop("clean_doc")


def _parse_review(entry: Column) -> Column:
    # A missing title defaults to "". Any non-string value, including JSON null, becomes null.
    title = when(entry["title"].isNull(), "").otherwise(
        json_text.string_value(entry["title"])
    )
    text = json_text.string_value(entry["review_text"])
    return struct(title.alias("title"), text.alias("review_text"))


def _with_clean_doc(review: Column) -> Column:
    review_words = words(concat_title_and_body(review["title"], review["review_text"]))
    return review.withField("clean_doc", text_features(review_words)["clean_doc"])


def _review_error_message(review: Column, index: Column) -> Column:
    errors = request_errors(
        review["title"], review["review_text"], review["clean_doc"] != ""
    )
    message = when(review["title"].isNull(), "title_not_text").when(
        errors != "", errors
    )
    return concat(lit("review "), (index + 1).cast("string"), lit(": "), message)
