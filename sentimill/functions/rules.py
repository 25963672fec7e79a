"""Row-level validation rules. Each rule set maps rule names to their failure conditions.

A condition that evaluates to null counts as a pass, so a null field fails only its null check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    length,
    octet_length,
    when,
)

from sentimill.functions.labels import (
    NEGATIVE,
    POSITIVE,
    binary_label,
    is_sentiment_name,
    numeric_label,
)
from sentimill.functions.scores import confidence
from sentimill.functions.text import is_blank
from sentimill.thresholds import (
    CONFIDENCE_TOLERANCE,
    MAX_REQUEST_LENGTH,
    MAX_REVIEW_LENGTH,
    MAX_TITLE_LENGTH,
)

Rules = dict[str, Column]


def failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row fails; empty if all pass."""
    return concat_ws(",", *[when(condition, name) for name, condition in rules.items()])


def validation_status(has_failed: Column) -> Column:
    """Return "FAILED" if ``has_failed`` is true, otherwise "PASSED"."""
    return when(has_failed, "FAILED").otherwise("PASSED")


def review_rules() -> Rules:
    """Return the schema validation rules for a raw review."""
    return {
        "id_null": isnull("review_id"),
        "id_empty": col("review_id") == "",
        "title_too_long": _longer_than("title", MAX_TITLE_LENGTH),
        **labelled_text_rules("review_text", "sentiment"),
    }


def labelled_text_rules(text_col: str, label_col: str) -> Rules:
    """Return the rules for a training example: text of valid length and a binary label."""
    is_number = numeric_label(label_col).isNotNull()
    return {
        "text_null": isnull(text_col),
        "text_empty": col(text_col) == "",
        "text_too_long": _longer_than(text_col, MAX_REVIEW_LENGTH),
        "label_null": isnull(label_col),
        "label_not_number": isnotnull(label_col) & ~is_number,
        "label_not_binary": binary_label(label_col).isNull() & is_number,
    }


def quarantine_rules() -> Rules:
    """Return ``review_rules`` grouped by the fix they require."""
    rules = review_rules()
    return {
        "id_missing": rules["id_null"] | rules["id_empty"],
        "title_too_long": rules["title_too_long"],
        "text_missing": rules["text_null"] | rules["text_empty"],
        "text_too_long": rules["text_too_long"],
        "label_invalid": binary_label().isNull(),
    }


def request_errors(title: Column, text: Column, has_words: Column) -> Column:
    """Return a scoring request's comma-separated validation errors; empty if it is valid.

    A well-formed review with no words is also rejected, since its score would be meaningless.
    """
    errors = failed_rules(
        {
            "text_missing": text.isNull(),
            "text_blank": is_blank(text),
            "text_too_long": _longer_than(text, MAX_REQUEST_LENGTH),
            "title_too_long": _longer_than(title, MAX_TITLE_LENGTH),
        }
    )
    return when(~has_words & (errors == ""), "no_usable_words").otherwise(errors)


def prediction_rules() -> Rules:
    """Return the rules for logged predictions: valid ranges, known labels, consistent fields."""
    probability = col("positive_probability")
    sentiment = col("sentiment")
    return {
        "probability_range": ~probability.between(0, 1),
        "confidence_range": ~col("confidence").between(0, 1),
        "oov_range": ~col("oov_rate").between(0, 1),
        "latency_negative": col("latency_ms") < 0,
        "label_unknown": ~is_sentiment_name("sentiment"),
        "label_mismatch": ((sentiment == POSITIVE) & (probability < 0.5))
        | ((sentiment == NEGATIVE) & (probability > 0.5)),
        "confidence_mismatch": F.abs(col("confidence") - confidence())
        > CONFIDENCE_TOLERANCE,
    }


def _longer_than(text: Column | str, max_length: int) -> Column:
    # Check the byte length first: it is cheap and avoids counting code points for most texts.
    return (octet_length(text) > max_length) & (length(text) > max_length)
