"""Sentiment labels: strings in raw data, 0 and 1 in training, and class names in predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from sentimill.functions.text import is_full_match

POSITIVE = "positive"
NEGATIVE = "negative"


def binary_label(label_col: str = "sentiment") -> Column:
    """Return 0 for "0" or "0.0", 1 for "1" or "1.0", and null for anything else."""
    raw_label = col(label_col)
    return when(raw_label.isin("0", "0.0"), 0).when(raw_label.isin("1", "1.0"), 1)


def numeric_label(label_col: str = "sentiment") -> Column:
    """Cast a plain decimal label, binary or not, to double. Other labels become null."""
    return when(
        is_full_match(label_col, r"-?[0-9]+(\.[0-9]+)?"),
        col(label_col).try_cast("double"),
    )


def label_class(label_col: str = "sentiment") -> Column:
    """Normalize valid labels to "0" or "1", keeping invalid labels as separate classes."""
    return coalesce(binary_label(label_col).cast("string"), col(label_col))


def is_sentiment_name(label_col: str) -> Column:
    """Check whether the label exactly matches one of the two class names."""
    return col(label_col).isin(POSITIVE, NEGATIVE)
