"""Expressions for predicted labels, confidence scores, warning flags and prediction metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, when

from sentimill.functions.labels import NEGATIVE, POSITIVE
from sentimill.thresholds import HIGH_OOV_RATE, LOW_CONFIDENCE

# Prediction log columns used in traffic summaries, mapped to the aliases of their means.
TRAFFIC_MEAN_ALIASES = {
    "n_words": "mean_words",
    "oov_rate": "mean_oov",
    "confidence": "mean_confidence",
    "positive_probability": "mean_p_positive",
}


def logistic(decision_score: Column) -> Column:
    """Convert a linear model's decision score to a probability with the sigmoid function."""
    return 1 / (1 + exp(-decision_score))


def predicts_positive(probability_col: str = "positive_probability") -> Column:
    """Check whether the predicted class is positive. A probability of 0.5 counts as negative."""
    return col(probability_col) > 0.5


def predicted_sentiment(probability_col: str = "positive_probability") -> Column:
    """Return the name of the predicted class."""
    return when(predicts_positive(probability_col), POSITIVE).otherwise(NEGATIVE)


def confidence(probability_col: str = "positive_probability") -> Column:
    """Return the distance from the 0.5 decision threshold, scaled to [0, 1]."""
    return 2 * F.abs(col(probability_col) - 0.5)


def prediction_warnings() -> dict[str, Column]:
    """Return per-prediction warning flags for a high out-of-vocabulary rate and low confidence."""
    return {
        "high_oov": col("oov_rate") > HIGH_OOV_RATE,
        "low_confidence": col("confidence") < LOW_CONFIDENCE,
    }


def round_for_comparison(mean: Column | str) -> Column:
    """Round a mean so threshold checks do not depend on floating-point summation order."""
    return F.round(mean, 9)


def traffic_means() -> list[Column]:
    """Return aggregates for the request count and metric means of logged predictions."""
    means = [avg(name).alias(alias) for name, alias in TRAFFIC_MEAN_ALIASES.items()]
    return [count("*").alias("requests"), *means]


def sentiment_counts() -> list[Column]:
    """Return aggregates that count logged predictions per class."""
    return [
        count_if(col("sentiment") == POSITIVE).alias("n_positive"),
        count_if(col("sentiment") == NEGATIVE).alias("n_negative"),
    ]
