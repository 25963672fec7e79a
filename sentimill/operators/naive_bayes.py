"""Multinomial naive Bayes on TF-IDF weights, in closed form.

MLlib's estimator also smooths the class priors and does not expose the weight sums, so the two
aggregations are implemented directly.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, log

from sentimill.execution import materialize
from sentimill.functions.arithmetic import zero_if_null
from sentimill.operators.logistic import value_for_class
from sentimill.operators.scoring import SentimentModel
from sentimill.operators.stratify import ClassSizes
from sentimill.operators.tfidf import FeatureVectors
from sentimill.operators.vocabulary import Vocabulary


def fit_naive_bayes_parameters(
    vectors: FeatureVectors, sizes: ClassSizes, alpha: float = 1.0
) -> DataFrame:
    """Compute ``weight_sum``, the smoothed ``log_prob`` and ``log_prior`` per class and term."""
    keys = ["sentiment", "position"]
    weight_sums = (
        vectors.entries("sentiment")
        .groupBy(*keys)
        .agg(F.sum("weight").alias("weight_sum"))
    )
    classes = explode(lit(list(sizes)).cast("array<int>"))
    term_positions = vectors.term_table("position", "int", range(len(vectors.terms)))
    dense_sums = (
        term_positions.withColumn("sentiment", classes)
        .join(weight_sums, keys, "left")
        .withColumn("weight_sum", zero_if_null("weight_sum"))
    )
    # Each class now has one row per vocabulary term.
    class_sum = F.sum("weight_sum").over(Window.partitionBy("sentiment"))
    likelihood = (col("weight_sum") + alpha) / (
        class_sum + alpha * vectors.vocabulary.size
    )
    log_priors = {
        label: math.log(size / sum(sizes.values())) for label, size in sizes.items()
    }
    return materialize(
        dense_sums.withColumns(
            {
                "log_prob": log(likelihood),
                "log_prior": value_for_class(log_priors).cast("double"),
            }
        )
    )


def build_naive_bayes_model(
    parameters: DataFrame, vocabulary: Vocabulary, sizes: ClassSizes
) -> SentimentModel:
    """Combine the parameters of both classes into a linear model of the log-odds."""
    signed_log_prob = value_for_class({0: -1.0, 1: 1.0}) * col("log_prob")
    terms = parameters.groupBy("term", "idf").agg(F.sum(signed_log_prob).alias("coef"))
    return SentimentModel(
        replace(vocabulary, terms=terms), math.log(sizes[1] / sizes[0])
    )
