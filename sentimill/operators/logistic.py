"""L2-regularised logistic regression on TF-IDF vectors, fitted with MLlib.

The objective is half the sum of squared coefficients (excluding the intercept) plus ``c`` times
the weighted sum of per-row log-loss.
"""

import logging
import math
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit, when

from sentimill.operators.scoring import SentimentModel
from sentimill.operators.stratify import ClassSizes
from sentimill.operators.tfidf import FeatureVectors

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 1_000
TOLERANCE = 1e-5

# Every iteration is a Spark job; below this many rows, task overhead exceeds compute time.
_ROWS_PER_TASK = 25_000

# The typical second derivative p * (1 - p) of the log-loss near the optimum.
_TYPICAL_CURVATURE = 0.1

_NEGLIGIBLE_WEIGHT = 1e-20


@dataclass(frozen=True)
class LogisticFit:
    """A fitted MLlib model with its training vectors and convergence details."""

    fitted: LogisticRegressionModel
    vectors: FeatureVectors
    iterations: int
    stopped_by: str

    def model(self) -> SentimentModel:
        """Build a ``SentimentModel`` for scoring text, with convergence details in its lineage."""
        terms = self.vectors.term_table(
            "coef", "double", self.fitted.coefficients.tolist()
        )
        vocabulary = replace(self.vectors.vocabulary, terms=terms)
        lineage = {"iterations": self.iterations, "stopped_by": self.stopped_by}
        return SentimentModel(vocabulary, self.fitted.intercept, lineage)

    def with_probability(self, vectors: FeatureVectors) -> DataFrame:
        """Score the vectors, replacing ``features`` with ``positive_probability``."""
        other_cols = [name for name in vectors.rows.columns if name != "features"]
        probability = vector_to_array(col("probability"))[1].alias(
            "positive_probability"
        )
        return self.fitted.transform(vectors.rows).select(*other_cols, probability)


def value_for_class(values: dict[int, float]) -> Column:
    """Look up each row's ``sentiment`` in ``values``."""
    return when(col("sentiment") == 1, values.get(1)).otherwise(values.get(0))


def balanced_class_weight(sizes: ClassSizes) -> Column:
    """Return sample weights that give each class equal total weight and sum to the row count."""
    total = sum(sizes.values())
    weights = {label: total / (len(sizes) * size) for label, size in sizes.items()}
    return value_for_class(weights).cast("double")


def fit_logistic(
    vectors: FeatureVectors,
    sizes: ClassSizes,
    c: float = 1.0,
    balanced: bool = True,
    max_iterations: int = MAX_ITERATIONS,
) -> LogisticFit:
    """Fit ``sentiment`` on ``features``. ``sizes`` must be the class counts of ``vectors``."""
    n_rows = sum(sizes.values())
    weight = balanced_class_weight(sizes) if balanced else lit(1.0)
    examples = vectors.rows.select("sentiment", "features", weight.alias("weight"))
    scaling_row = _scaling_row(examples.sparkSession, len(vectors.terms), c)
    estimator = LogisticRegression(
        labelCol="sentiment",
        weightCol="weight",
        # MLlib averages the loss over the total weight, which equals the row count.
        regParam=1 / (c * n_rows),
        standardization=False,
        maxIter=max_iterations,
        tol=TOLERANCE,
    )
    n_partitions = math.ceil(n_rows / _ROWS_PER_TASK)
    fitted = estimator.fit(examples.unionByName(scaling_row).coalesce(n_partitions))
    iterations = fitted.summary.totalIterations
    stopped_by = "convergence" if iterations < max_iterations else "iteration_limit"
    logger.info(
        "Logistic regression was stopped by %s after %d iterations",
        stopped_by,
        iterations,
    )
    return LogisticFit(fitted, vectors, iterations, stopped_by)


def _scaling_row(spark: SparkSession, n_features: int, c: float) -> DataFrame:
    """Build a synthetic row that speeds up convergence without changing the optimum.

    MLlib always divides each feature by its standard deviation during optimisation. For rare terms
    this is tiny and the penalty dominates, making the problem ill-conditioned. This row has very
    large values and negligible weight: it adds the penalty's curvature to every variance (weight
    times value squared) while barely affecting the loss (weight times value).
    """
    value = math.sqrt(1 / (c * _TYPICAL_CURVATURE * _NEGLIGIBLE_WEIGHT))
    return spark.range(1, numPartitions=1).select(
        lit(0).alias("sentiment"),
        array_to_vector(array_repeat(col("id") + value, n_features)).alias("features"),
        lit(_NEGLIGIBLE_WEIGHT).alias("weight"),
    )
