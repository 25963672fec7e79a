"""Drift detection between production traffic and the training data.

All signals use only model inputs and outputs. No single signal proves that the model has degraded,
so retraining is recommended only when at least three of the five fire.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    least,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
)

from sentimill.execution import materialize
from sentimill.functions.arithmetic import percentage
from sentimill.functions.scores import (
    TRAFFIC_MEAN_ALIASES,
    round_for_comparison,
    traffic_means,
)
from sentimill.operators.documents import stored_documents
from sentimill.operators.groups import join_aggregate, union_all
from sentimill.operators.ordering import with_row_numbers
from sentimill.operators.quality import is_dominant_class
from sentimill.operators.vocabulary import Vocabulary, compute_oov_rates
from sentimill.thresholds import (
    DOMINANT_CLASS_PCT,
    DRIFT_SIGMAS,
    HIGH_OOV_RATE,
    LOW_MEAN_CONFIDENCE,
)

# Maps each monitored feature to the name of its shift metric.
SHIFT_NAMES = {
    "n_words": "words_shift",
    "n_chars": "chars_shift",
    "oov_rate": "oov_shift",
}

# Maps each signal to its (metric, trigger direction, threshold).
SIGNALS = {
    "oov_shifted": ("oov_shift", "above", DRIFT_SIGMAS),
    "oov_high": ("mean_oov", "above", HIGH_OOV_RATE),
    "length_shifted": ("words_shift", "above", DRIFT_SIGMAS),
    "confidence_low": ("mean_confidence", "below", LOW_MEAN_CONFIDENCE),
    "mix_skewed": ("top_class_pct", "above", DOMINANT_CLASS_PCT),
}

# The recommended action for 0, 1, 2, and 3 or more triggered signals.
DECISIONS = ("no_retrain", "monitor", "collect_more_data", "retrain")

_SUM_COLUMNS = (*SHIFT_NAMES, "confidence", "positive_probability")


def feature_moments(df: DataFrame, dataset: str) -> DataFrame:
    """Return one row of ``<dataset>_mean_<feature>`` and ``<dataset>_std_<feature>`` columns."""
    return df.agg(
        *[avg(name).alias(f"{dataset}_mean_{name}") for name in SHIFT_NAMES],
        *[stddev_samp(name).alias(f"{dataset}_std_{name}") for name in SHIFT_NAMES],
        count("n_words").alias(f"n_{dataset}"),
    )


def training_baseline(features: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the ``feature_moments`` of the training data under the dataset name "train".

    The out-of-vocabulary (OOV) rate is nonzero even on training data, because the vocabulary
    excludes single letters, rare words and words beyond its size limit.
    """
    documents = stored_documents(features, "feature_id", "n_words", "n_chars")
    return feature_moments(compute_oov_rates(documents, vocabulary), "train")


def standardised_shift(feature: str) -> Column:
    """Return the absolute shift of a feature's production mean, in training standard deviations."""
    mean_diff = F.abs(col(f"prod_mean_{feature}") - col(f"train_mean_{feature}"))
    return mean_diff / (col(f"train_std_{feature}") + 1e-9)


def compare_features(baseline: DataFrame, production: DataFrame) -> DataFrame:
    """Return one row per feature with its training and production moments and their shift."""
    comparisons = [
        struct(
            lit(name).alias("feature"),
            *[
                col(f"{dataset}_{moment}_{name}").alias(f"{dataset}_{moment}")
                for dataset in ("train", "prod")
                for moment in ("mean", "std")
            ],
            standardised_shift(name).alias("shift_sigma"),
            _breaches_threshold(standardised_shift(name), "above", DRIFT_SIGMAS).alias(
                "drifted"
            ),
        )
        for name in SHIFT_NAMES
    ]
    return join_aggregate(production, baseline).select(inline(array(*comparisons)))


def tagged_traffic_statistics(log: DataFrame) -> DataFrame:
    """Compute volume, means and latest timestamp per non-null tag of a batch or streaming log."""
    by_tag = log.where(isnotnull("traffic_batch")).groupBy("traffic_batch")
    return by_tag.agg(*traffic_means(), F.max("logged_at").alias("last_logged_at"))


def traffic_sums(
    log: DataFrame, by: Sequence[Column | str] = (), *aggs: Column
) -> DataFrame:
    """Compute the sums needed for all drift signals, per group and predicted sentiment.

    Sums can be rolled up, for example from days to weeks, without rescanning the log.
    """
    return log.groupBy(*by, "sentiment").agg(
        count("*").alias("requests"),
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        *aggs,
    )


class TrafficSummary:
    """All log statistics for a drift report except latency, computed in a single pass."""

    def __init__(self, log: DataFrame) -> None:
        variances = [var_pop(name).alias(f"{name}_variance") for name in SHIFT_NAMES]
        last_logged_at = F.max("logged_at").alias("last_logged_at")
        self._groups = materialize(
            traffic_sums(log, ["traffic_batch"], last_logged_at, *variances)
        )

    def sums(self) -> DataFrame:
        """Return partial aggregates that add up to the ``traffic_sums`` of the whole log."""
        return self._groups.select("sentiment", "requests", *_SUM_COLUMNS)

    def tagged_statistics(self) -> DataFrame:
        """Derive ``tagged_traffic_statistics`` from the precomputed aggregates."""
        by_tag = self._groups.where(isnotnull("traffic_batch")).groupBy("traffic_batch")
        return by_tag.agg(
            F.sum("requests").alias("requests"),
            *[
                (F.sum(name) / F.sum("requests")).alias(alias)
                for name, alias in TRAFFIC_MEAN_ALIASES.items()
            ],
            F.max("last_logged_at").alias("last_logged_at"),
        )

    def moments(self) -> DataFrame:
        """Derive ``feature_moments`` by combining within-group and between-group variance."""
        n_rows, means, stddevs = F.sum("requests"), [], []
        for name in SHIFT_NAMES:
            means.append((F.sum(name) / n_rows).alias(f"prod_mean_{name}"))
            delta = col(name) / col("requests") - col(f"prod_mean_{name}")
            sum_squares = F.sum(
                col("requests") * (col(f"{name}_variance") + delta * delta)
            )
            stddevs.append(
                sqrt(try_divide(sum_squares, n_rows - 1)).alias(f"prod_std_{name}")
            )
        return join_aggregate(self._groups, self._groups.agg(*means)).agg(
            *stddevs, *means
        )


def class_mix(sums: DataFrame) -> DataFrame:
    """Compute each sentiment's rank, share and means from ``traffic_sums``.

    An extra row with a null sentiment holds the grand total.
    """
    totals = [
        F.sum(name).alias(name)
        for name in ("requests", "confidence", "positive_probability")
    ]
    per_class = sums.groupBy("sentiment").agg(*totals)
    ranked = with_row_numbers(per_class, [desc("requests"), "sentiment"], "class_rank")
    grand_total = ranked.agg(*totals)
    n_requests = grand_total.select("requests").scalar()
    return union_all([ranked, grand_total.where(col("requests") > 0)]).select(
        "sentiment",
        col("class_rank").cast("int"),
        col("requests").alias("n_rows"),
        percentage("requests", n_requests).alias("pct"),
        (col("confidence") / col("requests")).alias("mean_confidence"),
        (col("positive_probability") / col("requests")).alias("mean_probability"),
        (isnotnull("class_rank") & is_dominant_class("requests", n_requests)).alias(
            "dominant"
        ),
    )


def evaluate_drift(
    sums: DataFrame, baseline: DataFrame, by: Sequence[str] = (), rounded: bool = False
) -> DataFrame:
    """Compute metrics, signals, the trigger count and ``decision`` per group of ``traffic_sums``.

    Extra numeric columns in ``sums`` are summed too. Small groups often fall exactly on a
    threshold; ``rounded`` prevents floating-point summation order from triggering a signal.
    """
    totals = [
        F.sum(name).alias(name)
        for name in sums.columns
        if name not in (*by, "sentiment")
    ]
    per_class = sums.groupBy(*by, "sentiment").agg(*totals)
    per_group = per_class.groupBy(*by).agg(
        *totals, F.max("requests").alias("top_class_rows")
    )
    means = {f"prod_mean_{name}": col(name) / col("requests") for name in _SUM_COLUMNS}
    metrics = {
        **{alias: standardised_shift(name) for name, alias in SHIFT_NAMES.items()},
        "mean_oov": col("prod_mean_oov_rate"),
        "mean_confidence": col("prod_mean_confidence"),
        "top_class_pct": percentage("top_class_rows", "requests"),
    }
    signals = {
        name: _breaches_threshold(
            round_for_comparison(metric) if rounded else col(metric),
            direction,
            threshold,
        )
        for name, (metric, direction, threshold) in SIGNALS.items()
    }
    decision = lit(list(DECISIONS))[least("triggered", lit(len(DECISIONS) - 1))]
    return (
        join_aggregate(per_group.withColumns(means), baseline)
        .withColumns(metrics)
        .withColumns(signals)
        .withColumn("triggered", sum(col(name).cast("int") for name in SIGNALS))
        .withColumn("decision", decision)
    )


def unpivot_signals(drift_results: DataFrame) -> DataFrame:
    """Unpivot ``evaluate_drift`` output to one row per signal, with its value and threshold."""
    signal_structs = [
        struct(
            lit(name).alias("signal"),
            lit(metric).alias("measure"),
            col(metric).alias("observed_value"),
            lit(direction).alias("fires_when"),
            lit(float(threshold)).alias("limit_value"),
            col(name).alias("fired"),
        )
        for name, (metric, direction, threshold) in SIGNALS.items()
    ]
    return drift_results.select(inline(array(*signal_structs)))


def _breaches_threshold(metric: Column, direction: str, threshold: float) -> Column:
    return coalesce(
        metric > threshold if direction == "above" else metric < threshold, lit(False)
    )
