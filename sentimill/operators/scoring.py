"""Sentiment models and document scoring.

Logistic regression and two-class naive Bayes are both linear in the TF-IDF weights, so they share
one representation: a coefficient per term and an intercept.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, sqrt, struct, when

from sentimill.functions.arithmetic import ratio_or_zero
from sentimill.functions.scores import logistic
from sentimill.functions.text import ngram_size
from sentimill.operators.tfidf import unnormalized_weight
from sentimill.operators.vocabulary import Vocabulary, join_vocabularies

# Lineage keys that can identify a model version, in order of precedence.
VERSION_KEYS = ("model_version", "run_id")
UNKNOWN_VERSION = "unknown"


@dataclass(frozen=True)
class SentimentModel:
    """A linear model with a ``coef`` per vocabulary term, an intercept and lineage metadata."""

    vocabulary: Vocabulary
    intercept: float
    lineage: Mapping[str, Any] | None = None
    frozen_at: datetime | None = None

    @property
    def version(self) -> str:
        """The version that the model's predictions are logged under."""
        return get_model_version(self.lineage)

    def described(self, **metadata: Any) -> SentimentModel:
        """Return a copy of the model with ``metadata`` merged into its lineage."""
        return replace(self, lineage={**(self.lineage or {}), **metadata})


def get_model_version(lineage: Mapping[str, Any] | None) -> str:
    """Return the lineage's model version, falling back to its run ID, then ``UNKNOWN_VERSION``."""
    candidates = [(lineage or {}).get(key) for key in VERSION_KEYS]
    return next(
        (value for value in candidates if value and isinstance(value, str)),
        UNKNOWN_VERSION,
    )


def score(documents: DataFrame, model: SentimentModel) -> DataFrame:
    """Replace ``words`` with ``decision_score``, ``positive_probability`` and ``oov_rate``."""
    return (
        score_with_models(documents, {"scores": model})
        .select("*", "scores.*")
        .drop("scores")
    )


def score_with_models(
    documents: DataFrame, models: Mapping[str, SentimentModel]
) -> DataFrame:
    """Replace ``words`` with one struct of scores per named model, scanning the text once.

    The other columns must be narrow and uniquely identify the document. Its terms are aggregated
    map-side, so only one small row per document is shuffled.
    """
    keys = [name for name in documents.columns if name != "words"]
    vocabularies = [model.vocabulary for model in models.values()]
    scores = [
        _score_struct(index, model.intercept).alias(name)
        for index, (name, model) in enumerate(models.items())
    ]
    return (
        join_vocabularies(documents, vocabularies, ["idf", "coef"])
        .groupBy(*keys)
        .agg(*scores)
    )


def predict_probabilities_by_model(
    documents: DataFrame, models: Mapping[str, SentimentModel], name_col: str
) -> DataFrame:
    """Return one row per document and named model, with its ``positive_probability``."""
    name_by_alias = {f"model_{index}": name for index, name in enumerate(models)}
    scored = score_with_models(
        documents, {alias: models[name] for alias, name in name_by_alias.items()}
    )
    predictions = [
        struct(lit(name).alias(name_col), col(f"{alias}.positive_probability"))
        for alias, name in name_by_alias.items()
    ]
    return scored.select("*", inline(array(*predictions))).drop(*name_by_alias)


def _score_struct(model_index: int, intercept: float) -> Column:
    weight = unnormalized_weight(f"idf_{model_index}")
    l2_norm = sqrt(F.sum(weight * weight))
    decision_score = intercept + ratio_or_zero(
        F.sum(weight * col(f"coef_{model_index}")), l2_norm
    )
    unigram_count = when(ngram_size() == 1, col("occurrences"))
    oov_count = F.sum(when(isnull(f"idf_{model_index}"), unigram_count))
    return struct(
        decision_score.alias("decision_score"),
        logistic(decision_score).alias("positive_probability"),
        ratio_or_zero(oov_count, F.sum(unigram_count)).alias("oov_rate"),
    )
