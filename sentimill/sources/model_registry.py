"""Model registry backed by the ``model_store`` (intercept, lineage) and ``model_terms`` tables.

Both tables are append-only. Each save tags its rows with a ``save_id``, and a model name resolves
to its latest save. Rows written by other tools have no ``save_id`` and are treated as the oldest.
Terms are written before the single ``model_store`` row that references them, so updating a model
is atomic, and concurrent saves do not affect the terms of a model that a job has already loaded.
"""

import json
import time
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    unix_micros,
)

from sentimill.errors import MissingInputError
from sentimill.operators.groups import latest_per_key, union_all
from sentimill.operators.scoring import SentimentModel, get_model_version
from sentimill.operators.vocabulary import Vocabulary
from sentimill.sources.literal_rows import create_dataframe
from sentimill.sources.location import Location
from sentimill.sources.tables import SCHEMAS, stored_table

DEPLOYED = "deployed"
CANDIDATE = "candidate"

# Leaf fields are variants so that values of the wrong JSON type can be detected.
LINEAGE_SCHEMA = """run_id variant, run_name variant, model_type variant, model_version variant,
    experiment_name variant, trained_on variant, vocab_size variant, ngram_max variant,
    max_features variant, random_state variant, metrics struct<accuracy variant, roc_auc variant,
    f1_score variant, precision variant, recall variant>"""

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def lineage_text() -> Column:
    """Return the lineage JSON column, falling back to the legacy metadata when it is null."""
    return coalesce("meta_json", "legacy_meta_json")


class ModelRegistry:
    """Loads and saves models in a data or output folder."""

    def __init__(self, spark: SparkSession, folder: Location | str) -> None:
        self.spark = spark
        self.folder = Location(spark, str(folder))

    def has(self, name: str) -> bool:
        """Return whether a model with this name exists."""
        return self._header(name) is not None

    def lineage(self, name: str) -> dict[str, Any] | None:
        """Return the model's lineage, or None if the model or lineage is missing or unreadable."""
        header = self._header(name)
        return _parse_lineage(header.lineage) if header else None

    def version(self, name: str) -> str:
        """Return the version recorded with the model's predictions."""
        return get_model_version(self.lineage(name))

    def vocabulary(self, name: str) -> Vocabulary:
        """Load the model's ``term``, ``idf`` and ``coef`` rows, raising if there are none."""
        return self._vocabulary(name, self._header(name))

    def load(self, name: str) -> SentimentModel:
        """Load a model by name. Its ``lineage`` is None if missing or unreadable."""
        header = self._header(name)
        if header is None:
            raise MissingInputError(f"There is no model '{name}' in {self.folder}")
        return SentimentModel(
            vocabulary=self._vocabulary(name, header),
            intercept=header.intercept,
            lineage=_parse_lineage(header.lineage),
            frozen_at=_EPOCH + timedelta(microseconds=header.frozen_micros),
        )

    def load_for_serving(self, name: str) -> SentimentModel:
        """Load a model by name, requiring lineage so that its predictions are traceable."""
        model = self.load(name)
        if model.lineage is None:
            raise MissingInputError(
                f"The model '{name}' has no readable lineage in {self.folder}"
            )
        return model

    def inventory(self) -> DataFrame:
        """Return the latest ``model_store`` row per model name, with its term count ``n_terms``."""
        join_keys = ["model_name", "save_id"]
        store_df, terms_df = (
            self._read(table).fillna({"save_id": 0})
            for table in ("model_store", "model_terms")
        )
        term_counts_df = terms_df.groupBy(*join_keys).agg(count("*").alias("n_terms"))
        latest_df = latest_per_key(store_df, ["model_name"], ["save_id"])
        return latest_df.join(term_counts_df, join_keys, "left").fillna({"n_terms": 0})

    def save(self, models: Mapping[str, SentimentModel]) -> None:
        """Save each model as the latest version under its name."""
        save_id = time.time_ns()
        terms_df = union_all(
            model.vocabulary.terms.select(
                "term", "idf", "coef", lit(name).alias("model_name")
            )
            for name, model in models.items()
        )
        headers = [
            {
                "model_name": name,
                "frozen_at": model.frozen_at or datetime.now(UTC),
                "intercept": model.intercept,
                "meta_json": (
                    None
                    if model.lineage is None
                    else json.dumps(model.lineage, indent=2)
                ),
            }
            for name, model in models.items()
        ]
        store_df = create_dataframe(self.spark, headers, SCHEMAS["model_store"])
        for table, df in (("model_terms", terms_df), ("model_store", store_df)):
            # One file per save: the write is atomic, and Parquet stats let other loads skip it.
            versioned_df = df.withColumn("save_id", lit(save_id)).coalesce(1)
            stored_table(self.folder, table).append(versioned_df)

    def _read(self, table: str) -> DataFrame:
        return stored_table(self.folder, table, "save_id bigint").read()

    def _header(self, name: str) -> Row | None:
        if not stored_table(self.folder, "model_store").parts():
            return None
        saves_df = self._read("model_store").where(col("model_name") == name)
        headers_df = saves_df.select(
            "save_id",
            "intercept",
            unix_micros("frozen_at").alias("frozen_micros"),
            lineage_text().alias("lineage"),
        )
        return headers_df.orderBy(desc_nulls_last("save_id")).first()

    def _vocabulary(self, name: str, header: Row | None) -> Vocabulary:
        matches_save_id = col("save_id").eqNullSafe(header.save_id if header else None)
        terms_df = self._read("model_terms").where(
            (col("model_name") == name) & matches_save_id
        )
        vocabulary = Vocabulary.of(terms_df.select("term", "idf", "coef"))
        if vocabulary.size == 0:
            raise MissingInputError(
                f"The model '{name}' has no vocabulary in {self.folder}"
            )
        return vocabulary


def _parse_lineage(lineage_json: str | None) -> dict[str, Any] | None:
    try:
        parsed = json.loads(lineage_json or "")
    except json.JSONDecodeError:
        return None
    return parsed if isinstance(parsed, dict) else None
