"""Experiment tracking store with one row per parameter, tag or metric logged by a training run."""

import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, struct, when

from sentimill.sources.literal_rows import create_dataframe
from sentimill.sources.location import Location
from sentimill.sources.tables import SCHEMAS, stored_table


@dataclass(frozen=True)
class RunRecord:
    """The parameters, metrics and tags of a training run."""

    params: Mapping[str, Any]
    metrics: Mapping[str, float]
    tags: Mapping[str, str]
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)


def append_sweep(folder: Location, runs: Sequence[RunRecord]) -> None:
    """Append the runs to the folder's ``run_records`` table as one new sweep."""
    sweep_id = time.time_ns() // 1_000
    now = datetime.now(UTC)
    rows = []
    for index, run in enumerate(runs):
        # Offset each run by a microsecond, because logging order is used as a tiebreaker.
        logged_at = now + timedelta(microseconds=index)
        run_metadata = {
            "sweep_id": sweep_id,
            "run_id": run.run_id,
            "logged_at": logged_at,
        }
        rows += [run_metadata | entry for entry in _iter_run_entries(run)]
    records_df = create_dataframe(folder.spark, rows, SCHEMAS["run_records"]).coalesce(
        1
    )
    stored_table(folder, "run_records").append(records_df)


def summarize_runs(
    df: DataFrame, params: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Pivot run records to one row per run, with the given params, metrics and ``started_at``.

    For entries logged more than once, use the latest value that is not null or NaN. Ties resolve
    to the greatest value.
    """

    def get_latest(kind: str, name: str, value: Column) -> Column:
        is_match = (
            (col("entry_kind") == kind)
            & (col("entry_name") == name)
            & value.isNotNull()
        )
        return F.max(when(is_match, struct("logged_at", value.alias("value"))))["value"]

    metric_value = nanvl("metric_value", lit(None))
    return df.groupBy("sweep_id", "run_id").agg(
        *[get_latest("param", name, col("text_value")).alias(name) for name in params],
        *[get_latest("metric", name, metric_value).alias(name) for name in metrics],
        F.min("logged_at").alias("started_at"),
    )


def _iter_run_entries(run: RunRecord) -> Iterator[dict[str, Any]]:
    for kind, values in (
        ("param", run.params),
        ("tag", run.tags),
        ("metric", run.metrics),
    ):
        column, cast = (
            ("metric_value", float) if kind == "metric" else ("text_value", str)
        )
        for name, value in values.items():
            yield {"entry_kind": kind, "entry_name": name, column: cast(value)}
