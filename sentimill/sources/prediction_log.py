"""The append-only audit log of predictions."""

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, greatest, lit

from sentimill.errors import ConfigurationError
from sentimill.execution import materialize
from sentimill.functions.dates import utc_date
from sentimill.functions.scores import confidence, predicted_sentiment
from sentimill.operators.documents import stored_documents
from sentimill.operators.groups import union_all
from sentimill.operators.ordering import with_row_numbers
from sentimill.operators.scoring import SentimentModel, score
from sentimill.sources.location import Location
from sentimill.sources.sinks import distinct_values
from sentimill.sources.stored_table import StoredTable, column_names
from sentimill.sources.tables import SCHEMAS

# Monitoring columns, followed by each prediction's provenance and unrounded scores.
SCHEMA = f"""{SCHEMAS["prediction_log"]}, source string, request_id bigint, review_no int,
    sent_at timestamp, model_name string, exact_probability double, exact_oov_rate double,
    sent_day date"""

LOGGED_DECIMALS = 4

_REQUEST_ORDER = ["sent_at", "source", "request_id", "review_no"]


@dataclass(frozen=True)
class ScoringTask:
    """Deduplicated, validated reviews from one source and the model to score them with.

    The reviews require ``request_id``, ``sent_at``, ``traffic_batch``, raw text and text features,
    plus ``review_no`` if a request can contain several reviews. They are read more than once and
    should be cached. Partitioning them by key avoids shuffling their text during scoring.
    """

    reviews: DataFrame
    source: str
    model: SentimentModel
    model_name: str


class PredictionLog:
    """Scores reviews and logs each exactly once. All appends must go through a single instance.

    The deduplication key is ``source``, ``request_id`` and ``review_no``. New logs are partitioned
    by ``sent_day``. Duplicate requests share that date even when they arrive late, so deduplication
    only needs to read the keys from a few partitions.
    """

    def __init__(self, folder: Location) -> None:
        """Open the log in ``folder``, creating it if it does not exist."""
        self._table = StoredTable(folder, "prediction_log", SCHEMA)
        self._table.create()
        self._id_record = folder / "prediction_log.state" / "ids.json"
        self._copy_record = folder / "prediction_log.state" / "copied_from.json"

    def read(self) -> DataFrame:
        """Read the full log as stored."""
        return self._table.read()

    def predictions(self, source: str, days: Sequence[date] | None = None) -> DataFrame:
        """Return a source's predictions with unrounded scores, optionally filtered to ``days``."""
        log_df = (
            self.read() if days is None else self._table.read_where("sent_day", days)
        )
        exact_scores = {
            "positive_probability": col("exact_probability"),
            "confidence": confidence("exact_probability"),
            "oov_rate": col("exact_oov_rate"),
        }
        return log_df.where(col("source") == source).withColumns(exact_scores)

    def start_from(self, folder: Location) -> None:
        """Seed this log with a copy of another folder's log, unless it is already seeded."""
        if (
            folder.qualified() == self._table.folder.qualified()
            or self._copy_record.exists()
        ):
            return
        if self._id_record.exists():
            raise ConfigurationError(
                f"{self._table.folder} has a prediction log of its own"
            )
        history_df = StoredTable(folder, "prediction_log", SCHEMA).read()
        if not self.read().isEmpty():
            history_df = history_df.join(self.read(), "log_id", "left_anti")
        self._table.append(history_df, "sent_day")
        self._copy_record.write_json({"folder": folder})

    def score_and_append(self, *tasks: ScoringTask) -> None:
        """Score reviews that are not yet logged and append them in request order.

        New rows get consecutive IDs following the highest existing ``log_id``.
        """
        dfs, days, n_rows = [], set(), 0
        for task in tasks:
            reviews = task.reviews.withColumn("sent_day", utc_date("sent_at"))
            if task_days := distinct_values(reviews, "sent_day"):
                df, n_new = _build_log_rows(
                    self._unlogged(reviews, task.source, task_days), task
                )
                dfs = [*dfs, df]
                days = days.union(task_days)
                n_rows = n_rows + n_new
        if not n_rows:
            return

        last_id = self._last_id()
        numbered_df = with_row_numbers(union_all(dfs), _REQUEST_ORDER, "number")
        df = numbered_df.withColumn("log_id", last_id + col("number"))
        self._record_ids(last_id, pending_days=sorted(days))
        self._table.append(df.select(*column_names(SCHEMA)), "sent_day")
        self._record_ids(last_id + n_rows)

    def _unlogged(
        self, reviews: DataFrame, source: str, days: Sequence[date]
    ) -> DataFrame:
        return reviews.join(
            self.predictions(source, days), _get_key_columns(reviews), "left_anti"
        )

    def _record_ids(self, last_id: int, pending_days: Sequence[date] = ()) -> None:
        """Save the ID high-water mark and the days where an incomplete append may exceed it."""
        self._id_record.write_json({"last_id": last_id, "pending_days": pending_days})

    def _last_id(self) -> int:
        """Return the highest ID in use. Scan the full log only if no state file is readable."""
        try:
            state = self._id_record.read_json() if self._id_record.exists() else None
        except json.JSONDecodeError:
            state = None
        if state is None:
            return self.read().agg(F.max("log_id")).first()[0] or 0
        if days := [date.fromisoformat(day) for day in state["pending_days"]]:
            max_id = greatest(F.max("log_id"), lit(state["last_id"]))
            return self._table.read_where("sent_day", days).agg(max_id).first()[0]
        return state["last_id"]


def _get_key_columns(reviews: DataFrame) -> list[str]:
    return [name for name in ("request_id", "review_no") if name in reviews.columns]


def _build_log_rows(reviews: DataFrame, task: ScoringTask) -> tuple[DataFrame, int]:
    """Score reviews and return log rows without IDs, plus their count. Latency is averaged."""
    keys = _get_key_columns(reviews)
    start_time = time.perf_counter()
    scores_df = materialize(score(stored_documents(reviews, *keys), task.model))
    elapsed_ms = 1_000 * (time.perf_counter() - start_time)
    n_rows = scores_df.count()

    log_df = reviews.join(scores_df, keys).withColumns(
        {
            "review_no": col("review_no") if "review_no" in keys else lit(1),
            "logged_at": current_timestamp(),
            "source": lit(task.source),
            "model_name": lit(task.model_name),
            "model_version": lit(task.model.version),
            "sentiment": predicted_sentiment(),
            "exact_probability": col("positive_probability"),
            "exact_oov_rate": col("oov_rate"),
            "positive_probability": F.round("positive_probability", LOGGED_DECIMALS),
            "confidence": F.round(confidence(), LOGGED_DECIMALS),
            "oov_rate": F.round("oov_rate", LOGGED_DECIMALS),
            "latency_ms": lit(elapsed_ms / max(n_rows, 1)),
        }
    )
    return (
        log_df.select(*[name for name in column_names(SCHEMA) if name != "log_id"]),
        n_rows,
    )
