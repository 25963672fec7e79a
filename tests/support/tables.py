"""Helpers for writing small input tables, and row factories with valid defaults."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sentimill.sources.tables import SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=days, **timedelta_kwargs)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table. Call again to simulate incremental loads."""
    for table_name, rows in tables.items():
        fields = (field.split() for field in SCHEMAS[table_name].split(","))
        schema = pa.schema(
            [(column, _TYPES[type_name]) for column, type_name in fields]
        )
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), part_file)
    return str(folder)


def load_rows(folder: str | Path, table_name: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def load_deployed_terms(folder: str | Path) -> list[dict]:
    """Read the ``model_terms`` rows for the deployed model."""
    return [
        row
        for row in load_rows(folder, "model_terms")
        if row["model_name"] == "deployed"
    ]


def review(row_no: int, **fields) -> dict:
    """Build a valid ``raw_reviews`` row."""
    return {
        "row_no": row_no,
        "data_version": 1,
        "review_id": f"r{row_no}",
        "reviewer_name": "Shopper",
        "rating": "1",
        "title": "Bad lamp",
        "review_text": "It is not good.",
        "sentiment": "0",
    } | fields


def feature(feature_id: int, clean_doc: str, sentiment: int | None, **fields) -> dict:
    """Build a ``review_features`` row."""
    return {
        "feature_id": feature_id,
        "review_id": f"r{feature_id}",
        "clean_doc": clean_doc,
        "n_words": len(clean_doc.split()),
        "n_chars": len(clean_doc),
        "sentiment": sentiment,
    } | fields


def request(request_id: int, review_text: str | None = "A good lamp", **fields) -> dict:
    """Build a ``score_requests`` row."""
    return {
        "request_id": request_id,
        "sent_at": at(),
        "review_text": review_text,
    } | fields


def make_prediction(log_id: int, probability: float = 0.1, **fields) -> dict:
    """Build a ``prediction_log`` row, deriving sentiment and confidence from ``probability``."""
    return {
        "log_id": log_id,
        "logged_at": at(),
        "review_text": "Bad lamp",
        "clean_doc": "bad lamp",
        "n_words": 2,
        "n_chars": 8,
        "oov_rate": 0.0,
        "sentiment": "positive" if probability > 0.5 else "negative",
        "positive_probability": probability,
        "confidence": 2 * abs(probability - 0.5),
        "latency_ms": 2.0,
        "model_version": "1.0",
    } | fields


def make_audit_label(
    log_id: int, label: str | None, labelled_at: datetime | None = None
) -> dict:
    """Build an ``audit_labels`` row."""
    return {
        "log_id": log_id,
        "expected_sentiment": label,
        "labelled_at": labelled_at or at(1),
    }


def golden(case_id: int, review_text: str | None, label: str | None, **fields) -> dict:
    """Build a ``golden_reviews`` row."""
    return {
        "case_id": case_id,
        "review_text": review_text,
        "expected_sentiment": label,
    } | fields


def make_stored_model(name: str, meta_json: str | None, **fields) -> dict:
    """Build a ``model_store`` row."""
    row = {
        "model_name": name,
        "frozen_at": at(-9),
        "intercept": 0.0,
        "meta_json": meta_json,
    }
    return row | fields


CUTOVER = at(10)

MODELS = {
    "model_store": [
        make_stored_model(
            "deployed", json.dumps({"model_version": "1.0", "run_id": "aa"})
        ),
        make_stored_model(
            "candidate",
            json.dumps({"run_id": "bb"}),
            intercept=-0.25,
            frozen_at=CUTOVER,
        ),
    ],
    "model_terms": [
        {"model_name": model_name, "term": term, "idf": idf, "coef": coef}
        for model_name, term, idf, coef in [
            ("deployed", "good", 1.5, 2.0),
            ("deployed", "bad", 1.5, -2.0),
            ("deployed", "lamp", 1.0, 0.25),
            ("deployed", "not", 2.0, -0.5),
            ("deployed", "zebra", 9.0, 0.0),
            ("candidate", "good", 1.25, 1.5),
            ("candidate", "lamp", 1.0, -0.125),
            ("candidate", "not good", 3.0, -4.0),
            ("candidate", "bad bad", 2.0, 3.0),
        ]
    ],
}
