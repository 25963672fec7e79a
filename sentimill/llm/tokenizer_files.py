"""Locate tokenizer vocabulary files and broadcast them to executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from sentimill.errors import ConfigurationError, MissingInputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the named file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigurationError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(folder) / name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's contents so that executors do not need a local copy."""
    file = Path(path)
    if not file.is_file():
        raise MissingInputError(f"There is no tokenizer at {path}")
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ConfigurationError(f"{path} is too large to be a tokenizer's vocabulary")
    return spark.sparkContext.broadcast(file.read_bytes())
