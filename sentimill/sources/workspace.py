"""Shared storage for checkpoints, scratch tables and default output folders."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sentimill.errors import ConfigurationError
from sentimill.session import is_local_mode
from sentimill.sources.location import Location, RunOwnedFolder

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def prepare_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, made ready for ``DataFrame.checkpoint``.

    Only a session that runs on one machine may fall back to a temporary folder: on a cluster,
    each executor would see a different one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise ConfigurationError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="sentimill-"))
    return Location(spark, configured_dir or sc.getCheckpointDir())


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return ``output_dir`` if given, otherwise a new location under the checkpoint folder."""
    if output_dir is not None:
        return Location(spark, str(output_dir))
    folder = RunOwnedFolder.claim(prepare_checkpoint_folder(spark), "output")
    logger.info("No output folder was given; writing to %s", folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a temporary folder on shared storage and delete it on exit."""
    folder = RunOwnedFolder.claim(prepare_checkpoint_folder(spark), "scratch")
    try:
        yield folder
    finally:
        folder.remove()
