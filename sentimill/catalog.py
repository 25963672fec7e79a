"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sentimill.plans import (
    data_issues,
    drift,
    evaluation,
    features,
    ingestion,
    language,
    lifecycle,
    log_reports,
    model_analysis,
    model_selection,
    profiling,
    scoring,
    tracking,
    training,
    validation,
    vocabulary,
)
from sentimill.streaming import live_accuracy, monitoring, reviews, serving

Job = Callable[..., DataFrame]

# Listed in pipeline order.
_MODULES = (
    ingestion,
    validation,
    data_issues,
    profiling,
    features,
    vocabulary,
    training,
    model_selection,
    tracking,
    scoring,
    model_analysis,
    evaluation,
    log_reports,
    drift,
    language,
    lifecycle,
    reviews,
    serving,
    monitoring,
    live_accuracy,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``spark`` and ``data_dir`` first."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
