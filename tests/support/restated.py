"""Look up the reference SQL for a job."""

from importlib import import_module
from importlib.util import find_spec

from sentimill.catalog import Job


def get_reference_sql(job: Job) -> str | None:
    """Return the SQL constant named after the job in its sibling ``*_sql`` module, if any."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )
