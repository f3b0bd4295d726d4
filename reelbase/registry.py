"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelbase.jobs import (
    dashboard,
    ingest,
    insights,
    loading,
    maintenance,
    network,
    pages,
    predictions,
    publishing,
    quality,
    reports,
    requests,
    tables,
)
from reelbase.streaming import audit, awards, catalogue

_JOB_MODULES = (
    ingest,
    loading,
    tables,
    reports,
    publishing,
    requests,
    dashboard,
    pages,
    maintenance,
    quality,
    insights,
    network,
    predictions,
    catalogue,
    awards,
    audit,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
"""Public functions in the job modules whose first two parameters are ``(spark, data_dir)``."""
