"""Discovery of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from commentlens.plans import (
    datasets,
    enrichment,
    estimates,
    ingest,
    messages,
    models,
    monitors,
    reports,
    scoring,
    stages,
    text,
    translation,
)

_QUERY_MODULES = (
    ingest,
    datasets,
    messages,
    text,
    enrichment,
    translation,
    scoring,
    stages,
    monitors,
    reports,
    estimates,
    models,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
