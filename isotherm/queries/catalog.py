"""Registry of predefined queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from isotherm.queries import (
    climate,
    geography,
    ingest,
    landing,
    lookups,
    models,
    quality,
    report,
    warehouse,
)

_MODULES = (
    report,
    landing,
    ingest,
    lookups,
    warehouse,
    quality,
    climate,
    geography,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
