"""Registry of reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracklace.queries import (
    associations,
    audits,
    continuations,
    encodings,
    evaluations,
    models,
    names,
    neighbourhoods,
    neighbours,
    popularity,
    profiles,
    sequences,
    updates,
)

QUERY_MODULES = (
    profiles,
    audits,
    popularity,
    names,
    sequences,
    encodings,
    associations,
    neighbours,
    neighbourhoods,
    continuations,
    evaluations,
    models,
    updates,
)

# Every public function defined in a query module is registered as a report.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
