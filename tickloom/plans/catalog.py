"""Named query discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    bars,
    hiring,
    indicators,
    live,
    models,
    serving,
    totals,
    trade_feed,
    trading,
    visa_feed,
    wage_windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    trade_feed,
    bars,
    serving,
    trading,
    indicators,
    live,
    visa_feed,
    wage_windows,
    hiring,
    models,
    totals,
)


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
