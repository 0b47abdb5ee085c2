"""Registry of predefined queries, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tonewatch.plans import (
    features,
    preparation,
    runs,
    scoring,
    streams,
    traffic,
    training,
)


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name, in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return get_public_functions(
        preparation, features, training, runs, scoring, traffic, streams
    )
