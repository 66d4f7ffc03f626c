"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from speechlog.queries import (
    audio,
    dashboards,
    event_store,
    health,
    intake,
    learning,
    streams,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        intake,
        dashboards,
        event_store,
        audio,
        usage,
        health,
        streams,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
