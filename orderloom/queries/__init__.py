"""Ready-made queries. Each takes a session and a folder of input tables, and returns a report.

A query that stores tables also takes a ``Warehouse``; without one it makes a new database in the
cluster's shared folder. ``sql/`` states the results a second time, in DuckDB's SQL, for the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.queries import (
    bronze,
    customers,
    estimates,
    fulfilment,
    landing,
    predictions,
    privacy,
    products,
    profiles,
    quality,
    retention,
    sales,
)

_QUERY_MODULES = (
    landing,
    bronze,
    quality,
    sales,
    fulfilment,
    products,
    customers,
    retention,
    profiles,
    privacy,
    estimates,
    predictions,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Every query by name, topic by topic."""
    return {
        name: member
        for topic in _QUERY_MODULES
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }
