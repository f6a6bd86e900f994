"""Registry of all queries that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelmill.plans.analytics import queries as analytics
from parcelmill.plans.cleaning import queries as cleaning
from parcelmill.plans.models import queries as models
from parcelmill.plans.warehouse import queries as warehouse
from parcelmill.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (cleaning, warehouse, analytics, models, streaming)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
