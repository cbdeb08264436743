"""Every ready-made query by name. A query is a function of a session and a capture's folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import queries as analytics
from tickloom.learning import queries as learning
from tickloom.models import queries as models
from tickloom.plans import queries as plans
from tickloom.quality import queries as quality
from tickloom.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (models, plans, streaming, quality, analytics, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
