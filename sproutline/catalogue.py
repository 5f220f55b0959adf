"""Registry of all queries that run on a directory of tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sproutline.analytics import queries as analytics
from sproutline.incremental import queries as incremental
from sproutline.models import queries as models
from sproutline.plans import queries as plans
from sproutline.quality import queries as quality
from sproutline.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (plans, analytics, quality, incremental, streaming, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
