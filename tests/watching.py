"""Query plan helpers for jobs that materialize intermediate results, whose returned plan shows only the final read."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def before_each_write(look: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call `look` with each DataFrame before it is written or checkpointed, on any thread."""
    original_write = DataFrame.write.fget
    original_checkpoint = DataFrame.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(lambda df: look(df) or original_write(df))
        )
        patch.setattr(
            DataFrame, "checkpoint", lambda df: look(df) or original_checkpoint(df)
        )
        yield


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scans(df: DataFrame, table: str) -> int:
    """Count the Parquet scans in the physical plan whose root paths contain `table`."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    scan_paths = (
        node.relation().location().rootPaths().toString()
        for node in nodes
        if "parquet" in node.nodeName()
    )
    return sum(table in path for path in scan_paths)
