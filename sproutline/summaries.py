"""Create DataFrames from small driver-side tables, such as constants and fitted parameters."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def create_small_dataframe(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from the given columns, using Arrow so that Spark has size statistics for it."""
    return spark.createDataFrame(pa.table(columns))
