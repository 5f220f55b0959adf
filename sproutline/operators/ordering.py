"""Row numbers, offsets and lag/lead values for groups of any size.

A window function processes a whole group in one task. These operators instead sort the rows into evenly
sized range partitions, compute within each partition, and share only aggregates between partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from sproutline.operators.sizing import repartition_by_keys, repartition_by_range
from sproutline.storage import checkpoint
from sproutline.summaries import create_small_dataframe

# monotonically_increasing_id() is the partition id times this value, plus the row's index in the partition.
_POSITIONS_PER_PARTITION = 1 << 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, ascending by ``order_by``. Output partitions follow the same order."""
    partitioned = _add_partition_offsets(
        _range_partition_and_sort(df, order_by), count("*")
    )
    row_number = col("_earlier") + col("_place") % _POSITIONS_PER_PARTITION + 1
    return partitioned.select(row_number.alias(output_col), *df.columns)


def add_start_offsets(
    df: DataFrame, order_by: Sequence[str], length_col: str, output_col: str
) -> DataFrame:
    """Add each row's start offset: the sum of the integer ``length_col`` over preceding rows in ``order_by``."""
    partitioned = _add_partition_offsets(
        _range_partition_and_sort(df, order_by), F.sum(length_col)
    )
    cumulative_window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start_offset = (
        col("_earlier") + F.sum(length_col).over(cumulative_window) - col(length_col)
    )
    return partitioned.select(*df.columns, start_offset.alias(output_col))


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    position: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add lag, lead and row number columns within each key, ascending by ``order_by``.

    ``previous`` and ``following`` map output columns to source columns: each output holds the nearest
    non-null value in the preceding or following rows, respectively. ``position`` names an output column for
    the 1-based row number. Keys must not be null. ``partitions`` sets the number of range partitions.
    """
    partitioned = _range_partition_and_sort(df, [*keys, *order_by], partitions)
    local_keys = ["_slice", *keys]
    local_window = Window.partitionBy(*local_keys)
    key_window = Window.partitionBy(*keys)
    agg_exprs, carry_exprs, output_exprs = [], [], []

    for mapping, direction, boundary_agg in (
        (previous, asc, max_by),
        (following, desc, min_by),
    ):
        for name, source in (mapping or {}).items():
            agg_exprs.append(
                boundary_agg(source, when(isnotnull(source), col("_place"))).alias(name)
            )
            carry_window = _preceding_rows_window(key_window, direction("_slice"))
            carry_exprs.append(
                last(name, ignorenulls=True).over(carry_window).alias(f"_{name}")
            )
            nearest = last(source, ignorenulls=True).over(
                _preceding_rows_window(local_window, direction("_place"))
            )
            output_exprs.append(coalesce(nearest, f"_{name}").alias(name))
    if position:
        agg_exprs.append(count("*").alias(position))
        carry_exprs.append(
            F.sum(position)
            .over(_preceding_rows_window(key_window, asc("_slice")))
            .alias("_earlier")
        )
        local_row_number = F.row_number().over(local_window.orderBy("_place"))
        output_exprs.append(
            (coalesce("_earlier", lit(0)) + local_row_number).alias(position)
        )

    carry_df = (
        _get_boundary_rows(partitioned, keys)
        .groupBy(*local_keys)
        .agg(*agg_exprs)
        .select(*local_keys, *carry_exprs)
    )
    joined = partitioned.join(
        broadcast(carry_df) if partitions else carry_df, local_keys, "left"
    )
    return repartition_by_keys(joined, partitions, *local_keys).select(
        *df.columns, *output_exprs
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort by ``order_by``, adding the partition id ``_slice`` and an increasing id ``_place``.

    Range boundaries come from a sample, so the result is checkpointed to keep them stable. The input
    partition id breaks ties, which lets a large run of equal rows span several partitions.
    """
    ranged = repartition_by_range(
        df.withColumn("_origin", spark_partition_id()), partitions, *order_by, "_origin"
    )
    id_exprs = {
        "_slice": spark_partition_id().cast("long"),
        "_place": monotonically_increasing_id(),
    }
    return checkpoint(
        ranged.sortWithinPartitions(*order_by).withColumns(id_exprs).drop("_origin")
    )


def _add_partition_offsets(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Add ``_earlier``, the sum of an integer aggregate over all preceding partitions."""
    totals = dict(df.groupBy("_slice").agg(agg_expr).collect())
    partition_ids = range(max(totals, default=0) + 1)
    offsets = list(
        accumulate(
            (totals.get(partition_id, 0) for partition_id in partition_ids[:-1]),
            initial=0,
        )
    )
    offsets_df = create_small_dataframe(
        df.sparkSession, _slice=list(partition_ids), _earlier=offsets
    )
    return df.join(broadcast(offsets_df), "_slice")


def _get_boundary_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of each partition's first and last key, the only keys that can span partitions."""
    key = struct(*keys)
    key_ranges = df.groupBy("_slice").agg(array(F.min(key), F.max(key)).alias("ends"))
    boundary_keys = key_ranges.select("_slice", inline("ends"))
    return df.join(broadcast(boundary_keys), ["_slice", *keys], "left_semi")


def _preceding_rows_window(window: WindowSpec, order_by: Column) -> WindowSpec:
    return window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
