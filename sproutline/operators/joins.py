"""Joins with size-aware broadcasting and skew handling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from sproutline.functions.values import all_of
from sproutline.operators.sizing import (
    LOOKUP_BROADCAST_BYTES,
    get_broadcast_threshold,
    estimate_size_bytes,
)
from sproutline.storage import materialise


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates skewed keys in ``left``, including nulls.

    If ``right`` fits in ``max_broadcast_bytes`` (default: the session's threshold), it is broadcast and ``left``
    is not shuffled. Otherwise Spark's adaptive skew join splits the large partitions. That only applies when
    both sides are shuffled specifically for this join, which adding a key hash to the join keys guarantees.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"The rows of a {how} join cannot be split")
    threshold = (
        get_broadcast_threshold(left.sparkSession)
        if max_broadcast_bytes is None
        else max_broadcast_bytes
    )
    if estimate_size_bytes(right) <= threshold:
        return left.join(broadcast(right), list(keys), how)
    key_hash = F.hash(
        *(col(field.name).cast(field.dataType) for field in left.select(*keys).schema)
    )
    hashed_left, hashed_right = (
        df.withColumn("_key_hash", key_hash) for df in (left, right)
    )
    return hashed_left.join(hashed_right, ["_key_hash", *keys], how).drop("_key_hash")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    rows_per_piece: int,
    salt: Column,
) -> DataFrame:
    """Perform a salted :func:`skew_safe_join` for many-to-many skew, which Spark cannot detect from input sizes.

    For each hot key, ``salt`` splits the rows of ``left`` into buckets of about ``rows_per_piece``, and the
    matching rows of ``right`` are replicated to every bucket. Counting the keys takes an extra pass over ``left``.
    """
    bucket_counts = left.groupBy(*keys).agg(
        ceil(count("*") / rows_per_piece).alias("_pieces")
    )
    hot_keys = materialise(bucket_counts.filter(col("_pieces") > 1))

    def add_salt(df: DataFrame, bucket: Column) -> DataFrame:
        with_counts = skew_safe_join(
            df, hot_keys, keys, "left", max_broadcast_bytes=LOOKUP_BROADCAST_BYTES
        )
        return (
            with_counts.fillna({"_pieces": 1})
            .withColumn("_piece", bucket)
            .drop("_pieces")
        )

    replicated = add_salt(right, explode(sequence(lit(0), col("_pieces") - 1)))
    return skew_safe_join(
        add_salt(left, pmod(salt, "_pieces")), replicated, [*keys, "_piece"], how
    ).drop("_piece")


def find_nearby_pairs(
    df: DataFrame, id_col: str, equal: Sequence[str], within: Mapping[str, float]
) -> DataFrame:
    """Find all pairs of rows that match on ``equal`` and differ by at most ``within[c]`` in each column c.

    Returns the two rows as the structs ``a`` and ``b``, with the smaller id in ``a``. Rows are bucketed
    into a grid, and each is compared only with the cells within its tolerances, so the cost scales with
    the number of matching pairs rather than the size of the groups.
    """
    indexed = exploded = df
    for name, tolerance in within.items():
        # The margin prevents floating-point error from dropping pairs that lie exactly on the tolerance.
        position = col(name) / (2.02 * tolerance)
        probe_cells = sequence(floor(position - 0.5), floor(position + 0.5))
        indexed = indexed.withColumn(f"_cell_{name}", floor(position))
        exploded = exploded.withColumn(f"_cell_{name}", explode(probe_cells))
    keys = [*equal, *(f"_cell_{name}" for name in within)]
    row_struct = struct(*df.columns)
    probe_df = exploded.select(*keys, row_struct.alias("a"))
    build_df = indexed.select(*keys, row_struct.alias("b"))
    a, b = col("a"), col("b")
    if estimate_size_bytes(build_df) <= get_broadcast_threshold(df.sparkSession):
        candidates = probe_df.join(broadcast(build_df), keys)
    else:
        candidates = salted_join(
            probe_df, build_df, keys, rows_per_piece=500, salt=xxhash64(a[id_col])
        )
    within_tolerance = all_of(
        F.abs(a[name] - b[name]) <= tolerance for name, tolerance in within.items()
    )
    return candidates.filter((a[id_col] < b[id_col]) & within_tolerance).select(a, b)
