"""Order-dependent operations that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    lag,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from linkstrata.runtime.scratch import materialize

BLOCK_ROWS = 4096


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, a consecutive zero-based row index in global ``order_by`` order.

    Range partitioning splits even a heavily skewed leading key. The sorted partitions are
    materialized to keep their bounds stable across task retries, and are then offset using one
    summary row per partition.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    rows_before = F.sum("rows").over(Window.orderBy("_range")) - col("rows")
    offsets = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("rows"), F.min("_serial").alias("first_serial"))
        .select("_range", (rows_before - col("first_serial")).alias("_offset"))
    )
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_serial") + col("_offset")).alias("position")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row with the same ``keys``.

    Equivalent to ``lag``, but scales to groups of any size.
    """
    return lag_by_position(
        with_position(df, *keys, *order_by), keys, columns, block_rows
    )


def lag_by_position(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``previous`` like `with_previous`, using an existing ``position`` from `with_position`.

    The window is partitioned into blocks of ``block_rows`` rows. The last row of each block is
    replicated into the next one so that the lag works across block boundaries.
    """
    block_id = expr(f"position div {block_rows}")
    is_block_end = col("position") == (block_id + 1) * block_rows - 1
    block_ids = when(is_block_end, array(block_id, block_id + 1)).otherwise(
        array(block_id)
    )
    block_window = Window.partitionBy("_block", *keys).orderBy("position")
    return (
        df.withColumn("_block", explode(block_ids))
        .withColumn("previous", lag(struct(*columns)).over(block_window))
        .filter(col("_block") == block_id)
        .drop("_block", "position")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``.

    Spark also applies per-group limits of up to 1,000 before the shuffle, so each map task sends
    at most ``limit`` rows per group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("position")
