"""Cached blocks of sparse rows that iterative algorithms reuse without reshuffling."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

MIN_BLOCK_ENTRIES = 100_000
MAX_BLOCK_ENTRIES = 5_000_000


class Blocks:
    """Materialized rows, hash-partitioned by ``key`` into blocks of bounded size.

    ``entries`` is the total number of array elements across all rows and is used to choose the
    block count. A value shared by many rows, such as a per-term value, is shuffled once per block
    instead of once per row. As a context manager, this caches the rows partitioned by ``block``.
    """

    def __init__(self, df: DataFrame, key: str, entries: int):
        spark = df.sparkSession
        parallelism = min(
            spark.sparkContext.defaultParallelism, entries / MIN_BLOCK_ENTRIES
        )
        self.count = math.ceil(max(1, parallelism, entries / MAX_BLOCK_ENTRIES))
        self.block = pmod(xxhash64(key), lit(self.count)).cast("int").alias("block")
        # Extra partitions reduce the chance of two blocks hashing to the same task.
        partitioned = df.select(self.block, "*").repartition(
            3 * self.count - 1, "block"
        )
        self._rows = partitioned.sortWithinPartitions("block")

    def meet(
        self,
        values: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the rows with ``values`` by ``block`` and apply ``func`` to each group."""
        df = self._rows.toDF(*self._rows.columns)
        cogrouped = df.groupBy("block").cogroup(values.groupBy("block"))
        return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)

    def __enter__(self) -> "Blocks":
        # The planner only uses a cache's partitioning once the cache is materialized.
        self._rows.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()
