"""Joins that handle data skew by salting hot keys."""

import copy
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from linkstrata.runtime.files import input_bytes
from linkstrata.runtime.literals import literal_table
from linkstrata.runtime.scratch import materialize

SMALL_INPUT_BYTES = 32 << 20
SMALL_INPUT_FILES = 64
ROWS_PER_SALT = 200_000
SAMPLED_ROWS_PER_SALT = 200
PAIRS_PER_TILE = 1_000_000
MAX_BROADCAST_KEYS = 10_000


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` total less than a typical task's input."""
    size_bytes = input_bytes(df, SMALL_INPUT_FILES)
    return size_bytes is not None and size_bytes <= SMALL_INPUT_BYTES


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether a file-backed table is small and within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return is_small_input(df) and input_bytes(df, SMALL_INPUT_FILES) <= threshold


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small inputs so costly work uses all cores; large inputs have enough splits."""
    if not is_small_input(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


class _HotKeySplits:
    """The number of salt buckets per hot key on each side of a join.

    ``hot_keys`` has the key hash ``_key``, the row count ``_rows``, and the bucket counts
    ``_parts`` with fields ``left`` and ``right``. The most frequent keys are broadcast. Any
    remaining hot keys each hold a tiny share of the rows, and are looked up with a regular join
    that the most frequent keys bypass.
    """

    def __init__(self, hot_keys: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        top = (
            hot_keys.orderBy(desc("_rows"))
            .select("_key", "_parts")
            .take(MAX_BROADCAST_KEYS)
        )
        self._heaviest = [row.asDict(recursive=True) for row in top]
        limit_reached = len(top) == MAX_BROADCAST_KEYS
        self._others = (
            materialize(hot_keys.select("_key", "_parts")) if limit_reached else None
        )

    def _with_parts(self, df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        schema = "_key: long, _parts: struct<left: long, right: long>"
        hash_col = f"_hash_of_{'_'.join(self._keys)}"
        top_keys = literal_table(df.sparkSession, self._heaviest, schema).toDF(
            hash_col, "_parts"
        )
        df = df.withColumn(hash_col, xxhash64(*self._keys)).join(
            top_keys, hash_col, "left"
        )
        if self._others is not None:
            bypass_hash = when(col("_parts").isNotNull(), xxhash64(hash_col, *salt_by))
            df = df.withColumn(hash_col, coalesce(bypass_hash, hash_col))
            df = df.join(self._others.toDF(hash_col, "_more"), hash_col, "left")
            df = df.withColumn("_parts", coalesce("_parts", "_more"))
        return df.drop(hash_col, "_more")

    def _tiled(
        self, df: DataFrame, side: str, opposite: str, salt_by: Sequence[str]
    ) -> DataFrame:
        """Salt each row for ``side`` and replicate it once per salt of the ``opposite`` side."""
        if not self._heaviest:
            return df

        def get_salt_count(join_side: str) -> Column:
            return coalesce(col("_parts")[join_side], lit(1))

        salt = pmod(xxhash64(lit(side), *salt_by), get_salt_count(side))
        all_salts = explode(sequence(lit(0), get_salt_count(opposite) - 1))
        df = self._with_parts(df, salt_by)
        return (
            df.withColumn(f"_{side}", salt)
            .withColumn(f"_{opposite}", all_salts)
            .drop("_parts")
        )

    @property
    def join_keys(self) -> list[str]:
        return [*self._keys, "_left", "_right"] if self._heaviest else self._keys

    def left_side(self, df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        return self._tiled(df, "left", "right", salt_by)

    def right_side(self, df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        return self._tiled(df, "right", "left", salt_by)

    def join(
        self,
        salted_left: DataFrame,
        right: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        salted_right = self.right_side(right, salt_by)
        return salted_left.join(salted_right, self.join_keys, how).drop(
            "_left", "_right"
        )


def _parts(left: Column, right: Column) -> Column:
    return struct(ceil(left).alias("left"), ceil(right).alias("right")).alias("_parts")


class SaltedTable:
    """The skewed side of a many-to-few join, with each hot key salted across several tasks.

    Hot keys are estimated once from a sample and reused across joins. Their rows get a salt derived
    from the ``salt_by`` columns, and matching rows on the other side are replicated once per salt.
    The estimate only affects partitioning: the result always matches that of a regular join.

    If ``df`` is expensive to compute, pass a cheaper table with the same keys as ``sample_from``.
    A key is hot if its row count exceeds the smaller of `ROWS_PER_SALT` and ``hot_above``.

    Spark estimates the size of exploded rows from their compressed source files, and may mistake
    millions of them for a small table. Set ``exploded`` to force a sort-merge join so that they are
    never broadcast.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        salt_by: Sequence[str],
        sample_from: DataFrame | None = None,
        hot_above: float = math.inf,
        exploded: bool = False,
    ):
        rows_per_salt = min(hot_above, ROWS_PER_SALT)
        fraction = min(1.0, SAMPLED_ROWS_PER_SALT / rows_per_salt)
        hot_keys = (
            (df if sample_from is None else sample_from)
            .select(xxhash64(*keys).alias("_key"))
            .sample(fraction, seed=0)
            .groupBy("_key")
            .agg((count("*") / fraction).alias("_rows"))
            .filter(col("_rows") > rows_per_salt)
            .select("*", _parts(col("_rows") / rows_per_salt, lit(1)))
        )
        self._splits = _HotKeySplits(hot_keys, keys)
        self._rows = self._splits.left_side(df, salt_by)
        if exploded:
            self._rows = self._rows.hint("merge")

    def with_rows(self, df: DataFrame, salt_by: Sequence[str]) -> "SaltedTable":
        """Apply the same salting to ``df``, so a table joined to both is shuffled only once."""
        salted = copy.copy(self)
        salted._rows = self._splits.left_side(df, salt_by)
        return salted

    @contextmanager
    def kept_in_place(self) -> Iterator["SaltedTable"]:
        """Cache a file-backed table, partitioned and sorted by join key, for repeated joins.

        Each join then shuffles only the other side. Lost partitions are recomputed from the source
        files. A tiny table is left unchanged, since Spark broadcasts it.
        """
        if _is_broadcastable(self._rows):
            yield self
            return
        source_df = self._rows
        keys = self._splits.join_keys
        partitions = int(
            source_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._rows = (
            source_df.repartition(partitions, *keys)
            .sortWithinPartitions(*keys)
            .persist()
        )
        try:
            # The planner only uses a cache's partitioning once the cache is materialized.
            self._rows.count()
            yield self
        finally:
            self._rows.unpersist()
            self._rows = source_df

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``other`` (inner, left, semi or anti). Join key types must match."""
        return self._splits.join(self._rows, other, (), how)

    def join_in_parts(self, other: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return an inner join with salts retained, and the keys to group by without a shuffle."""
        keys = self._splits.join_keys
        return self._rows.join(self._splits.right_side(other, ()), keys), keys


def skew_join(
    skewed_df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
    exploded: bool = False,
) -> DataFrame:
    """Perform a single join, salting the hot keys of ``skewed_df``. See `SaltedTable`."""
    return SaltedTable(skewed_df, keys, salt_by, sample_from, exploded=exploded).join(
        other, how
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_by: Sequence[str],
    right_salt_by: Sequence[str],
) -> DataFrame:
    """Perform a many-to-many inner join, salting each key according to its output size.

    Both sides are counted exactly. A key with too many pairs or rows is split into tiles of about
    `PAIRS_PER_TILE` pairs, with left rows salted by ``left_salt_by`` and right rows by
    ``right_salt_by``. The join keys must have the same types on both sides.
    """
    key_hash = xxhash64(*keys).alias("_key")
    counts = (
        left.select(key_hash, lit(True).alias("is_left"))
        .union(right.select(key_hash, lit(False)))
        .groupBy("_key")
        .agg(
            count_if("is_left").alias("left"), count_if(~col("is_left")).alias("right")
        )
    )
    left_count, right_count = (greatest(side, lit(1.0)) for side in ("left", "right"))

    def get_salt_count(row_count: Column, other_count: Column) -> Column:
        rows_per_tile = greatest(
            lit(math.sqrt(PAIRS_PER_TILE)), PAIRS_PER_TILE / other_count
        )
        return row_count / least(rows_per_tile, lit(ROWS_PER_SALT))

    hot_keys = counts.select(
        "_key",
        (left_count + right_count).alias("_rows"),
        _parts(
            get_salt_count(left_count, right_count),
            get_salt_count(right_count, left_count),
        ),
    ).filter("_parts.left > 1 OR _parts.right > 1")
    splits = _HotKeySplits(hot_keys, keys)
    return splits.join(splits.left_side(left, left_salt_by), right, right_salt_by)
