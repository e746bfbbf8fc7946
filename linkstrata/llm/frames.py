"""DataFrame helpers shared by several operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from linkstrata.runtime.scratch import materialize
from linkstrata.runtime.skew import SaltedTable

MAX_BROADCAST_ROWS = 1_000_000
MIN_HOT_KEY_ROWS = 100
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each write in this context completes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the row limit; otherwise joins shuffle as usual.

    This triggers a count and ignores row width, so ``df`` should be materialized and narrow.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    salt_columns: list[str],
    how: str = "inner",
) -> DataFrame:
    """Run a many-to-one join, salting every key with more rows than an average task processes."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_threshold = max(left.count() / num_partitions, MIN_HOT_KEY_ROWS)
    return SaltedTable(left, keys, salt_columns, hot_above=hot_key_threshold).join(
        right, how
    )


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    translated = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def row_key() -> Column:
    """Build a join key that distinguishes document rows even with null or duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def select_with_row_struct(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus all input columns, nested in a ``row`` struct to avoid collisions."""
    return docs.select(struct("*").alias("row"), *columns)
