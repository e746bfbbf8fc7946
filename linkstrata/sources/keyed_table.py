"""Upserts into plain Parquet that read and write only the affected partitions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StructType

from linkstrata.runtime.files import Location
from linkstrata.runtime.ordering import first_per_group

IDS_PER_PART = 1 << 18
DAYS_PER_PARTITION = 366
NUM_HASH_PARTITIONS = 32
MAX_PARTITIONS = 8192


class KeyedTable:
    """A merge-on-read table laid out as ``version=N/part=P``. Reads return the latest row per key.

    A partition is a range of the first key column, or a hash bucket if that column is a string.
    Each version stores only changed rows, but a partition is compacted once it spans ``full_every``
    versions. A version is committed by writing its index, which lists the versions that make up
    each partition. Rewriting a version replaces it, so batch retries are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        full_every: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._fields = StructType.fromDDL(f"{schema}, deleted boolean, version long")
        self._full_every = full_every
        self.keys = list(keys)
        self.columns = self._fields.names[:-2]

    def _part(self) -> Column:
        key = col(self.keys[0])
        key_type = self._fields[self.keys[0]].dataType
        if isinstance(key_type, IntegralType):
            bucket = floor(key / IDS_PER_PART)
        elif isinstance(key_type, DateType):
            bucket = floor(unix_date(key) / DAYS_PER_PARTITION)
        else:
            bucket = pmod(xxhash64(key), lit(NUM_HASH_PARTITIONS))
        return coalesce(pmod(bucket, lit(MAX_PARTITIONS)), lit(0)).alias("part")

    def _folder(self, version: int) -> str:
        return f"{self._path}/version={version}"

    def _index_file(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder(version)}/_parts.json")

    def _index(self, before: int) -> dict[str, list[int]]:
        """Read the mapping from each ``part=P`` to the versions holding its rows, oldest first."""
        return json.loads(self._index_file(before - 1).read_text()) if before else {}

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        names = Location(self._spark, self._path).children()
        for version in sorted(
            (int(name.removeprefix("version=")) for name in names), reverse=True
        ):
            if self._index_file(version).exists():
                return version + 1
        return 0

    def _scan(
        self, partitions: Iterable[tuple[int, str]], matching: DataFrame | None
    ) -> DataFrame:
        paths = [f"{self._folder(version)}/{part}" for version, part in partitions]
        if not paths:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._fields
            ]
            return self._spark.range(0).select(*nulls).limit(0)
        df = (
            self._spark.read.schema(self._fields)
            .option("basePath", self._path)
            .parquet(*paths)
        )
        return (
            df if matching is None else df.join(matching, matching.columns, "left_semi")
        )

    def _merged(
        self, index: dict[str, list[int]], matching: DataFrame | None = None
    ) -> DataFrame:
        base = ((versions[0], part) for part, versions in index.items())
        deltas = [
            (version, part)
            for part, versions in index.items()
            for version in versions[1:]
        ]
        df = self._scan(base, matching).filter(~col("deleted"))
        if deltas:
            changes = first_per_group(
                self._scan(deltas, matching), self.keys, desc("version")
            )
            df = self._apply(df, changes)
        return df.select(*self.columns, "deleted")

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``.

        ``matching`` holds values of the first key column and optionally other columns. It is used
        to prune partitions and to filter rows before the merge.
        """
        index = self._index(self.next_version() if before is None else before)
        if index and matching is not None:
            matched_parts = {
                f"part={row.part}"
                for row in matching.select(self._part()).distinct().collect()
            }
            index = {
                part: versions
                for part, versions in index.items()
                if part in matched_parts
            }
        return self._merged(index, matching).drop("deleted")

    def plus(self, increments: DataFrame, before: int) -> DataFrame:
        """Return new totals for the keys in ``increments`` by adding their stored counters."""
        existing = self.read(before, matching=increments.select(*self.keys))
        sums = (
            F.sum(name).alias(name) for name in self.columns if name not in self.keys
        )
        return increments.unionByName(existing).groupBy(*self.keys).agg(*sums)

    def _apply(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = df.join(changes.select(*self.keys), self.keys, "left_anti")
        return unchanged.unionByName(changes.filter(~col("deleted")))

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Upsert one row per changed key. Rows where ``deleted`` is true delete the key instead."""
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", lit(False))
        df = changes.select(*self.columns, "deleted")
        index = self._index(version)
        if to_compact := [
            p for p, versions in index.items() if len(versions) >= self._full_every
        ]:
            compacted = self._merged({part: index.pop(part) for part in to_compact})
            df = df.unionByName(
                compacted.join(df.select(*self.keys), self.keys, "left_anti")
            )
        writer = df.select("*", self._part()).hint("rebalance", "part").write
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(version), "overwrite", "part"
        )
        for part in Location(self._spark, self._folder(version)).children():
            index.setdefault(part, []).append(version)
        self._index_file(version).write_text(json.dumps(index))
