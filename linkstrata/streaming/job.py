"""Base class for streaming jobs, providing checkpointing, execution and backfill."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from linkstrata.runtime.files import Location
from linkstrata.runtime.scratch import scratch_path, temporarily
from linkstrata.sources.keyed_table import KeyedTable

BACKFILL_BATCH_BYTES = 256 << 30


class StreamJob(ABC):
    """A job that incrementally updates tables under ``output_dir`` from a stream.

    Edits can arrive years late and must still be processed, so no job sets a watermark. Each
    micro-batch is written under its batch ID and overwritten on replay, which gives exactly-once
    semantics across restarts.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from its output tables."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``."""
        return (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def backfill(self, source_df: DataFrame, num_chunks: int = 3) -> DataFrame:
        """Replay a static table through a new job and return its `result`.

        Rows are split randomly into chunks that are moved to a landing directory one at a time.
        The job stops after each chunk and resumes from its checkpoint, as a scheduled job would.
        """
        if Location(self.spark, f"{self.folder}/checkpoint").exists():
            raise FileExistsError(f"{self.folder} already belongs to a stream")
        staging_dir = scratch_path(self.spark)
        landing_dir = scratch_path(self.spark)
        chunk_id = floor(rand(seed=0) * num_chunks)
        source_df.withColumn("delivery", chunk_id).write.parquet(
            staging_dir, partitionBy="delivery"
        )
        Location(self.spark, landing_dir).make_folder()
        stream = (
            self.spark.readStream.schema(source_df.schema)
            .options(recursiveFileLookup=True, maxBytesPerTrigger=BACKFILL_BATCH_BYTES)
            .parquet(landing_dir)
        )
        for partition_name in Location(self.spark, staging_dir).children():
            Location(self.spark, f"{staging_dir}/{partition_name}").move_to(
                Location(self.spark, f"{landing_dir}/{partition_name}")
            )
            self.catch_up(stream)
        return self.result()

    def append(
        self, table_name: str, df: DataFrame, batch_id: int, *partition_by: str
    ) -> None:
        """Write a micro-batch to an append-only table, overwriting any earlier attempt."""
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
        writer.parquet(f"{self.folder}/{table_name}/batch={batch_id}", mode="overwrite")

    def appended(self, table_name: str, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from an append-only table."""
        path = f"{self.folder}/{table_name}"
        Location(self.spark, path).make_folder()
        return self.spark.read.schema(schema).parquet(path).drop("batch")

    @contextmanager
    def first_sightings(
        self, batch_df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> Iterator[DataFrame]:
        """Deduplicate on ``keys``, within the micro-batch and against all earlier batches.

        Seen keys are stored in a narrow table, and each batch reads only the matching ranges of the
        first key column. Spark's streaming deduplication would retain them in its state store
        indefinitely, and would shuffle all duplicates of a key to a single task.
        """
        with temporarily(batch_df.dropDuplicates(keys)) as deduplicated:
            batch_keys = deduplicated.select(*keys)
            seen = KeyedTable(
                self.spark, f"{self.folder}/seen", batch_keys.schema.toDDL(), keys
            )
            existing_keys = seen.read(batch_id, matching=batch_keys)
            with temporarily(
                deduplicated.join(existing_keys, keys, "left_anti")
            ) as new_rows:
                seen.upsert(new_rows, batch_id)
                yield new_rows
