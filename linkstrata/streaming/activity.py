"""Edit activity metrics, aggregated by event time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    floor,
    lit,
    unix_seconds,
)

from linkstrata.functions.times import utc_date
from linkstrata.operators.history import filter_dated_revisions
from linkstrata.sources.keyed_table import KeyedTable
from linkstrata.streaming.job import StreamJob


class DailyEdits(StreamJob):
    """Maintain exact counts of edits, edited pages and page blankings per UTC day."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "edit_date date, edits long, pages long, blanked long"
        self._days = KeyedTable(spark, f"{path}/days", schema, ["edit_date"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Each edit emits a revision key and a page key. Deduplicating on these keys turns both
        # distinct counts into sums that each micro-batch can increment.
        dedup_keys = create_map(lit("edit"), "revision_id", lit("page"), "id")
        return filter_dated_revisions(stream).select(
            utc_date("edit_time").alias("edit_date"),
            (col("text") == "").alias("is_blank"),
            explode(dedup_keys).alias("kind", "key"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_edit = col("kind") == "edit"
        with self.first_sightings(
            batch, ["edit_date", "key", "kind"], batch_id
        ) as deduplicated:
            increments = deduplicated.groupBy("edit_date").agg(
                count_if(is_edit).alias("edits"),
                count_if(~is_edit).alias("pages"),
                count_if(is_edit & col("is_blank")).alias("blanked"),
            )
            self._days.upsert(self._days.plus(increments, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self._days.read()


def _session_aggregates() -> list[Column]:
    return [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("edits").alias("edits"),
    ]


def merge_sessions(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each page's intervals that overlap or are at most ``gap_seconds`` apart.

    Intervals starting in the same ``gap_seconds`` time bucket always share a session and are
    pre-aggregated. A page's window size is thus bounded by the time span of its history rather than
    by its edit count.
    """
    start = unix_seconds("burst_start")
    end = unix_seconds("burst_end")
    page_window = Window.partitionBy("id").orderBy("burst_start")
    previous_max_end = F.max(end).over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy("id", floor(start / gap_seconds).alias("slot"))
        .agg(*_session_aggregates())
        .withColumn("opens", start - previous_max_end > gap_seconds)
        .withColumn("session", count_if("opens").over(page_window))
        .groupBy("id", "session")
        .agg(*_session_aggregates())
        .drop("session")
    )


class EditBursts(StreamJob):
    """Sessionize edits per page. Short sessions stay in state, as late edits can extend them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = 1800,
        min_edits: int = 3,
    ):
        super().__init__(spark, path)
        schema = "id long, burst_start timestamp, burst_end timestamp, edits long"
        self._sessions = KeyedTable(
            spark, f"{path}/sessions", schema, ["id", "burst_start"]
        )
        self._gap_seconds = gap_seconds
        self._min_edits = min_edits

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_dated_revisions(stream).select(
            "revision_id",
            "id",
            col("edit_time").alias("burst_start"),
            col("edit_time").alias("burst_end"),
            lit(1).cast("long").alias("edits"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with self.first_sightings(batch, ["revision_id"], batch_id) as new_edits:
            intervals = new_edits.drop("revision_id")
            existing = self._sessions.read(
                batch_id, matching=intervals.select("id").distinct()
            )
            merged = merge_sessions(intervals.unionByName(existing), self._gap_seconds)
            previous = existing.select(
                *self._sessions.keys, col("edits").alias("edits_before")
            )
            changes = (
                merged.join(previous, self._sessions.keys, "full")
                .filter(~col("edits").eqNullSafe(col("edits_before")))
                .withColumn("deleted", col("edits").isNull())
            )
            self._sessions.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        return self._sessions.read().filter(col("edits") >= self._min_edits)
