"""Maintain page state from edits that may arrive out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    create_map,
    explode,
    length,
    lit,
    size,
    struct,
)

from linkstrata.functions.markup import wiki_links
from linkstrata.functions.text import distinct_lowercase
from linkstrata.operators import history
from linkstrata.operators.history import DEFAULT_YEARS, YearRange
from linkstrata.runtime.scratch import temporarily
from linkstrata.sources.keyed_table import KeyedTable
from linkstrata.streaming.job import StreamJob


def _filter_newer_than_stored(
    latest: DataFrame, table: KeyedTable, batch_id: int, old_columns: Sequence[str] = ()
) -> DataFrame:
    """Return edits that have a new key or are newer than the stored row for their key.

    The stored values of ``old_columns`` are returned in the ``old`` struct. A redelivered edit is
    never strictly newer than the stored row, so these jobs need no separate deduplication state.
    """
    version = struct("edit_time", "revision_id")
    stored = table.read(batch_id, matching=latest.select(*table.keys))
    old = stored.select(
        *table.keys, struct(version.alias("version"), *old_columns).alias("old")
    )
    return latest.join(old, table.keys, "left").filter(
        col("old").isNull() | (version > col("old.version"))
    )


class CurrentPages(StreamJob):
    """Maintain one row per page, describing its latest edit."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = (
            "id long, revision_id long, title string, "
            "edit_time timestamp, text_chars int, link_count int"
        )
        self._pages = KeyedTable(spark, f"{output_dir}/pages", schema, ["id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        sizes = {"text_chars": length("text"), "link_count": size(wiki_links("text"))}
        return (
            history.filter_dated_revisions(stream)
            .withColumns(sizes)
            .select(*self._pages.columns)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporarily(history.latest_edits(batch_df, ["id"])) as latest:
            self._pages.upsert(
                _filter_newer_than_stored(latest, self._pages, batch_id), batch_id
            )

    def result(self) -> DataFrame:
        return self._pages.read()


class YearlySnapshots(StreamJob):
    """Maintain year-end snapshots of all pages.

    Only each page's last edit per year is stored, and it is forward-filled on read. A late edit
    therefore updates one stored row, regardless of how many past snapshots it affects.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, bounds: YearRange = DEFAULT_YEARS
    ):
        super().__init__(spark, output_dir)
        schema = "id long, title string, edit_year int, revision_id long, edit_time timestamp"
        self._year_ends = KeyedTable(
            spark, f"{output_dir}/year_ends", schema, ["id", "title", "edit_year"]
        )
        self._bounds = bounds

    def prepare(self, stream: DataFrame) -> DataFrame:
        return history.filter_dated_revisions(stream).select(
            "id", "title", "revision_id", "edit_time"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporarily(history.year_end_edits(batch_df, self._bounds)) as latest:
            self._year_ends.upsert(
                _filter_newer_than_stored(latest, self._year_ends, batch_id), batch_id
            )

    def result(self) -> DataFrame:
        year_ends = self._year_ends.read()
        snapshots = history.forward_fill_years(
            year_ends, history.snapshot_years(year_ends, self._bounds)
        )
        return snapshots.select(
            "id", "title", "revision_year", "revision_id", "revision_date"
        )


class BacklinkCounts(StreamJob):
    """Count the pages currently linking to each name, decrementing when an edit removes a link."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "id long, revision_id long, edit_time timestamp, names array<string>"
        self._pages = KeyedTable(spark, f"{output_dir}/page_links", schema, ["id"])
        self._counts = KeyedTable(
            spark, f"{output_dir}/counts", "name string, linking_pages long", ["name"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        edits = history.filter_dated_revisions(stream).withColumn(
            "names", distinct_lowercase(wiki_links("text"))
        )
        return edits.select(*self._pages.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            temporarily(history.latest_edits(batch_df, ["id"])) as latest,
            temporarily(
                _filter_newer_than_stored(latest, self._pages, batch_id, ["names"])
            ) as updates,
        ):
            self._pages.upsert(updates, batch_id)
            self._counts.upsert(self._new_counts(updates, batch_id), batch_id)

    def _new_counts(self, updates: DataFrame, batch_id: int) -> DataFrame:
        old_names = coalesce("old.names", array())
        names_by_delta = create_map(
            lit(1),
            array_except("names", old_names),
            lit(-1),
            array_except(old_names, "names"),
        )
        deltas = (
            updates.select(explode(names_by_delta).alias("linking_pages", "names"))
            .select(explode("names").alias("name"), "linking_pages")
            .groupBy("name")
            .agg(F.sum("linking_pages").alias("linking_pages"))
        )
        counts = self._counts.plus(deltas, batch_id)
        return counts.withColumn("deleted", col("linking_pages") == 0)

    def result(self) -> DataFrame:
        return self._counts.read()
