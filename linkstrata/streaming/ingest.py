"""Ingest dump pages and revisions into append-only tables, quarantining invalid rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, lit, size

from linkstrata.functions.markup import wiki_links
from linkstrata.functions.times import utc_year
from linkstrata.operators.history import explode_revisions, with_edit_time
from linkstrata.operators.text_features import with_text_features
from linkstrata.runtime.scratch import temporarily
from linkstrata.runtime.skew import repartition_if_small
from linkstrata.sources.dump import accepted_pages, parse_pages, rejected_pages
from linkstrata.streaming.job import StreamJob


class DumpIngest(StreamJob):
    """Parse page records into ``revisions`` and ``quarantine`` tables, with per-file counts."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_pages(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporarily(batch_df) as parsed:
            file_counts = parsed.groupBy("file_name").agg(
                count_if(col("status") == "ok").alias("accepted"),
                count_if(col("status") != "ok").alias("rejected"),
                coalesce(F.sum(array_size("revision.id")), lit(0)).alias("revisions"),
            )
            self.append(
                "revisions", explode_revisions(accepted_pages(parsed)), batch_id
            )
            self.append("quarantine", rejected_pages(parsed), batch_id)
            self.append("tally", file_counts, batch_id)

    def result(self) -> DataFrame:
        file_counts = self.appended(
            "tally", "file_name string, accepted long, rejected long, revisions long"
        )
        return file_counts.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in file_counts.columns[1:])
        )


class RevisionIngest(StreamJob):
    """Deduplicate revisions and write them with their tokens and links, partitioned by year.

    Revisions without a valid timestamp go to the ``quarantine`` table.
    """

    def __init__(self, spark: SparkSession, output_dir: str, stop_words: Sequence[str]):
        super().__init__(spark, output_dir)
        self._stop_words = stop_words

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_edit_time(stream).withColumn("revision_year", utc_year("edit_time"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        has_timestamp = col("edit_time").isNotNull()
        with self.first_sightings(batch_df, ["revision_id"], batch_id) as edits:
            by_year = repartition_if_small(edits.filter(has_timestamp), "revision_year")
            featurised = with_text_features(by_year, self._stop_words).select(
                "revision_id",
                "id",
                "title",
                "edit_time",
                "token_clean",
                wiki_links("text").alias("connected_pages"),
                "revision_year",
            )
            self.append("revisions", featurised, batch_id, "revision_year")
            self.append(
                "quarantine",
                edits.filter(~has_timestamp).drop("edit_time", "revision_year"),
                batch_id,
            )

    def result(self) -> DataFrame:
        ingested = self.appended(
            "revisions",
            "revision_id long, id long, token_clean array<string>, "
            "connected_pages array<string>, revision_year int",
        ).select(
            "revision_id",
            "id",
            lit("revisions").alias("destination"),
            "revision_year",
            size("token_clean").alias("clean_count"),
            size("connected_pages").alias("link_count"),
        )
        undated = self.appended("quarantine", "revision_id long, id long")
        quarantined = undated.withColumn("destination", lit("quarantine"))
        return ingested.unionByName(quarantined, allowMissingColumns=True)
