"""Incrementally update stored graph outputs without a full recompute."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count, lit, when
from pyspark.sql.types import StructType

from linkstrata.operators.links import page_names
from linkstrata.operators.scoring import score_edges
from linkstrata.operators.years import Years
from linkstrata.runtime.files import Location
from linkstrata.sources.graph_files import NODE_LABEL, build_node_load_table
from linkstrata.sources.keyed_table import KeyedTable
from linkstrata.sources.reports import read_by_year, overwrite_year_partitions

NODE_SCHEMA = "page_id long, title string, label string, action string"


class StoredGraph:
    """Incrementally loaded store of year-partitioned scored edges and per-page edge totals.

    Each load is committed by writing a marker file named after its years, and is not visible to
    readers until then. Retries are idempotent: they overwrite the same year partitions and the same
    version of the totals.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._edges = f"{base_path}/scored_edges"
        self._markers = f"{base_path}/added_years"
        self._totals = KeyedTable(
            spark,
            f"{base_path}/edge_totals",
            "id long, title string, edges long",
            ["id", "title"],
        )

    def _additions(self) -> list[list[int]]:
        marker_names = Location(self._spark, self._markers).children()
        return [[int(year) for year in name.split(",")] for name in marker_names]

    def totals(self) -> DataFrame:
        """Return ``(id, title, edges)`` as of the latest commit, unaffected by later commits."""
        return self._totals.read(before=len(self._additions()))

    def counts(self, year_filter: Column) -> DataFrame:
        """Count the stored edges matching ``year_filter`` per page, as ``(id, title, edges)``."""
        Location(self._spark, self._edges).make_folder()
        schema = StructType.fromDDL("id long, title string, revision_year int")
        edges = read_by_year(self._spark, self._edges, schema).filter(year_filter)
        return edges.groupBy("id", "title").agg(count("*").alias("edges"))

    def add_years(self, snapshots: DataFrame) -> list[int]:
        """Score and write the years in ``snapshots`` that are not yet committed, and return them."""
        commits = self._additions()
        committed_years = {year for commit in commits for year in commit}
        new_years = [
            year for year in Years(snapshots).values if year not in committed_years
        ]
        if not new_years:
            return new_years
        overwrite_year_partitions(
            score_edges(snapshots.filter(col("revision_year").isin(new_years))),
            self._edges,
        )
        edge_counts = self.counts(col("revision_year").isin(new_years))
        version = len(commits)
        self._totals.upsert(self._totals.plus(edge_counts, version), version)
        Location(
            self._spark, f"{self._markers}/{','.join(map(str, new_years))}"
        ).touch()
        return new_years


def upsert_nodes(existing_nodes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert the pages in ``snapshots`` into ``existing_nodes`` and return all nodes.

    The merge key is ``(page_id, title)``. ``action`` is created, matched or untouched.
    """
    incoming_nodes = build_node_load_table(page_names(snapshots)).select(
        "page_id", "title", lit(True).alias("incoming")
    )
    action = (
        when(bool_and("incoming"), "created")
        .when(bool_or("incoming"), "matched")
        .otherwise("untouched")
    )
    return (
        incoming_nodes.union(existing_nodes.select("page_id", "title", lit(False)))
        .groupBy("page_id", "title")
        .agg(lit(NODE_LABEL).alias("label"), action.alias("action"))
    )
