"""A snapshot build that can resume after an interruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from linkstrata.operators import history
from linkstrata.operators.history import DEFAULT_YEARS, YearRange
from linkstrata.runtime.files import Location
from linkstrata.runtime.scratch import temporarily
from linkstrata.sources.reports import read_by_year, overwrite_year_partitions

SCHEMA = (
    "id long, title string, revision_year int, "
    "revision_id long, revision_date date, run_number int"
)


class ResumableBuild:
    """Build yearly snapshots under ``<folder>/snapshots``, with a completion marker file per year.

    A marker is written only after the year's files are committed. Data in a partition without a
    marker is never read and is overwritten by the next run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._markers = f"{folder}/complete_years"
        self._runs = f"{folder}/runs"
        self.path = f"{folder}/snapshots"
        self.schema = StructType.fromDDL(SCHEMA)

    def complete_years(self) -> list[int]:
        return [int(name) for name in Location(self._spark, self._markers).children()]

    def _register_run(self) -> int:
        run_number = len(Location(self._spark, self._runs).children()) + 1
        Location(self._spark, f"{self._runs}/{run_number}").touch()
        Location(self._spark, self.path).make_folder()
        return run_number

    def run(self, revisions: DataFrame, bounds: YearRange = DEFAULT_YEARS) -> list[int]:
        """Write snapshots for the incomplete years within ``bounds`` and return those years."""
        edits = history.filter_dated_revisions(revisions).select(
            "id", "title", "revision_id", "edit_time"
        )
        run_number = self._register_run()
        completed_years = self.complete_years()
        pending_years = [
            year
            for year in history.snapshot_years(edits, bounds)
            if year not in completed_years
        ]
        if pending_years:
            year_end_edits = history.year_end_edits(
                edits, YearRange(pending_years[0], pending_years[-1])
            )
            with temporarily(
                history.with_successor_year(year_end_edits)
            ) as validity_intervals:
                for year in pending_years:
                    snapshot = history.explode_active_years(
                        validity_intervals, [year]
                    ).withColumn("run_number", lit(run_number))
                    self.write_year(year, snapshot.select(*self.schema.names))
        return pending_years

    def write_year(self, year: int, snapshot: DataFrame) -> None:
        """Commit one year's partition, then write its marker so it survives a later failure."""
        overwrite_year_partitions(snapshot, self.path)
        Location(self._spark, f"{self._markers}/{year}").touch()

    def read(self) -> DataFrame:
        """Read the snapshots for all completed years."""
        snapshots = read_by_year(self._spark, self.path, self.schema)
        return snapshots.filter(col("revision_year").isin(*self.complete_years()))
