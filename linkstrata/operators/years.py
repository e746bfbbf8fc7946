"""Helpers for the sequence of snapshot years, which may have gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    get,
    lit,
    sort_array,
)

from linkstrata.runtime.skew import repartition_if_small


class Years:
    """A table's distinct ``revision_year`` values, collected to the driver as a small list."""

    def __init__(self, snapshots: DataFrame):
        rows = snapshots.select("revision_year").distinct().collect()
        self.values: list[int] = sorted(row.revision_year for row in rows)
        self._array = lit(self.values).cast("array<int>")

    def from_end(self, offset: int = 0) -> Column:
        """Return the year ``offset`` snapshots before the latest, or null if there is none."""
        in_range = offset < len(self.values)
        return lit(self.values[-1 - offset] if in_range else None).cast("int")

    def ordinal(self, year_col: str = "revision_year") -> Column:
        """Return the 1-based position of a year in the sequence."""
        return array_position(self._array, col(year_col)).cast("int")

    def after(self, year_col: str = "revision_year") -> Column:
        """Return the next snapshot year, or null for the latest year."""
        return get(self._array, self.ordinal(year_col))

    def moved_to_next(self, df: DataFrame) -> DataFrame:
        """Shift rows to the next snapshot year so they can be joined to that year's rows."""
        return df.withColumn("revision_year", self.after()).dropna(
            subset="revision_year"
        )

    def moved_to_previous(self, df: DataFrame) -> DataFrame:
        """Shift rows to the previous snapshot year so they can be joined to that year's rows."""
        prev_year = get(self._array, self.ordinal() - 2)
        return df.withColumn("revision_year", prev_year).dropna(subset="revision_year")


def page_versions(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``id`` and ``columns``, collecting each version's years into ``years``."""
    by_page = snapshots.select("id", "revision_year", *columns).repartition("id")
    years = sort_array(collect_list("revision_year")).alias("years")
    return repartition_if_small(by_page, "id").groupBy("id", *columns).agg(years)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the latest year's rows, filtering on a literal to enable partition pruning."""
    return snapshots.filter(col("revision_year") == Years(snapshots).from_end())
