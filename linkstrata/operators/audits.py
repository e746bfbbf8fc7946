"""Data quality checks on exports and the edit feed, run before building snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    transform,
    trunc,
    unix_micros,
    when,
)

from linkstrata.functions.markup import extract_bracketed_texts, markup_kind
from linkstrata.functions.text import count_terms
from linkstrata.functions.times import utc_date, utc_year
from linkstrata.operators.history import (
    DEFAULT_YEARS,
    YearRange,
    filter_dated_revisions,
    with_edit_time,
)

MICROS_PER_HOUR = 3_600_000_000


def _rows_per_name(pages: DataFrame) -> DataFrame:
    return pages.groupBy(lower("title").alias("name")).count()


def duplicate_titles(pages: DataFrame) -> DataFrame:
    """Return lower-cased titles shared by multiple page rows; links to them would be ambiguous."""
    return _rows_per_name(pages).filter(col("count") > 1)


def check_title_uniqueness(pages: DataFrame) -> DataFrame:
    """Return a one-row summary with duplicate title counts and a ``passed`` flag."""
    row_count = col("count")
    return (
        _rows_per_name(pages)
        .agg(
            F.sum(row_count).alias("page_rows"),
            count_if(row_count > 1).alias("duplicate_names"),
            F.sum(when(row_count > 1, row_count)).alias("affected_rows"),
        )
        .fillna(0)
        .withColumn("passed", col("duplicate_names") == 0)
    )


def revisions_per_year(
    revisions: DataFrame, year_range: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Count rows and distinct revisions per edit year, with undated ones under a null year."""
    in_range = coalesce(col("revision_year").between(*year_range), lit(False))
    return (
        with_edit_time(revisions)
        .groupBy(utc_year("edit_time").alias("revision_year"))
        .agg(
            count("*").alias("revisions"),
            count_distinct("revision_id").alias("distinct_revisions"),
        )
        .withColumn("is_snapshot_year", in_range)
    )


def audit_feed(feed: DataFrame, late_hours: int = 24) -> DataFrame:
    """Report duplicate, undated, hidden and late-arriving revisions per publication month."""
    delay_micros = unix_micros("published_at") - unix_micros("edit_time")
    quality_flags = {
        "undated": col("edit_time").isNull(),
        "hidden": col("text").isNull(),
        "late": delay_micros > late_hours * MICROS_PER_HOUR,
        "missed_snapshot": utc_year("published_at") > utc_year("edit_time"),
    }
    delivery_counts = (
        with_edit_time(feed)
        .withColumns(
            {"month_start": trunc(utc_date("published_at"), "month"), **quality_flags}
        )
        .groupBy("month_start", "revision_id", *quality_flags)
        .count()
    )
    return delivery_counts.groupBy("month_start").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("revisions"),
        *(count_if(flag).alias(flag) for flag in quality_flags),
    )


def audit_markup(revisions: DataFrame) -> DataFrame:
    """Count bracketed markup per edit year and kind: a link, or the reason it is not one."""
    kind_counts = count_terms(transform(extract_bracketed_texts("text"), markup_kind))
    return (
        filter_dated_revisions(revisions)
        .select(
            "revision_id",
            utc_year("edit_time").alias("revision_year"),
            explode(kind_counts).alias("kind", "occurrences"),
        )
        .distinct()
        .groupBy("revision_year", "kind")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("revisions"))
    )
