"""Page and link changes between consecutive yearly snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, struct, when

from linkstrata.operators.links import (
    LINK_KEY,
    NAME_KEY,
    PAGE_KEY,
    join_both_endpoints,
    mentions,
    resolve_links,
    yearly_names,
)
from linkstrata.operators.years import Years
from linkstrata.runtime.scratch import materialize
from linkstrata.runtime.skew import skew_join


def compute_snapshot_turnover(snapshots: DataFrame) -> DataFrame:
    """Count pages added, removed, edited, carried forward and renamed in each snapshot year."""
    page_state = struct("revision_id", "title")
    current = snapshots.select(*PAGE_KEY, page_state.alias("now"))
    previous = Years(snapshots).moved_to_next(
        snapshots.select(*PAGE_KEY, page_state.alias("before"))
    )
    curr_state = col("now")
    prev_state = col("before")
    return (
        current.join(previous, PAGE_KEY, "full")
        .groupBy("revision_year")
        .agg(
            count(curr_state).alias("pages"),
            count_if(prev_state.isNull()).alias("added"),
            count_if(curr_state.isNull()).alias("removed"),
            count_if(curr_state["revision_id"] != prev_state["revision_id"]).alias(
                "edited"
            ),
            count_if(curr_state["revision_id"] == prev_state["revision_id"]).alias(
                "carried"
            ),
            count_if(curr_state["title"] != prev_state["title"]).alias("renamed"),
        )
    )


def compute_link_churn(snapshots: DataFrame) -> DataFrame:
    """Count links kept, added, added with a new page and removed in each snapshot year."""
    years = Years(snapshots)
    expected_year = lag(years.after()).over(
        Window.partitionBy("id").orderBy("revision_year")
    )
    pages = snapshots.select(
        *PAGE_KEY, (~expected_year.eqNullSafe(col("revision_year"))).alias("new")
    )
    links = materialize(resolve_links(snapshots))
    current = join_both_endpoints(links, pages, "new")
    previous = years.moved_to_next(links).withColumn("existed", lit(True))
    in_current = col("src_new").isNotNull()
    in_previous = col("existed").isNotNull()
    counts = (
        current.join(previous, LINK_KEY, "full")
        .groupBy("revision_year")
        .agg(
            count_if(in_current).alias("links"),
            count_if(in_current & in_previous).alias("kept"),
            count_if(~in_previous).alias("added"),
            count_if(col("src_new") | col("dst_new")).alias("added_with_page"),
            count_if(~in_current).alias("removed"),
        )
    )
    return (
        snapshots.select("revision_year")
        .distinct()
        .join(counts, "revision_year", "left")
        .fillna(0)
    )


def broken_links(snapshots: DataFrame) -> DataFrame:
    """Find mentions whose target name resolved in the previous snapshot but no longer does.

    ``former_id`` is the previous target and ``cause`` is "renamed" or "removed". After a rename,
    ``new_title`` is the title the link should point to.
    """
    names = yearly_names(snapshots)
    cause = when(col("title").isNull(), "removed").otherwise("renamed")
    removed_names = (
        Years(snapshots)
        .moved_to_next(names)
        .join(names.select(*NAME_KEY).distinct(), NAME_KEY, "left_anti")
        .join(snapshots.select(*PAGE_KEY, "title"), PAGE_KEY, "left")
        .select(
            *NAME_KEY,
            col("id").alias("former_id"),
            cause.alias("cause"),
            col("title").alias("new_title"),
        )
    )
    return skew_join(
        mentions(snapshots), removed_names, NAME_KEY, ["src"]
    ).withColumnRenamed("src", "id")


def find_retargeted_links(snapshots: DataFrame) -> DataFrame:
    """Find mentions retained from the previous snapshot that now resolve to a different page.

    These links still resolve, but not to the intended page. ``former_id`` is the page that lost the
    name and ``new_id`` the page that gained it; each is the lowest id if there are several.
    ``new_title`` is the former target's current title, or null if it was removed.
    """
    years = Years(snapshots)
    names = yearly_names(snapshots)
    links = mentions(snapshots)
    name_deltas = (
        names.withColumn("change", lit(1))
        .unionByName(years.moved_to_next(names).withColumn("change", lit(-1)))
        .groupBy("id", *NAME_KEY)
        .agg(F.sum("change").alias("change"))
    )
    former_id, new_id = (
        F.min(when(col("change") == sign, col("id"))) for sign in (-1, 1)
    )
    reassigned_names = materialize(
        name_deltas.groupBy(*NAME_KEY)
        .agg(former_id.alias("id"), new_id.alias("new_id"))
        .dropna()
        .join(
            snapshots.select(*PAGE_KEY, col("title").alias("new_title")),
            PAGE_KEY,
            "left",
        )
        .withColumnRenamed("id", "former_id")
    )
    combined_links = links.unionByName(years.moved_to_next(links))
    return (
        skew_join(
            combined_links, reassigned_names, NAME_KEY, ["src"], sample_from=links
        )
        .groupBy(*NAME_KEY, col("src").alias("id"), "former_id", "new_id", "new_title")
        .count()
        .filter(col("count") == 2)
        .drop("count")
    )


def link_lifespans(snapshots: DataFrame) -> DataFrame:
    """Return one row per link and run of consecutive snapshot years in which it exists."""
    years = Years(snapshots)
    row_number = F.row_number().over(
        Window.partitionBy("src", "dst").orderBy("revision_year")
    )
    return (
        resolve_links(snapshots)
        .withColumn("years_missed", years.ordinal() - row_number)
        .groupBy("src", "dst", "years_missed")
        .agg(
            F.min("revision_year").alias("first_year"),
            F.max("revision_year").alias("last_year"),
            count("*").cast("int").alias("snapshots"),
        )
        .withColumn("is_current", col("last_year") == years.from_end())
        .drop("years_missed")
    )
