"""Message-passing primitives shared by the iterative graph algorithms."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, lit, when

from linkstrata.graph.link_blocks import LinkBlocks
from linkstrata.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_measuring,
)
from linkstrata.runtime.skew import SaltedTable, skew_join

YEAR_SCOPE = ("revision_year",)
PASSES_BEFORE_SHORTCUTS = 2


class Adjacency:
    """Links materialized once for repeated traversal, with hubs salted to reduce skew.

    ``scope`` lists the columns that identify each separate graph in the table. Inside the context
    manager, the links stay partitioned by source so that each step shuffles only the values.
    """

    def __init__(self, links: DataFrame, scope: Sequence[str] = YEAR_SCOPE):
        self.links = materialize(links)
        self._source = ["src", *scope]
        self._cleanup = ExitStack()
        self._is_open = False

    @cached_property
    def _by_source(self) -> SaltedTable:
        table = SaltedTable(self.links, self._source, ["dst"])
        return (
            self._cleanup.enter_context(table.kept_in_place())
            if self._is_open
            else table
        )

    @cached_property
    def blocks(self) -> LinkBlocks:
        """The yearly graphs as `LinkBlocks` with split hubs, valid until the context exits."""
        return self._cleanup.enter_context(LinkBlocks(self.links, split_hubs=True))

    def senders(self) -> DataFrame:
        """Return the pages with at least one outgoing link."""
        return (
            self.links.select(*self._source).distinct().withColumnRenamed("src", "id")
        )

    def send(self, values: DataFrame) -> DataFrame:
        """Copy each page's row to its targets: ``id`` becomes the target and ``src`` the sender."""
        messages = self._by_source.join(values.withColumnRenamed("id", "src"))
        return messages.withColumnRenamed("dst", "id")

    def __enter__(self) -> "Adjacency":
        self._is_open = True
        return self

    def __exit__(self, *_) -> None:
        self._cleanup.close()
        release_materialized(self.links)


def iterate_with_checkpoints(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    checkpoint_interval: int,
) -> DataFrame:
    """Apply ``step`` ``iterations`` times, truncating lineage every ``checkpoint_interval`` steps."""
    checkpoints: list[DataFrame] = []
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % checkpoint_interval == 0 or iteration == iterations:
            state = materialize(state)
            release_materialized(*checkpoints)
            checkpoints = [state]
    return state


def add_self_loops(links: DataFrame, scope: Sequence[str] = YEAR_SCOPE) -> DataFrame:
    """Add a self-loop to every linked page, with nulls in any other columns.

    Self-loops preserve a page's own value across a step without a second join, so the query plan
    for a sequence of steps stays linear.
    """
    endpoints = links.select(
        *scope, explode(array("src", "dst")).alias("src")
    ).distinct()
    return links.unionByName(
        endpoints.withColumn("dst", col("src")), allowMissingColumns=True
    )


def own(column: str) -> Column:
    """Return an aggregate that selects ``column`` from a page's self-loop message."""
    return expr(f"max(CASE WHEN src = id THEN {column} END)")


def _jump_pointers(state: DataFrame, scope: Sequence[str]) -> DataFrame:
    pointers = state.select(*scope, "id", col("value").alias("named"))
    parent_values = state.filter(col("value") < col("id")).select(
        *scope, col("id").alias("named"), "value"
    )
    return skew_join(pointers, parent_values, ["named", *scope], ["id"]).select(
        "id", *scope, "value"
    )


def propagate_minimum(
    seeds: DataFrame,
    links: DataFrame,
    scope: Sequence[str] = YEAR_SCOPE,
    cost: int = 0,
    values_are_ids: bool = False,
    hops_per_write: int = 6,
) -> DataFrame:
    """Propagate the minimum seed ``value`` to each reachable page, adding ``cost`` per link.

    Unreachable pages are omitted. A value is forwarded only while it improves on the current one,
    and there is no depth limit. If values are ids of seed pages, each page also adopts the value of
    the page it points to (pointer jumping), so long chains converge in few iterations.
    """
    page_key = ["id", *scope]
    candidate_value = col("value") + when(col("src") == col("id"), 0).otherwise(cost)
    is_active = (~col("value").eqNullSafe(col("sent"))).alias("is_news")
    with Adjacency(add_self_loops(links, scope), scope) as graph:
        state = seeds.select(*page_key, "value", lit(True).alias("is_news"))
        for iteration in count():
            updates = state.filter("is_news").select(*page_key, "value")
            if values_are_ids and iteration >= PASSES_BEFORE_SHORTCUTS:
                updates = updates.union(_jump_pointers(state, scope))
            current_values = state.select(*page_key, col("value").alias("known"))
            for _ in range(hops_per_write):
                received = graph.send(updates.select(*page_key, "value")).groupBy(
                    *page_key
                )
                updates = received.agg(
                    F.min(candidate_value).alias("value"), own("value").alias("sent")
                )
                is_improvement = col("known").isNull() | (col("value") < col("known"))
                updates = (
                    updates.join(current_values, page_key, "left")
                    .filter(is_improvement)
                    .drop("known")
                )
            merged = (
                updates.union(state.select(*page_key, "value", "value"))
                .groupBy(*page_key)
                .agg(F.min("value").alias("value"), F.min("sent").alias("sent"))
            )
            prev_state = state
            state, active_count = materialize_measuring(
                merged.select(*page_key, "value", is_active), count_if("is_news")
            )
            release_materialized(prev_state)
            if not active_count:
                return state.drop("is_news")
