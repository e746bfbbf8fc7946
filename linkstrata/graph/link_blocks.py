"""Partition each year's links into a few large cached blocks that exchange arrays of values."""

import math
import sys
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkstrata.operators.links import LINK_KEY, PAGE_KEY, count_links
from linkstrata.runtime import skew
from linkstrata.runtime.ragged import flat, find_runs
from linkstrata.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_measuring,
)

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_BLOCK_LINKS = 50_000
MAX_BLOCK_LINKS = 2_000_000
# Marks a block's own state rows in ``sender`` and source endpoints in ``reader``.
SOURCE_SENTINEL = -1
BLOCK_SCHEMA = (
    "block int, revision_year int, pages array<long>, homes array<int>, split array<boolean>, "
    "sources array<int>, targets array<int>, weights array<double>, target_homes array<int>, "
    "wanted array<int>, readers array<int>"
)

NamedArrays = dict[str, np.ndarray]


class Block(NamedTuple):
    """In-memory representation of one link block within a task.

    ``pages`` holds ascending ids, ``homes`` their home blocks and ``split`` their split-hub flags.
    For each link, ``sources`` indexes into ``pages`` and ``targets`` into the block's distinct
    targets, which are sorted by home block and id. ``wanted`` indexes the pages that are targets in
    the ``readers`` blocks, sorted by reader and id. Senders and receivers use the same order, so
    messages do not need to include page ids.
    """

    number: int
    year: int
    pages: np.ndarray
    homes: np.ndarray
    split: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    target_homes: np.ndarray
    wanted: np.ndarray
    readers: np.ndarray

    def send(self, receivers: np.ndarray, **values: np.ndarray) -> pa.Table:
        """Slice ``values`` into one message row per block. ``receivers`` must be ascending."""
        blocks, offsets = find_runs(receivers)
        arrays = {
            name: pa.ListArray.from_arrays(offsets, value)
            for name, value in values.items()
        }
        return pa.table(
            {"block": blocks, "sender": np.full(len(blocks), self.number), **arrays}
        )

    def keep(self, **values) -> pa.Table:
        """Build a state row that passes arrays or scalars to this block's next step."""
        row = {
            "block": self.number,
            "sender": SOURCE_SENTINEL,
            "revision_year": self.year,
            **values,
        }
        return _to_single_row_table(row)

    def own_targets(self) -> np.ndarray:
        """Return each distinct target's index in ``pages``, or -1 if its home is another block."""
        indices = np.full(len(self.target_homes), -1)
        indices[self.target_homes == self.number] = self.wanted[
            self.readers == self.number
        ]
        return indices


def _to_single_row_table(values: dict) -> pa.Table:
    return pa.table({name: [value] for name, value in values.items()})


def kept(messages: pa.Table, name: str) -> np.ndarray:
    """Return the state array that the block saved with `Block.keep`."""
    return flat(messages[name].filter(pc.equal(messages["sender"], SOURCE_SENTINEL)))


def concat_messages(messages: pa.Table, name: str) -> np.ndarray:
    """Concatenate the arrays received from `Block.send`, ordered by sender."""
    senders = messages["sender"].to_numpy()
    order = np.argsort(senders)
    return flat(messages[name].take(order[senders[order] != SOURCE_SENTINEL]))


def _pack_block(links: pa.Table, endpoints: pa.Table) -> pa.Table:
    """Pack a block's links and endpoints into a single row.

    ``endpoints`` has one row per page and reader, with `SOURCE_SENTINEL` as the reader for sources.
    """
    ids = endpoints["id"].to_numpy()
    readers = endpoints["reader"].to_numpy()
    pages, first_indices, page_indices = np.unique(
        ids, return_index=True, return_inverse=True
    )
    read_order = np.lexsort((ids, readers))
    read_order = read_order[readers[read_order] != SOURCE_SENTINEL]
    links = links.sort_by(
        [("home", "ascending"), ("dst", "ascending"), ("src", "ascending")]
    )
    targets, offsets = find_runs(links["dst"].to_numpy())
    return _to_single_row_table(
        {
            "block": endpoints["block"][0],
            "revision_year": endpoints["revision_year"][0],
            "pages": pages,
            "homes": endpoints["home"].to_numpy()[first_indices],
            "split": endpoints["split"].to_numpy()[first_indices],
            "sources": np.searchsorted(pages, links["src"].to_numpy()).astype(np.int32),
            "targets": np.repeat(
                np.arange(len(targets), dtype=np.int32), np.diff(offsets)
            ),
            "weights": links["weight"].to_numpy(),
            "target_homes": links["home"].to_numpy()[offsets[:-1]],
            "wanted": page_indices[read_order].astype(np.int32),
            "readers": readers[read_order],
        }
    )


class LinkBlocks:
    """Materialized links, partitioned by year and source into blocks of bounded size.

    Links may have a ``weight``. Every page has a home block, which holds its outgoing links. Values
    are batched into arrays and shuffled once per page and block instead of once per link. Inside
    the context manager, ``rows`` has one cached row per `Block`.

    With ``split_hubs``, a high-degree page's links are stored in their targets' blocks instead, and
    the page is replicated to every block of its year. Undirected graphs require this.
    """

    def __init__(
        self, links: DataFrame, max_links: float = math.inf, split_hubs: bool = False
    ):
        weight = "weight" if "weight" in links.columns else "1"
        self._links = links.dropna(subset=LINK_KEY).selectExpr(
            "bigint(src) AS src",
            "bigint(dst) AS dst",
            "int(revision_year) AS revision_year",
            f"double({weight}) AS weight",
        )
        links_per_year = dict(
            sorted(self._links.groupBy("revision_year").count().collect())
        )
        total_links = sum(links_per_year.values())
        cores = links.sparkSession.sparkContext.defaultParallelism
        block_size = min(
            max(total_links / cores, MIN_BLOCK_LINKS), MAX_BLOCK_LINKS, max_links
        )
        block_counts = [
            math.ceil(link_count / block_size) for link_count in links_per_year.values()
        ]
        self.years = list(links_per_year)
        self._cuts = np.cumsum([0, *block_counts]).tolist()
        year_index = (
            array_position(lit(self.years).cast("array<int>"), col("revision_year")) - 1
        )
        self._first, self._count = (
            get(lit(by_year).cast("array<int>"), year_index.cast("int"))
            for by_year in (self._cuts, block_counts)
        )
        # Extra partitions reduce the chance that two large blocks hash to the same task.
        self._partitions = 2 * math.ceil(max(total_links / block_size, 1))
        self._hubs = None
        if split_hubs and max(links_per_year.values(), default=0) > skew.ROWS_PER_SALT:
            self._hubs = self._find_hubs()

    def _find_hubs(self) -> DataFrame | None:
        fraction = min(1.0, skew.SAMPLED_ROWS_PER_SALT / skew.ROWS_PER_SALT)
        degrees = count_links(self._links.sample(fraction, seed=0), "src", "degree")
        hot_keys = degrees.where(col("degree") / fraction > skew.ROWS_PER_SALT)
        hubs, hub_count = materialize_measuring(
            hot_keys.selectExpr(*PAGE_KEY, "true AS split"), count("*")
        )
        return hubs if hub_count else None

    @property
    def has_split_hubs(self) -> bool:
        return self._hubs is not None

    def of_years(self, years: Collection[int]) -> Column:
        """Return a predicate matching rows whose ``block`` belongs to one of ``years``."""
        predicate = lit(False)
        for year, start, end in zip(self.years, self._cuts, self._cuts[1:]):
            if year in years:
                predicate |= col("block").between(start, end - 1)
        return predicate

    def _home(self, page: str) -> Column:
        return (self._first + pmod(xxhash64(col(page).cast("long")), self._count)).cast(
            "int"
        )

    def _with_split(self, df: DataFrame, page: str) -> DataFrame:
        if self._hubs is None:
            return df.withColumn("split", lit(False))
        hubs = broadcast(self._hubs.withColumnRenamed("id", page))
        return df.join(hubs, [page, "revision_year"], "left").fillna({"split": False})

    def _with_block(self, pages: DataFrame) -> DataFrame:
        """Assign each page its home ``block``, replicating split hubs to all of a year's blocks."""
        year_blocks = sequence(self._first, self._first + self._count - 1)
        blocks = when(col("split"), year_blocks).otherwise(array(self._home("id")))
        return self._with_split(pages, "id").withColumn("block", explode(blocks))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows by ``block``."""
        return df.repartition(self._partitions, "block")

    def meet(
        self,
        partitioned: DataFrame,
        compute: Callable[[Block, pa.Table], list[pa.Table]],
        schema: str,
    ) -> DataFrame:
        """Cogroup rows with their blocks and call ``compute`` on each block that has input rows.

        Columns of ``schema`` that ``compute`` omits are null.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(block_row: pa.Table, values: pa.Table) -> pa.Table:
            tables = [arrow_schema.empty_table()]
            if values.num_rows:
                block_id, year, *arrays = block_row.columns
                block = Block(block_id[0].as_py(), year[0].as_py(), *map(flat, arrays))
                tables += compute(block, values)
            combined = pa.concat_tables(tables, promote_options="permissive")
            return combined.select(arrow_schema.names).cast(arrow_schema)

        block_rows = self.rows.toDF(*self.rows.columns)
        cogrouped = block_rows.groupBy("block").cogroup(partitioned.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)

    def meet_pages(
        self,
        pages: DataFrame,
        shared_columns: Sequence[str],
        compute: Callable[[Block, NamedArrays, NamedArrays], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``compute`` per block with its pages' columns and its targets' ``shared_columns``.

        ``pages`` must have one row for every linked page in the years that it covers.
        """
        column_types = {
            name: dtype for name, dtype in pages.dtypes if name not in PAGE_KEY
        }

        def send_page_values(block: Block, rows: pa.Table) -> list[pa.Table]:
            rows = rows.sort_by("id")
            local_values = {name: rows[name].to_numpy() for name in column_types}
            shared_values = {
                name: local_values[name][block.wanted] for name in shared_columns
            }
            return [
                block.keep(**local_values),
                block.send(block.readers, **shared_values),
            ]

        def process_messages(block: Block, rows: pa.Table) -> list[pa.Table]:
            local_values = {name: kept(rows, name) for name in column_types}
            return [
                compute(
                    block,
                    local_values,
                    {name: concat_messages(rows, name) for name in shared_columns},
                )
            ]

        array_fields = ", ".join(
            f"{name} array<{dtype}>" for name, dtype in column_types.items()
        )
        partitioned = self.deal(
            self._with_block(pages).select("block", "id", *column_types)
        )
        messages = self.meet(
            partitioned, send_page_values, f"block int, sender int, {array_fields}"
        )
        return self.meet(self.deal(messages), process_messages, schema)

    def __enter__(self) -> "LinkBlocks":
        block = when(col("split"), self._home("dst")).otherwise(self._home("src"))
        links = (
            self._with_split(self._links, "src")
            .withColumn("block", block)
            .drop("split")
        )
        unpivot_expr = f"stack(2, src, {SOURCE_SENTINEL}, dst, block) AS (id, reader)"
        endpoints = self._with_block(
            links.selectExpr("revision_year", unpivot_expr).distinct()
        )
        endpoints = endpoints.where(
            (col("reader") == SOURCE_SENTINEL) | (col("block") == self._home("id"))
        )
        links = self.deal(links).withColumn("home", self._home("dst"))
        endpoints = self.deal(endpoints.toDF(*endpoints.columns)).withColumn(
            "home", self._home("id")
        )
        cogrouped = links.groupBy("block").cogroup(endpoints.groupBy("block"))
        self._stored = materialize(
            cogrouped.applyInArrow(
                lambda left, right: _pack_block(left, right), BLOCK_SCHEMA
            )
        )
        self.rows = self.deal(self._stored).sortWithinPartitions("block").persist()
        # Populate the cache eagerly: the planner uses its partitioning only once it is filled.
        self.rows.count()
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()
        release_materialized(self._stored)
