"""Blocking for similarity joins: co-locate texts that share a key without materialising all pairs.

Each text is assigned to one *block* of bounded size, using its most frequent key as the blocking
key. A *tile* is a pair of blocks that share a key, and contains the texts from each block that have
a candidate match in the other. Any two texts are therefore compared in at most one tile, and the
work for a hot key shared by millions of texts is spread over many tasks.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from linkstrata.llm.frames import salted_join, store
from linkstrata.llm.ragged import Ragged, concat_ranges
from linkstrata.runtime.scratch import release_materialized

BLOCK_SHINGLES = 1 << 18
BLOCK_TEXTS = 128


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    key_counts = (
        postings.groupBy("key").agg(count("*").alias("holders")).filter("holders > 1")
    )
    return salted_join(postings, key_counts, ["key"], ["text_id"])


def _assign_blocking_keys(shared_postings: DataFrame) -> DataFrame:
    most_frequent_key = F.max(struct("holders", "key"))["key"]
    return shared_postings.groupBy("text_id", "size").agg(
        most_frequent_key.alias("home")
    )


def _blocks(homes: DataFrame) -> DataFrame:
    block_fraction = greatest(col("size") / BLOCK_SHINGLES, lit(1 / BLOCK_TEXTS))
    block_counts = homes.groupBy("home").agg(ceil(F.sum(block_fraction)).alias("parts"))
    block_id = xxhash64("home", pmod(xxhash64("text_id"), "parts"))
    return salted_join(homes, block_counts, ["home"], ["text_id"]).select(
        "text_id", block_id.alias("block")
    )


def assign_tiles(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(text_id, block, partner_blocks)`` per text in ``postings(key, text_id, size)``.

    A text is paired with a block only if that block has texts that share a key with it and pass
    the set-size filter for the Jaccard ``threshold``. Texts that share no key are omitted.
    """
    shared_postings = store(_filter_shared_postings(postings))
    blocking_keys = store(_assign_blocking_keys(shared_postings))
    blocks = store(_blocks(blocking_keys))
    blocks_by_key = (
        shared_postings.join(blocks, "text_id")
        .groupBy("key", "block")
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
        .groupBy("key")
        .agg(collect_list(struct("block", "smallest", "largest")).alias("holding"))
    )

    def passes_size_filter(block: Column) -> Column:
        numerator = threshold.numerator
        denominator = threshold.denominator
        size = col("size")
        return (denominator * block["largest"] >= numerator * size) & (
            denominator * size >= numerator * block["smallest"]
        )

    candidate_blocks = collect_set(F.filter("holding", passes_size_filter)["block"])
    assignments = store(
        salted_join(shared_postings, blocks_by_key, ["key"], ["text_id"])
        .groupBy("text_id")
        .agg(array_distinct(flatten(candidate_blocks)).alias("partner_blocks"))
        .join(blocks, "text_id")
    )
    release_materialized(shared_postings, blocking_keys, blocks)
    return assignments


def replicate_to_tiles(assignments: DataFrame) -> DataFrame:
    """Materialise one copy of each row per ``(low_block, high_block)`` tile it is assigned to."""
    return store(
        assignments.withColumn("partner", explode("partner_blocks"))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("partner", "partner_blocks")
    )


def find_first_shared_keys(
    keys: Ragged, blocks: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Self-join the rows of a tile on their keys. Rows must be sorted by block.

    Yields a row index, its candidate matches, and the position of the first key shared with each
    candidate, in both the row's key list and the candidate's. Each pair is emitted once; a tile
    with two blocks emits only cross-block pairs.
    """
    order = np.argsort(keys.values, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    posting_rows = keys.owners()[order]
    run_starts = np.searchsorted(keys.values[order], keys.values)
    low_block_cumsum = np.append(0, np.cumsum(blocks[posting_rows] == blocks[0]))
    n_preceding = low_block_cumsum[rank] - low_block_cumsum[run_starts]
    for row in np.flatnonzero((blocks == blocks[-1]) & (keys.sums(n_preceding) > 0)):
        span = slice(keys.offsets[row], keys.offsets[row + 1])
        matches = Ragged(
            concat_ranges(run_starts[span], n_preceding[span]), n_preceding[span]
        )
        candidates, first_match_idx = np.unique(
            posting_rows[matches.values], return_index=True
        )
        candidate_positions = (
            order[matches.values[first_match_idx]] - keys.offsets[candidates]
        )
        yield row, candidates, matches.owners_of(first_match_idx), candidate_positions


class OverlapCounter:
    """Computes exact intersection sizes between sets of zero-based integer ids."""

    def __init__(self, sets: Ragged):
        self._sets = sets
        self._marked = np.zeros(sets.values.max(initial=0) + 1, bool)

    def between(self, row: int, candidates: np.ndarray) -> np.ndarray:
        candidate_sets = self._sets.take(candidates)
        self._marked[self._sets[row]] = True
        overlaps = candidate_sets.sums(self._marked[candidate_sets.values])
        self._marked[self._sets[row]] = False
        return overlaps


def min_required_overlap(
    threshold: Fraction, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to meet the Jaccard ``threshold``."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return -(-numerator * (size + other_sizes) // (numerator + denominator))
