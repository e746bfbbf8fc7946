"""Similarity join results: near-duplicate text pairs and connected components of documents."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from linkstrata.llm.batches import sanitize_utf8
from linkstrata.llm.components import find_component_roots
from linkstrata.llm.frames import salted_join, store, select_with_row_struct
from linkstrata.runtime.ordering import first_per_group

TILE_KEYS = ("low_block", "high_block")

# Takes a tile sorted by block and yields (row index, matching row indices, similarities).
LinkFinder = Callable[[pa.Table], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def exact_threshold(threshold: float) -> Fraction:
    """Convert the threshold to a fraction so rounding cannot drop pairs that meet it exactly."""
    fraction = Fraction(threshold).limit_denominator(10_000)
    if not 0 < fraction <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    return fraction


def text_digest() -> Column:
    return unhex(sha2(sanitize_utf8("text"), 256)).alias("digest")


def group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, digest, text_bytes, text_id, copies)`` for each document.

    ``text_id`` is the minimum ``doc_id`` among documents with identical text. Rows with a null id
    are dropped. Rows that share an id are deduplicated, keeping the text with the greatest digest.
    """
    hashed_docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id",
        struct(text_digest(), octet_length("text").alias("text_bytes")).alias("text"),
    )
    members = store(
        hashed_docs.groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "text.*")
    )
    groups = members.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"), count("*").alias("copies")
    )
    return store(salted_join(members, groups, ["digest"], ["doc_id"]))


def _find_pairs_in_tile(tile: pa.Table, find_links: LinkFinder) -> pa.Table:
    ids = tile["text_id"].to_numpy()
    pairs = [(ids[:0], ids[:0], np.zeros(0))]
    for row, matches, jaccard in find_links(tile):
        pairs.append(
            (
                np.minimum(ids[row], ids[matches]),
                np.maximum(ids[row], ids[matches]),
                jaccard,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*pairs)], ["id_a", "id_b", "jaccard"]
    )


def _build_tile_forest(tile: pa.Table, find_links: LinkFinder) -> pa.Table:
    """Return one row per linked text with its tile-local component root and link count."""
    ids = tile["text_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    labels = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for row, matches, _ in find_links(tile):
        n_links[row] += copies[matches].sum()
        n_links[matches] += copies[row]
        merge_mask = np.zeros(len(ids), bool)
        merge_mask[labels[matches]] = True
        labels[merge_mask[labels]] = labels[row]
    roots = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(roots, labels, ids)
    return pa.table({"text_id": ids, "least": roots[labels], "links": n_links}).filter(
        n_links > 0
    )


@dataclass(frozen=True)
class SimilarTexts:
    """Texts partitioned into tiles for candidate pair verification.

    ``members`` is the output of `group_exact_duplicates`, and ``sizes`` holds the shingle count of
    each text.
    """

    members: DataFrame
    sizes: DataFrame
    tiles: DataFrame
    find_links: LinkFinder

    def _per_tile(self, tile_fn: Callable, schema: str) -> DataFrame:
        find_links = self.find_links

        def verify(tile: pa.Table) -> pa.Table:
            return tile_fn(tile.sort_by("block"), find_links)

        tiles = self.tiles.withColumn("text_id", col("text_id").cast("long"))
        # Tile sizes are skewed. Unlike hashing, range partitioning balances rows across tasks.
        return (
            tiles.repartitionByRange(*TILE_KEYS)
            .groupBy(*TILE_KEYS)
            .applyInArrow(verify, schema)
        )

    def pairs(self) -> DataFrame:
        """Return ``(id_a, id_b, jaccard)`` once per linked pair of distinct ``text_id`` values."""
        return self._per_tile(
            _find_pairs_in_tile, "id_a long, id_b long, jaccard double"
        )

    def classes(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, n_links)`` for every document.

        ``component_id`` is the minimum id in the connected component. ``n_links`` counts directly
        linked documents, including exact duplicates. A document with no words has no links. Pairs
        are never materialised: each tile emits only a spanning forest and its link counts.
        """
        forest = store(
            self._per_tile(_build_tile_forest, "text_id long, least long, links long")
        )
        roots = find_component_roots(
            forest.selectExpr("text_id AS high", "least AS low")
        )
        text_stats = self.sizes.join(
            forest.groupBy("text_id").agg(F.sum("links").alias("links")),
            "text_id",
            "left",
        ).join(roots.selectExpr("high AS text_id", "low AS root"), "text_id", "left")
        is_empty = col("size") == 0
        component_id = when(is_empty, col("doc_id")).otherwise(
            coalesce("root", "text_id")
        )
        n_links = when(is_empty, 0).otherwise(
            coalesce("links", lit(0)) + col("copies") - 1
        )
        return salted_join(self.members, text_stats, ["text_id"], ["doc_id"]).select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            n_links.alias("n_links"),
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to the minimum-id document per component, preserving all columns.

        Rows with the same id and text are reduced to one. Rows excluded from the similarity join
        (see `group_exact_duplicates`) are also retained.
        """
        duplicates = (
            self.classes().filter("component_id != doc_id").join(self.members, "doc_id")
        )
        join_keys = ["doc_id", "digest"]
        rows = first_per_group(
            select_with_row_struct(docs, "doc_id", text_digest()), join_keys, "doc_id"
        )
        return rows.join(
            store(duplicates.select(*join_keys)), join_keys, "left_anti"
        ).select("row.*")
