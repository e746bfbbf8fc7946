"""Approximate nearest neighbour search over pages, using cosine similarity of term counts.

Pages with identical term counts are deduplicated into one *vector*, identified by the lowest page
id. Candidate pairs are generated in two ways:

- Champion lists, which hold the highest-weighted vectors for each term. The lists are extended
  until results on a sample of probe pages are nearly as good as those of an exact search.
- A prefix filter that finds every pair at or above `HIGH_SIMILARITY_THRESHOLD` (Bayardo, Ma and
  Srikant, 2007), applied to vectors for which the champion lists found no such neighbour.

Both methods partition the vectors into blocks. Each pair of blocks (a tile) emits only its top
matches, so the full set of candidate pairs is never shuffled or materialized.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exists,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    to_json,
    xxhash64,
)

from linkstrata.functions.similarity import (
    cosine,
    dot_product,
    shared_terms,
    squared_norm,
)
from linkstrata.functions.text import count_terms, digest
from linkstrata.operators.champion_search import (
    MATCH_SCHEMA,
    Pairs,
    Tile,
    find_top_matches,
)
from linkstrata.operators.similarity_reports import TIE_DECIMALS
from linkstrata.runtime.ordering import first_per_group, top_per_group
from linkstrata.runtime.scratch import materialize, materialize_measuring
from linkstrata.runtime.skew import skew_join, repartition_if_small

HIGH_SIMILARITY_THRESHOLD = 0.9
PAIR_KEY = ["vector", "other"]
MIN_BLOCK_POSTINGS = 200_000
MAX_BLOCK_POSTINGS = 3_000_000
TILES_PER_CORE = 3


def _top_matches(pairs: DataFrame, key: str, tie_breaker: str, top_k: int) -> DataFrame:
    order_by = [F.round("cosine_similarity", TIE_DECIMALS).desc(), tie_breaker]
    return top_per_group(pairs, [key], order_by, top_k)


def _block_id(blocks: int) -> Column:
    return pmod(xxhash64("vector"), lit(blocks)).cast("int")


def _explode_block_ids(blocks: int) -> Column:
    return explode(sequence(lit(0), lit(blocks - 1)))


class _Vectors:
    """Deduplicated term vectors, materialized as term maps and as ``packed`` term hash arrays."""

    def __init__(self, pages: DataFrame, top_k: int):
        self._count = top_k
        page_counts = materialize(
            pages.filter(exists("token_clean", lambda token: token != ""))
            .select("id", count_terms("token_clean").alias("counts"))
            .withColumn("digest", digest(to_json("counts")))
        )
        deduped = first_per_group(page_counts, ["digest"], "id").withColumnRenamed(
            "id", "vector"
        )
        vectors = materialize(deduped.withColumn("square", squared_norm("counts")))
        self._whole = vectors.select("vector", "counts", "square")
        self.members = materialize(
            skew_join(
                page_counts.select("id", "digest"), vectors, ["digest"], ["id"]
            ).select("id", "vector")
        )
        # Ties are broken by lowest id, so only the first top_k + 1 duplicates can be neighbours.
        self._first_members = materialize(
            top_per_group(self.members, ["vector"], ["id"], top_k + 1)
        )
        hash_expr = "transform(map_entries(counts), e -> struct(xxhash64(e.key) AS h, e.value AS n))"
        self.packed, self.size = materialize_measuring(
            vectors.withColumn("entries", sort_array(expr(hash_expr))).selectExpr(
                "vector", "entries.h AS terms", "entries.n AS counts", "square"
            ),
            F.sum(size("terms")),
        )
        num_cores = pages.sparkSession.sparkContext.defaultParallelism
        target_blocks = min(
            math.sqrt(TILES_PER_CORE * num_cores), self.size / MIN_BLOCK_POSTINGS
        )
        self.blocks = math.ceil(max(1, target_blocks, self.size / MAX_BLOCK_POSTINGS))

    def _scored(self, pairs: DataFrame) -> DataFrame:
        pairs = repartition_if_small(materialize(pairs.select(*PAIR_KEY)), "vector")
        other_vectors = self._whole.toDF("other", "other_counts", "other_square")
        pairs_with_counts = skew_join(pairs, self._whole, ["vector"], ["other"])
        dot = dot_product(col("counts"), col("other_counts"), col("shared"))
        return materialize(
            skew_join(
                pairs_with_counts,
                other_vectors,
                ["other"],
                ["vector"],
                sample_from=pairs,
            )
            .withColumn("shared", shared_terms("counts", "other_counts"))
            .select(
                *PAIR_KEY,
                cosine(dot, col("square"), col("other_square")).alias(
                    "cosine_similarity"
                ),
            )
        )

    def search(
        self,
        queries: DataFrame,
        query_blocks: int,
        candidate_fn: Callable[[Tile], Pairs],
    ) -> DataFrame:
        """Search all blocks for the ``packed`` queries and score the top candidates exactly."""
        tile_key = ["query_block", "block"]
        limit = self._count + 1
        query_df = queries.select(
            _block_id(query_blocks), _explode_block_ids(self.blocks), "*"
        )
        corpus_df = self.packed.select(
            _explode_block_ids(query_blocks), _block_id(self.blocks), "*"
        )
        columns = [*tile_key, *queries.columns]
        left, right = (
            df.toDF(*columns).groupBy(*tile_key) for df in (query_df, corpus_df)
        )
        matches = left.cogroup(right).applyInArrow(
            lambda query, corpus: find_top_matches(query, corpus, candidate_fn, limit),
            MATCH_SCHEMA,
        )
        return self._scored(_top_matches(matches, "vector", "other", limit))

    def twins(self) -> DataFrame:
        """Return a self-pair with similarity 1 for each vector shared by multiple pages."""
        duplicates = self._first_members.filter("position = 2")
        return duplicates.selectExpr(
            "vector", "vector AS other", "1D AS cosine_similarity"
        )

    def close_pairs(self, matched: DataFrame) -> DataFrame:
        """Run the prefix filter search for vectors that are not in ``matched``.

        The scored pairs include their best matches at or above `HIGH_SIMILARITY_THRESHOLD`.
        """
        unmatched = materialize(self.packed.join(matched, "vector", "left_anti"))
        return self.search(
            unmatched,
            self.blocks,
            partial(Tile.prefix_pairs, close=HIGH_SIMILARITY_THRESHOLD),
        )

    def neighbours(self, members: DataFrame, pairs: DataFrame) -> DataFrame:
        """Return the nearest pages to each of ``members`` from scored pairs of distinct vectors."""
        top_pairs = _top_matches(
            pairs.union(self.twins()), "vector", "other", self._count + 1
        ).drop("position")
        neighbour_ids = self._first_members.selectExpr(
            "vector AS other", "id AS neighbour_id"
        )
        candidates = skew_join(
            top_pairs, neighbour_ids, ["other"], ["vector"], sample_from=pairs
        )
        page_pairs = skew_join(members, candidates, ["vector"], ["id"]).filter(
            "id != neighbour_id"
        )
        return _top_matches(page_pairs, "id", "neighbour_id", self._count).select(
            "id", "position", "neighbour_id", "cosine_similarity"
        )


def find_nearest_pages(
    pages: DataFrame,
    top_k: int = 5,
    champions: int = 64,
    quality: float = 0.95,
    num_probes: int = 256,
) -> DataFrame:
    """Return up to ``top_k`` similar pages per page, with their exact ``cosine_similarity``.

    If a page has neighbours at or above `HIGH_SIMILARITY_THRESHOLD`, at least one is returned.
    Champion lists start at length ``champions`` and grow until the summed cosine similarity for
    ``num_probes`` sampled pages is at least ``quality`` times that of their true nearest
    neighbours. At maximum length, the search is exact.
    """
    if not 0 <= quality < 1:
        raise ValueError("quality must be at least 0 and below 1")
    vectors = _Vectors(pages, top_k)
    probe_pages = materialize(vectors.members.orderBy(xxhash64("id")).limit(num_probes))
    probe_vectors = materialize(
        vectors.packed.join(broadcast(probe_pages), "vector", "left_semi")
    )

    def search(
        queries: DataFrame, blocks: int, list_length: int, shortlist_size: int
    ) -> DataFrame:
        candidate_fn = partial(Tile.shortlists, length=list_length, size=shortlist_size)
        return vectors.search(queries, blocks, candidate_fn)

    def sum_probe_similarity(list_length: int, shortlist_size: int) -> float:
        neighbours = vectors.neighbours(
            probe_pages, search(probe_vectors, 1, list_length, shortlist_size)
        )
        return neighbours.agg(F.sum("cosine_similarity")).first()[0] or 0.0

    target_similarity = quality * sum_probe_similarity(vectors.size, top_k)
    list_length, shortlist_size = math.ceil(champions / vectors.blocks), max(
        champions // 2, top_k
    )
    while sum_probe_similarity(list_length, shortlist_size) < target_similarity:
        list_length *= 4
        shortlist_size = max(shortlist_size, list_length // 2)
    pairs = search(vectors.packed, vectors.blocks, list_length, shortlist_size)
    matched = pairs.union(vectors.twins()).filter(
        col("cosine_similarity") >= HIGH_SIMILARITY_THRESHOLD
    )
    prefix_pairs = vectors.close_pairs(matched.select("vector")).join(
        pairs, PAIR_KEY, "left_anti"
    )
    return vectors.neighbours(vectors.members, pairs.union(prefix_pairs))
