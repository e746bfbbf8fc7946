"""An exact Jaccard self-join on word shingles, based on PPJoin+ (Xiao, Wang, Lin and Yu, 2008).

1. Compute each shingle's document frequency over all distinct texts.
2. Sort each set by ascending frequency. Two sets can only reach the threshold if their *prefixes*,
   the first ``size - ceil(threshold * size) + 1`` shingles, overlap.
3. Join texts on their prefix shingles (see `tiles`).
4. Apply the length, positional and suffix filters once per candidate pair, and verify the pairs
   that pass.

A shingle that occurs in only one text sorts first and cannot be in any intersection. It therefore
counts towards the size of its set but is never stored, and most texts are pruned in step 2.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, xxhash64

from linkstrata.llm.batches import limit_arrow_batches, sanitize_utf8
from linkstrata.llm.frames import store
from linkstrata.llm.ragged import Ragged, to_list_array, find_sorted
from linkstrata.llm.similar_texts import (
    SimilarTexts,
    exact_threshold,
    group_exact_duplicates,
    text_digest,
)
from linkstrata.llm.tiles import (
    OverlapCounter,
    assign_tiles,
    find_first_shared_keys,
    min_required_overlap,
    replicate_to_tiles,
)
from linkstrata.llm.words import shingle_sets

SHARD_BYTES = 6 << 20
SUFFIX_PARTS = 8

_COUNTS_SCHEMA = "shard long, bucket long, slots array<int>, counts array<int>"
_ORDERED_SETS_SCHEMA = (
    "digest binary, size long, prefix int, shingles array<long>, counts array<int>"
)
_MAX_COUNT = np.iinfo(np.int32).max


def _deduplicate_and_shard_texts(docs: DataFrame, num_shards: int) -> DataFrame:
    """Deduplicate and shard texts in one shuffle, dropping duplicates within each batch first."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"text": batch["text"].unique()})

    limit_arrow_batches()
    return (
        docs.select(sanitize_utf8("text").alias("text"))
        .mapInArrow(deduplicate_batches, "text string")
        .withColumn("shard", pmod(xxhash64("text"), lit(num_shards)))
        .repartition("shard")
        .distinct()
    )


def _compute_counter_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each shingle's counter key: bucket in the high 32 bits, slot in the low 32 bits.

    Only slots are shuffled, which halves the shuffle size. The bucket count grows with the table,
    so one shingle in thousands collides. A collision affects its sort position but not the result.
    """
    bucket = (shingles >> 32) * np.uint64(num_buckets) >> 32
    return (bucket << 32 | shingles & np.uint64(0xFFFFFFFF)).view(np.int64)


def _count_shingles_in_shard(
    texts: pa.Table, shingle_words: int, num_buckets: int
) -> pa.Table:
    shingles = shingle_sets(texts["text"], shingle_words).values
    counter_keys, counts = np.unique(
        _compute_counter_keys(shingles, num_buckets), return_counts=True
    )
    bucket, lengths = np.unique(counter_keys >> 32, return_counts=True)
    return pa.table(
        {
            "shard": pa.repeat(texts["shard"][0], len(bucket)),
            "bucket": bucket,
            "slots": to_list_array(counter_keys.astype(np.int32), lengths),
            "counts": to_list_array(counts.astype(np.int32), lengths),
        }
    )


def _sum_bucket_counts(parts: pa.Table) -> pa.Table:
    """Return the global counts of each shard's slots that occur in more than one text."""
    slots = Ragged.from_arrow(parts["slots"])
    slot_indices = np.unique(slots.values, return_inverse=True)[1]
    totals = np.bincount(slot_indices, Ragged.from_arrow(parts["counts"]).values)[
        slot_indices
    ]
    shared = slots.keep(totals > 1)
    counts = np.minimum(totals[totals > 1], _MAX_COUNT).astype(np.int32)
    result = parts.select(["shard", "bucket"]).append_column("slots", shared.to_arrow())
    return result.append_column("counts", to_list_array(counts, shared.lengths)).filter(
        shared.lengths > 0
    )


def _sort_shingles_in_shard(
    texts: pa.Table,
    totals: pa.Table,
    shingle_words: int,
    num_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    """Return each text's shared shingles, rarest first, and how many of them are in its prefix."""
    sets = shingle_sets(texts["text"], shingle_words)
    totals = totals.sort_by("bucket")
    slots = Ragged.from_arrow(totals["slots"])
    counter_keys = np.repeat(
        totals["bucket"].to_numpy(), slots.lengths
    ) << 32 | slots.values.view(np.uint32)
    key_indices = find_sorted(
        counter_keys, _compute_counter_keys(sets.values, num_buckets)
    )
    min_overlap = -(-threshold.numerator * sets.lengths // threshold.denominator)
    prefix_lengths = np.clip(
        sets.sums(key_indices >= 0) - min_overlap + 1, 0, sets.lengths
    )
    keep_mask = (key_indices >= 0) & np.repeat(prefix_lengths > 0, sets.lengths)
    shared = sets.keep(keep_mask)
    shingles = shared.values.view(np.int64)
    counts = Ragged.from_arrow(totals["counts"]).values[key_indices[keep_mask]]
    order = np.lexsort((shingles, counts, shared.owners()))
    return pa.table(
        {
            "digest": texts["digest"],
            "size": sets.lengths,
            "prefix": prefix_lengths.astype(np.int32),
            "shingles": to_list_array(shingles[order], shared.lengths),
            "counts": to_list_array(counts[order], shared.lengths),
        }
    )


def _build_ordered_sets(
    docs: DataFrame, num_shards: int, shingle_words: int, threshold: Fraction
) -> DataFrame:
    def count_shingles(texts: pa.Table) -> pa.Table:
        return _count_shingles_in_shard(texts, shingle_words, num_shards)

    def sort_shingles(texts: pa.Table, totals: pa.Table) -> pa.Table:
        return _sort_shingles_in_shard(
            texts, totals, shingle_words, num_shards, threshold
        )

    texts = _deduplicate_and_shard_texts(docs, num_shards)
    counts = texts.groupBy("shard").applyInArrow(count_shingles, _COUNTS_SCHEMA)
    totals = counts.groupBy("bucket").applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
    by_shard = texts.select("*", text_digest()).groupBy("shard")
    return by_shard.cogroup(totals.groupBy("shard")).applyInArrow(
        sort_shingles, _ORDERED_SETS_SCHEMA
    )


class _OrderedTile:
    """The shingle sets of one tile, encoded as zero-based ranks in ascending frequency order."""

    def __init__(self, tile: pa.Table):
        shingles = Ragged.from_arrow(tile["shingles"])
        counts = Ragged.from_arrow(tile["counts"])
        _, first_indices, inverse = np.unique(
            shingles.values, return_index=True, return_inverse=True
        )
        ranks = np.argsort(np.argsort(counts.values[first_indices], kind="stable"))
        self.sets = Ragged(ranks[inverse], shingles.lengths)
        self._stride = len(ranks)
        self._all_sets = self.sets.owners() * self._stride + self.sets.values

    def prefixes(self, lengths: np.ndarray) -> Ragged:
        ends = np.repeat(self.sets.offsets[:-1] + lengths, self.sets.lengths)
        return self.sets.keep(np.arange(len(ends)) < ends)

    def suffix_bound(
        self, row: int, candidates: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each overlap, given its start position in the row's set.

        Both suffixes are split at the same shingles. The overlap of two corresponding segments is
        at most the size of the smaller one.
        """
        row_set = np.append(self.sets[row], self._stride)
        steps = np.arange(SUFFIX_PARTS + 1)
        splits = (
            starts[:, None]
            + (len(row_set) - 1 - starts)[:, None] * steps // SUFFIX_PARTS
        )
        candidate_splits = np.searchsorted(
            self._all_sets, candidates[:, None] * self._stride + row_set[splits]
        )
        return np.minimum(np.diff(splits), np.diff(candidate_splits)).sum(axis=1)


def _find_links_in_tile(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    ordered = _OrderedTile(tile)
    counter = OverlapCounter(ordered.sets)
    stored_sizes = ordered.sets.lengths
    sizes = tile["size"].to_numpy()
    prefixes = ordered.prefixes(tile["prefix"].to_numpy())
    for row, candidates, start, candidate_start in find_first_shared_keys(
        prefixes, tile["block"].to_numpy()
    ):
        min_overlap = min_required_overlap(threshold, sizes[row], sizes[candidates])
        passes_length = np.minimum(sizes[row], sizes[candidates]) >= min_overlap
        passes_position = (
            np.minimum(
                stored_sizes[row] - start, stored_sizes[candidates] - candidate_start
            )
            >= min_overlap
        )
        pair_indices = np.flatnonzero(passes_length & passes_position)
        upper_bound = ordered.suffix_bound(
            row, candidates[pair_indices], start[pair_indices]
        )
        pair_indices = pair_indices[upper_bound >= min_overlap[pair_indices]]
        overlaps = counter.between(row, candidates[pair_indices])
        is_match = overlaps >= min_overlap[pair_indices]
        candidates = candidates[pair_indices[is_match]]
        overlaps = overlaps[is_match]
        yield row, candidates, overlaps / (sizes[row] + sizes[candidates] - overlaps)


def jaccard_join(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> SimilarTexts:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    `words.shingle_sets` defines the sets; shingles are compared by 64-bit hashes. A text that is
    null or has no words never matches, not even its exact duplicates. See `group_exact_duplicates`
    for how null and duplicate ids are handled.
    """
    fraction = exact_threshold(threshold)
    members = group_exact_duplicates(docs)
    representatives = members.filter("doc_id = text_id")
    text_bytes = representatives.agg(F.sum("text_bytes")).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(text_bytes / SHARD_BYTES), 4 * parallelism)
    sets = store(
        _build_ordered_sets(
            docs.filter("doc_id IS NOT NULL"), num_shards, shingle_words, fraction
        )
        .join(representatives.select("digest", "text_id", "copies"), "digest")
        .drop("digest")
    )
    postings = sets.select(
        "text_id", "size", explode(F.slice("shingles", 1, "prefix")).alias("key")
    )
    tiles = replicate_to_tiles(sets.join(assign_tiles(postings, fraction), "text_id"))
    find_links = partial(_find_links_in_tile, threshold=fraction)
    return SimilarTexts(members, sets.select("text_id", "size"), tiles, find_links)
