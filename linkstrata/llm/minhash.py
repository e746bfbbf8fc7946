"""MinHash signatures (Broder, 1997) and near-duplicate detection with LSH banding."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    explode,
    lower,
    size,
    substring,
    transform,
    zip_with,
)

from linkstrata.llm.batches import map_texts, sanitize_utf8
from linkstrata.llm.frames import broadcast_if_small, store
from linkstrata.llm.ragged import Ragged, to_list_array, to_struct_array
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
from linkstrata.llm.words import combine_hashes, mix64, shingle_sets
from linkstrata.runtime.ordering import first_per_group

# Small enough for the shingles of a slice to stay in the CPU cache through all permutations.
SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class MinHash:
    """A family of ``permutations`` multiply-add-shift hashes over shingles of ``shingle_words``.

    Signatures are deterministic across runs with the same settings. Null texts and texts with no
    words share a signature with all bits set.
    """

    permutations: int = 128
    shingle_words: int = 5
    seed: int = 0

    def _minima(self, shingles: Ragged) -> np.ndarray:
        counters = np.arange(1, 2 * self.permutations + 1)
        coefficients = combine_hashes(
            np.full(len(counters), self.seed), mix64(counters)
        ).reshape(-1, 2)
        nonempty_rows = np.flatnonzero(shingles.lengths)
        starts = shingles.offsets[nonempty_rows]
        permuted = np.empty_like(shingles.values)
        min_hashes = np.empty((self.permutations, len(nonempty_rows)), np.uint64)
        for minima, (multiplier, increment) in zip(min_hashes, coefficients):
            # An odd multiplier makes this a permutation of the 64-bit values.
            np.multiply(shingles.values, multiplier | np.uint64(1), out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=minima)
        signatures = np.full((len(shingles), self.permutations), 0xFFFFFFFF, np.uint32)
        signatures[nonempty_rows] = min_hashes.T >> 32
        return signatures

    def signature(self, text: Column | str) -> Column:
        """Return the high 32 bits of each permutation's minimum hash, as ``array<int>``."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            minima = self._minima(shingle_sets(texts, self.shingle_words))
            return to_list_array(
                minima.view(np.int32).ravel(), np.full(len(texts), self.permutations)
            )

        return map_texts(text, compute_signatures, "array<int>", SLICE_BYTES)

    def band_rows(self, threshold: float, miss_rate: float) -> int:
        """Return the largest band size with false negative rate <= ``miss_rate`` at ``threshold``."""
        for rows_per_band in range(self.permutations, 0, -1):
            if (1 - threshold**rows_per_band) ** (
                self.permutations // rows_per_band
            ) <= miss_rate:
                return rows_per_band
        raise ValueError("too few permutations for this threshold and miss rate")

    def bands(self, text: Column | str, rows_per_band: int) -> Column:
        """Return the shingle set's ``size`` and one LSH key per band (none for an empty set)."""
        n_bands = self.permutations // rows_per_band

        def compute_band_keys(texts: pa.Array) -> pa.Array:
            shingles = shingle_sets(texts, self.shingle_words)
            bands = self._minima(shingles)[
                shingles.lengths > 0, : n_bands * rows_per_band
            ].reshape(-1, rows_per_band)
            keys = combine_hashes(np.arange(len(bands)) % n_bands, *mix64(bands).T)
            return to_struct_array(
                size=shingles.lengths,
                keys=to_list_array(keys, n_bands * (shingles.lengths > 0)),
            )

        return map_texts(
            text,
            compute_band_keys,
            "struct<size: long, keys: array<long>>",
            SLICE_BYTES,
        )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
    matches = array_remove(zip_with(left, right, lambda a, b: a == b), False)
    return size(matches) / size(left)


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as a string with eight lower-case hex digits per value."""
    digits = transform(
        signature, lambda value: substring(F.hex(value + (1 << 40)), -8, 8)
    )
    return lower(array_join(digits, ""))


def _find_links_in_tile(
    tile: pa.Table, threshold: Fraction, shingle_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    shingles = shingle_sets(tile["text"], shingle_words)
    sizes = shingles.lengths
    overlap_counter = OverlapCounter(
        Ragged(np.unique(shingles.values, return_inverse=True)[1], sizes)
    )
    band_keys = Ragged.from_arrow(tile["keys"])
    for row, candidates, _, _ in find_first_shared_keys(
        band_keys, tile["block"].to_numpy()
    ):
        overlaps = overlap_counter.between(row, candidates)
        is_match = overlaps >= min_required_overlap(
            threshold, sizes[row], sizes[candidates]
        )
        candidates = candidates[is_match]
        overlaps = overlaps[is_match]
        yield row, candidates, overlaps / (sizes[row] + sizes[candidates] - overlaps)


def minhash_join(
    docs: DataFrame,
    threshold: float = 0.8,
    family: MinHash = MinHash(),
    miss_rate: float = 1e-4,
) -> SimilarTexts:
    """Find document pairs that share an LSH band and whose exact Jaccard reaches ``threshold``.

    There are no false positives. A pair exactly at the threshold is missed with probability at most
    ``miss_rate``, and a more similar pair far less often. Null texts and texts with no words never
    match. See `group_exact_duplicates` for how null and duplicate ids are handled.
    """
    rational_threshold = exact_threshold(threshold)
    members = group_exact_duplicates(docs)
    groups = members.filter("doc_id = text_id").select("text_id", "digest", "copies")
    join_keys = ["text_id", "digest"]
    texts = docs.select(
        col("doc_id").alias("text_id"),
        text_digest(),
        sanitize_utf8("text").alias("text"),
    )
    bands = family.bands("text", family.band_rows(threshold, miss_rate))
    banded = texts.select(*join_keys, bands.alias("bands")).select(
        *join_keys, "bands.*"
    )
    banded = store(first_per_group(banded, join_keys, "size").join(groups, join_keys))
    postings = banded.select("text_id", "size", explode("keys").alias("key"))
    tile_assignments = assign_tiles(postings, rational_threshold)
    candidates = texts.join(
        broadcast_if_small(tile_assignments.select("text_id")), "text_id", "left_semi"
    )
    assigned_texts = first_per_group(candidates, join_keys, "text_id").join(
        banded.join(tile_assignments, "text_id"), join_keys
    )
    find_links = partial(
        _find_links_in_tile,
        threshold=rational_threshold,
        shingle_words=family.shingle_words,
    )
    return SimilarTexts(
        members,
        banded.select("text_id", "size"),
        replicate_to_tiles(assigned_texts),
        find_links,
    )
