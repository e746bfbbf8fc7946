"""Top-k cosine similarity search between two blocks of term vectors, within a single task."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from linkstrata.runtime.ragged import flat, dictionary_encode

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCH_SCHEMA = "vector long, other long, cosine_similarity double"
PRODUCT_BATCH_SIZE = 1 << 18
QUERY_BATCH_SIZE = 256
# A fixed-point cosine packs into one integer with its pair id, and plain integers sort fastest.
_SCORE_SCALE = 1e9
_BITS = 31
_MASK = (1 << _BITS) - 1
_ROUNDING_TOLERANCE = 1e-6

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def _run_starts(groups: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(groups, prepend=-1) != 0)


def _first_n_indices(groups: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the first ``n`` entries in each run of equal ``groups`` values."""
    starts = _run_starts(groups)
    return _concat_ranges(starts, np.minimum(np.diff(starts, append=len(groups)), n))


class Tile:
    """Postings for a block of vectors: ``corpus_size`` corpus vectors followed by the queries."""

    def __init__(self, vectors: pa.Table, corpus_size: int):
        self.ids = vectors["vector"].to_numpy().astype(np.int64)
        self._searched = corpus_size
        vocabulary, self._rows, self._terms = dictionary_encode(vectors["terms"])
        self._weights = (
            flat(vectors["counts"]) / np.sqrt(vectors["square"].to_numpy())[self._rows]
        )
        self._sizes, self._starts = np.bincount(self._rows), _run_starts(self._rows)
        self._width, self._end = len(vocabulary), self._starts[corpus_size]
        self._cells = self._rows * self._width + self._terms

    def _meetings(
        self,
        query_postings: np.ndarray,
        corpus_postings: np.ndarray,
        weights: np.ndarray,
        cost_fn: Callable,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Join query postings to corpus postings on term, in batches of queries.

        ``corpus_postings`` must be sorted by term. Each batch yields its first row, the pair ids
        relative to that row, and their weight products. ``cost_fn`` estimates the cost of each row
        from its number of products.
        """
        list_sizes = np.bincount(self._terms[corpus_postings], minlength=self._width)
        starts = (np.cumsum(list_sizes) - list_sizes)[self._terms[query_postings]]
        rows = self._rows[query_postings]
        sizes = list_sizes[self._terms[query_postings]]
        costs = cost_fn(np.bincount(rows, sizes, len(self.ids)))
        batch_ids = (
            np.cumsum(np.maximum(costs, PRODUCT_BATCH_SIZE / QUERY_BATCH_SIZE))
            // PRODUCT_BATCH_SIZE
        )
        corpus_rows = self._rows[corpus_postings]
        corpus_weights = weights[corpus_postings]
        for batch in np.split(
            np.arange(len(query_postings)), _run_starts(batch_ids[rows])[1:]
        ):
            matched = _concat_ranges(starts[batch], sizes[batch])
            first_row = rows[batch[0]]
            pairs = (
                np.repeat((rows[batch] - first_row) * self._searched, sizes[batch])
                + corpus_rows[matched]
            )
            yield first_row, pairs, np.repeat(
                weights[query_postings[batch]], sizes[batch]
            ) * corpus_weights[matched]

    def shortlists(self, length: int, size: int) -> Pairs:
        """Yield each query's top ``size`` candidates, scored on champion lists of ``length``."""
        order = np.lexsort((-self._weights[: self._end], self._terms[: self._end]))
        champion_postings = order[_first_n_indices(self._terms[order], length)]
        query_postings = np.arange(self._end, len(self._rows))
        for first_row, pairs, products in self._meetings(
            query_postings,
            champion_postings,
            self._weights,
            lambda num_products: num_products + size * self._sizes,
        ):
            packed = np.sort(
                pairs << _BITS | np.rint(products * _SCORE_SCALE).astype(np.int64)
            )
            pair_starts = _run_starts(packed >> _BITS)
            query, candidate = np.divmod(packed[pair_starts] >> _BITS, self._searched)
            inverted_scores = _MASK - np.add.reduceat(packed & _MASK, pair_starts)
            ranked = (query << _BITS | inverted_scores) * self._searched + candidate
            ranked = np.sort(ranked[self.ids[first_row + query] != self.ids[candidate]])
            top = ranked[_first_n_indices(ranked // self._searched >> _BITS, size)]
            yield first_row + (top // self._searched >> _BITS), top % self._searched

    def prefix_pairs(self, close: float) -> Pairs:
        """Yield candidate row pairs by prefix filtering, including all with cosine >= ``close``.

        With terms ordered rarest first, the cosine is bounded above by the product of the two
        vectors' suffix norms, starting at their first shared term.
        """
        doc_freq = np.bincount(self._terms[: self._end], minlength=self._width)
        term_rank = np.argsort(np.argsort(doc_freq, kind="stable"))
        order = np.argsort(self._rows * self._width - term_rank[self._terms])
        sums = np.cumsum(self._weights[order] ** 2)
        suffix_norms = np.empty(len(order))
        suffix_norms[order] = np.sqrt(
            sums - np.r_[0, sums[self._starts[1:] - 1]][self._rows]
        )
        prefixes = np.flatnonzero(suffix_norms >= close - _ROUNDING_TOLERANCE)
        corpus_postings, query_postings = np.split(
            prefixes, [np.searchsorted(prefixes, self._end)]
        )
        corpus_postings = corpus_postings[np.argsort(self._terms[corpus_postings])]
        for first_row, pairs, products in self._meetings(
            query_postings,
            corpus_postings,
            suffix_norms,
            lambda num_products: num_products * self._sizes,
        ):
            eligible = np.unique(pairs[products >= close - _ROUNDING_TOLERANCE])
            query = first_row + eligible // self._searched
            candidate = eligible % self._searched
            not_self_match = self.ids[query] != self.ids[candidate]
            yield query[not_self_match], candidate[not_self_match]

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute exact cosines of row pairs, probing the longer vector with the shorter's terms."""
        shorter = np.where(self._sizes[left] <= self._sizes[right], left, right)
        sizes = self._sizes[shorter]
        probe_idx = _concat_ranges(self._starts[shorter], sizes)
        keys = (
            np.repeat((left + right - shorter) * self._width, sizes)
            + self._terms[probe_idx]
        )
        match_idx = np.minimum(np.searchsorted(self._cells, keys), len(self._cells) - 1)
        products = (
            self._weights[probe_idx]
            * self._weights[match_idx]
            * (self._cells[match_idx] == keys)
        )
        return (
            np.rint(np.add.reduceat(products, np.cumsum(sizes) - sizes) * _SCORE_SCALE)
            / _SCORE_SCALE
        )


def find_top_matches(
    queries: pa.Table,
    corpus: pa.Table,
    generate_candidates: Callable[[Tile], Pairs],
    top_k: int,
) -> pa.Table:
    """Return up to ``top_k`` matches from ``corpus`` for each query, as `MATCH_SCHEMA` rows.

    Both tables have ``vector``, sorted ``terms``, their ``counts`` and the squared norm ``square``.
    ``generate_candidates`` selects the pairs, which are then ranked by exact cosine similarity.
    """
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and corpus.num_rows:
        vectors = pa.concat_tables(
            [corpus.sort_by("vector"), queries], promote_options="default"
        )
        tile = Tile(vectors, corpus.num_rows)
        for query, candidate in generate_candidates(tile):
            cosines = tile.cosines(query, candidate)
            order = np.lexsort((candidate, -cosines, query))
            top = order[_first_n_indices(query[order], top_k)]
            matches.append(
                (tile.ids[query[top]], tile.ids[candidate[top]], cosines[top])
            )
    columns = [np.concatenate(parts) for parts in zip(*matches)]
    return pa.table(columns, names=["vector", "other", "cosine_similarity"])
