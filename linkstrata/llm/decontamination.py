"""Detect benchmark passages in documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides select the minimum k-gram hash in every sliding window of k-grams. The selection
depends only on the window's words, so every shared span that covers a full window has a
fingerprint in common. The sides are joined on fingerprint, and each match is extended word by word
in both directions.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    zip_with,
)

from linkstrata.llm.batches import map_texts
from linkstrata.llm.frames import (
    broadcast_if_small,
    row_key,
    store,
    select_with_row_struct,
)
from linkstrata.llm.ragged import (
    Ragged,
    to_list_array,
    to_struct_array,
    concat_ranges,
    run_start_mask,
)
from linkstrata.llm.words import NON_ALPHANUMERIC, TokenizedTexts, ngram_hashes
from linkstrata.runtime.skew import tiled_join

BITMAP_BITS_PER_FINGERPRINT = 4096
MAX_SIEVE_BITS = 1 << 27

_WINNOWED_SCHEMA = """struct<n_words: long, marks: array<struct<
    fingerprint: long, position: long, before: array<long>, onward: array<long>>>>"""


def winnow(words: Ragged, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices and hashes of k-grams, at least one in every run of ``span`` words."""
    gram_size = math.ceil(0.6 * span)
    hashes = ngram_hashes(words.values, gram_size)
    # Pack the index into the low 32 bits so a rank also encodes its position; leftmost wins ties.
    ranks = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    num_windows = max(len(words.values) - span + 1, 0)
    minima = ranks[:num_windows].copy()
    for shift in range(1, span - gram_size + 1):
        np.minimum(minima, ranks[shift : shift + num_windows], out=minima)
    minima = minima[
        concat_ranges(words.offsets[:-1], np.maximum(words.lengths - span + 1, 0))
    ]
    indices = (minima[run_start_mask(minima)] & np.uint64(0xFFFFFFFF)).view(np.int64)
    return indices, hashes[indices]


def _guaranteed_span(n_words: int, window: int) -> int:
    """Return an item's winnowing span. Short items are bucketed, as each span costs a pass."""
    return window if n_words >= window else 1 << (int(n_words).bit_length() - 1)


def _add_fingerprint_context(
    words: Ragged, marks: Sequence[tuple[np.ndarray, np.ndarray]], window: int
) -> pa.Array:
    """Return each text's fingerprints with all words that an overlapping window can cover."""
    flat_indices = np.concatenate(
        [np.zeros(0, np.int64), *(indices for indices, _ in marks)]
    )
    hashes = np.concatenate([np.zeros(0, np.uint64), *(hashes for _, hashes in marks)])
    order = np.argsort(flat_indices, kind="stable")
    flat_indices, text_indices = flat_indices[order], words.owners_of(
        flat_indices[order]
    )
    position = flat_indices - words.offsets[text_indices]
    n_left = np.minimum(position, window - 1)
    n_right = np.minimum(words.lengths[text_indices] - position, window)
    entries = to_struct_array(
        fingerprint=hashes[order].view(np.int64),
        position=position,
        before=to_list_array(
            words.values[np.repeat(flat_indices, n_left) - concat_ranges(1, n_left)],
            n_left,
        ),
        onward=to_list_array(
            words.values[concat_ranges(flat_indices, n_right)], n_right
        ),
    )
    return to_struct_array(
        n_words=words.lengths,
        marks=to_list_array(entries, np.bincount(text_indices, minlength=len(words))),
    )


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, NON_ALPHANUMERIC).hashes()
        spans = np.array(
            [
                _guaranteed_span(n_words, window) if n_words else 0
                for n_words in words.lengths
            ]
        )
        fingerprints = []
        for span in np.unique(spans[spans > 0]).tolist():
            indices, hashes = winnow(words, span)
            matches_span = spans[words.owners_of(indices)] == span
            fingerprints.append((indices[matches_span], hashes[matches_span]))
        return _add_fingerprint_context(words, fingerprints, window)

    items = benchmark.select(
        "item_id",
        map_texts("text", compute_fingerprints, _WINNOWED_SCHEMA).alias("item"),
    )
    min_match_length = least("item.n_words", lit(window)).alias("needed")
    return (
        items.select("item_id", min_match_length, inline("item.marks"))
        .selectExpr(
            "fingerprint",
            "item_id",
            "needed",
            "before AS item_before",
            "onward AS item_onward",
        )
        .distinct()
    )


def _build_bitmap_filter(
    item_fingerprints: DataFrame, num_fingerprints: int
) -> np.ndarray:
    """Build a bitmap of benchmark fingerprints that drops nearly all non-matches before the join.

    Its size is capped. A larger benchmark only raises the false positive rate.
    """
    num_bits = min(
        1 << (max(num_fingerprints, 1) * BITMAP_BITS_PER_FINGERPRINT).bit_length(),
        MAX_SIEVE_BITS,
    )
    cells = (
        item_fingerprints.selectExpr(f"fingerprint & {num_bits - 1} AS place")
        .groupBy(expr("place div 64").alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64)))").alias("mask"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[cells["cell"].to_numpy()] = cells["mask"].to_numpy()
    return bitmap.view(np.uint8)


def _fingerprint_documents(
    docs: DataFrame, item_fingerprints: DataFrame, window: int
) -> DataFrame:
    num_fingerprints, lengths = item_fingerprints.agg(
        count("*"), collect_set("needed")
    ).first()
    spans = sorted({_guaranteed_span(length, window) for length in lengths})
    bitmap = _build_bitmap_filter(item_fingerprints, num_fingerprints)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, NON_ALPHANUMERIC).hashes()
        fingerprints = []
        for span in spans:
            indices, hashes = winnow(words, span)
            bit_indices = hashes.view(np.int64) & (8 * len(bitmap) - 1)
            is_candidate = (bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1) == 1
            fingerprints.append((indices[is_candidate], hashes[is_candidate]))
        return _add_fingerprint_context(words, fingerprints, window)

    winnowed = docs.select(
        row_key(),
        map_texts("text", compute_fingerprints, _WINNOWED_SCHEMA).alias("winnowed"),
    )
    return winnowed.select(
        monotonically_increasing_id().alias("serial"), "row_key", "winnowed.*"
    )


def _common_prefix_length(first: str, second: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = zip_with(first, second, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(is_equal, False), False) - 1


def _find_matching_spans(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Return ``(serial, item_id, start, end)`` for matches that cover a full window of the item."""
    candidates = tiled_join(
        doc_fingerprints.select("serial", inline("marks")),
        item_fingerprints,
        ["fingerprint"],
        ["serial", "position"],
        ["item_id", "item_before", "item_onward"],
    )
    spans = candidates.withColumns(
        {
            "start": col("position") - _common_prefix_length("before", "item_before"),
            "end": col("position") + _common_prefix_length("onward", "item_onward"),
        }
    )
    return spans.filter("end - start >= needed").select(
        "serial", "item_id", "start", "end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per row into ``(serial, n_hit, item_ids, passages)``."""
    window_spec = Window.partitionBy("serial").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > previous_max_end, lit(True)))
        .withColumn("passage", count_if("opens").over(window_spec))
        .groupBy("serial", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_set("item_id").alias("ids"),
        )
        .groupBy("serial")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            array_sort(array_distinct(flatten(collect_set("ids")))).alias("item_ids"),
            array_sort(collect_list(struct("start", "end"))).alias("passages"),
        )
    )


def _flag_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, window: int, min_percent: int
) -> DataFrame:
    item_fingerprints = store(_fingerprint_benchmark(benchmark, window))
    doc_fingerprints = store(_fingerprint_documents(docs, item_fingerprints, window))
    joined = doc_fingerprints.join(
        _merge_spans(_find_matching_spans(doc_fingerprints, item_fingerprints)),
        "serial",
        "left",
    )
    n_hit = coalesce("n_hit", lit(0))
    return joined.select(
        "row_key",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("passages", array()).alias("passages"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, passages, contaminated)`` per row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, and are
    compared by 64-bit hashes. A window is ``window`` consecutive words of an item in
    ``benchmark(item_id, text)``, or all words of a shorter item. Words inside any occurrence of a
    window count as hits; ``passages`` lists their zero-based, end-exclusive ranges. A document
    is contaminated if it has hits and they make up at least ``min_percent`` of its words.

    Null texts have no words. Each row is evaluated on its own text, even if its id is null or
    duplicated. An item with a null id produces hits but is omitted from ``item_ids``.
    """
    flagged = _flag_contaminated_rows(docs, benchmark, window, min_percent)
    return flagged.select("row_key.doc_id", *flagged.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by `find_contamination`, preserving all columns."""
    flagged = _flag_contaminated_rows(docs, benchmark, window, min_percent)
    contaminated_keys = broadcast_if_small(
        store(flagged.filter("contaminated").select("row_key"))
    )
    return (
        select_with_row_struct(docs, row_key())
        .join(contaminated_keys, "row_key", "left_anti")
        .select("row.*")
    )
