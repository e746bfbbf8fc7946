"""Detect near-duplicate pages with MinHash LSH and verify them by exact Jaccard distance.

Three optimizations keep the number of comparisons close to the result size. Identical term sets are
deduplicated. Sets become candidates only if a band of their signatures matches. Hot buckets, such
as those caused by page templates, are split by their members' rarest terms (prefix filtering),
which loses no qualifying pair. Small bitmaps then prune false positives before pairs are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    explode_outer,
    expr,
    first,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from linkstrata.functions.similarity import jaccard_distance
from linkstrata.functions.text import digest
from linkstrata.runtime.scratch import materialize, materialize_measuring
from linkstrata.runtime.skew import skew_join, repartition_if_small, tiled_join

MISS_RATE = 0.005
MAX_HASHES = 128
HOT_BUCKET_THRESHOLD = 256
BITS_PER_TERM = 4
MAX_BITMAP_WORDS = 32


def choose_lsh_bands(
    max_distance: float, miss_rate: float = MISS_RATE
) -> tuple[int, int]:
    """Return the most selective ``(bands, hashes per band)`` that stays within ``miss_rate``."""
    if not 0 < max_distance < 1:
        raise ValueError("max_distance must be strictly between 0 and 1")

    def compute_num_bands(band_size: int) -> int:
        return math.ceil(
            math.log(miss_rate) / math.log1p(-((1 - max_distance) ** band_size))
        )

    band_size = 1
    while (band_size + 1) * compute_num_bands(band_size + 1) <= MAX_HASHES:
        band_size += 1
    return compute_num_bands(band_size), band_size


def _term_sets(pages: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    """Return the distinct ``terms`` and their ``digest`` for each page with a non-empty token."""
    return (
        pages.filter(exists("token_clean", lambda token: token != ""))
        .select(
            *blocking_keys,
            "id",
            sort_array(array_distinct("token_clean")).alias("terms"),
        )
        .withColumn("digest", digest(to_json("terms")))
    )


def _band_keys(hashes: Column, num_bands: int, band_size: int) -> Column:
    """Compute the MinHash signature of an array of term hashes and return one hash per band."""

    def minhash(seed: Column) -> Column:
        return array_min(transform(hashes, lambda value: xxhash64(value, seed)))

    def hash_band(band: Column) -> Column:
        return xxhash64(
            transform(sequence(band * band_size, (band + 1) * band_size - 1), minhash)
        )

    return transform(sequence(lit(0), lit(num_bands - 1)), hash_band)


def _bitmap(bitmap_words: int) -> Column:
    """Build a bitmap of ``bitmap_words`` 64-bit words, setting one bit per value in ``hashes``."""
    bit_sql = f"if(pmod(shiftright(h, 6), {bitmap_words}) = word, shiftleft(1L, int(h & 63)), 0L)"
    word_sql = f"aggregate(hashes, 0L, (bits, h) -> bits | {bit_sql})"
    return expr(f"transform(sequence(0, {bitmap_words - 1}), word -> {word_sql})")


def _distance_lower_bound(bitmap_words: int) -> Column:
    """Lower-bound the Jaccard distance: each differing bit implies a term in only one set."""
    hamming_sql = " + ".join(
        f"bit_count(bitmap_a[{i}] ^ bitmap_b[{i}])" for i in range(bitmap_words)
    )
    min_symmetric_diff = greatest(
        expr(hamming_sql), F.abs(col("size_a") - col("size_b"))
    )
    return 2 * min_symmetric_diff / (col("size_a") + col("size_b") + min_symmetric_diff)


def _rarest_terms(term_sets: DataFrame, max_distance: float) -> DataFrame:
    """Return ``(set_id, term)`` for enough of each set's rarest terms that matches share one."""
    terms = term_sets.select("set_id", explode("terms").alias("term"))
    terms_by_frequency = sort_array(collect_list(struct("count", "term")))
    prefix_length = (floor(count("*") * max_distance) + 1).cast("int")
    return (
        skew_join(terms, terms.groupBy("term").count(), ["term"], ["set_id"])
        .groupBy("set_id")
        .agg(F.slice(terms_by_frequency, 1, prefix_length).alias("rarest"))
        .select("set_id", explode("rarest.term").alias("term"))
    )


def _assign_buckets(
    term_sets: DataFrame,
    blocking_keys: Sequence[str],
    max_distance: float,
    crowded_at: int,
    bitmap_words: int,
) -> DataFrame:
    """Return ``(bucket, set_id, size, bitmap, side)``; only sets sharing a bucket are compared."""
    summary_columns = ["set_id", "size", "bitmap"]
    band_keys = _band_keys(col("hashes"), *choose_lsh_bands(max_distance))
    members = materialize(
        term_sets.withColumn("hashes", transform("terms", lambda term: xxhash64(term)))
        .withColumns(
            {
                "size": size("hashes"),
                "bitmap": _bitmap(bitmap_words),
                "bands": band_keys,
            }
        )
        .select(*summary_columns, "uses", explode_outer("bands").alias("band"))
        .select(*summary_columns, "band", inline("uses"))
        .select(
            xxhash64("band", *blocking_keys).alias("bucket"), *summary_columns, "side"
        )
    )
    shared_buckets, max_bucket_size = materialize_measuring(
        members.groupBy("bucket").count().filter(col("count") > 1), F.max("count")
    )
    members = materialize(skew_join(members, shared_buckets, ["bucket"], ["set_id"]))
    if max_bucket_size <= crowded_at:
        return members.drop("count")
    hot_buckets = members.filter(col("count") > crowded_at)
    rarest_terms = _rarest_terms(
        materialize(term_sets.join(hot_buckets, "set_id", "left_semi")), max_distance
    )
    split_buckets = (
        hot_buckets.join(rarest_terms, "set_id")
        .withColumn("bucket", xxhash64("bucket", "term"))
        .drop("term")
    )
    return materialize(
        members.filter(col("count") <= crowded_at)
        .unionByName(split_buckets)
        .drop("count")
    )


def _add_column_suffix(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    rename_map = {column: f"{column}_{suffix}" for column in columns}
    return df.withColumnsRenamed(rename_map).drop("side")


def _find_similar_sets(
    term_sets: DataFrame,
    buckets: DataFrame,
    max_distance: float,
    bitmap_words: int,
    is_self_join: bool,
) -> DataFrame:
    """Return ``(set_id_a, set_id_b, jaccard_distance)`` for similar sets that share a bucket."""
    set_id_a = col("set_id_a")
    set_id_b = col("set_id_b")
    summary_columns = ["set_id", "size", "bitmap"]
    left = _add_column_suffix(buckets.filter(col("side") == "a"), "a", *summary_columns)
    right = _add_column_suffix(
        buckets if is_self_join else buckets.filter(col("side") == "b"),
        "b",
        *summary_columns,
    )
    candidates = materialize(
        tiled_join(left, right, ["bucket"], ["set_id_a"], ["set_id_b"])
        .filter(
            ((set_id_a < set_id_b) if is_self_join else (set_id_a != set_id_b))
            & (_distance_lower_bound(bitmap_words) < max_distance)
        )
        .select(set_id_a, set_id_b)
        .distinct()
    )
    pairs = candidates
    for side, other_side in (("a", "b"), ("b", "a")):
        terms = _add_column_suffix(
            term_sets.select("set_id", "terms"), side, "set_id", "terms"
        )
        pairs = skew_join(
            pairs,
            terms,
            [f"set_id_{side}"],
            [f"set_id_{other_side}"],
            sample_from=candidates,
        )
    scored_pairs = materialize(
        pairs.select(
            set_id_a,
            set_id_b,
            jaccard_distance("terms_a", "terms_b").alias("jaccard_distance"),
        )
    )
    matches = scored_pairs.filter(col("jaccard_distance") < max_distance)
    if is_self_join:
        matches = matches.union(matches.select(set_id_b, set_id_a, "jaccard_distance"))
    return matches.union(term_sets.select("set_id", "set_id", lit(0.0)))


def find_similar_pages(
    left: DataFrame,
    right: DataFrame | None = None,
    *,
    max_distance: float,
    within: Sequence[str] = (),
    crowded_at: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Find ``(id_a, id_b)`` pairs with exact ``jaccard_distance`` strictly below ``max_distance``.

    Without ``right`` this is a self-join that returns both orderings and pairs each page with
    itself. Pages are compared only if they match on the ``within`` columns, which should have low
    cardinality, such as the year. Identical sets are always found, and a pair right at the
    threshold is missed with probability `MISS_RATE`.
    """
    tagged_pages = _term_sets(repartition_if_small(left, "id"), within).withColumn(
        "side", lit("a")
    )
    if right is not None:
        tagged_pages = tagged_pages.union(
            _term_sets(repartition_if_small(right, "id"), within).withColumn(
                "side", lit("b")
            )
        )
    pages = materialize(tagged_pages)
    block_memberships = collect_set(struct("side", *within)).alias("uses")
    term_sets, mean_size = materialize_measuring(
        pages.groupBy("digest")
        .agg(first("terms").alias("terms"), block_memberships)
        .withColumn("set_id", monotonically_increasing_id()),
        avg(size("terms")),
    )
    bitmap_words = min(int(BITS_PER_TERM * mean_size) // 64 + 1, MAX_BITMAP_WORDS)
    buckets = _assign_buckets(
        repartition_if_small(term_sets, "set_id"),
        within,
        max_distance,
        crowded_at,
        bitmap_words,
    )
    matches = _find_similar_sets(
        term_sets, buckets, max_distance, bitmap_words, is_self_join=right is None
    )

    set_ids = term_sets.select("digest", "set_id")
    members = materialize(
        skew_join(pages, set_ids, ["digest"], ["id"]).drop("terms", "digest")
    )
    pages_a = _add_column_suffix(
        members.filter(col("side") == "a"), "a", "id", "set_id"
    )
    pages_b = _add_column_suffix(
        members if right is None else members.filter(col("side") == "b"),
        "b",
        "id",
        "set_id",
    )
    left_matches = materialize(
        tiled_join(pages_a, matches, ["set_id_a"], ["id_a"], ["set_id_b"])
    )
    page_pairs = tiled_join(
        left_matches, pages_b, [*within, "set_id_b"], ["id_a"], ["id_b"]
    )
    return page_pairs.select(*within, "id_a", "id_b", "jaccard_distance")
