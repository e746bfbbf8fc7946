"""Tokenization, vocabulary fitting and term vectors for any DataFrame with a ``text`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from linkstrata.functions.text import (
    clean_text,
    count_terms,
    remove_stop_words,
    tokenize,
)
from linkstrata.runtime.ordering import with_position
from linkstrata.runtime.skew import skew_join

VOCABULARY_SIZE = 262_144


def with_text_features(documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``text_clean``, ``tokens``, ``token_clean`` and ``term_counts``, without a shuffle."""
    return (
        documents.withColumn("text_clean", clean_text("text"))
        .withColumn("tokens", tokenize(col("text_clean")))
        .withColumn("token_clean", remove_stop_words("tokens", stop_words))
        .withColumn("term_counts", count_terms("token_clean"))
    )


def with_token_totals(documents: DataFrame) -> DataFrame:
    """Add ``token_count`` and ``clean_count``, the token counts with and without stop words."""
    return documents.withColumns(
        {"token_count": F.size("tokens"), "clean_count": F.size("token_clean")}
    )


def fit_vocabulary(
    documents: DataFrame,
    size: int = VOCABULARY_SIZE,
    min_doc_freq: int = 1,
    weight: Column | None = None,
) -> DataFrame:
    """Build a zero-indexed vocabulary of the ``size`` most frequent terms in ``term_counts``.

    Ties are broken by code point order. Each row is counted ``weight`` times (default 1). A
    negative weight retracts the contribution of other rows.
    """
    weight = lit(1) if weight is None else weight
    term_stats = (
        documents.select(
            weight.alias("weight"), explode("term_counts").alias("term", "count")
        )
        .groupBy("term")
        .agg(
            expr("sum(weight * count) AS term_count"),
            F.sum("weight").alias("doc_count"),
        )
        .filter(col("doc_count") >= min_doc_freq)
    )
    return (
        with_position(term_stats, desc("term_count"), "term")
        .filter(col("position") < size)
        .select(
            "term",
            col("position").cast("int").alias("term_index"),
            "term_count",
            "doc_count",
        )
    )


def term_vectors(
    documents: DataFrame,
    vocabulary: DataFrame,
    keys: Sequence[str],
    entry: str = "term_index",
) -> DataFrame:
    """Return ``keys`` and ``vector``, a sorted map of each document's in-vocabulary term counts.

    ``keys`` must uniquely identify a document. The map is keyed by the vocabulary column named by
    ``entry``, and is empty if the document has no in-vocabulary terms.
    """
    postings = documents.select(
        *keys, explode_outer("term_counts").alias("term", "occurrences")
    )
    map_entry = when(col("term_index").isNotNull(), struct(entry, "occurrences"))
    return (
        skew_join(
            postings, vocabulary.select("term", "term_index"), ["term"], keys, "left"
        )
        .groupBy(*keys)
        .agg(map_from_entries(sort_array(collect_list(map_entry))).alias("vector"))
    )
