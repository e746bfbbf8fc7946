"""Text queries: tokens, vocabularies, term vectors and term trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    map_entries,
    size,
    sqrt,
    transform,
)

from linkstrata.functions.similarity import squared_norm
from linkstrata.operators import sketches, terms, text_features
from linkstrata.operators.history import distinct_revisions, with_dedup_weights
from linkstrata.runtime.scratch import materialize
from linkstrata.runtime.skew import repartition_if_small
from linkstrata.sources.tables import (
    read_page_revisions,
    read_page_snapshots,
    read_stop_words,
    read_table,
)


def _revision_features(spark: SparkSession, data_dir: str) -> DataFrame:
    revisions = distinct_revisions(
        repartition_if_small(read_page_revisions(spark, data_dir), "revision_id")
    )
    return text_features.with_text_features(revisions, read_stop_words(spark, data_dir))


def _fitted_vectors(documents: DataFrame, *key_cols: str) -> DataFrame:
    """Fit a vocabulary on ``documents`` and return their term vectors with sizes and L2 norms."""
    term_counts = materialize(documents.select(*key_cols, "term_counts"))
    vocab = materialize(text_features.fit_vocabulary(term_counts))
    return text_features.term_vectors(term_counts, vocab, key_cols).withColumns(
        {"vector_terms": size("vector"), "vector_norm": sqrt(squared_norm("vector"))}
    )


def revision_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tokenize the text of every revision and remove stop words."""
    return text_features.with_token_totals(_revision_features(spark, data_dir)).select(
        "revision_id",
        "text_clean",
        "token_count",
        "clean_count",
        array_join("token_clean", " ").alias("clean_tokens"),
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indexed vocabulary of the most frequent terms across all revisions."""
    revisions = with_dedup_weights(
        repartition_if_small(read_page_revisions(spark, data_dir), "revision_id")
    )
    features = text_features.with_text_features(
        revisions, read_stop_words(spark, data_dir)
    )
    return text_features.fit_vocabulary(features, weight=col("weight"))


def term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sparse term count vector per revision, formatted as ``index:count`` pairs."""
    pairs = transform(
        map_entries("vector"),
        lambda entry: concat_ws(":", entry["key"], entry["value"]),
    )
    return _fitted_vectors(_revision_features(spark, data_dir), "revision_id").select(
        "revision_id",
        array_join(pairs, " ").alias("term_vector"),
        "vector_terms",
        "vector_norm",
    )


def document_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token counts and term vector statistics for a table of plain-text documents."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")
    features = text_features.with_text_features(
        documents, read_stop_words(spark, data_dir)
    )
    token_totals = text_features.with_token_totals(features)
    return _fitted_vectors(token_totals, "doc_id", "token_count", "clean_count").drop(
        "vector"
    )


def page_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms of each page by TF-IDF within its year."""
    return terms.page_keywords(read_page_snapshots(spark, data_dir))


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 terms per year by growth in document frequency."""
    return terms.rising_terms(read_page_snapshots(spark, data_dir))


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly growth in distinct terms and link targets."""
    return sketches.distinct_by_year(read_page_snapshots(spark, data_dir))
