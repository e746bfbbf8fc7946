"""Predefined queries that apply one operator to a whole table and return per-row results.

Each takes ``(spark, data_dir)``, where the directory contains ``<table>.parquet`` for the tables it
needs: ``documents``, ``labels``, ``benchmark`` or ``pages``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from linkstrata.llm import toxicity
from linkstrata.llm.decontamination import find_contamination
from linkstrata.llm.jaccard_join import jaccard_join
from linkstrata.llm.license_scan import scan_licenses
from linkstrata.llm.license_templates import LICENSE_NAMES
from linkstrata.llm.line_dedup import dedup_lines
from linkstrata.llm.pii import find_pii, fit_pii_model
from linkstrata.llm.pii_rules import RULE_KINDS
from linkstrata.llm.sentence_pieces import UnigramModel, encode_documents
from linkstrata.llm.token_counts import TokenCounter, count_tokens
from linkstrata.llm.warc_archive import PAGE_ID_FIELD, archive_pages, read_archive
from linkstrata.llm.warc_records import describe_records
from linkstrata.runtime.scratch import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``filename`` in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Flag a deterministic 25% of ids as the holdout set for measuring accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_on_training_labels(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = UnigramModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_documents(read_corpus_table(spark, data_dir), model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list toxic sentences as ``start:end`` in code points."""
    docs = read_corpus_table(spark, data_dir)
    toxic_spans = transform(
        "offending", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return toxicity.score_toxicity(docs, fit_on_training_labels(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join(toxic_spans, ",").alias("offending"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    return dedup_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count from an exact Jaccard join."""
    return jaccard_join(read_corpus_table(spark, data_dir)).classes()


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC records, then read them back and return each record's metadata."""
    path = resolve_output_folder(spark, "warc-archive", output)
    archive_pages(read_corpus_table(spark, data_dir, "pages"), path)
    return describe_records(read_archive(spark, path), page_id=PAGE_ID_FIELD).select(
        col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("referred_page_id").cast("long").alias("refers_to"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts and hash, and all PII spans as ``kind:start:end``."""

    def format_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_rule_matches(kind: str) -> Column:
        return size(F.filter("rule_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_corpus_table(spark, data_dir)
    return find_pii(docs, fit_pii_model(docs)).select(
        "doc_id",
        *(count_rule_matches(kind).alias(f"n_{kind}") for kind in RULE_KINDS),
        sha2(format_spans("rule_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels. The base columns use only the name templates."""

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_col}.label")), ",")

    base_template_names = [template.name for template in LICENSE_NAMES]
    scan_results = scan_licenses(read_corpus_table(spark, data_dir))
    return scan_results.withColumn(
        "base", F.filter("matches", lambda m: m["template"].isin(base_template_names))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark contamination: overlapping words and matched items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `CONTEXT_TOKENS`."""
    counter = TokenCounter(resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    counts = count_tokens(read_corpus_table(spark, data_dir), counter)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
