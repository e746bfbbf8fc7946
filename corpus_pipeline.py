"""From raw documents to token ids: drop toxic, repeated, copied and benchmark text, then encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Every stage except the last
preserves its input columns. See each operator for how it handles nulls, ties and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linkstrata.llm.decontamination import drop_contaminated
from linkstrata.llm.frames import store
from linkstrata.llm.jaccard_join import jaccard_join
from linkstrata.llm.line_dedup import drop_repeated_lines
from linkstrata.llm.queries import (
    PIECE_MODEL,
    fit_on_training_labels,
    read_corpus_table,
    resolve_tokenizer_path,
)
from linkstrata.llm.sentence_pieces import UnigramModel, encode_documents
from linkstrata.llm.toxicity import drop_toxic
from linkstrata.runtime.scratch import release_materialized
from linkstrata.runtime.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model.

    The model is trained on the stored documents, since those are what the labels refer to.
    ``docs`` can be a different set of rows.
    """
    return drop_toxic(
        docs, fit_on_training_labels(read_corpus_table(spark, sf_dir), sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Documents left empty are kept."""
    cleaned = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per group of exact or near duplicates, and all documents with no words."""
    return jaccard_join(docs).keep_one_per_class(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages account for at least 5% of the words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with a round-trip check against the original text."""
    return encode_documents(
        docs, UnigramModel.load(resolve_tokenizer_path(PIECE_MODEL))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous = docs
        docs = store(stage(spark, docs, sf_dir))
        release_materialized(previous)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
