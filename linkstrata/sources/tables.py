"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "dump_pages": "record_id long, file_name string, page_xml string",
    "page_revisions": (
        "revision_id long, id long, title string, timestamp string, text string, "
        "published_at timestamp"
    ),
    "history_updates": (
        "id long, title string, "
        "revision array<struct<id: long, timestamp: string, text: struct<_value: string>>>"
    ),
    "page_snapshots": (
        "id long, title string, revision_id long, token_clean array<string>, "
        "connected_pages array<string>, revision_date date, revision_year int"
    ),
    "link_snapshots": "id long, title string, connected_pages array<string>, revision_year int",
    "page_topics": "id long, topic string",
    "store_nodes": "page_id long, title string",
    "stop_words": "word string",
    "documents": "doc_id long, text string",
}

MAX_STOP_WORDS = 50_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) without schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def collect_stop_words(stop_words: DataFrame) -> list[str]:
    """Collect ``word`` as a sorted list. It is embedded in query plans, so its size is checked."""
    rows = stop_words.select("word").dropna().take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop list may hold at most {MAX_STOP_WORDS} words")
    return sorted(row.word for row in rows)


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))


def read_page_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_revisions")


def read_page_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_snapshots")
