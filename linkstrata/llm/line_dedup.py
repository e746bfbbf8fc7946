"""Removing lines that many documents repeat, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from linkstrata.llm.frames import (
    salted_join,
    lower_ascii,
    row_key,
    store,
    text_or_empty,
    select_with_row_struct,
)
from linkstrata.runtime.scratch import release_materialized

PADDING = " \t\n\v\f\r"


def _split_lines(text: Column | str) -> Column:
    return split(text_or_empty(text), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One narrow row per line that is long enough, its key hashed to 128 bits in two halves."""
    lines = docs.select(
        row_key(), posexplode(_split_lines("text")).alias("position", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(PADDING)))
    keys = lines.filter(length("line") >= min_chars).withColumn(
        "key", lower_ascii(col("line"))
    )
    return keys.select(
        "row_key",
        "position",
        xxhash64(lit(1), "key").alias("high"),
        xxhash64(lit(2), "key").alias("low"),
    )


def _find_positions_to_drop(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """``(row_key, dropped)`` for the rows that lose a line."""
    lines = store(_hash_lines(docs, min_chars))
    repeated = (
        lines.select("high", "low", "row_key.doc_id")
        .distinct()
        .groupBy("high", "low")
        .agg(count("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    dropped = store(
        salted_join(lines, repeated, ["high", "low"], ["row_key", "position"])
        .filter(~col("row_key.doc_id").eqNullSafe(col("keeper")))
        .groupBy("row_key")
        .agg(collect_set("position").alias("dropped"))
    )
    release_materialized(lines)
    return dropped


def _rebuild_texts(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    dropped = _find_positions_to_drop(docs, min_chars, min_documents)
    rows = select_with_row_struct(docs, row_key()).join(dropped, "row_key", "left")
    rows = rows.withColumns(
        {
            "lines": _split_lines("row.text"),
            "dropped": coalesce("dropped", array().cast("array<int>")),
        }
    )
    kept = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return rows.select(
        "row",
        array_join(
            transform(kept, lambda position: get("lines", position)), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` for every row, with the repeated lines taken out.

    Texts are split at line feeds; a null or empty text is one empty line and comes back empty. A
    line's key is the line without ASCII white space at its ends and with A-Z lower-cased. A key of
    at least ``min_chars`` code points that at least ``min_documents`` distinct ids hold loses all
    its lines, except under the greatest of those ids. Rows that share an id count once and are each
    returned. A row without an id is not counted and is never the one that keeps a line.

    Only hashes and positions are counted and joined; each text is shuffled at most once.
    """
    return _rebuild_texts(
        docs.select("doc_id", "text"), min_chars, min_documents
    ).select("row.doc_id", "text", "n_lines", "n_dropped")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """All rows and columns, with ``text`` as `dedup_lines` leaves it; null stays null."""
    text = when(col("n_dropped") > 0, col("text")).otherwise(col("row.text"))
    rows = _rebuild_texts(docs, min_chars, min_documents)
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")
