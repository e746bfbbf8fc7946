"""Analyze link labels (anchor text) and unlinked mentions of page titles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrays_zip,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    inline,
    lower,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    transform,
    xxhash64,
)

from linkstrata.functions.markup import (
    extract_bracketed_texts,
    parse_link_label,
    parse_link_target,
)
from linkstrata.functions.text import content_words
from linkstrata.operators.history import filter_dated_revisions, latest_edits
from linkstrata.operators.links import PAGE_KEY, mentions
from linkstrata.operators.years import page_versions
from linkstrata.runtime.scratch import release_materialized, materialize
from linkstrata.runtime.skew import skew_join, repartition_if_small, tiled_join

PHRASE_KEY = ["phrase", "length", "revision_year"]


def build_label_dictionary(revisions: DataFrame) -> DataFrame:
    """Build ``(label, target_id, occurrences, linking_pages, share)`` from the latest page texts.

    Targets resolve case-insensitively to the lowest id with that title; redirects are not followed.
    Unresolved links and self-links are excluded. The shares for each label sum to 1.
    """
    edits = filter_dated_revisions(revisions).select(
        "id",
        "edit_time",
        "revision_id",
        lower("title").alias("name"),
        extract_bracketed_texts("text").alias("insides"),
    )
    pages = materialize(latest_edits(edits, ["id"]).select("id", "name", "insides"))
    link_body = col("inside")
    parsed_links = (
        pages.select("id", explode("insides").alias("inside"))
        .select(
            "id",
            parse_link_target(link_body).alias("name"),
            parse_link_label(link_body).alias("label"),
        )
        .filter(col("name") != "")
    )
    targets = pages.groupBy("name").agg(F.min("id").alias("target_id"))
    label_target_counts = materialize(
        skew_join(parsed_links, targets, ["name"], ["id"])
        .filter(col("id") != col("target_id"))
        .groupBy("label", "target_id")
        .agg(
            count("*").alias("occurrences"), count_distinct("id").alias("linking_pages")
        )
    )
    release_materialized(pages)
    label_totals = label_target_counts.groupBy("label").agg(
        F.sum("occurrences").alias("total")
    )
    return skew_join(
        label_target_counts, label_totals, ["label"], ["target_id"]
    ).select(
        *label_target_counts.columns, (col("occurrences") / col("total")).alias("share")
    )


def _prefix_hash(*words: Column | str) -> Column:
    """Hash the leading words of a phrase, skipping nulls."""
    return xxhash64(*words)


def _title_phrases(snapshots: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    titles = snapshots.select(
        *PAGE_KEY, "title", content_words("title", stop_words).alias("words")
    )
    return titles.select(
        "revision_year",
        col("id").alias("target_id"),
        col("title").alias("target_title"),
        array_join("words", " ").alias("phrase"),
        size("words").alias("length"),
        _prefix_hash(get("words", 0), get("words", 1)).alias("opening"),
    )


def _candidate_spans(texts: DataFrame, titles: DataFrame) -> DataFrame:
    """Find the ``spans`` in each text that match the prefix and length of a title from any year."""
    title_lengths = materialize(
        titles.groupBy("opening").agg(collect_set("length").alias("lengths"))
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = arrays_zip(col("words").alias("word"), next_words.alias("next"))
    prefix_hashes = array(
        _prefix_hash("pair.word"), _prefix_hash("pair.word", "pair.next")
    )
    text_prefixes = texts.select(
        "text", posexplode(bigrams).alias("offset", "pair")
    ).select("text", "offset", explode(prefix_hashes).alias("opening"))
    return (
        skew_join(
            text_prefixes, title_lengths, ["opening"], ["text", "offset"], exploded=True
        )
        .select("text", "offset", explode("lengths").alias("length"))
        .groupBy("text")
        .agg(collect_set(struct("offset", "length")).alias("spans"))
    )


def _count_phrases(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    def is_in_bounds(span: Column) -> Column:
        return span["offset"] + span["length"] <= size("words")

    def with_phrase(span: Column) -> Column:
        words = F.slice("words", span["offset"] + 1, span["length"])
        return span.withField("phrase", array_join(words, " "))

    return (
        texts.join(candidates, "text")
        .select(
            "text",
            "id",
            "years",
            inline(transform(F.filter("spans", is_in_bounds), with_phrase)),
        )
        .withColumn("revision_year", explode("years"))
        .groupBy("text", "id", *PHRASE_KEY)
        .agg(
            count("*").alias("mentions"), (F.min("offset") + 1).alias("first_position")
        )
        .drop("text")
    )


def find_unlinked_mentions(
    snapshots: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Return one row per year, page and other page whose title it mentions without a link.

    A title matches where its `content_words` appear consecutively in the page's non-empty clean
    tokens. ``mentions`` includes overlapping matches; ``first_position`` is a 1-based word index.

    Each text position is looked up by its one- and two-word prefixes, regardless of title length.
    Only positions that match a title prefix are expanded and compared in full. Page text that is
    unchanged across years is searched once.
    """
    titles = materialize(
        _title_phrases(repartition_if_small(snapshots, *PAGE_KEY), stop_words)
    ).filter("length > 0")
    pages = snapshots.withColumn("words", array_remove("token_clean", ""))
    texts = materialize(
        page_versions(pages, "words").withColumn("text", monotonically_increasing_id())
    )
    phrases = materialize(_count_phrases(texts, _candidate_spans(texts, titles)))
    release_materialized(texts)
    existing_links = mentions(snapshots).withColumnRenamed("src", "id")
    return (
        tiled_join(phrases, titles, PHRASE_KEY, ["id"], ["target_id"])
        .filter(col("id") != col("target_id"))
        .withColumn("name", lower("target_title"))
        .join(existing_links, [*PAGE_KEY, "name"], "anti")
        .select(
            "revision_year",
            "id",
            "target_id",
            "target_title",
            "mentions",
            "first_position",
        )
    )
