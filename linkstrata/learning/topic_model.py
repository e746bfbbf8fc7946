"""Latent topics of the wiki and each topic's share of the text by year.

The model is probabilistic latent semantic analysis (Hofmann, 1999), fitted by tempered EM. Its
state is the expected topic counts for every term and text. Texts are partitioned into large blocks,
and each pass shuffles a term's counts once per block that contains it, keyed by a 64-bit term hash.
No terms or texts are dropped, and only one total per topic is collected to the driver.
"""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    first,
    inline,
    lag,
    lit,
    log,
    map_keys,
    map_values,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from linkstrata.functions.text import count_terms, digest
from linkstrata.graph.messages import iterate_with_checkpoints
from linkstrata.runtime.blocks import Blocks
from linkstrata.runtime.ordering import top_per_group
from linkstrata.runtime.ragged import flat, dictionary_encode
from linkstrata.runtime.scratch import materialize, materialize_measuring

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Initial tempering exponent for topic mixtures, so random initialisation does not lock in topics.
INITIAL_POWER = 0.5
TOPIC_NAME_TERMS = 8
PASSES_PER_WRITE = 6
# Per-key topic counts sent to a block. Keys are term hashes, or its text ids if sender is null.
MESSAGE_SCHEMA = "block int, sender int, keys array<long>, counts array<double>"


def _deduplicate_texts(snapshots: DataFrame) -> DataFrame:
    """Deduplicate token lists and count their pages per year; most are unchanged for years."""
    years = [year for (year,) in snapshots.select("revision_year").distinct().collect()]
    yearly_page_counts = (
        struct(
            lit(year).cast("int").alias("revision_year"),
            count_if(col("revision_year").eqNullSafe(year)).alias("pages"),
        )
        for year in years or [None]
    )
    return (
        snapshots.filter(exists("token_clean", lambda token: token != ""))
        .groupBy(digest(to_json("token_clean")))
        .agg(
            F.min("id").alias("page"),
            first("token_clean").alias("token_clean"),
            array(*yearly_page_counts).alias("uses"),
        )
        .select(
            monotonically_increasing_id().alias("text"),
            "page",
            count_terms(array_remove("token_clean", "")).alias("term_counts"),
            F.filter("uses", lambda usage: usage["pages"] > 0).alias("uses"),
        )
    )


def _build_message_table(rows: list[tuple]) -> pa.Table:
    blocks, senders, keys, counts = zip(*rows) if rows else [()] * 4
    counts = [matrix.ravel() for matrix in counts]
    return pa.table(
        {
            "block": pa.array(blocks, pa.int32()),
            "sender": pa.array(senders, pa.int32()),
            "keys": pa.array(keys, pa.list_(pa.int64())),
            "counts": pa.array(counts, pa.list_(pa.float64())),
        }
    )


def _split_term_and_text_messages(parcels: pa.Table) -> tuple[pa.Table, pa.Table]:
    sender = parcels["sender"]
    return parcels.filter(sender.is_valid()).sort_by("sender"), parcels.filter(
        sender.is_null()
    )


def _aggregate_term_counts(parcels: pa.Table, blocks: int, topics: int) -> pa.Table:
    """Send each block the smoothed sums for its terms, followed by this partition's totals."""
    owner_block = parcels["block"][0].as_py()
    term_messages, text_messages = _split_term_and_text_messages(parcels)
    replies = []
    if text_messages.num_rows:
        replies.append(
            (
                owner_block,
                None,
                flat(text_messages["keys"]),
                flat(text_messages["counts"]),
            )
        )
    if term_messages.num_rows:
        _, row_ids, term_ids = dictionary_encode(term_messages["keys"])
        by_topic = flat(term_messages["counts"]).reshape(-1, topics).T
        sums = (
            np.column_stack([np.bincount(term_ids, counts) for counts in by_topic]) + 1
        )
        topic_totals = sums.sum(axis=0)
        splits = np.searchsorted(
            term_messages["sender"].to_numpy()[row_ids], np.arange(1, blocks)
        )
        for block, block_terms in enumerate(np.split(term_ids, splits)):
            replies.append(
                (block, owner_block, None, np.vstack([sums[block_terms], topic_totals]))
            )
    return _build_message_table(replies)


def _run_em_pass(
    texts: pa.Table, parcels: pa.Table, blocks: int, topics: int, power: float
) -> pa.Table:
    """Run one EM pass on a block, summing the postings' expected topic counts by term and text."""
    if not texts.num_rows:
        return _build_message_table([])
    block = texts["block"][0].as_py()
    texts = texts.sort_by("text")
    vocabulary, row_ids, term_ids = dictionary_encode(texts["terms"])
    keys = vocabulary.to_numpy()
    owners = keys % blocks
    term_messages, text_messages = _split_term_and_text_messages(parcels)
    replies = [
        counts.values.to_numpy().reshape(-1, topics)
        for counts in term_messages["counts"]
    ]
    weights = np.empty((topics, len(keys)))
    weights[:, np.argsort(owners, kind="stable")] = np.vstack(
        [sums[:-1] for sums in replies]
    ).T
    weights /= np.sum([sums[-1] for sums in replies], axis=0)[:, None]
    text_topic_counts = flat(text_messages["counts"]).reshape(-1, topics).T.copy()
    mixtures = (text_topic_counts / text_topic_counts.sum(axis=0)) ** power + 1e-6

    def score_topic(topic: int) -> np.ndarray:
        return weights[topic][term_ids] * mixtures[topic][row_ids]

    scale = flat(texts["counts"]) / sum(map(score_topic, range(topics)))
    by_term = np.empty((len(keys), topics))
    by_text = np.empty((texts.num_rows, topics))
    for topic in range(topics):
        expected = scale * score_topic(topic)
        by_term[:, topic], by_text[:, topic] = np.bincount(
            term_ids, expected
        ), np.bincount(row_ids, expected)
    outgoing = [
        (owner, block, keys[owners == owner], by_term[owners == owner])
        for owner in np.unique(owners)
    ]
    return _build_message_table(
        [*outgoing, (block, None, texts["text"].to_numpy(), by_text)]
    )


def _pack_messages(df: DataFrame) -> DataFrame:
    """Group ``(block, sender, key, counts)`` rows into one message per block and sender."""
    entries = sort_array(
        collect_list(struct("key", col("counts").cast("array<double>")))
    )
    return (
        df.groupBy("block", "sender")
        .agg(
            entries.cast("array<struct<key: long, counts: array<double>>>").alias(
                "entries"
            )
        )
        .selectExpr(
            "block",
            "sender",
            "entries.key AS keys",
            "flatten(entries.counts) AS counts",
        )
    )


def _unpack_messages(parcels: DataFrame, topics: int) -> DataFrame:
    """Explode each message into one ``(key, counts)`` row per key."""
    counts_sql = ", ".join(f"counts[i * {topics} + {topic}]" for topic in range(topics))
    entries_sql = f"transform(keys, (key, i) -> struct(key, array({counts_sql})))"
    return parcels.select(inline(expr(entries_sql))).toDF("key", "counts")


def _fit_topic_model(
    texts: DataFrame, num_postings: int, topics: int, passes: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit the model and return add-one smoothed ``(term, weights)`` and ``(text, mixture)``."""
    topic_ids, counts = range(topics), col("counts")
    hashes = transform(map_keys("term_counts"), lambda term: xxhash64(term)).alias(
        "terms"
    )
    hashed_texts = texts.select(
        "text", "page", hashes, map_values("term_counts").alias("counts")
    )
    # Partition by page, since the texts of one page have most of their terms in common.
    blocks = Blocks(hashed_texts, "page", num_postings)
    dimensions = {"blocks": blocks.count, "topics": topics}
    powers = (
        min(1.0, INITIAL_POWER + 0.7 * iteration / passes)
        for iteration in range(passes)
    )

    def draw_initial_count(topic: int) -> Column:
        draw = pmod(xxhash64("term", lit(f"topic_{topic}"), lit(seed)), lit(1000)) + 1
        return col("term_count") * -log(draw / 1001) / topics

    def run_iteration(parcels: DataFrame) -> DataFrame:
        sums = parcels.groupBy("block").applyInArrow(
            lambda group: _aggregate_term_counts(group, **dimensions), MESSAGE_SCHEMA
        )
        return blocks.meet(
            sums,
            partial(_run_em_pass, **dimensions, power=next(powers)),
            MESSAGE_SCHEMA,
        )

    terms = materialize(
        texts.select(blocks.block, explode("term_counts").alias("term", "term_count"))
        .groupBy("term", "block")
        .agg(F.sum("term_count").alias("term_count"))
    ).withColumn("key", xxhash64("term"))
    owner_block = pmod("key", lit(blocks.count)).cast("int")
    term_state = terms.select(
        owner_block, "block", "key", array(*map(draw_initial_count, topic_ids))
    )
    text_state = texts.select(blocks.block, lit(None), "text", lit([1.0] * topics))
    initial_state = _pack_messages(
        term_state.union(text_state).toDF("block", "sender", "key", "counts")
    )
    with blocks:
        fitted = iterate_with_checkpoints(
            initial_state, run_iteration, passes, PASSES_PER_WRITE
        )

    smoothed, totals = materialize_measuring(
        _unpack_messages(fitted.filter("sender IS NOT NULL"), topics)
        .groupBy("key")
        .agg(array(*(F.sum(counts[k]) + 1 for k in topic_ids)).alias("counts")),
        array(*(coalesce(F.sum(counts[k]), lit(1.0)) for k in topic_ids)),
    )
    weights = array(
        *(counts[k] / total for k, total in enumerate(totals or [1.0] * topics))
    )
    by_term = terms.select("key", "term").distinct().join(smoothed, "key")
    mixture = array(*(counts[k] / sum(counts[j] for j in topic_ids) for k in topic_ids))
    by_text = _unpack_messages(fitted.filter("sender IS NULL"), topics)
    return (
        by_term.select("term", weights.alias("weights")),
        materialize(by_text.select(col("key").alias("text"), mixture.alias("mixture"))),
    )


def _build_topic_names(term_weights: DataFrame) -> DataFrame:
    """Label each topic with its most distinctive terms rather than terms common to all topics."""
    mean = aggregate("weights", lit(0.0), lambda acc, x: acc + x) / size("weights")
    terms = term_weights.select(
        "term", mean.alias("mean"), posexplode("weights").alias("topic_id", "weight")
    )
    term_score = col("weight") * log(col("weight") / col("mean"))
    ranked_terms = sort_array(collect_list(struct("position", "term")))["term"]
    return (
        top_per_group(
            terms, ["topic_id"], [term_score.desc(), "term"], TOPIC_NAME_TERMS
        )
        .groupBy("topic_id")
        .agg(array_join(ranked_terms, " ").alias("top_terms"))
    )


def compute_topic_trends(
    snapshots: DataFrame, topics: int = 8, passes: int = 24, seed: int = 0
) -> DataFrame:
    """Fit one model on all terms and texts across all years and return yearly metrics per topic.

    ``share`` is the topic's mean weight over the year's pages that contain at least one term,
    ``share_change`` is the change from the previous snapshot, and ``leading_pages`` is the number
    of pages where it is the dominant topic.
    """
    texts, num_postings = materialize_measuring(
        _deduplicate_texts(snapshots), F.sum(size("term_counts"))
    )
    term_weights, mixtures = _fit_topic_model(texts, num_postings, topics, passes, seed)
    previous_share = lag("share").over(
        Window.partitionBy("topic_id").orderBy("revision_year")
    )
    is_dominant = col("topic_id") == array_position("mixture", array_max("mixture")) - 1
    return (
        texts.join(mixtures, "text")
        .select("mixture", inline("uses"))
        .select("*", posexplode("mixture").alias("topic_id", "weight"))
        .groupBy("revision_year", "topic_id")
        .agg(
            (F.sum(col("weight") * col("pages")) / F.sum("pages")).alias("share"),
            F.sum(when(is_dominant, col("pages")).otherwise(0)).alias("leading_pages"),
        )
        .join(broadcast(_build_topic_names(term_weights)), "topic_id")
        .select(
            "revision_year",
            "topic_id",
            "top_terms",
            "share",
            (col("share") - previous_share).alias("share_change"),
            "leading_pages",
        )
    )
