"""Multinomial naive Bayes over page terms.

The model is a DataFrame of ``(term, topic)`` weights that is joined to the pages, so neither the
vocabulary nor the model has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, log1p, when

from linkstrata.operators.terms import postings
from linkstrata.runtime.ordering import first_per_group
from linkstrata.runtime.scratch import materialize
from linkstrata.runtime.skew import skew_join

# Weights are summed as integer multiples of this unit, so results do not depend on summation order.
EVIDENCE_UNIT = 1e-6


def split_pages(
    snapshots: DataFrame, labels: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Return each page's latest tokens, ``topic`` and ``split``.

    About one in ``num_folds`` labelled pages is held out for testing.
    """
    latest_pages = first_per_group(
        snapshots.select("id", "revision_year", "token_clean"),
        ["id"],
        desc("revision_year"),
    )
    split = (
        when(col("topic").isNull(), "unlabelled")
        .when(col("id") % num_folds == 0, "test")
        .otherwise("train")
    )
    return latest_pages.join(labels, "id", "left").select(
        "id", "token_clean", "topic", split.alias("split")
    )


def predict_topics(
    training_pages: DataFrame, pages: DataFrame, smoothing: float = 0.5
) -> DataFrame:
    """Train on the ``topic`` labels of ``training_pages`` and add ``predicted_topic`` to ``pages``.

    Each topic's term distribution is interpolated with the corpus distribution, which has weight
    ``smoothing`` (Jelinek-Mercer smoothing). A term unseen in a topic then adds nothing to its
    score, so only pairs seen in training are stored. Pages with no known terms fall back to the
    most frequent topic.
    """
    majority_class = (
        training_pages.groupBy("topic").count().orderBy(desc("count"), "topic").first()
    )
    topic_term_counts = materialize(
        postings(training_pages, "topic")
        .groupBy("topic", "term")
        .agg(count("*").alias("uses"))
    )
    total_count = topic_term_counts.agg(F.sum("uses")).first()[0] or 1
    topic_totals = topic_term_counts.groupBy("topic").agg(
        F.sum("uses").alias("topic_uses")
    )
    term_totals = topic_term_counts.groupBy("term").agg(
        F.sum("uses").alias("term_uses")
    )
    lift = (col("uses") / col("topic_uses")) / (col("term_uses") / total_count)
    log_weight = (log1p((1 - smoothing) / smoothing * lift) / EVIDENCE_UNIT).cast(
        "long"
    )
    term_weights = (
        skew_join(topic_term_counts, topic_totals, ["topic"], ["term"])
        .join(term_totals, "term")
        .select(
            "term", col("topic").alias("predicted_topic"), log_weight.alias("evidence")
        )
    )
    scores = (
        skew_join(postings(pages, "id"), term_weights, ["term"], ["id"], exploded=True)
        .groupBy("id", "predicted_topic")
        .agg(F.sum("evidence").alias("evidence"))
    )
    predictions = first_per_group(
        scores, ["id"], desc("evidence"), "predicted_topic"
    ).drop("evidence")
    fallback = lit(majority_class.topic if majority_class else None)
    return pages.join(predictions, "id", "left").withColumn(
        "predicted_topic", coalesce("predicted_topic", fallback)
    )
