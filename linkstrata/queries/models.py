"""Queries that train and apply models on the page snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json

from linkstrata.learning import (
    embeddings,
    link_models,
    text_clusters,
    topic_classifier,
    topic_model,
)
from linkstrata.operators.links import resolve_links
from linkstrata.operators.years import latest_snapshot
from linkstrata.runtime.scratch import materialize, resolve_output_folder
from linkstrata.sources.reports import write_csv
from linkstrata.sources.tables import read_page_snapshots, read_table


def link_survival_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict survival of the latest links and write the learned similarity weights to CSV."""
    model, predictions = link_models.predict_link_survival(
        read_page_snapshots(spark, data_dir)
    )
    if model:
        coefficients = {"intercept": model.intercept, **model.weights}
        report = spark.range(1, numPartitions=1).select(
            *(lit(value).alias(name) for name, value in coefficients.items())
        )
        write_csv(report, resolve_output_folder(spark, "link_survival_model", output))
    return predictions


def new_link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict new links between two-hop neighbours and evaluate on the latest year."""
    return link_models.predict_new_links(read_page_snapshots(spark, data_dir))


def page_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled pages and predict a topic for every page."""
    labels = read_table(spark, data_dir, "page_topics")
    pages = materialize(
        topic_classifier.split_pages(read_page_snapshots(spark, data_dir), labels)
    )
    train_pages = pages.filter(col("split") == "train")
    predictions = topic_classifier.predict_topics(train_pages, pages.drop("topic"))
    return predictions.select("id", "split", "predicted_topic")


def page_text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pages in the latest snapshot into eight clusters by text content."""
    return text_clusters.cluster_pages(
        latest_snapshot(read_page_snapshots(spark, data_dir))
    )


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and compute each topic's share of the wiki per year."""
    return topic_model.compute_topic_trends(read_page_snapshots(spark, data_dir))


def page_graph_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly graph embeddings for each linked page and measure their drift."""
    vectors = embeddings.compute_graph_embeddings(
        resolve_links(read_page_snapshots(spark, data_dir))
    )
    return vectors.withColumn(
        "embedding", to_json(col("embedding").cast("array<decimal(7, 6)>"))
    )
