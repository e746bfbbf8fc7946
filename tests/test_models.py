"""Validate the fitted models against exact solutions, held-out labels and synthetic data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from linkstrata.learning.link_models import predict_new_links
from linkstrata.queries import models
from linkstrata.sources.tables import read_page_snapshots
from tests import brute_force
from tests.compare import assert_same_rows
from tests.odd_wiki import snapshot_row, write_tables


def _fit_newton(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    penalty = np.diag([0, 2e-4, 2e-4, 2e-4])
    weights = np.zeros(4)
    for _ in range(30):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (predicted - labels) / len(labels) + penalty @ weights
        hessian = (features.T * (predicted * (1 - predicted))) @ features / len(
            labels
        ) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def test_survival_model_matches_regularised_optimum(spark, data_dir, tmp_path):
    def extract_features(graph):
        scored = {link: graph.scores(*link) for link in set(graph.edges)}
        return {
            link: (1, *scores[:3])
            for link, scores in scored.items()
            if scores[3] is not None
        }

    yearly_graphs = list(brute_force.graphs(data_dir).values())
    examples = [
        (features, dst in next_graph.targets.get(src, ()))
        for current_graph, next_graph in zip(yearly_graphs, yearly_graphs[1:])
        for (src, dst), features in extract_features(current_graph).items()
    ]
    weights = _fit_newton(*(np.array(column, dtype=float) for column in zip(*examples)))
    expected = [
        (*link, float(1 / (1 + np.exp(-weights @ features))))
        for link, features in extract_features(yearly_graphs[-1]).items()
    ]
    assert_same_rows(
        models.link_survival_model(spark, data_dir, f"{tmp_path}/model"), expected, 1e-6
    )
    assert_same_rows(
        spark.read.csv(f"{tmp_path}/model", header=True, inferSchema=True),
        [weights.tolist()],
        1e-4,
    )


def test_new_links_are_predicted_better_than_chance(spark, data_dir):
    *_, test_graph, latest_graph = brute_force.graphs(data_dir).values()
    path_counts = Counter(
        (src, dst)
        for src, targets in test_graph.targets.items()
        for via in targets
        for dst in test_graph.targets[via] - targets - {src}
    )
    result = models.new_link_prediction(spark, data_dir).toArrow()
    expected = [
        (src, dst, n, dst in latest_graph.targets.get(src, ()))
        for (src, dst), n in path_counts.items()
    ]
    assert_same_rows(result.drop_columns("score"), expected)
    pdf = result.to_pandas()
    assert pdf.score.between(0, 1).all()
    if (positives := pdf.became_link.sum()) >= 20 and len(pdf) > 2000:
        u_statistic = (
            pdf.score.rank()[pdf.became_link].sum() - positives * (positives + 1) / 2
        )
        assert u_statistic / positives / (len(pdf) - positives) >= 0.62


def test_topic_classifier_accuracy_on_held_out_pages(spark, supplied_dir):
    topics = {
        row.id: row.topic for row in brute_force.read(supplied_dir, "page_topics")
    }
    rows = models.page_topic_classifier(spark, supplied_dir).collect()
    assert sorted(row.id for row in rows) == sorted(
        {p for g in brute_force.graphs(supplied_dir).values() for p in g.pages}
    )
    is_correct = [
        row.predicted_topic == topics[row.id] for row in rows if row.split == "test"
    ]
    assert np.mean(is_correct) >= (0.75 if len(is_correct) >= 200 else 0.5)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    pages = {
        1: ["cat"],
        2: ["cat", "fur"],
        3: ["car"],
        5: ["car"],
        7: [],
        8: ["unseen"],
    }
    data_dir = write_tables(
        tmp_path,
        page_snapshots=[
            snapshot_row(page, str(page), 2001, tokens)
            for page, tokens in pages.items()
        ],
        page_topics=[
            (1, "pets"),
            (2, "pets"),
            (3, "cars"),
            (5, "secret"),
            (7, None),
            (99, "other"),
        ],
    )
    expected = [
        (1, "train", "pets"),
        (2, "train", "pets"),
        (3, "train", "cars"),
        (5, "test", "cars"),
    ]
    expected += [(7, "unlabelled", "pets"), (8, "unlabelled", "pets")]
    assert_same_rows(models.page_topic_classifier(spark, data_dir), expected)


def test_text_clusters_are_stable(spark, data_dir):
    pages = brute_force.get_latest_graph(data_dir).pages
    rows = sorted(models.page_text_clusters(spark, data_dir).collect())
    assert [row.id for row in rows] == sorted(
        page for page in pages if any(pages[page].token_clean)
    )
    vectors = brute_force.build_unit_vectors(
        [[term for term in pages[row.id].token_clean if term] for row in rows]
    )
    ids, clusters, sizes, actual_distances = map(np.array, zip(*rows))
    assert len(set(clusters)) == 8
    min_distances = np.full(len(rows), np.inf)
    for cluster in set(clusters):
        in_cluster = clusters == cluster
        distances = np.linalg.norm(vectors - vectors[in_cluster].mean(axis=0), axis=1)
        assert ids[in_cluster].min() == cluster and set(sizes[in_cluster]) == {
            in_cluster.sum()
        }
        assert actual_distances[in_cluster] == pytest.approx(
            distances[in_cluster], abs=1e-6
        )
        min_distances = np.minimum(min_distances, distances)
    assert (actual_distances <= min_distances + 1e-6).mean() >= 0.9


def test_proportional_term_counts_normalise_to_same_vector(spark, tmp_path):
    texts = [["a", "b"], ["b", "a", "a", "b", ""], ["c"], [""]]
    data_dir = write_tables(
        tmp_path,
        page_snapshots=[snapshot_row(i, str(i), 2001, t) for i, t in enumerate(texts)],
    )
    assert_same_rows(
        models.page_text_clusters(spark, data_dir),
        [(0, 0, 2, 0.0), (1, 0, 2, 0.0), (2, 2, 1, 0.0)],
    )


def test_topic_trends_detect_synthetic_shift(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        snapshot_row(
            i,
            str(i),
            year,
            [
                f"{'sea' if i < num_sea_pages else 'sky'}{rng.randrange(12)}"
                for _ in range(40)
            ],
        )
        for year, num_sea_pages in ((2001, 10), (2004, 40))
        for i in range(50)
    ]
    rows += [snapshot_row(50, "Blank", 2004, [""]), snapshot_row(51, "Empty", 2004)]
    trends = pd.DataFrame(
        row.asDict()
        for row in models.topic_trends(
            spark, write_tables(tmp_path, page_snapshots=rows)
        ).collect()
    )
    by_year = trends.groupby("revision_year")
    assert by_year.share.sum().tolist() == pytest.approx([1, 1])
    assert by_year.leading_pages.sum().tolist() == [50, 50]
    sea_share = (
        trends[trends.top_terms.str.startswith("sea")]
        .groupby("revision_year")
        .share.sum()
    )
    assert sea_share.tolist() == pytest.approx([0.2, 0.8], abs=0.05)


def test_topic_trends_detect_rare_term_topic(spark, tmp_path):
    common = [
        [f"common{term}" for term in range(page % 3, 9000, 3)] for page in range(15)
    ]
    rare = [
        [f"rare{term}" for term in range(30)] * 100 + [f"own{page}"]
        for page in range(3)
    ]
    rows = [
        snapshot_row(page, str(page), 2001, tokens)
        for page, tokens in enumerate(common + rare)
    ]
    trends = models.topic_trends(
        spark, write_tables(tmp_path, page_snapshots=rows)
    ).collect()
    rare_topics = [row for row in trends if row.top_terms.startswith("rare")]
    assert sum(row.share for row in rare_topics) == pytest.approx(3 / 18, abs=0.01)
    assert sum(row.leading_pages for row in trends) == 18


def test_latest_year_does_not_leak_into_link_scores(spark, odd_dir):
    snapshots_df = read_page_snapshots(spark, odd_dir)
    is_latest_year = col("revision_year") == 2018
    replacements = {
        "connected_pages": ["Page 1", "Page 2"],
        "token_clean": ["w1"],
        "revision_id": -1,
    }
    perturbed_df = snapshots_df.withColumns(
        {
            name: when(is_latest_year, lit(value)).otherwise(col(name))
            for name, value in replacements.items()
        }
    )
    baseline, actual = (
        predict_new_links(df).toArrow() for df in (snapshots_df, perturbed_df)
    )
    assert_same_rows(
        baseline.drop_columns("became_link"), actual.drop_columns("became_link"), 1e-6
    )
    assert sum(baseline["became_link"].to_pylist()) != sum(
        actual["became_link"].to_pylist()
    )


def test_embedding_shift_detects_community_change(spark, tmp_path):
    rows = []
    for year in (2001, 2003):
        for page in range(20):
            community = 1 if (page, year) == (0, 2003) else page // 10
            rows.append(
                snapshot_row(
                    page,
                    str(page),
                    year,
                    links=[str(10 * community + i) for i in range(1, 10)],
                )
            )
    rows.append(snapshot_row(20, "Isolated", 2003))
    shifts = defaultdict(dict)
    data_dir = write_tables(tmp_path, page_snapshots=rows)
    for row in models.page_graph_embeddings(spark, data_dir).collect():
        shifts[row.revision_year][row.id] = row.shift
    assert shifts[2001] == dict.fromkeys(range(20))
    assert shifts[2003].pop(0) > 0.5 > 5 * max(shifts[2003].values())
