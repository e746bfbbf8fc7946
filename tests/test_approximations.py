"""Approximate joins and sketches stay within their documented error bounds."""

import random

import numpy as np
import pytest

from linkstrata.operators.near_duplicates import (
    MISS_RATE,
    choose_lsh_bands,
    find_similar_pages,
)
from linkstrata.operators.nearest_pages import find_nearest_pages
from linkstrata.queries import similarity, text
from linkstrata.sources.tables import read_page_snapshots
from tests import brute_force
from tests.odd_wiki import snapshot_row, write_tables


def _find_pairs_within_distance(left, right, max_distance: float) -> dict[tuple, float]:
    left, right = (
        [row for row in graph.pages.values() if any(row.token_clean)]
        for graph in (left, right)
    )
    sets = np.minimum(
        brute_force.build_count_matrix([row.token_clean for row in left + right]), 1
    )
    a, b = sets[: len(left)], sets[len(left) :]
    intersection = a @ b.T
    union = a.sum(axis=1)[:, None] + b.sum(axis=1) - intersection
    distance = (union - intersection) / union
    return {
        (left[i].id, right[j].id): distance[i, j]
        for i, j in np.argwhere(distance < max_distance)
    }


def _assert_recall(rows: list, exact: dict, min_recall: float) -> dict:
    actual = {tuple(row[:-1]): row[-1] for row in rows}
    assert len(actual) == len(rows)
    assert actual.items() <= exact.items()
    assert all(pair in actual for pair, distance in exact.items() if distance == 0)
    assert sum(map(bool, actual.values())) >= min_recall * sum(
        map(bool, exact.values())
    )
    return actual


def test_similar_pages_within_each_year(spark, data_dir):
    exact = {
        (year, *pair): distance
        for year, graph in brute_force.graphs(data_dir).items()
        for pair, distance in _find_pairs_within_distance(graph, graph, 0.25).items()
    }
    actual = _assert_recall(
        similarity.similar_page_pairs(spark, data_dir).collect(), exact, 0.95
    )
    assert all((year, b, a) in actual for year, a, b in actual)


def test_tiling_preserves_similar_pairs(spark, odd_dir, request):
    baseline = set(similarity.similar_page_pairs(spark, odd_dir).collect())
    request.getfixturevalue("large_plans")
    assert sorted(similarity.similar_page_pairs(spark, odd_dir).collect()) == sorted(
        baseline
    )


def test_similar_pages_across_years(spark, data_dir):
    graphs = brute_force.graphs(data_dir)
    exact = _find_pairs_within_distance(graphs[2010], graphs[2018], 0.5)
    _assert_recall(
        similarity.similar_pages_across_years(spark, data_dir).collect(), exact, 0.9
    )


def test_splitting_skewed_buckets_preserves_pairs(spark, tmp_path):
    template = [f"t{i}" for i in range(12)]
    rows = [
        snapshot_row(
            i, f"Stub {i}", 2001, [*template, f"a{i}", f"b{i // 2}", f"c{i // 4}"]
        )
        for i in range(120)
    ]
    data_dir = write_tables(tmp_path, page_snapshots=rows)
    pages = read_page_snapshots(spark, data_dir)
    graph = brute_force.get_latest_graph(data_dir)
    split_pairs, unsplit_pairs = (
        set(find_similar_pages(pages, max_distance=0.25, crowded_at=n).collect())
        for n in (3, 1000)
    )
    assert split_pairs == unsplit_pairs
    _assert_recall(
        list(split_pairs), _find_pairs_within_distance(graph, graph, 0.25), 0.95
    )


@pytest.mark.parametrize("max_distance", [0.05, 0.25, 0.5, 0.9])
def test_lsh_bands_meet_target_miss_rate(max_distance):
    bands, rows_per_band = choose_lsh_bands(max_distance)
    assert (1 - (1 - max_distance) ** rows_per_band) ** bands <= MISS_RATE


def test_approx_nearest_pages_are_close_to_exact(spark, data_dir):
    pages = [
        row
        for row in brute_force.get_latest_graph(data_dir).pages.values()
        if any(row.token_clean)
    ]
    index = {row.id: i for i, row in enumerate(pages)}
    vectors = brute_force.build_unit_vectors([row.token_clean for row in pages])
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    rows = similarity.approx_nearest_pages(spark, data_dir).collect()
    for row in rows:
        assert (
            0
            < row.cosine_similarity
            == pytest.approx(cosines[index[row.id], index[row.neighbour_id]])
        )
    assert (
        sum(row.cosine_similarity for row in rows)
        >= 0.9 * np.sort(cosines)[:, -5:].sum()
    )
    matched_ids = {row.id for row in rows if row.cosine_similarity >= 0.9}
    assert len(matched_ids) >= 0.95 * (cosines.max(axis=1) >= 0.9).sum()


@pytest.mark.parametrize(("champions", "quality"), [(64, 0.95), (1, 0.0)])
def test_finds_near_duplicates_with_only_common_words(
    spark, tmp_path, champions, quality
):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [rng.choices(words, k=rng.randint(8, 40)) for _ in range(3000)]
    texts += [text + rng.choices(words, k=i % 2) for i, text in enumerate(texts)]
    rows = [
        snapshot_row(page, str(page), 2001, text) for page, text in enumerate(texts)
    ]
    pages = read_page_snapshots(spark, write_tables(tmp_path, page_snapshots=rows))
    actual = find_nearest_pages(pages, champions=champions, quality=quality).collect()
    vectors = brute_force.build_unit_vectors(texts).astype(np.float32)
    top_cosines = np.partition(vectors @ vectors.T, (-6, -2, -1))[:, -6:-1]
    matched_ids = {row.id for row in actual if row.cosine_similarity >= 0.9}
    assert matched_ids >= set(np.flatnonzero(top_cosines[:, -1] > 0.9001))
    assert (
        sum(row.cosine_similarity for row in actual)
        >= (quality - 0.05) * top_cosines.sum()
    )


def test_similarity_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    scores_by_year = {
        year: np.array(
            [
                score
                for edge in graph.edges
                if (score := graph.scores(*edge)[3]) is not None
            ]
        )
        for year, graph in brute_force.graphs(data_dir).items()
    }
    rows = similarity.approx_similarity_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * sum(len(scores) > 0 for scores in scores_by_year.values())
    for year, percent, count, quantile in rows:
        assert count == len(scores_by_year[year])
        assert (scores_by_year[year] < quantile - 1e-6).mean() <= (percent + 1) / 100
        assert (scores_by_year[year] <= quantile + 1e-6).mean() >= (percent - 1) / 100


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = sorted(text.approx_distinct_by_year(spark, data_dir).collect())
    all_terms, all_targets = set(), set()
    for row, (year, graph) in zip(
        rows, brute_force.graphs(data_dir).items(), strict=True
    ):
        terms = {term for page in graph.pages.values() for term in page.token_clean}
        targets = {
            link.lower()
            for page in graph.pages.values()
            for link in page.connected_pages
        }
        all_terms |= terms
        all_targets |= targets
        assert row[:2] == (year, len(graph.pages))
        assert row[2:] == pytest.approx(
            [len(terms), len(targets), len(all_terms), len(all_targets)], rel=0.05
        )
