"""Compare the iterative graph algorithms with pure Python reference implementations."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import explode, lit

from linkstrata.graph.communities import detect_community_events, detect_communities
from linkstrata.graph.paths import betweenness
from linkstrata.queries import graph as queries
from tests import brute_force
from tests.brute_force import bfs_distances, graphs
from tests.compare import assert_same_rows
from tests.odd_wiki import snapshot_row, write_tables

RANK_TOLERANCE = 2e-3


def test_top_ranked_pages(spark, supplied_dir):
    rows = sorted(
        queries.top_ranked_pages(spark, supplied_dir).collect(),
        key=lambda row: row.position,
    )
    for year, ranks in brute_force.yearly_ranks(graphs(supplied_dir)).items():
        year_rows = [row for row in rows if row.revision_year == year]
        top_ranks = sorted(
            (ranks[page] for page in graphs(supplied_dir)[year].pages), reverse=True
        )[:100]
        assert [row.position for row in year_rows] == list(range(1, len(top_ranks) + 1))
        assert [row.rank for row in year_rows] == pytest.approx(
            top_ranks, rel=RANK_TOLERANCE
        )
        assert [row.rank for row in year_rows] == pytest.approx(
            [ranks[row.id] for row in year_rows], rel=RANK_TOLERANCE
        )


def test_rank_trajectories(spark, odd_dir):
    trajectories = defaultdict(list)
    for year, ranks in brute_force.yearly_ranks(graphs(odd_dir)).items():
        for page, row in graphs(odd_dir)[year].pages.items():
            trajectories[page].append((year, ranks[page], row.title))
    expected = []
    for page, trajectory in trajectories.items():
        years, ranks, titles = zip(*trajectory)
        expected.append(
            (
                page,
                titles[-1],
                len(trajectory),
                years[0],
                years[-1],
                ranks[0],
                ranks[-1],
                max(ranks),
                ranks[-1] / ranks[0],
            )
        )
    assert_same_rows(
        queries.rank_trajectories(spark, odd_dir), expected, RANK_TOLERANCE
    )


def test_weighted_pagerank(spark, data_dir):
    expected = [
        (page, year, rank)
        for year, graph in graphs(data_dir).items()
        for page, rank in graph.ranks(graph.pages, weighted=True).items()
    ]
    assert_same_rows(
        queries.weighted_pagerank(spark, data_dir), expected, RANK_TOLERANCE
    )


def test_topic_pagerank(spark, data_dir):
    graph = brute_force.get_latest_graph(data_dir)
    seeds_by_topic = defaultdict(set)
    expected = []
    for label in brute_force.read(data_dir, "page_topics"):
        if label.topic is not None and label.id in graph.pages:
            seeds_by_topic[label.topic].add(label.id)
    for topic, seeds in seeds_by_topic.items():
        scores = dict.fromkeys(seeds, 1 / len(seeds))
        for _ in range(30):
            previous_scores, scores = scores, Counter(
                dict.fromkeys(seeds, 0.15 / len(seeds))
            )
            for page, score in previous_scores.items():
                for target in graph.targets[page]:
                    scores[target] += 0.85 * score / len(graph.targets[page])
        expected += [
            (topic, page, score, page in seeds) for page, score in scores.items()
        ]
    assert_same_rows(queries.topic_pagerank(spark, data_dir), expected, 1e-12)


def test_hits_scores(spark, data_dir):
    def normalise(scores):
        total = sum(scores.values()) or 1
        return {page: score / total for page, score in scores.items()}

    expected = []
    for year, graph in graphs(data_dir).items():
        hub = dict.fromkeys(graph.pages, 1.0)
        for _ in range(20):
            authority = normalise(
                {
                    page: sum(map(hub.get, sources))
                    for page, sources in graph.citers.items()
                }
            )
            hub = normalise(
                {
                    page: sum(map(authority.get, targets))
                    for page, targets in graph.targets.items()
                }
            )
        expected += [(page, year, hub[page], authority[page]) for page in graph.pages]
    assert_same_rows(queries.hubs_and_authorities(spark, data_dir), expected, 1e-12)


def _group_into_components(pages, find_component) -> list[set]:
    """Return all components by descending size, breaking ties by lowest page ID."""
    components, visited = [], set()
    for page in pages:
        if page not in visited:
            components.append(set(find_component(page)))
            visited |= components[-1]
    return sorted(components, key=lambda component: (-len(component), min(component)))


def _weakly_connected_components(graph) -> list[set]:
    return _group_into_components(
        graph.pages, lambda page: bfs_distances([page], graph.neighbours)
    )


def _strongly_connected_components(graph) -> list[set]:
    return _group_into_components(
        graph.pages,
        lambda page: bfs_distances([page], graph.targets).keys()
        & bfs_distances([page], graph.citers),
    )


def test_weak_components(spark, data_dir):
    expected = [
        (page, year, min(component), len(component), size_rank == 0)
        for year, graph in graphs(data_dir).items()
        for size_rank, component in enumerate(_weakly_connected_components(graph))
        for page in component
    ]
    assert_same_rows(queries.weak_components(spark, data_dir), expected)


def test_strong_components(spark, data_dir):
    expected = []
    for year, graph in graphs(data_dir).items():
        sccs = _strongly_connected_components(graph)
        regions = (
            dict.fromkeys(bfs_distances(sccs[0], graph.citers), "upstream")
            | dict.fromkeys(bfs_distances(sccs[0], graph.targets), "downstream")
            | dict.fromkeys(sccs[0], "core")
        )
        for scc in sccs:
            expected += [
                (page, year, min(scc), len(scc), regions.get(page, "other"))
                for page in scc
            ]
    assert_same_rows(queries.strong_components(spark, data_dir), expected)


def test_distance_to_page(spark, data_dir):
    expected = []
    for year, graph in graphs(data_dir).items():
        hops = bfs_distances(
            [row.id for row in graph.pages.values() if row.title.lower() == "velmora"],
            graph.citers,
        )
        for page, targets in graph.targets.items():
            next_hops = [
                target
                for target in targets
                if hops.get(page) and hops.get(target) == hops[page] - 1
            ]
            expected.append((page, year, hops.get(page), min(next_hops, default=None)))
    assert_same_rows(queries.distance_to_page(spark, data_dir), expected)


def test_core_numbers(spark, data_dir):
    expected = []
    for year, graph in graphs(data_dir).items():
        remaining, k = set(graph.pages), 0
        while remaining:
            pruned = {
                page
                for page in remaining
                if len(graph.neighbours[page] & remaining) <= k
            }
            expected += [
                (page, year, len(graph.neighbours[page]), k) for page in pruned
            ]
            remaining -= pruned
            k += not pruned
    assert_same_rows(queries.core_numbers(spark, data_dir), expected)


def test_approx_reach_is_within_ten_percent(spark, data_dir):
    rows = {
        (row.revision_year, row.hops): row
        for row in queries.approx_reach_by_year(spark, data_dir).collect()
    }
    assert len(rows) == 6 * len(graphs(data_dir))
    for year, graph in graphs(data_dir).items():
        path_length_counts = Counter(
            length
            for page in graph.pages
            for length in bfs_distances([page], graph.targets).values()
        )
        for hops in range(1, 7):
            assert rows[year, hops].pages == len(graph.pages)
            assert rows[year, hops].reachable_pairs == pytest.approx(
                sum(path_length_counts[n] for n in range(hops + 1)), rel=0.1
            )


def test_approx_betweenness_is_close_to_exact(spark, data_dir):
    graph = brute_force.get_latest_graph(data_dir)
    exact = dict.fromkeys(graph.pages, 0.0)
    num_pages = len(graph.pages)
    for source in graph.pages:
        hops, sigma, delta = (
            bfs_distances([source], graph.targets),
            Counter({source: 1}),
            Counter(),
        )
        shortest_path_edges = [
            (page, target)
            for page in hops
            for target in graph.targets[page]
            if hops[target] == hops[page] + 1
        ]
        for (
            page,
            target,
        ) in shortest_path_edges:  # Brandes' algorithm: count shortest paths
            sigma[target] += sigma[page]
        for page, target in reversed(shortest_path_edges):  # Accumulate dependencies
            delta[page] += sigma[page] / sigma[target] * (1 + delta[target])
        for page in delta.keys() - {source}:
            exact[page] += delta[page] / (num_pages - 1) / (num_pages - 2)
    estimated = {
        row.id: row.betweenness
        for row in queries.approx_bridge_pages(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.03 if num_pages > 500 else 1e-9)
    assert sum(estimated.values()) == pytest.approx(sum(exact.values()), rel=0.15)


def test_communities_are_consistent_and_meet_modularity_threshold(spark, data_dir):
    rows = queries.link_communities(spark, data_dir).collect()
    for year, graph in graphs(data_dir).items():
        year_rows = [row for row in rows if row.revision_year == year]
        assert sorted(row.id for row in year_rows) == sorted(graph.pages)
        members, volumes = defaultdict(set), Counter()
        for row in year_rows:
            members[row.community_id].add(row.id)
            volumes[row.community_id] += row.degree
        for row in year_rows:
            pages, neighbours = members[row.community_id], graph.neighbours[row.id]
            assert row[2:] == (
                len(neighbours),
                min(pages),
                len(pages),
                len(neighbours & pages),
            )
        components = _weakly_connected_components(graph)
        assert all(
            any(pages <= wcc for wcc in components) for pages in members.values()
        )
        if (total := volumes.total()) >= 2000:
            coverage = sum(row.inner_degree for row in year_rows) / total
            assert (
                coverage - sum((volume / total) ** 2 for volume in volumes.values())
                >= 0.3
            )


def test_community_events(spark):
    communities_by_year = {
        2001: [
            range(0, 4),
            range(4, 8),
            range(10, 18),
            range(20, 23),
            range(30, 34),
            range(50, 52),
        ],
        2003: [
            range(0, 8),
            range(10, 13),
            range(13, 18),
            range(30, 35),
            range(40, 43),
            range(20, 22),
        ],
    }
    memberships_df = spark.createDataFrame(
        [
            (page, year, community[0], len(community))
            for year in communities_by_year
            for community in communities_by_year[year]
            for page in community
        ],
        "id long, revision_year int, community_id long, community_size long",
    )
    expected = [
        (2001, 0, 4, "birth", None, "merge", 0),
        (2001, 4, 4, "birth", None, "merge", 0),
        (2001, 10, 8, "birth", None, "split", 13),
        (2001, 20, 3, "birth", None, "continuation", 20),
        (2001, 50, 2, "birth", None, "end", None),
        (2003, 20, 2, "continuation", 20, "open", None),
        (2001, 30, 4, "birth", None, "continuation", 30),
        (2003, 0, 8, "merge", 0, "open", None),
        (2003, 10, 3, "split", 10, "open", None),
        (2003, 13, 5, "split", 10, "open", None),
        (2003, 30, 5, "continuation", 30, "open", None),
        (2003, 40, 3, "birth", None, "open", None),
    ]
    assert_same_rows(detect_community_events(memberships_df), expected)


def test_communities_are_independent_across_years(spark):
    def build_graph(year: int, num_pages: int):
        pages_df = spark.range(num_pages).withColumn("revision_year", lit(year))
        exploded_df = pages_df.withColumn("step", explode(lit([1, 2, 3])))
        dst_expr = f"(id + 1 + pmod(xxhash64(id, step), 9)) % {num_pages}"
        return pages_df, exploded_df.selectExpr(
            "id AS src", f"{dst_expr} AS dst", "revision_year"
        )

    small_graph = build_graph(2001, 60)
    large_graph = build_graph(2002, 8000)
    single_year_rows = detect_communities(*small_graph).collect()
    multi_year_df = detect_communities(
        *(a.union(b) for a, b in zip(small_graph, large_graph))
    )
    assert_same_rows(multi_year_df.filter("revision_year = 2001"), single_year_rows)
    assert 1 < len({row.community_id for row in single_year_rows}) < 10


def test_community_evolution_detects_synthetic_events(spark, tmp_path):
    cliques = {
        2001: [range(0, 5), range(5, 10), range(20, 26), range(30, 32)],
        2002: [range(0, 10), range(20, 26), range(40, 44)],
    }
    rows = [
        snapshot_row(page, str(page), year, links=map(str, clique))
        for year in cliques
        for clique in cliques[year]
        for page in clique
    ]
    expected = [
        (2001, 0, 5, "birth", None, "merge", 0),
        (2001, 5, 5, "birth", None, "merge", 0),
        (2001, 20, 6, "birth", None, "continuation", 20),
        (2001, 30, 2, "birth", None, "end", None),
        (2002, 0, 10, "merge", 0, "open", None),
        (2002, 20, 6, "continuation", 20, "open", None),
        (2002, 40, 4, "birth", None, "open", None),
    ]
    assert_same_rows(
        queries.community_evolution(spark, write_tables(tmp_path, page_snapshots=rows)),
        expected,
    )


@pytest.mark.parametrize(
    ("first_id", "origins"), [(1000, 512), (50_000, 512), (900_000, 2)]
)
def test_betweenness_accounts_for_rare_high_impact_sources(spark, first_id, origins):
    """Of 20,000 pages, 12 link to a hub with 500 outlinks and the rest link to a sink node."""
    hub_id, sink_id = 500, 501
    sources_df = spark.range(first_id, first_id + 20_000)
    links_df = sources_df.selectExpr(
        "id AS src", f"if(id < {first_id + 12}, {hub_id}L, {sink_id}L) AS dst"
    )
    links_df = links_df.union(spark.range(500).selectExpr(f"{hub_id}L", "id"))
    df = betweenness(sources_df.union(spark.range(502)), links_df, origins).filter(
        "betweenness > 0"
    )
    assert dict(df.collect()) == pytest.approx(
        {hub_id: 12 * 500 / 20_501 / 20_500}, rel=0.15
    )
