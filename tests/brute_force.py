"""Brute-force reference implementations used to verify the Spark jobs."""

import math
import re
from collections import Counter, defaultdict, deque
from datetime import datetime
from functools import cache
from types import SimpleNamespace
from xml.etree import ElementTree

import numpy as np
import pyarrow.parquet as pq


def read(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def jaccard(a, b) -> float | None:
    a, b = ({term.lower() for term in terms} for terms in (a, b))
    return len(a & b) / len(a | b) if a | b else None


def cosine(a: Counter, b: Counter) -> float | None:
    if not a or not b:
        return None
    return (
        sum(a[term] * b[term] for term in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


def scores(a, b) -> tuple:
    """Return token Jaccard, link Jaccard and cosine similarity, plus their weighted average."""
    counts = (
        getattr(page, "term_counts", Counter(page.token_clean)) for page in (a, b)
    )
    token_jaccard = jaccard(a.token_clean, b.token_clean)
    metrics = (
        token_jaccard,
        jaccard(a.connected_pages, b.connected_pages),
        cosine(*counts),
    )
    return *metrics, (
        None
        if None in metrics
        else 0.2 * metrics[0] + 0.6 * metrics[1] + 0.2 * metrics[2]
    )


def bfs_distances(sources, adjacency: dict) -> dict:
    distances = dict.fromkeys(sources, 0)
    queue = deque(distances)
    while queue:
        page = queue.popleft()
        for neighbour in adjacency[page]:
            if neighbour not in distances:
                distances[neighbour] = distances[page] + 1
                queue.append(neighbour)
    return distances


class YearGraph:
    """The page link graph for one snapshot year."""

    def __init__(self, rows: list):
        self.pages = {row.id: row for row in rows}
        ids_by_title = defaultdict(list)
        for row in rows:
            ids_by_title[row.title.lower()].append(row.id)
        self.edges = [
            (row.id, target)
            for row in rows
            for link in row.connected_pages
            for target in ids_by_title[link.lower()]
            if target != row.id
        ]
        self.targets = {page: set() for page in self.pages}
        self.citers = {page: set() for page in self.pages}
        for src, dst in self.edges:
            self.targets[src].add(dst)
            self.citers[dst].add(src)
        self.neighbours = {
            page: self.targets[page] | self.citers[page] for page in self.pages
        }

    def scores(self, src: int, dst: int) -> tuple:
        return scores(self.pages[src], self.pages[dst])

    def ranks(self, page_ids, weighted: bool = False) -> dict[int, float]:
        """Compute PageRank by solving its linear system directly."""
        index = {page: i for i, page in enumerate(page_ids)}
        transitions = np.zeros((len(index), len(index)))
        for src, dst in self.edges:
            transitions[index[dst], index[src]] += (
                (self.scores(src, dst)[3] or 0) if weighted else 1
            )
        out_weights = transitions.sum(axis=0)
        transitions /= np.where(out_weights > 0, out_weights, 1)
        values = np.linalg.solve(
            np.eye(len(index)) - 0.85 * transitions, np.full(len(index), 0.15)
        )
        return dict(zip(index, (values / values.mean()).tolist()))


def by_year(rows: list) -> dict[int, YearGraph]:
    years = sorted({row.revision_year for row in rows})
    return {
        year: YearGraph([row for row in rows if row.revision_year == year])
        for year in years
    }


@cache
def graphs(data_dir: str) -> dict[int, YearGraph]:
    return by_year(read(data_dir, "page_snapshots"))


def get_latest_graph(data_dir: str) -> YearGraph:
    return graphs(data_dir)[max(graphs(data_dir))]


def yearly_ranks(graphs_by_year: dict[int, YearGraph]) -> dict[int, dict[int, float]]:
    page_ids = {page for graph in graphs_by_year.values() for page in graph.pages}
    return {
        year: graph.ranks(page_ids)
        for year, graph in graphs_by_year.items()
        if graph.edges
    }


def build_count_matrix(token_lists: list[list[str]]) -> np.ndarray:
    term_index = {
        term: i
        for i, term in enumerate({term for tokens in token_lists for term in tokens})
    }
    matrix = np.zeros((len(token_lists), len(term_index)))
    for row, tokens in enumerate(token_lists):
        for term in tokens:
            matrix[row, term_index[term]] += 1
    return matrix


def build_unit_vectors(token_lists: list[list[str]]) -> np.ndarray:
    matrix = build_count_matrix(token_lists)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def edit_time(raw_time: str | None) -> datetime | None:
    try:
        return datetime.strptime((raw_time or "").strip(" "), "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def _drop_trailing_empty_strings(parts: list[str]) -> list[str]:
    while parts and not parts[-1]:
        parts.pop()
    return parts


def tokens(text: str | None) -> list[str]:
    cleaned = re.sub(r"(?a)[^\w\s]", "", (text or "").lower())
    return (
        _drop_trailing_empty_strings(re.split(r"(?a)\s", cleaned)) if cleaned else [""]
    )


def extract_link_strings(text: str | None) -> list[str]:
    link_bodies = re.findall(r"(?a)\[\[([\w|\s]+)\]\]", text or "")
    return sorted(
        {
            part
            for body in link_bodies
            for part in _drop_trailing_empty_strings(body.split("|"))
        }
    )


def _parse_long(element) -> int | None:
    raw = (element.findtext("id") or "").strip()
    return (
        int(raw)
        if re.fullmatch(r"[+-]?[0-9]+", raw) and -(2**63) <= int(raw) < 2**63
        else None
    )


def _parse_record(record) -> SimpleNamespace:
    result = SimpleNamespace(
        **vars(record), status="malformed", id=None, title=None, revisions=None
    )
    try:
        page = ElementTree.fromstring(record.page_xml)
    except ElementTree.ParseError:
        return result
    if page.tag != "page":
        return result
    revision_elements = page.findall("revision")
    if None in map(_parse_long, [page, *revision_elements]):
        result.status = "bad_id"
    elif not page.findtext("title"):
        result.status = "no_title"
    else:
        result.status, result.id, result.title = (
            "ok",
            _parse_long(page),
            page.findtext("title"),
        )
        result.revisions = [
            (
                _parse_long(e),
                e.findtext("timestamp") or None,
                e.findtext("text") or None,
            )
            for e in revision_elements
        ]
    return result


@cache
def parsed_export(data_dir: str) -> list[SimpleNamespace]:
    return [_parse_record(record) for record in read(data_dir, "dump_pages")]


def build_snapshots_from_export(
    data_dir: str, vocabulary_size: int = 262_144
) -> list[SimpleNamespace]:
    pages = [page for page in parsed_export(data_dir) if page.status == "ok"]
    stop_words = {row.word for row in read(data_dir, "stop_words")}
    revisions = [revision for page in pages for revision in page.revisions]
    term_counts = Counter(
        token
        for *_, text in revisions
        for token in tokens(text)
        if token not in stop_words
    )
    vocabulary = set(
        sorted(term_counts, key=lambda term: (-term_counts[term], term))[
            :vocabulary_size
        ]
    )
    years = {time.year for _, raw, _ in revisions if (time := edit_time(raw))} & set(
        range(2000, 2019)
    )
    rows = []
    for page in pages:
        edits = [
            (time, revision_id, text)
            for revision_id, raw, text in page.revisions
            if (time := edit_time(raw))
        ]
        for year in years:
            if edits_to_date := [edit for edit in edits if edit[0].year <= year]:
                time, revision_id, text = max(edits_to_date, key=lambda edit: edit[:2])
                clean_tokens = [
                    token for token in tokens(text) if token not in stop_words
                ]
                rows.append(
                    SimpleNamespace(
                        id=page.id,
                        title=page.title,
                        revision_year=year,
                        revision_id=revision_id,
                        revision_date=time.date(),
                        tokens=tokens(text),
                        token_clean=clean_tokens,
                        term_counts=Counter(
                            term for term in clean_tokens if term in vocabulary
                        ),
                        connected_pages=extract_link_strings(text),
                    )
                )
    return rows
