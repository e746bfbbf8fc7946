"""Pure Python reference implementations of the operators, favouring clarity over speed."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import lower_ascii, tokenize_words


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def find_jaccard_pairs(
    rows, threshold_percent: int = 80, size: int = 5
) -> dict[tuple, float]:
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - count
        for (a, b), count in overlaps.items()
    }
    return {
        pair: count / union_sizes[pair]
        for pair, count in overlaps.items()
        if 100 * count >= threshold_percent * union_sizes[pair]
    }


def jaccard_classes(rows, threshold_percent: int = 80, size: int = 5) -> list[tuple]:
    edges = find_jaccard_pairs(rows, threshold_percent, size)
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return [
        (doc_id, len(shingles(text, size)), cluster_ids[doc_id], degrees[doc_id])
        for doc_id, text in rows
    ]


def dedup_lines(rows) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        key: max(ids) for key, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return result


def compute_contamination(rows, benchmark_items, window_size: int = 13) -> list[tuple]:
    """Return ``(doc_id, n_words, hit positions, item ids, contaminated)`` for each row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize_words(text)
        size = min(len(words), window_size)
        for start in range(len(words) - size + 1 if words else 0):
            item_ids_by_ngram[tuple(words[start : start + size])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    result = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        hits = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hits.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        result.append(
            (
                doc_id,
                len(words),
                sorted(hits),
                sorted(matched_ids),
                20 * len(hits) >= max(len(words), 1),
            )
        )
    return result
