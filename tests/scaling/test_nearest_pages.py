"""Nearest-neighbour search shuffles vectors and top-k matches, not per-term weight products."""

import random

import numpy as np

from linkstrata.operators import nearest_pages
from linkstrata.sources.tables import read_page_snapshots
from tests import brute_force
from tests.compare import assert_same_rows
from tests.odd_wiki import snapshot_row, write_tables


def test_long_champion_lists_are_exact_and_write_few_pairs(
    spark, tmp_path, monkeypatch, writes
):
    monkeypatch.setattr(nearest_pages, "MAX_BLOCK_POSTINGS", 700, raising=False)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    texts = [rng.choices(words, k=rng.randint(5, 20)) for _ in range(200)]
    rows = [
        snapshot_row(page, str(page), 2001, text) for page, text in enumerate(texts)
    ]
    rows.append(snapshot_row(200, "Alone", 2001, ["unshared"]))
    pages = read_page_snapshots(spark, write_tables(tmp_path, page_snapshots=rows))
    vectors = brute_force.build_unit_vectors(texts)
    cosines = vectors @ vectors.T - np.eye(len(texts))
    expected = [
        (page, rank, int(neighbour), float(row[neighbour]))
        for page, row in enumerate(cosines)
        for rank, neighbour in enumerate(
            np.argsort(-row.round(9), kind="stable")[:5], start=1
        )
    ]
    assert_same_rows(nearest_pages.find_nearest_pages(pages, champions=1024), expected)
    assert max(write.rows for write in writes if "other" in write.columns) < 20 * len(
        texts
    )
