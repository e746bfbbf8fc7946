"""The topic model does not reshuffle postings, and its results are independent of block size."""

import random

from linkstrata.learning.topic_model import compute_topic_trends
from linkstrata.sources.tables import read_page_snapshots
from tests.compare import assert_same_rows
from tests.odd_wiki import snapshot_row, write_tables


def test_avoids_postings_shuffle_and_is_block_size_invariant(
    spark, tmp_path, monkeypatch, shuffle_joins, writes
):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    rows = [
        snapshot_row(i, str(i), 2001 + i % 2, rng.choices(words, k=20))
        for i in range(8)
    ]
    snapshots = read_page_snapshots(spark, write_tables(tmp_path, page_snapshots=rows))
    baseline = compute_topic_trends(snapshots, passes=2).collect()
    shuffles = [columns for write in writes for columns in write.shuffles]
    assert not any(
        "text" in columns and columns & {"term", "terms"} for columns in shuffles
    )
    monkeypatch.setattr("linkstrata.runtime.blocks.MAX_BLOCK_ENTRIES", 25)
    assert_same_rows(compute_topic_trends(snapshots, passes=2), baseline, 1e-6)
