"""K-means does not reshuffle its vectors, and its results are independent of block size."""

from linkstrata.learning.text_clusters import cluster_pages
from linkstrata.sources.tables import read_page_snapshots
from tests.compare import assert_same_rows
from tests.odd_wiki import snapshot_row, write_tables


def test_avoids_vector_shuffle_and_is_block_size_invariant(
    spark, tmp_path, monkeypatch, writes
):
    texts = [
        [f"side{page % 2}"] * (3 + page) + ["é", "Z", f"own{page}"]
        for page in range(12)
    ]
    rows = [
        snapshot_row(page, str(page), 2001, text) for page, text in enumerate(texts)
    ]
    pages = read_page_snapshots(spark, write_tables(tmp_path, page_snapshots=rows))
    baseline = cluster_pages(pages, clusters=2).collect()
    column_sets = [
        columns for write in writes for columns in (write.columns, *write.shuffles)
    ]
    assert not any(
        "vector" in columns and columns & {"term", "terms"} for columns in column_sets
    )
    monkeypatch.setattr("linkstrata.runtime.blocks.MAX_BLOCK_ENTRIES", 10)
    assert_same_rows(cluster_pages(pages, clusters=2), baseline)
