"""LSH false positives are filtered out before candidate pairs are materialized."""

import random

from linkstrata.queries.similarity import similar_pages_across_years
from tests.compare import assert_same_rows
from tests.odd_wiki import snapshot_row, write_tables


def test_common_words_do_not_inflate_candidate_pairs(spark, tmp_path, writes):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(150)]
    texts = [rng.sample(words, 40) for _ in range(200)]
    rows = [
        snapshot_row(page, str(page), 2010, text) for page, text in enumerate(texts)
    ]
    rows += [
        snapshot_row(page, str(page), 2018, text[8:]) for page, text in enumerate(texts)
    ]
    actual = similar_pages_across_years(
        spark, write_tables(tmp_path, page_snapshots=rows)
    )
    assert_same_rows(actual, [(page, page, 0.2) for page in range(200)])
    (candidates,) = (
        write for write in writes if write.columns == {"set_id_a", "set_id_b"}
    )
    assert candidates.rows < 2 * len(texts)
