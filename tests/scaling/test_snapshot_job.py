"""The snapshot job shuffles page text, but not the larger token arrays derived from it."""

import pytest

from linkstrata.plans.snapshot_job import run_snapshot_job

# A synthetic page with a single revision.
PAGE_XML = (
    "<page><title>A</title><ns>0</ns><id>1</id><revision><id>1</id>"
    "<timestamp>2001-05-01T00:00:00Z</timestamp><text>the red red fox</text></revision></page>"
)


@pytest.mark.parametrize(
    ("terms", "counts"), [(9, {"red": 2, "fox": 1}), (1, {"red": 2})]
)
def test_tokens_are_never_shuffled(
    spark, tmp_path, shuffle_joins, writes, terms, counts
):
    records = spark.createDataFrame(
        [(1, "a.xml", PAGE_XML)], ["record_id", "file_name", "page_xml"]
    )
    result = run_snapshot_job(records, ["the"], str(tmp_path), vocabulary_size=terms)
    actual = result.snapshots.select("token_clean", "term_counts").collect()
    assert actual == [(["red", "red", "fox"], counts)]
    assert not any(
        {"tokens", "token_clean"} & c for write in writes for c in write.shuffles
    )
