"""Profiles are shuffled in packed form."""

from linkstrata.operators.scoring import score_edges
from linkstrata.runtime.packing import SEPARATOR, pack, unpack
from linkstrata.sources.tables import read_page_snapshots
from tests.scaling.wiki import EDGES, write_edited_wiki

BYTES_PER_EDGE = 450


def test_pack_unpack_round_trips_edge_cases(spark):
    arrays = [
        None,
        [],
        [""],
        ["", ""],
        ["a", None],
        [f"a{SEPARATOR}b"],
        ["é", "", "😀", ""],
    ]
    maps = [
        None,
        {},
        {"": 1},
        {SEPARATOR: 2},
        {"a": None},
        {"b": 1, "a": 2},
        {"é": 3, "": 4},
    ]
    df = spark.createDataFrame(
        zip(arrays, maps), "words array<string>, counts map<string, int>"
    )
    assert unpack(pack(df, *df.columns), *df.columns).collect() == df.collect()


def test_page_versions_compress_together_in_shuffle(
    spark, tmp_path, shuffle_joins, shuffled_bytes
):
    assert (
        score_edges(read_page_snapshots(spark, write_edited_wiki(tmp_path))).count()
        == EDGES
    )
    assert shuffled_bytes() < BYTES_PER_EDGE * EDGES
