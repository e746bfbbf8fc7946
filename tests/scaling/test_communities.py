"""Test that a community move step shuffles its label messages at most once."""

from pyspark.sql.functions import col, lit

from linkstrata.graph import link_blocks
from linkstrata.graph.communities import _run_move_step
from linkstrata.graph.messages import Adjacency
from linkstrata.operators.links import count_links, neighbours
from linkstrata.runtime.scratch import materialize
from tests.compare import assert_same_rows


def test_label_messages_are_shuffled_once_with_split_hub(spark, writes, request):
    wheel_links = spark.range(1, 30).selectExpr(
        "id AS src", "explode(array(0L, id % 29 + 1)) AS dst", "2001 AS revision_year"
    )
    pairs = materialize(neighbours(wheel_links))
    initial_columns = {"label": col("id") % 7, "total": lit(4 * 29)}
    state = materialize(
        count_links(pairs, "src", "volume").withColumns(initial_columns)
    )

    def run_step():
        with Adjacency(pairs.withColumn("weight", lit(1))) as graph:
            return materialize(_run_move_step(graph, state, seed=1, first=False))

    baseline_df = run_step()
    request.getfixturevalue("large_plans")
    assert_same_rows(run_step(), baseline_df)
    assert (
        sum(
            {"id", "label"} <= c and bool(c & {"weight", "sum"})
            for c in writes[-1].shuffles
        )
        == 1
    )


def test_non_hub_label_messages_are_not_shuffled(spark, writes, monkeypatch, request):
    links = spark.range(1, 60).selectExpr(
        "id AS src",
        "explode(array(id div 10, id % 59 + 1)) AS dst",
        "2001 AS revision_year",
    )
    pairs = materialize(neighbours(links))
    initial_columns = {"label": col("id") % 7, "total": lit(pairs.count())}
    state = materialize(
        count_links(pairs, "src", "volume").withColumns(initial_columns)
    )

    def run_step():
        with Adjacency(pairs.withColumn("weight", lit(1))) as graph:
            return materialize(_run_move_step(graph, state, seed=1, first=False))

    single_block_df = run_step()
    monkeypatch.setattr(link_blocks, "MAX_BLOCK_LINKS", 40)
    assert_same_rows(run_step(), single_block_df)
    assert not any(
        {"id", "label"} <= c and c & {"weight", "sum"} for c in writes[-1].shuffles
    )
    request.getfixturevalue("large_plans")
    assert_same_rows(run_step(), single_block_df)
