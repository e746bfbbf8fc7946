"""Test that the parallelism of path-count aggregation scales with the number of messages."""

from linkstrata.graph import paths
from tests.compare import assert_same_rows


def test_task_count_scales_with_message_count(spark, monkeypatch):
    monkeypatch.setattr(paths, "MESSAGES_PER_TASK", 30, raising=False)
    file_counts = []
    original_materialize = paths.materialize_measuring

    def materialize_and_count_files(df, measure):
        materialized_df, metric_value = original_materialize(df, measure)
        if "paths" in materialized_df.columns:
            file_counts.append(len(materialized_df.inputFiles()))
        return materialized_df, metric_value

    monkeypatch.setattr(paths, "materialize_measuring", materialize_and_count_files)
    links = spark.range(1, 61).selectExpr(
        "if(id > 30, 0L, id) AS src", "if(id > 30, id, 0L) AS dst"
    )
    result = paths.betweenness(spark.range(61), links).filter("betweenness > 0")
    assert_same_rows(result, [(0, 30 * 30 / 60 / 59)])
    assert max(file_counts) >= 15
