"""Tests for salted joins, block-wise windows, scratch tables and keyed tables."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from linkstrata.graph.components import strong_components, weak_components
from linkstrata.graph.messages import Adjacency
from linkstrata.operators.scoring import PROFILE, content_edges
from linkstrata.runtime import skew
from linkstrata.runtime.ordering import top_per_group, with_position, with_previous
from linkstrata.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_measuring,
)
from linkstrata.runtime.skew import SaltedTable, tiled_join
from linkstrata.sources import keyed_table
from linkstrata.sources.keyed_table import KeyedTable
from linkstrata.sources.reports import publish_csv, read_csv, write_csv
from linkstrata.sources.tables import read_page_snapshots
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, half with the hot key 0 and some with a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 != 0, col("id") % 100)
    return spark.range(9000).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, large_plans, how):
    right_df = spark.range(80).select(
        (col("id") % 50).alias("key"), col("id").alias("value")
    )
    salted = SaltedTable(skewed, ["key"], ["id"])
    assert_same_rows(salted.join(right_df, how), skewed.join(right_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, large_plans):
    right_df = spark.range(100).toDF("key")
    joined_df = SaltedTable(skewed, ["key"], ["id"]).join(right_df)
    max_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_rows < 2500


def get_shuffled_columns(df) -> set[str]:
    """Return the names of all columns shuffled by the physical plan."""
    columns = set()
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            columns.update(node.schema().fieldNames())
    return columns


def max_partition_fraction(df) -> float:
    partition_counts_df = df.groupBy(spark_partition_id()).count()
    return partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0]


def test_hot_key_from_small_file_is_salted(spark, shuffle_joins):
    df = materialize(spark.range(50)).select(explode(sequence(lit(1), lit(100_000))))
    joined_df = SaltedTable(
        df.withColumn("key", col("col") % 1), ["key"], ["col"]
    ).join(spark.range(3).selectExpr("int(id) AS key"))
    assert max_partition_fraction(joined_df) < 0.4


def test_many_to_many_hot_key_is_tiled_with_default_thresholds(spark, shuffle_joins):
    left_df, right_df = (
        spark.range(5000).selectExpr(f"id AS {c}", "id % 1 AS key") for c in "ab"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], ["a"], ["b"])
    assert joined_df.agg(count("*"), F.sum(col("a") * col("b"))).first() == (
        5000**2,
        sum(range(5000)) ** 2,
    )
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("broadcast_keys", [1, 1000])
def test_tiled_join_matches_standard_join(
    spark, large_plans, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    left_df = spark.range(300).selectExpr(
        "id AS a", "nullif(int(log2(id + 1)), 3) AS key"
    )
    right_df = spark.range(200).selectExpr(
        "id AS b", "nullif(int(log2(id + 9)), 4) AS key"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], ["a"], ["b"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max_partition_fraction(joined_df.filter("key = 6")) < 0.3


def test_positions_have_no_gaps(skewed, large_plans):
    expected = skewed.withColumn(
        "position", row_number().over(Window.orderBy(desc("key"), "id")) - 1
    )
    assert_same_rows(with_position(skewed, desc("key"), "id"), expected)


def test_lag_crosses_block_boundaries_but_not_keys(skewed, large_plans):
    expected = skewed.select(
        "id", lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    actual = with_previous(skewed, ["key"], ["id"], ["id"], block_rows=7)
    assert_same_rows(actual.select("id", "previous.id"), expected)


def test_top_per_group_applies_limit_before_shuffle(skewed, capsys):
    top_per_group(skewed, ["key"], ["id"], 3).explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange", 1)
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    files = [Path(urlparse(file).path) for file in df.inputFiles()]
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )
    release_materialized(spark.read.parquet(str(files[0].parent)))
    assert df.count() == 5
    release_materialized(df)
    assert not any(file.exists() for file in files)


def test_metric_is_zero_for_empty_dataframe(spark):
    assert materialize_measuring(spark.range(5).filter("id < 0"), F.max("id"))[1] == 0


def test_small_batch_reads_and_compacts_only_affected_partition(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key long, value long", ["key"], full_every=3
    )
    initial_df = spark.range(10).selectExpr(
        f"id * {keyed_table.IDS_PER_PART} AS key", "1L AS value"
    )
    table.upsert(initial_df, 0)
    batch_df = initial_df.filter(col("key") == 7 * keyed_table.IDS_PER_PART)
    for version in (1, 2, 3):
        table.upsert(table.plus(batch_df, version), version)
    matched_df = table.read(matching=batch_df.select("key"))
    assert [row.value for row in matched_df.collect()] == [4]
    assert {Path(f).parts[-3:-1] for f in matched_df.inputFiles()} == {
        ("version=3", "part=7")
    }
    assert [path.name for path in tmp_path.glob("version=3/part=*")] == ["part=7"]
    assert table.read().count() == 10


def test_message_passing_does_not_reshuffle_links(spark, large_plans):
    links_df = spark.range(200).selectExpr("id % 7 AS src", "id AS dst")
    with Adjacency(links_df, scope=()) as graph:
        msg_df = graph.send(materialize(spark.range(7).withColumn("value", lit(1))))
        assert len(msg_df.collect()) == 200
        assert "dst" not in get_shuffled_columns(
            msg_df
        ) and "value" in get_shuffled_columns(msg_df)


def test_link_resolution_does_not_shuffle_profile_columns(
    spark, odd_dir, shuffle_joins
):
    shuffled_columns = get_shuffled_columns(
        content_edges(read_page_snapshots(spark, odd_dir))
    )
    assert "name" in shuffled_columns
    assert not {name.removesuffix("_linked") for name in shuffled_columns} & {
        *PROFILE,
        "token_clean",
        "connected_pages",
    }


def test_keyed_table_matches_dict_semantics(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "IDS_PER_PART", 2)
    table = KeyedTable(
        spark, str(tmp_path), "key long, value long", ["key"], full_every=3
    )
    rng, expected = random.Random(4), {}
    for version in range(5):
        changes = [
            (key, version, rng.random() < 0.3) for key in rng.sample(range(8), 4)
        ]
        changes_df = spark.createDataFrame(
            changes, "key long, value long, deleted boolean"
        )
        for _ in range(2):
            table.upsert(changes_df, version)
        assert_same_rows(table.read(before=version), expected.items())
        expected |= {key: value for key, value, _ in changes}
        expected = {
            key: value
            for key, value in expected.items()
            if (key, version, True) not in changes
        }
        assert_same_rows(table.read(), expected.items())
    (tmp_path / "version=5").mkdir()
    assert table.next_version() == 5


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    values = [
        None,
        "",
        " padded ",
        'a "quote", and comma',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "#é😀",
        "null",
    ]
    df = spark.createDataFrame(enumerate(values), "id long, value string")
    write_csv(df, f"{tmp_path}/report")
    assert_same_rows(read_csv(spark, f"{tmp_path}/report", df.schema), df)


@pytest.mark.parametrize("header", [True, False])
def test_publish_csv_reads_exact_values_from_written_files(spark, tmp_path, header):
    values = [
        (None, None),
        ("", 1 / 3),
        (" ", 5e-324),
        ("#1", -1e22),
        ('"two"\nlines', 0.1 + 0.2),
    ]
    df = spark.createDataFrame(values, "title string, score double")
    report_df = publish_csv(df, f"{tmp_path}/report", header)
    assert sorted(map(tuple, report_df.collect()), key=repr) == sorted(values, key=repr)
    assert {name.rsplit(".", 1)[1] for name in report_df.inputFiles()} == {"csv"}


def test_long_cycle_forms_single_component(spark):
    pages_df = spark.range(600).withColumn("revision_year", lit(2001))
    cycle_df = pages_df.select(
        "revision_year", col("id").alias("src"), ((col("id") + 1) % 600).alias("dst")
    )
    for func in (weak_components, strong_components):
        assert_same_rows(
            func(pages_df, cycle_df)
            .select("component_id", "component_size")
            .distinct(),
            [(0, 600)],
        )
