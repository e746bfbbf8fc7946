"""Test the pipeline against brute-force operators and the queries against their reference SQL."""

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from linkstrata.llm import queries, queries_sql
from linkstrata.llm.frames import store
from tests.compare import assert_same_rows, to_row_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_lines, queries_sql.REPEATED_LINES),
        (queries.jaccard_classes, queries_sql.JACCARD_CLASSES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["repeated_lines", "jaccard_classes", "benchmark_overlap"],
)
def test_query_matches_sql(spark, supplied_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{supplied_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql).arrow())
    result = query(spark, supplied_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_each_stage_correctly_transforms_previous_output(spark, supplied_dir):
    edge_case_docs = documents(
        spark, [(-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    )
    docs = with_clashing_columns(
        queries.read_corpus_table(spark, supplied_dir).unionByName(edge_case_docs, True)
    )
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], supplied_dir)))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    input_rows, non_toxic, line_deduped, doc_deduped, decontaminated = (
        to_row_tuples(df.select("doc_id", "text")) for df in stage_dfs[:-1]
    )

    labels = read_input_rows(supplied_dir, "labels", ("doc_id", "toxic"))
    non_toxic_by_id = dict(non_toxic)
    assert set(non_toxic) < set(input_rows)
    assert sum(
        (doc_id in non_toxic_by_id) != bool(toxic) for doc_id, toxic in labels
    ) > 0.96 * len(labels)
    assert_same_rows(
        [(doc_id, text or "") for doc_id, text in line_deduped],
        [row[:2] for row in brute_force.dedup_lines(non_toxic)],
    )
    assert stage_dfs[2].filter("NOT n_chars <=> length(text)").count() == 0
    representative_ids = {
        row[0] for row in brute_force.jaccard_classes(line_deduped) if row[0] == row[2]
    }
    assert_same_rows(
        doc_deduped, [row for row in line_deduped if row[0] in representative_ids]
    )
    contamination = brute_force.compute_contamination(
        doc_deduped, read_input_rows(supplied_dir, "benchmark", ("item_id", "text"))
    )
    assert_same_rows(
        decontaminated,
        [row for row, result in zip(doc_deduped, contamination) if not result[-1]],
    )
    assert len(decontaminated) < len(doc_deduped) < len(line_deduped)
    assert_same_rows(
        stage_dfs[-1].select("doc_id", "round_trip"),
        [(doc_id, True) for doc_id, _ in decontaminated],
    )


def test_removes_unlabeled_toxic_documents(spark, supplied_dir):
    # The insult is synthetic test data.
    rows = [
        (-1, "You stupid idiot, you worthless pathetic clown."),
        (-2, "A friendly remark."),
    ]
    filtered_df = corpus_pipeline.remove_toxic(
        spark, documents(spark, rows), supplied_dir
    )
    assert_same_rows(filtered_df, rows[1:])


@pytest.mark.parametrize(
    ("rows", "encoded_ids"),
    [
        ([], []),
        (
            [(1, "twice"), (1, "twice"), (2, "twice"), (None, "no id"), (3, None)],
            [1, None, 3],
        ),
    ],
    ids=["empty", "null and repeated rows"],
)
def test_run_handles_edge_case_tables(spark, tmp_path, rows, encoded_ids):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(0).selectExpr("id AS doc_id", "1 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.range(0).selectExpr("id AS item_id", "'' AS text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in encoded_ids])
