"""Test the noisy-OR model on synthetic documents with invented insults and on held-out labels."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from linkstrata.llm.queries import toxicity_scores
from linkstrata.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_input_rows,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def training(spark):
    """Build training data with one insult in every fifth document and a few wrong or null labels."""
    rng, rows, labels = random.Random(1), [], []
    vocabulary = random_words(rng, 300)
    for doc_id in range(400):
        sentences = [rng.choices(vocabulary, k=8) for _ in range(rng.randint(1, 12))]
        if doc_id % 5 == 0:
            rng.choice(sentences)[3] = rng.choice(
                ["zorp", "grumbl" + rng.choice(vocabulary)]
            )
        rows.append((doc_id, ". ".join(map(" ".join, sentences))))
        labels.append((doc_id, int(doc_id % 5 == 0 or doc_id % 101 == 1)))
    rows += [rows[0], (None, "zorp"), (500, None)]
    return documents(spark, rows), make_labels_df(
        spark, [*labels, labels[0], (None, 1), (2, None), (500, 0)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_locates_toxic_sentences_from_document_labels(model):
    text = "Ünïcode 😀 comes first.  You “ZORP”, you!\nAll is well? Such a grumblington"
    (prediction,) = model.judge_batch(pa.array(["before", text]))[1:].to_pylist()
    assert [text[span["start"] : span["end"]] for span in prediction["offending"]] == [
        "You “ZORP”, you",
        "Such a grumblington",
    ]
    non_toxic_prob = math.prod(
        1 - span["score"] for span in prediction["offending"]
    ) / (1 + math.exp(model.leak))
    assert prediction["score"] == pytest.approx(1 - non_toxic_prob)


def test_score_increases_with_distinct_insults_but_not_repeats(model):
    texts = pa.array(["grumblers", "grumblers grumblers", "grumblers grumbling"])
    single_score, repeated_score, distinct_score = (
        model.judge_batch(texts).field("score").to_pylist()
    )
    assert single_score == repeated_score < distinct_score


def test_handles_edge_case_and_long_documents(spark, model):
    long_text = "A harmless sentence. " * 50_000
    expected = [*enumerate([*EDGE_CASE_TEXTS, long_text]), (5, "one"), (None, "no id")]
    docs = with_clashing_columns(
        documents(spark, [*expected, (5, "zorp"), (None, long_text + "zorp")])
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df, [(*row, *CLASHING_COLUMNS) for row in expected])
    assert all(0 < row.score <= 1 for row in score_toxicity(docs, model).collect())


def test_model_fit_on_bounded_sample_detects_insults(training):
    model = fit_toxicity(*training, max_texts=150, max_bytes=50_000)
    scores = (
        model.judge_batch(pa.array(["zorp", "grumblers", "fine"]))
        .field("score")
        .to_pylist()
    )
    assert min(scores[:2]) > 0.5 and scores[2] < 0.1


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_keeps_all_documents_without_toxic_training_examples(spark, labels):
    docs = documents(spark, [(1, "some words"), (2, "")])
    assert (
        drop_toxic(docs, fit_toxicity(docs, make_labels_df(spark, labels))).count() == 2
    )


def test_empty_table(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_precision_and_recall_on_held_out_labels(spark, supplied_dir):
    data_dir = f"{supplied_dir}/../sf0.1"
    labels = dict(read_input_rows(data_dir, "labels", ("doc_id", "toxic")))
    held_out = toxicity_scores(spark, data_dir).filter("held_out").collect()
    y_pred, y_true = np.array(
        [
            (row.predicted, labels[row.doc_id])
            for row in held_out
            if row.doc_id in labels
        ]
    ).T
    assert y_true[y_pred == 1].mean() > 0.93
    assert y_pred[y_true == 1].mean() > 0.85
