"""Test the winnowing guarantee and check contamination detection against brute force."""

import random

import numpy as np
import pytest

from linkstrata.llm import decontamination
from linkstrata.llm.decontamination import drop_contaminated, find_contamination, winnow
from linkstrata.llm.ragged import Ragged
from linkstrata.llm.words import mix64
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("vocabulary", [2, 10_000])
def test_winnowing_selects_fingerprint_of_every_window(vocabulary):
    word_hashes = mix64(np.random.default_rng(1).integers(vocabulary, size=600))
    fingerprint_positions, _ = winnow(Ragged(word_hashes, [600]), 13)
    for start in range(600 - 12):
        (offset,), _ = winnow(Ragged(word_hashes[start : start + 13], [13]), 13)
        assert start + offset in fingerprint_positions
    assert len(fingerprint_positions) < 0.4 * 600


@pytest.mark.parametrize("sieve_bits", [64, decontamination.MAX_SIEVE_BITS])
def test_contamination_matches_brute_force(spark, large_plans, monkeypatch, sieve_bits):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(2)
    passages = [random_words(rng, size) for size in (*range(1, 16), 30, 60)]
    passages += [rng.choices("ab", k=80), passages[-1][10:40], ["same"] * 14]
    items = [
        *enumerate(map(" ".join, passages)),
        (90, None),
        (91, "?!"),
        (None, "no id here"),
        (3, "TWO, words"),
    ]
    texts = [text and text[:500] for text in EDGE_CASE_TEXTS] + [
        "there is no id here",
        " ".join(rng.choices("ab", k=900)),
    ]
    for words in passages * 6:
        start, end = rng.choice([(0, None), (1, None), (0, 12), (3, 16), (5, 30)])
        noise = [random_words(rng, rng.choice([0, 3, 200])) for _ in range(3)]
        texts.append(
            "; ".join(
                noise[0] + words[start:end] + noise[1] + rng.choice(passages) + noise[2]
            ).title()
        )
    rows = [*enumerate(texts), (20, texts[20]), (20, texts[21]), (None, texts[22])]
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items + items[:3])
    ).collect()
    hits = [
        [pos for start, end in row.passages for pos in range(start, end)]
        for row in actual
    ]
    assert [row.n_hit for row in actual] == list(map(len, hits))
    assert_same_rows(
        [
            (row.doc_id, row.n_words, positions, row.item_ids, row.contaminated)
            for row, positions in zip(actual, hits)
        ],
        brute_force.compute_contamination(rows, items),
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = " ".join(random_words(random.Random(3), 13))
    clean_rows = [
        (1, passage + " x" * 248),
        (2, None),
        (None, "clean"),
        (3, "clean"),
        (4, "x " * 200_000 + passage),
    ]
    rows = [*clean_rows, (3, passage + " x" * 247), (None, passage)]
    docs = with_clashing_columns(documents(spark, rows))
    decontaminated = drop_contaminated(docs, benchmark(spark, [(1, passage)]))
    assert decontaminated.columns == docs.columns
    assert_same_rows(decontaminated, [(*row, *CLASHING_COLUMNS) for row in clean_rows])


def test_empty_tables(spark):
    rows = [(1, "some words")]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert_same_rows(
        find_contamination(documents(spark, rows), benchmark(spark, [])),
        [(1, 2, 0, [], [], False)],
    )
