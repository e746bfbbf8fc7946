"""Test the exact Jaccard join, MinHash, and their shared tiling and connected-components logic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkstrata.llm import tiles
from linkstrata.llm.components import find_component_roots
from linkstrata.llm.jaccard_join import jaccard_join
from linkstrata.llm.minhash import (
    MinHash,
    signature_to_hex,
    estimate_jaccard,
    minhash_join,
)
from linkstrata.llm.words import shingle_sets
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
)

JOINS = pytest.mark.parametrize("join", [jaccard_join, minhash_join])


def make_near_duplicate_rows() -> list[tuple]:
    """Build edge cases, exact and near duplicates, a similarity chain, and threshold-boundary pairs."""
    rng = random.Random(1)
    base, chain_words, shared_prefix = (
        random_words(rng, count) for count in (120, 400, 60)
    )
    texts = []
    for _ in range(70):
        words = list(base)
        for position in rng.sample(range(120), rng.randint(0, 4)):
            words[position] = rng.choice("abc")
        texts.append(words[: rng.randint(105, 120)])
    texts += [chain_words[start : start + 104] for start in range(0, 280, 10)]
    texts += [shared_prefix + random_words(rng, rng.randint(0, 30)) for _ in range(30)]
    boundary_words = random_words(rng, 104)
    texts += [boundary_words, boundary_words[:84], boundary_words[21:]]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + [" ".join(base).upper()] * 40
    )
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aAé\x00 \n", max_size=40), max_size=5), st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, shingle_size):
    hashed = shingle_sets(pa.array(["unused", *texts])[1:], shingle_size)
    expected = [brute_force.shingles(text, shingle_size) for text in texts]
    for i, left in enumerate(expected):
        assert len(hashed[i]) == len(left)
        for j, right in enumerate(expected):
            assert len(np.intersect1d(hashed[i], hashed[j])) == len(left & right)


@JOINS
def test_pairs_and_classes_match_brute_force_across_many_tiles(
    spark, large_plans, monkeypatch, join
):
    monkeypatch.setattr(tiles, "BLOCK_TEXTS", 8)
    rows = make_near_duplicate_rows()
    result = join(documents(spark, rows))
    assert_same_rows(result.classes(), brute_force.jaccard_classes(rows))
    min_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(rows, reverse=True, key=lambda row: row[0])
    }
    expected_pairs = brute_force.find_jaccard_pairs(
        [(doc_id, text) for text, doc_id in min_id_by_text.items()]
    )
    assert 0.8 in expected_pairs.values()
    assert_same_rows(
        result.pairs(), [(*pair, jaccard) for pair, jaccard in expected_pairs.items()]
    )
    max_tile_size_df = (
        result.tiles.groupBy("low_block", "high_block").count().agg(F.max("count"))
    )
    assert max_tile_size_df.first()[0] <= 32


def test_custom_threshold_and_shingle_size(spark):
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(0, 25)))) for n in range(150)
    ]
    classes = jaccard_join(
        documents(spark, rows), threshold=0.55, shingle_words=2
    ).classes()
    assert_same_rows(classes, brute_force.jaccard_classes(rows, 55, 2))


@JOINS
def test_keeps_one_row_per_class_with_edge_case_ids_and_clashing_columns(spark, join):
    text = " ".join(random_words(random.Random(3), 50))
    expected = [
        (1, text),
        (4, ""),
        (5, None),
        (None, text),
        (6, "first text"),
        (6, "second text"),
    ]
    rows = [*expected, (1, text), (2, text), (3, text + " more"), (3, text + " more")]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = join(docs).keep_one_per_class(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df, [(*row, *CLASHING_COLUMNS) for row in expected])


@JOINS
def test_empty_table(spark, join):
    assert join(documents(spark, [])).classes().collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)


def test_minhash_estimate_approximates_jaccard(spark):
    words = random_words(random.Random(4), 1200)
    pairs = [
        (" ".join(words[:600]), " ".join(words[n : n + 600])) for n in range(0, 601, 20)
    ]
    minhash = MinHash()
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    estimates = pairs_df.select(
        estimate_jaccard(minhash.signature("a"), minhash.signature("b"))
    ).collect()
    shingle_pairs = [tuple(map(brute_force.shingles, pair)) for pair in pairs]
    errors = [
        row[0] - len(a & b) / len(a | b)
        for row, (a, b) in zip(estimates, shingle_pairs)
    ]
    assert errors[0] == errors[-1] == 0
    assert np.abs(errors).max() < 0.14 and abs(np.mean(errors)) < 0.04


def test_signatures_depend_only_on_text(spark):
    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1])))
    signatures = [
        row[0]
        for row in docs.select(signature_to_hex(MinHash().signature("text"))).collect()
    ]
    assert signatures == signatures[::-1]
    assert signatures[0] == signatures[1] == "f" * 1024
    assert len(set(signatures)) == len(
        {frozenset(brute_force.shingles(text)) for text in EDGE_CASE_TEXTS}
    )


def test_band_size_respects_false_negative_rate():
    assert MinHash().band_rows(0.8, 1e-4) == 5
    with pytest.raises(ValueError, match="too few"):
        MinHash(permutations=2).band_rows(0.5, 1e-4)


def test_shuffled_chain_forms_one_component(spark):
    ids = random.Random(5).sample(range(200), 200)
    links = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(ids, ids[1:])], "high long, low long"
    )
    assert_same_rows(find_component_roots(links), [(node, 0) for node in range(1, 200)])
