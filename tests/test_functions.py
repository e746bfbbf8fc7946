"""Tests for column function edge cases and parity with the SQL functions and MLlib."""

import random
from collections import Counter

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col, expr

from linkstrata.functions import markup, similarity, text, times
from linkstrata.functions.sql import register_sql_functions
from tests import brute_force
from tests.odd_wiki import EDGE_CASE_TEXTS, EDGE_CASE_TIMESTAMPS


def _apply(spark, column, values: list, data_type: str = "string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column).collect()]


@pytest.fixture(scope="module")
def texts(spark) -> list[str | None]:
    register_sql_functions(spark)
    rng = random.Random(5)
    fragments = [
        "[[",
        "]]",
        "[",
        "|",
        " ",
        "\n",
        "\x0b",
        "\xa0",
        "a",
        "B",
        "_",
        "é",
        "İ",
        ":",
        "'",
    ]
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(3000)
    ]


def test_clean_text_removes_special_characters_without_replacement(spark, texts):
    cases = {None: "", "Don't": "dont", "Forlì [[Rome|City]] a_b": "forl romecity a_b"}
    for column in (text.clean_text("value"), expr("clean_text(value)")):
        assert _apply(spark, column, list(cases)) == list(cases.values())


def test_tokenize_matches_reference_and_mllib(spark, texts):
    expected = [brute_force.tokens(value) for value in texts]
    assert _apply(spark, text.tokenize(text.clean_text("value")), texts) == expected
    cleaned = spark.createDataFrame(
        [(value,) for value in texts], "value string"
    ).select(text.clean_text("value").alias("clean"))
    assert [
        row.tokens
        for row in Tokenizer(inputCol="clean", outputCol="tokens")
        .transform(cleaned)
        .collect()
    ] == expected


def test_wiki_links_extracts_link_strings(spark, texts):
    expected = [brute_force.extract_link_strings(value) for value in texts]
    assert expected[4] == ["", " X ", "Rome", "a", "b", "rome"]
    for column in (markup.wiki_links("value"), expr("wiki_links(value)")):
        assert _apply(spark, column, texts) == expected


def test_term_counts(spark, texts):
    token_lists = [brute_force.tokens(value) for value in texts]
    for column in (text.count_terms("value"), expr("count_terms(value)")):
        counts = _apply(spark, column, token_lists, "array<string>")
        assert counts == [Counter(tokens) for tokens in token_lists]


@pytest.mark.parametrize(
    ("stop_words", "kept"), [(["a"], ["", "b", "b"]), ([], ["a", "", "b", "b"])]
)
def test_stop_word_removal_preserves_order_and_duplicates(spark, stop_words, kept):
    filtered_tokens = text.remove_stop_words("value", stop_words)
    assert _apply(spark, filtered_tokens, [["a", "", "b", "b"]], "array<string>") == [
        kept
    ]


def test_only_strict_utc_timestamps_are_valid(spark, texts):
    expected = [0] * 8 + [
        1209138598000,
        -1000,
        1293839999000,
        1293840000000,
        1546300800000,
    ]
    for column in (
        times.epoch_millis(times.parse_edit_time("value")),
        expr("iso_to_millis(value)"),
    ):
        assert _apply(spark, column, EDGE_CASE_TIMESTAMPS) == expected
    year = times.utc_year(times.parse_edit_time("value"))
    assert _apply(spark, year, EDGE_CASE_TIMESTAMPS[-4:]) == [1969, 2010, 2011, 2019]


def test_jaccard(spark):
    pairs = [(list("12345"), list("34567")), (["a"], []), ([], [])]
    scores = _apply(
        spark,
        similarity.set_jaccard("value.a", "value.b"),
        pairs,
        "struct<a: array<string>, b: array<string>>",
    )
    assert scores == [3 / 7, 0.0, None]


def test_dot_product_with_few_and_many_shared_terms(spark):
    pairs = [
        (
            {str(i): 100_000 + i for i in range(n)},
            {str(i): 100_000 for i in range(1, n + 5)},
        )
        for n in (0, 3, 200)
    ]
    a, b = col("value.a"), col("value.b")
    dot = similarity.dot_product(a, b, similarity.shared_terms(a, b))
    expected = [
        sum(count * right.get(term, 0) for term, count in left.items())
        for left, right in pairs
    ]
    assert (
        _apply(spark, dot, pairs, "struct<a: map<string, int>, b: map<string, int>>")
        == expected
    )
