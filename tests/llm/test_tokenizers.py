"""Test unigram encoding and BPE token counts against brute force and reference tokenizer libraries."""

import hashlib
import json
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkstrata.llm.double_array import DoubleArrayTrie
from linkstrata.llm.queries import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    token_lengths,
    resolve_tokenizer_path,
)
from linkstrata.llm.sentence_pieces import UnigramModel, encode_documents
from linkstrata.llm.token_counts import TokenCounter, count_tokens
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    with_clashing_columns,
)

PROPERTY_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (5, "one"), (None, "no id")]


@cache
def piece_model() -> UnigramModel:
    return UnigramModel.load(resolve_tokenizer_path(PIECE_MODEL))


@cache
def counter_and_library(name: str = WORD_TOKENIZER):
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    return TokenCounter(resolve_tokenizer_path(name)), lambda text: len(
        reference.encode(text or "", add_special_tokens=False)
    )


def encode(model: UnigramModel, texts) -> list[list[int]]:
    return model.encode_batch(pa.array(texts, pa.string())).to_pylist()


@PROPERTY_SETTINGS
@given(
    st.sets(st.binary(min_size=1, max_size=4), max_size=30),
    st.randoms(use_true_random=False),
)
def test_trie_finds_exactly_its_keys(keys, rng):
    id_by_key = {key: i for i, key in enumerate(sorted(keys))}
    data = b"".join(rng.choices([*id_by_key, b"\x00", b"\xff"], k=12))
    matches = DoubleArrayTrie(id_by_key).matches(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    actual = {
        (end - length, key_id)
        for length, ends, key_ids in matches
        for end, key_id in zip(ends, key_ids)
    }
    assert actual == {
        (start, key_id)
        for key, key_id in id_by_key.items()
        for start in range(len(data))
        if data.startswith(key, start)
    }


def test_viterbi_outscores_longest_match_and_uses_byte_fallback():
    pieces = {300: "▁", 301: "▁abc", 302: "▁ab", 303: "cd", 304: "d"}
    model = UnigramModel(
        pieces, {300: -2, 301: -1, 302: -2, 303: -2, 304: -9}, range(256)
    )
    assert encode(model, ["abcd", "abc é", ""]) == [
        [302, 303],
        [301, 300, 0xC3, 0xA9],
        [],
    ]


def test_segmentation_maximizes_likelihood_and_decodes_with_sentencepiece(supplied_dir):
    model = piece_model()
    reference = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    scores = {
        reference.id_to_piece(n): model.scores[n]
        for n in range(259, reference.get_piece_size())
    }
    texts = [text for _, text in read_input_rows(supplied_dir)[:40]] + [
        "  two   spaces \t😀 ｚ 梦\n"
    ]
    for text, ids in zip(texts, encode(model, texts)):
        normalized, best_scores = "▁" + text.replace(" ", "▁"), [0.0]
        for end in range(1, len(normalized) + 1):
            candidate_scores = (
                best_scores[start] + scores.get(normalized[start:end], -np.inf)
                for start in range(max(end - 16, 0), end)
            )
            best_scores.append(
                max(
                    *candidate_scores,
                    best_scores[-1] + model.scores[reference.piece_to_id("<0x0A>")],
                )
            )
        assert model.scores[ids].sum() == pytest.approx(best_scores[-1], abs=1e-6)
        assert reference.decode(ids) == text
    assert model.decode_batch(pa.array(reference.encode(texts))).to_pylist() == texts


@PROPERTY_SETTINGS
@given(st.lists(st.text() | st.text(" ▁aé\n"), max_size=4))
def test_any_text_round_trips_regardless_of_batching(texts):
    model = piece_model()
    ids = encode(model, texts)
    assert ids == [encode(model, [text])[0] for text in texts]
    assert model.decode_batch(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == texts


def test_edge_case_documents_are_encoded_losslessly(spark):
    encoded = encode_documents(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), piece_model()
    )
    decoded = encoded.select(
        "doc_id", piece_model().decode("token_ids"), "decoded_sha256", "round_trip"
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        decoded,
        [
            (doc_id, text, hashlib.sha256(text.encode()).hexdigest(), True)
            for doc_id, text in texts
        ],
    )


def test_special_and_invalid_ids_decode_to_empty_or_replacement_character(spark):
    token_ids_df = spark.createDataFrame(
        [(None,), ([1, None, -5, 99_999, 2],), ([3 + 0xFF],)], "ids array<int>"
    )
    assert [
        row[0]
        for row in token_ids_df.coalesce(1)
        .select(piece_model().decode("ids"))
        .collect()
    ] == ["", "", "�"]


@PROPERTY_SETTINGS
@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            ["<|endoftext|>", "<|ENDOFTEXT|>", "'S", "Σ ", "\x1c", "é", "42"]
        )
    )
)
def test_token_count_matches_reference_for_any_text(name, parts):
    counter, reference_count = counter_and_library(name)
    assert counter.count("".join(parts)) == reference_count("".join(parts))


def test_token_count_matches_reference_across_unicode():
    counter, reference_count = counter_and_library()
    code_points = [
        *range(0x2100),
        *random.Random(1).sample(
            [*range(0x2100, 0xD800), *range(0xE000, 0x20000)], 4000
        ),
    ]
    for text in (
        f"A{chr(code)}b {chr(code) * 2}'s 7{chr(code)}." for code in code_points
    ):
        assert counter.count(text) == reference_count(text), ascii(text)


def test_vocab_entry_is_single_token_only_if_reachable_by_merges(tmp_path):
    with open(resolve_tokenizer_path(WORD_TOKENIZER)) as file:
        config = json.load(file) | {"added_tokens": []}
    vocab = ["a", "b", "c</w>", "bc</w>", "ab", "abc</w>"]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(vocab)},
        "merges": [["b", "c</w>"], ["a", "b"], ["ab", "c</w>"]],
    }
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    counter = TokenCounter(str(tmp_path / "tokenizer.json"))
    assert counter.whole == {"c", "bc"}
    assert counter.count("abc bc") == 3


def test_counts_bytes_and_tokens_of_edge_case_documents(spark):
    counter, reference_count = counter_and_library()
    counts = count_tokens(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), counter
    )
    assert_same_rows(
        counts,
        [
            (doc_id, len((text or "").encode()), reference_count(text))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_token_lengths_match_reference_on_supplied_documents(spark, supplied_dir):
    _, reference_count = counter_and_library()
    expected = [
        (doc_id, len(text.encode()), reference_count(text))
        for doc_id, text in read_input_rows(supplied_dir)
    ]
    assert_same_rows(
        token_lengths(spark, supplied_dir), [(*row, row[2] > 2048) for row in expected]
    )


def test_empty_table(spark):
    assert encode_documents(documents(spark, []), piece_model()).collect() == []
    assert count_tokens(documents(spark, []), counter_and_library()[0]).collect() == []
