"""Test PII detection rules, the semi-Markov CRF and redaction. All PII here is synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkstrata.llm.pii import find_pii, fit_pii_model, redact_pii
from linkstrata.llm.pii_examples import generate_synthetic_examples
from linkstrata.llm.pii_rules import Span, rule_spans
from linkstrata.llm.pii_segments import FEATURE_BITS, Segments
from linkstrata.llm.queries import personal_data
from linkstrata.llm.semi_crf import SemiCrf, TrainingBatch
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    with_clashing_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_regex_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return {
            "email": True,
            "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (*match.span(), kind) for kind, match in matches if is_valid(kind, match[0])
    ]


def enumerate_labellings(model: SemiCrf, text: str) -> list[tuple[float, list[Span]]]:
    segments = Segments([text])
    starts = segments.tokens.values
    candidates = [[(1, 0, 0.0)] for _ in starts]
    for length, start_indices, features in segments.candidates():
        for start_index, feature_ids in zip(start_indices, features):
            candidates[start_index] += [
                (length, n + 1, score)
                for n, score in enumerate(model.weights[feature_ids].sum(axis=0))
            ]

    def enumerate_paths(pos: int, prev_label: int):
        if pos == len(starts):
            yield model.transitions[prev_label, 0], []
            return
        for length, label, score in candidates[pos]:
            segment_spans = (
                [
                    Span(
                        starts[pos],
                        segments.ends[pos + length - 1],
                        model.kinds[label - 1],
                    )
                ]
                if label
                else []
            )
            for suffix_score, suffix_spans in enumerate_paths(pos + length, label):
                yield model.transitions[
                    prev_label, label
                ] + score + suffix_score, segment_spans + suffix_spans

    return list(enumerate_paths(0, 0))


def random_model(seed: int) -> SemiCrf:
    rng = np.random.default_rng(seed)
    transitions = rng.normal(0, 0.4 * (1 + seed % 3), (3, 3))
    transitions[0, 0] = 0
    return SemiCrf(
        ("a", "b"), rng.normal(-0.1, 0.6, (1 << FEATURE_BITS, 2)), transitions
    )


@pytest.fixture(scope="module")
def model(spark, supplied_dir):
    return fit_pii_model(spark.read.parquet(f"{supplied_dir}/documents.parquet"))


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (",
                "b.c",
                "1",
                "0255",
                "256",
                "1.2.3",
                "4111111111111111",
                "555-0100",
            ]
        )
    )
)
def test_rules_match_reference_regexes(parts):
    text = "".join(parts * 2)
    assert rule_spans(text) == find_regex_spans(text)


def test_rules_run_in_linear_time_on_repeated_characters():
    assert (
        rule_spans("a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1 " + "2" * 500_000)
        == []
    )


@pytest.mark.parametrize("seed", range(12))
def test_decoding_and_loss_match_exhaustive_enumeration(seed):
    model, text = random_model(seed), "see 12-3 x@y z"
    labellings = enumerate_labellings(model, text)
    best_score, best_spans = max(labellings)
    assert model.predict(["7 before", text, ""])[1:] == [best_spans, []]
    loss, *_ = TrainingBatch(
        [(text, best_spans), ("", [])], model.kinds
    ).loss_and_gradient(model)
    assert loss == pytest.approx(
        np.logaddexp.reduce([score for score, _ in labellings]) - best_score
    )


def test_gradient_matches_finite_differences():
    model = random_model(0)
    batch = TrainingBatch(
        [("at 12 34 now", [Span(3, 5, "a"), Span(6, 8, "b")]), ("x@y", [])], model.kinds
    )
    loss, feature_ids, weight_grad, transition_grad = batch.loss_and_gradient(model)
    checks = [
        (model.weights, (feature_ids[n], 1), weight_grad[n, 1])
        for n in range(0, len(feature_ids), 9)
    ]
    for params, index, grad in checks + [
        (model.transitions, index, transition_grad[index])
        for index in [(0, 1), (1, 2), (2, 0)]
    ]:
        params[index] += 1e-6
        assert (batch.loss_and_gradient(model)[0] - loss) / 1e-6 == pytest.approx(
            grad, abs=1e-4
        )
        params[index] -= 1e-6


def test_accuracy_on_held_out_examples(model):
    examples = generate_synthetic_examples(
        1000, "amber birch cedar dune ember fjord grove heath".split(), seed=99
    )
    expected = {(n, span) for n, (_, spans) in enumerate(examples) for span in spans}
    predicted = {
        (n, span)
        for n, spans in enumerate(model.predict([text for text, _ in examples]))
        for span in spans
    }
    assert len(expected & predicted) > 0.96 * max(len(expected), len(predicted))


def test_redaction_handles_edge_cases(spark, model):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "In 2019, version 2.0 cost $1,200.50 until 2020-03-14 at 10:30.",
        "7 x " * 5000,
    ]
    redactions = {
        "Write to ann [at] example [dot] org or call (202) 555-0142 today.": (
            "Write to <EMAIL> or call <PHONE> today."
        ),
        "😀 Dr. Quill Varnish has SSN 000-12-3456, host 10.0.0.7.": (
            "😀 <NAME> has SSN <NATIONAL_ID>, host <IP>."
        ),
        "word " * 50_000 + "ann.b@example.org": "word " * 50_000 + "<EMAIL>",
    }
    cases = [
        (n % 3 or None, *pair)
        for n, pair in enumerate([*zip(clean_texts, clean_texts), *redactions.items()])
    ]
    docs = with_clashing_columns(documents(spark, [row[:2] for row in cases]))
    assert_same_rows(
        redact_pii(docs, model),
        [(n, redacted, *CLASHING_COLUMNS) for n, _, redacted in cases],
    )
    assert sum(len(row.spans) for row in find_pii(docs, model).collect()) == 6


def test_model_preserves_rule_spans_and_adds_only_secrets_and_cards(
    spark, supplied_dir
):
    texts = dict(read_input_rows(supplied_dir))
    for row in personal_data(spark, supplied_dir).collect():
        text = texts.pop(row.doc_id)
        regex_spans = sorted(find_regex_spans(text), key=lambda span: span[0])
        expected_spans = [f"{kind}:{start}:{end}" for start, end, kind in regex_spans]
        assert list(row[1:5]) == [
            sum(span[2] == kind for span in regex_spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        secrets = {
            f"secret:{key.start()}:{key.end()}"
            for key in re.finditer("[0-9a-fA-F]{40}", text)
        }
        # The card rule matches two adjacent numbers as one, which then fails validation.
        cards = {
            f"card:{card.start()}:{card.end()}"
            for card in re.finditer(r"\b\d{16}\b", text)
        }
        spans = row.spans.split(",")
        assert [span for span in spans if span in expected_spans] == expected_spans
        assert set(spans) <= {"", *expected_spans, *secrets, *cards}
        assert 'token = "' not in text or secrets & set(spans)
    assert not texts


def test_empty_table(spark):
    docs = documents(spark, [])
    assert find_pii(docs, fit_pii_model(docs, invented=64)).collect() == []
