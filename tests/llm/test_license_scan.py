"""Test license scanning against a naive phrase search and handwritten notices."""

import random

import pytest

from linkstrata.llm.license_scan import scan_licenses
from linkstrata.llm.license_templates import DEFAULT_TEMPLATES, Template
from linkstrata.llm.queries import license_labels
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_words,
    read_input_rows,
    with_clashing_columns,
)

LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def summarize_license_mentions(doc_id, text) -> tuple:
    words = tokenize_words(text)
    phrases = [(name.split(), label) for name, label in LICENSE_LABELS.items()]
    matches = [
        (start, label)
        for phrase, label in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, ",".join(labels)


def test_license_mentions_match_naive_search(spark, supplied_dir, tmp_path):
    rng = random.Random(1)
    words = [
        "GNU General",
        "gnu",
        "public",
        "Public-License",
        "license",
        "Apache",
        "cc",
        "BY",
        "mit",
        "é",
        "x",
        "\n",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "MIT License. " * 5000,
        "mit license",
        "mıt lİcense",
        "gnu general x public license",
    ]
    rows = [
        *read_input_rows(supplied_dir),
        *enumerate(texts),
        (1, texts[1]),
        (None, "cc by"),
    ]
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = license_labels(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in actual], [summarize_license_mentions(*row) for row in rows]
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_notices_require_all_key_phrases_near_expected_offsets(spark):
    notice = "Redistribution and use in source and binary forms, {} are permitted provided that"
    cases = {
        notice.format("with or without modification,"): {"bsd"},
        notice.format("changed or not changed at all,"): {"bsd"},
        notice.format("x " * 20): set(),
        "Redistribution and use in source and binary forms is forbidden": set(),
        "Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
        "Version 2.0 of our tool has an Apache License": {"apache"},
        "the GNU General Public License, version 3": {"gpl", "gpl-3.0"},
        "the GNU Lesser General Public License": {"lgpl"},
        "CC BY-NC 4.0. All rights reserved.": {
            "cc-by",
            "cc-by-nc",
            "all-rights-reserved",
        },
    }
    actual = sorted(scan_licenses(documents(spark, list(enumerate(cases)))).collect())
    assert [{match.label for match in row.matches} for row in actual] == list(
        cases.values()
    )
    assert 1 > actual[0].matches[0].score > actual[1].matches[0].score > 0


def test_every_template_matches_its_own_text_fully(spark):
    rows = [
        (doc_id, template.text) for doc_id, template in enumerate(DEFAULT_TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert {match.template: match.score for match in row.matches}[
            DEFAULT_TEMPLATES[row.doc_id].name
        ] == 1


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(documents(spark, []), [Template("vague", "vague", "some words")])


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
