"""Test line deduplication against handwritten cases and a brute-force reference."""

import random

from linkstrata.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
)

FOOTER = "Thanks for reading!!"


def test_keeps_duplicate_line_only_in_document_with_max_id(spark):
    short_line = FOOTER[:19]
    rare_line = "this line is in only two documents"
    rows = [
        (1, f"a\n{FOOTER}\n{short_line}\n{rare_line}\n{rare_line}\n{FOOTER}\n"),
        (2, f" \t{FOOTER.upper()}\r\n{short_line}\n{rare_line}"),
        (3, FOOTER),
        (9, f"{FOOTER}\n{short_line}\n{FOOTER}"),
        (10, None),
    ]
    expected = [
        (1, f"a\n{short_line}\n{rare_line}\n{rare_line}\n", 7, 2),
        (2, f"{short_line}\n{rare_line}", 3, 1),
        (3, "", 1, 1),
        (9, rows[3][1], 3, 0),
        (10, "", 1, 0),
    ]
    assert_same_rows(dedup_lines(documents(spark, rows)), expected)


def test_edge_cases_and_skewed_lines_match_brute_force(spark, large_plans):
    rng = random.Random(1)
    lines = [
        FOOTER,
        "É" * 20,
        "é" * 20,
        "😀" * 19,
        f" {FOOTER}",
        "",
        *(f"{n} " * 11 for n in range(40)),
    ]
    texts = ["\n".join(rng.choices(lines, k=4) + [FOOTER] * (n % 2)) for n in range(60)]
    rows = list(enumerate([f"{FOOTER}\nkept\n" * 30_000, *texts, *EDGE_CASE_TEXTS * 3]))
    rows += [rows[1], rows[1], (1, texts[5]), (None, texts[7]), (None, None)]
    docs = with_clashing_columns(documents(spark, rows))
    expected = brute_force.dedup_lines(rows)
    assert_same_rows(dedup_lines(docs), expected)
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated,
        [
            (row[0], text and row[1], *CLASHING_COLUMNS)
            for row, (_, text) in zip(expected, rows)
        ],
    )


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
