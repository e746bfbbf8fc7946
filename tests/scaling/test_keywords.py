"""Test that postings are not broadcast: they have too many rows even when their files are small."""

import pytest

from linkstrata.queries.text import page_keywords
from linkstrata.runtime import skew


@pytest.mark.parametrize("rows_per_salt", [5, skew.ROWS_PER_SALT])
def test_term_joins_are_not_broadcast(
    spark, odd_dir, capsys, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    page_keywords(spark, odd_dir).explain()
    joins = [
        line for line in capsys.readouterr().out.splitlines() if "Join [term#" in line
    ]
    assert joins and not any("Broadcast" in line for line in joins)
