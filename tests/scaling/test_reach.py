"""Reachability sketches are shuffled between blocks in compressed form and never materialized."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from linkstrata.graph import link_blocks
from linkstrata.graph.paths import reachable_pairs


def test_sketch_shuffle_size_is_bounded(spark, writes, shuffled_bytes, monkeypatch):
    monkeypatch.setattr(link_blocks, "MAX_BLOCK_LINKS", 5000)
    size = 3000
    targets = np.random.default_rng(0).integers(0, size, (size, 5))
    links = spark.createDataFrame(
        [
            (page, target, 2001)
            for page, row in enumerate(targets.tolist())
            for target in row
        ],
        "src long, dst long, revision_year int",
    )
    pages = spark.range(size).withColumn("revision_year", explode(lit([2001, 2002])))
    actual = {
        row[:2]: row.reachable_pairs for row in reachable_pairs(pages, links).collect()
    }
    reachable = np.eye(size, dtype=bool)
    for hops in range(1, 7):
        reachable |= reachable[targets].any(axis=1)
        assert actual[2001, hops] == pytest.approx(reachable.sum(), rel=0.1)
        assert actual[2002, hops] == size
    assert shuffled_bytes() < 8000 * size
    assert not any(write.columns & {"sketch", "sketches"} for write in writes)
