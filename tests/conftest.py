import os

import pyarrow.parquet as pq
import pytest

from linkstrata.runtime import skew
from linkstrata.runtime.session import build_session
from tests import odd_wiki


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied_dir() -> str:
    """Directory of the supplied test tables at the scale factor set by ``TEST_SCALE``."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_wiki.write_tables(tmp_path_factory.mktemp("odd"), **odd_wiki.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_wiki.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory, supplied_dir) -> str:
    """Directory of the supplied test tables combined with edge-case rows."""
    rows_by_table = odd_wiki.tables() | {"stop_words": []}
    for name, columns in odd_wiki.TABLE_SCHEMAS.items():
        supplied_table = pq.read_table(
            f"{supplied_dir}/{name}.parquet", columns=list(columns)
        )
        rows_by_table[name] += [
            tuple(row.values()) for row in supplied_table.to_pylist()
        ]
    return odd_wiki.write_tables(tmp_path_factory.mktemp("mixed"), **rows_by_table)


@pytest.fixture
def large_plans(shuffle_joins, monkeypatch):
    """Lower the size and skew thresholds to force large-table plans with many hot keys."""
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(skew, "PAIRS_PER_TILE", 16)


@pytest.fixture
def shuffle_joins(spark):
    """Disable automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
