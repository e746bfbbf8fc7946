from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from typing import NamedTuple

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter


class Write(NamedTuple):
    """A recorded table write: its columns, row count and the columns of each planned shuffle."""

    columns: set[str]
    rows: int
    shuffles: list[set[str]]


def _collect_shuffle_columns(node) -> list[set[str]]:
    if node.nodeName() == "AdaptiveSparkPlan":
        return _collect_shuffle_columns(node.initialPlan())
    node_shuffles = (
        [set(node.schema().fieldNames())] if node.nodeName() == "Exchange" else []
    )
    children = node.children()
    return sum(
        (_collect_shuffle_columns(children.apply(i)) for i in range(children.size())),
        node_shuffles,
    )


@pytest.fixture
def writes(monkeypatch) -> list[Write]:
    """Record every Parquet table that Spark writes during the test."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def write_and_record(writer, path, *args, **options):
        original_parquet(writer, path, *args, **options)
        plan = writer._df._jdf.queryExecution().executedPlan()
        recorded_writes.append(
            Write(
                set(writer._df.columns),
                ds.dataset(path).count_rows(),
                _collect_shuffle_columns(plan),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return recorded_writes


@pytest.fixture
def shuffled_bytes(spark) -> Callable[[], int]:
    """Return a function that sums the sizes of the shuffle files created since the test began."""
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in block_manager.localDirs()]

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    baseline = get_shuffle_file_sizes()
    return lambda: sum(
        size for file, size in get_shuffle_file_sizes().items() if file not in baseline
    )
