"""Helpers for applying vectorised Python functions to a column in bounded-size slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 2 << 20
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches() -> None:
    """Set a small Arrow batch size on the session, unless one is already configured.

    Each task holds several copies of a batch off-heap, and the default is 64 MB.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive text or list slices of at most ``limit`` bytes or entries, plus one row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 1) // limit
    splits = np.flatnonzero(np.diff(slice_ids)) + 1
    for start, end in pairwise([0, *splits.tolist(), len(values)]):
        yield values[start:end]


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on one slice at a time, regardless of batch size."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, limit))

    limit_arrow_batches()
    return arrow_udf(process_batches, result_type)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func``, which returns one value per text, to a column cleaned by `sanitize_utf8`."""
    return make_sliced_udf(func, result_type, limit)(sanitize_utf8(text))
