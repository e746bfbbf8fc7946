"""Compact encoding of string arrays and string-keyed maps to reduce shuffle size.

Spark stores each array element with padding and an offset, so near-duplicate arrays compress
poorly. A single delimited string is smaller, and its near-duplicates compress well.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    map_from_arrays,
    map_keys,
    map_values,
    split,
    struct,
    when,
)
from pyspark.sql.types import MapType

SEPARATOR = "\x1f"


def _fields(strings: Column) -> list[Column]:
    """Encode the array as delimited ``text`` if it round-trips, otherwise keep it in ``as_is``."""
    text = array_join(strings, SEPARATOR)
    is_lossless = split(text, SEPARATOR) == strings
    return [
        when(is_lossless, text).alias("text"),
        when(~is_lossless, strings).alias("as_is"),
    ]


def pack(df: DataFrame, *columns: str) -> DataFrame:
    """Encode array and map columns as structs that `unpack` decodes losslessly."""

    def pack_column(name: str) -> Column:
        if isinstance(df.schema[name].dataType, MapType):
            return struct(*_fields(map_keys(name)), map_values(name).alias("values"))
        return struct(*_fields(col(name)))

    return df.withColumns({name: pack_column(name) for name in columns})


def unpack(df: DataFrame, *columns: str) -> DataFrame:
    """Restore the array and map columns encoded by `pack`."""

    def unpack_column(name: str) -> Column:
        packed = col(name)
        strings = coalesce(packed["as_is"], split(packed["text"], SEPARATOR))
        is_map = "values" in df.schema[name].dataType.names
        return map_from_arrays(strings, packed["values"]) if is_map else strings

    return df.withColumns({name: unpack_column(name) for name in columns})
