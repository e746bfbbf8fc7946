"""Small tables embedded in the query plan as literals."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, inline, lit


def literal_table(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    """Return ``rows`` as a DataFrame with a broadcast hint. Reading it needs no Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return broadcast(spark.range(1, numPartitions=1).select(inline(parsed)))
