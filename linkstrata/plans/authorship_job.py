"""Build a page authorship report from an XML history export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linkstrata.operators.authorship import compute_authorship
from linkstrata.runtime.files import resolve_save_mode
from linkstrata.runtime.skew import repartition_if_small
from linkstrata.sources.dump import accepted_pages, parse_pages_in_full


def run_authorship_job(
    records: DataFrame, stop_words: Sequence[str], output: str, overwrite: bool = False
) -> DataFrame:
    """Run `compute_authorship` on valid records and write the report to ``<output>/authorship``."""
    spark = records.sparkSession
    path = f"{output}/authorship"
    mode = resolve_save_mode(spark, output, overwrite)
    histories = accepted_pages(
        parse_pages_in_full(repartition_if_small(records, "record_id"))
    )
    report = compute_authorship(histories, stop_words)
    report.write.parquet(path, mode)
    return spark.read.schema(report.schema).parquet(path)
