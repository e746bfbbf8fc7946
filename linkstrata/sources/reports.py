"""CSV reports and Parquet tables partitioned by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling them, as spreadsheets and bulk loaders expect, and preserve whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    mode: str = "errorifexists",
    sep: str = ",",
) -> None:
    """Write CSV part files, with nulls as empty fields and empty strings quoted."""
    df.write.csv(path, mode=mode, header=header, sep=sep, **CSV_DIALECT)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Read files written by `write_csv`, distinguishing nulls from empty strings."""
    return spark.read.csv(
        path,
        schema,
        header=header,
        sep=sep,
        multiLine=True,
        nullValue="\0",
        **CSV_DIALECT
    )


def publish_csv(df: DataFrame, path: str, header: bool = True) -> DataFrame:
    """Write a CSV report and read it back, so that it is computed and written only once.

    Requires at least two columns: a single null is written as a blank line, which readers skip.
    """
    write_csv(df, path, header)
    return read_csv(df.sparkSession, path, df.schema, header)


def write_by_year(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet with one ``revision_year=...`` folder per year, all years in one job."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode, "revision_year"
    )


def overwrite_year_partitions(df: DataFrame, path: str) -> None:
    """Overwrite the year partitions present in ``df``, leaving all others untouched."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, "overwrite", "revision_year")


def read_by_year(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all year partitions in the schema's column order. Also works if there are none."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
