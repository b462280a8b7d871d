"""Input tables of the listing workload, read from one folder of Parquet files.

Each reader projects the columns the jobs use, so Parquet column pruning
keeps the scans narrow (the ``html`` column is only read where needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "catalog_options",
    "link_rows",
    "landed_pages",
    "fetch_log",
    "record_results",
    "resume_marker",
)

LINK_COLUMNS = (
    "line_no",
    "link_found",
    "url",
    "year",
    "manufacturer",
    "model_name",
    "part_name",
    "part_slug",
    "ic_description",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def catalog_options(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_options").select(
        "year", "make", "model", "parts", "load_failed"
    )


def with_optional_columns(df: DataFrame, names) -> DataFrame:
    """Select ``names`` by name; a column the input lacks reads as NULL text."""
    present = set(df.columns)
    return df.select(
        *[F.col(n) if n in present else F.lit(None).cast("string").alias(n) for n in names]
    )


def link_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Combined link table, bound by column name; absent optional columns are NULL."""
    return with_optional_columns(read_table(spark, folder, "link_rows"), LINK_COLUMNS)


def landed_pages(spark: SparkSession, folder: str, with_html: bool = True) -> DataFrame:
    cols = ["url", "html", "fetched_at"] if with_html else ["url", "fetched_at"]
    return read_table(spark, folder, "landed_pages").select(*cols)


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_log")


def record_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_results")


def resume_marker(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "resume_marker").select("year", "make")


def watched_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watched_pages").select("url", "html", "fetched_at")


def record_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_runs")
