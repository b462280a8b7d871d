"""File sinks and their matching readers: header CSV, JSON lines, resume marker.

CSV cells are quoted with ``"`` and inner quotes doubled.  On reading, a
quoted empty cell stays the empty string while an unquoted empty cell is
NULL, so '' and NULL survive a round trip.  Columns are bound by header
name, never by position.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A cell text that never occurs in data: makes a quoted "" read back as ''.
_NO_NULL_TOKEN = "\u0000"

LINK_SCHEMA = T.StructType(
    [
        T.StructField("run_timestamp", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("part_name", T.StringType()),
        T.StructField("part_slug", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("part_count", T.IntegerType()),
    ]
)


def _csv_writer(df: DataFrame):
    return (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_links_csv(links: DataFrame, path: str) -> None:
    """Catalog links as UTF-8 header CSV with the eight link columns in order."""
    _csv_writer(links.select(*LINK_SCHEMA.fieldNames())).csv(path)


def write_links_csv_by_year(links: DataFrame, path: str) -> None:
    """One CSV folder per model year, newest year first; every file still carries its year column.

    Each year is written by as many tasks as its rows arrive in, so a year
    with very many links is no single task's work.
    """
    years = [r["year"] for r in links.select("year").distinct().collect()]
    for year in sorted(years, reverse=True):
        write_links_csv(links.where(F.col("year") == year), f"{path}/model_year={year}")


def read_csv_by_header(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Header CSV with every column as text, bound by header name."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("nullValue", _NO_NULL_TOKEN)
        .option("inferSchema", False)
        .csv(path)
    )


def read_links_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    df = read_csv_by_header(spark, path)
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in LINK_SCHEMA.fields
        ]
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """UTF-8 JSON, one object per line; NULL fields are written as null."""
    df.write.mode(mode).option("ignoreNullFields", False).option("encoding", "UTF-8").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("encoding", "UTF-8").json(path)


def write_marker(marker: DataFrame, path: str) -> None:
    """Replace the resume marker, a single Parquet file at ``path``, in one step.

    The new marker is written beside the old one and then renamed over it, so
    a crash leaves either the old marker or the new one.
    """
    spark = marker.sparkSession
    staged = f"{path}.{uuid.uuid4().hex}.new"
    marker.select("year", "make").coalesce(1).write.parquet(staged)
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source = hadoop.Path(staged)
    files = source.getFileSystem(conf)
    part = next(s.getPath() for s in files.listStatus(source) if s.getPath().getName().startswith("part-"))
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    target = files.makeQualified(hadoop.Path(path))
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(part, target, how)
    files.delete(source, True)


def write_combined_links(rows: DataFrame, path: str) -> None:
    """Link table rows as header CSV in ``line_no`` order, without that column."""
    _csv_writer(rows.orderBy("line_no").drop("line_no")).csv(path)


def read_combined_links(spark: SparkSession, path: str) -> DataFrame:
    """The link table from header CSV, bound by column name; absent columns and empty cells read as ''.

    ``line_no`` is the record's position over all files in name order, the
    header being line 1.
    """
    from partsyard.session import materialize
    from partsyard.sources.tables import LINK_COLUMNS, with_optional_columns

    read = read_csv_by_header(spark, path).select("*", F.col("_metadata.file_name").alias("file"))
    names = [c for c in LINK_COLUMNS if c != "line_no"]
    rows = with_optional_columns(read, [*names, "file"]).withColumn("at", F.monotonically_increasing_id())
    rows = materialize(rows, "combined-links")
    # A file is read by one task, in order; the list of files is small.
    before, starts = 2, []
    for r in sorted(rows.groupBy("file").agg(F.min("at").alias("first"), F.count("*").alias("n")).collect(), key=lambda r: r["file"]):
        starts.append((r["file"], before - r["first"]))
        before += r["n"]
    shift = spark.createDataFrame(starts, "file string, shift long")
    placed = rows.join(F.broadcast(shift), "file")
    return placed.select((F.col("at") + F.col("shift")).alias("line_no"), *[F.coalesce(c, F.lit("")).alias(c) for c in names])
