"""Link targets: the combined link table filtered, de-duplicated and selected.

``link_targets`` keeps lines flagged as found with a URL and keeps, per
URL, the earliest line of the file.  The de-duplication is one
aggregation on ``url``: ``min`` over a struct led by ``line_no`` picks the
whole first line, and its partial (map-side) step already collapses
repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsyard.functions.rules import has_text, is_found, record_key
from partsyard.sources import tables

TARGET_COLUMNS = ["line_no", "year", "make", "model", "part_name", "part_slug", "url", "ic_description"]
RECORD_COLUMNS = [
    "line_no",
    "record_key",
    "year",
    "make",
    "model",
    "part_name",
    "part_slug",
    "url",
    "ic_description",
]


def usable_lines(lines: DataFrame) -> DataFrame:
    """Lines flagged as found that carry a URL."""
    return lines.filter(is_found(F.col("link_found")) & has_text(F.col("url")))


def first_line_per_url(lines: DataFrame) -> DataFrame:
    """The earliest line (smallest ``line_no``) of each URL, all columns as stored."""
    first = lines.groupBy("url").agg(
        F.min(
            F.struct(
                "line_no",
                "year",
                F.col("manufacturer").alias("make"),
                F.col("model_name").alias("model"),
                "part_name",
                "part_slug",
                "ic_description",
            )
        ).alias("f")
    )
    return first.select(
        F.col("f.line_no").alias("line_no"),
        F.col("f.year").alias("year"),
        F.col("f.make").alias("make"),
        F.col("f.model").alias("model"),
        F.col("f.part_name").alias("part_name"),
        F.col("f.part_slug").alias("part_slug"),
        "url",
        F.col("f.ic_description").alias("ic_description"),
    )


def link_targets_from(lines: DataFrame) -> DataFrame:
    return first_line_per_url(usable_lines(lines))


def link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Found links with a URL, one per URL, first line of the file winning."""
    return link_targets_from(tables.link_rows(spark, folder))


def is_listing_part(part_name) -> "F.Column":
    """Engine assemblies and anything transmission (case-insensitive, untrimmed)."""
    name = F.lower(F.coalesce(part_name, F.lit("")))
    return (name == F.lit("engine assembly")) | name.contains("transmission")


def select_records(targets: DataFrame) -> DataFrame:
    return targets.filter(is_listing_part(F.col("part_name"))).select(
        "line_no",
        record_key(F.col("make"), F.col("year"), F.col("model"), F.col("part_slug")).alias("record_key"),
        *TARGET_COLUMNS[1:],
    )


def listing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Targets the listing job scrapes, each with its record key."""
    return select_records(link_targets(spark, folder)).select(*RECORD_COLUMNS)


def record_limit(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The first ``n`` selected records in file order, ranked, with the total.

    Only ``n`` rows are ranked: a distributed top-n picks them, so no
    global sort or single-partition window over all records is needed.
    """
    records = listing_records(spark, folder)
    total = records.count()
    first = records.orderBy("line_no").limit(n)
    from pyspark.sql import Window

    ranked = first.withColumn("record_idx", F.row_number().over(Window.orderBy("line_no")).cast("long"))
    return ranked.select(
        "record_idx",
        F.lit(total).cast("long").alias("total_records"),
        "line_no",
        "record_key",
        "url",
        "ic_description",
    )


def record_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Record keys shared by several selected records (their cached results collide)."""
    records = listing_records(spark, folder)
    return (
        records.groupBy("record_key")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.sort_array(F.collect_list("url")).alias("urls"),
            F.min("line_no").alias("first_line_no"),
        )
        .filter(F.col("n_records") >= 2)
    )


def link_dedup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """URLs with several usable lines, and whether those lines disagree."""
    lines = usable_lines(tables.link_rows(spark, folder))
    variant = F.struct("year", "manufacturer", "model_name", "part_name", "part_slug", "ic_description")
    per_variant = lines.groupBy("url", variant.alias("v")).agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first")
    )
    return (
        per_variant.groupBy("url")
        .agg(
            F.sum("n").cast("long").alias("n_lines"),
            F.min("first").alias("kept_line_no"),
            F.count(F.lit(1)).alias("n_variants"),
        )
        .filter(F.col("n_lines") >= 2)
        .withColumn("conflicting", F.col("n_variants") > 1)
    )


def link_found_rate_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Per make of the link table: lines, flagged lines, lines with URL, targets, selected."""
    lines = tables.link_rows(spark, folder)
    flagged = is_found(F.col("link_found"))
    per_make = lines.groupBy("manufacturer").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(flagged & has_text(F.col("url"))).alias("with_url"),
    )
    targets = link_targets_from(lines)
    per_target_make = targets.groupBy(F.col("make").alias("t_make")).agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_if(is_listing_part(F.col("part_name"))).alias("selected"),
    )
    joined = per_make.join(
        per_target_make, per_make["manufacturer"].eqNullSafe(per_target_make["t_make"]), "left"
    )
    return joined.select(
        "manufacturer",
        "lines",
        "flagged",
        "with_url",
        F.coalesce("targets", F.lit(0)).cast("long").alias("targets"),
        F.coalesce("selected", F.lit(0)).cast("long").alias("selected"),
    )
