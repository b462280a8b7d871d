"""Catalog link expansion: year / make / model part options -> one link per part.

The catalog options table holds one row per listed model with its part
options in dropdown order.  Expansion is a narrow ``posexplode`` (no
shuffle); the options row position (``_metadata.row_index`` of the file)
keeps the listed order where a job needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsyard.functions.rules import catalog_url, has_text, named_struct
from partsyard.session import materialize, scratch_dir
from partsyard.sources import tables
from partsyard.sources.files import (
    LINK_SCHEMA,
    read_combined_links,
    read_links_csv,
    write_combined_links,
    write_links_csv,
    write_links_csv_by_year,
    write_marker,
)
from partsyard.sources.snapshots import Snapshots

DEFAULT_SITE = "https://parts.example.test"
DEFAULT_RUN_TS = "20260301000000"

LINK_COLUMNS = ["run_timestamp", "year", "make", "model", "part_name", "part_slug", "url", "part_count"]


def year_int(year) -> "F.Column":
    """Model year as an integer; a non-numeric year fails the job."""
    y = F.col(year) if isinstance(year, str) else year
    return F.coalesce(y.try_cast("int"), F.raise_error(F.concat(F.lit("non-numeric model year: "), F.coalesce(y, F.lit("NULL")))))


def options_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog options with their position in the table as written."""
    df = tables.read_table(spark, folder, "catalog_options")
    return df.select(
        "year",
        "make",
        "model",
        "parts",
        "load_failed",
        F.col("_metadata.file_path").alias("opt_file"),
        F.col("_metadata.row_index").alias("opt_row"),
    )


def _usable_parts() -> "F.Column":
    return F.filter(F.col("parts"), lambda p: F.coalesce(p["slug"], F.lit("")) != F.lit(""))


def expand_options(options: DataFrame, site: str, run_ts: str) -> DataFrame:
    """One row per usable part option, or one placeholder row per model.

    Parts with a NULL or empty slug are placeholders of the dropdown and are
    dropped.  A model whose part list failed to load, or that has no part
    left, yields one row with empty part fields, empty url and count 0.
    Keeps ``opt_file``, ``opt_row`` and ``part_pos`` for ordered jobs.
    """
    kept = _usable_parts()
    placeholder = F.col("load_failed") | (F.coalesce(F.size(kept), F.lit(0)) == 0)
    empty_part = F.array(named_struct(name=F.lit(""), slug=F.lit("")))
    part_list = F.when(placeholder, empty_part).otherwise(
        F.transform(kept, lambda p: named_struct(name=F.coalesce(p["name"], F.lit("")), slug=p["slug"]))
    )
    exploded = options.select(
        "*",
        F.when(placeholder, F.lit(0)).otherwise(F.size(kept)).cast("int").alias("part_count"),
        placeholder.alias("is_placeholder"),
        F.posexplode(part_list).alias("part_pos", "part"),
    )
    url = F.when(
        F.col("is_placeholder"), F.lit("")
    ).otherwise(catalog_url(F.lit(site), F.col("make"), F.col("year"), F.col("model"), F.col("part.slug")))
    return exploded.select(
        F.lit(run_ts).alias("run_timestamp"),
        "year",
        "make",
        "model",
        F.col("part.name").alias("part_name"),
        F.col("part.slug").alias("part_slug"),
        url.alias("url"),
        "part_count",
        "opt_file",
        "opt_row",
        "part_pos",
    )


def _links(spark, folder, site, run_ts, year_filter) -> DataFrame:
    opts = options_in_order(spark, folder)
    opts = opts.filter(year_filter(year_int("year")))
    return expand_options(opts, site, run_ts)


def catalog_links(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS, site: str = DEFAULT_SITE) -> DataFrame:
    """Catalog links for model years 2010 and later."""
    return _links(spark, folder, site, run_ts, lambda y: y >= 2010).select(*LINK_COLUMNS)


def catalog_links_by_year(
    spark: SparkSession,
    folder: str,
    run_ts: str = DEFAULT_RUN_TS,
    site: str = DEFAULT_SITE,
    out: str | None = None,
) -> DataFrame:
    """Catalog links for model years 2006 to 2013, written as one CSV folder per year and read back.

    The folders lie under ``out``, by default a fresh folder beside the
    checkpoints; the newest year is written first.
    """
    links = _links(spark, folder, site, run_ts, lambda y: y.between(2006, 2013)).select(*LINK_COLUMNS)
    target = out or scratch_dir(spark, "links-by-year")
    write_links_csv_by_year(links, target)
    return read_links_csv(spark, target).select(*LINK_COLUMNS)


def combined_links_build(spark: SparkSession, folder: str, out: str | None = None, site: str = DEFAULT_SITE) -> DataFrame:
    """The listing job's input: every line of the link table with its catalog link, written as CSV and read back.

    A line without a catalog link gets the flag 'false' and an empty url.
    """
    names = {"year": "year", "manufacturer": "make", "model_name": "model", "part_slug": "part_slug"}
    links = catalog_links(spark, folder, site=site).where("url <> ''")
    links = links.select(F.col("url"), *[F.col(c).alias(n) for n, c in names.items()]).dropDuplicates(list(names))
    lines = tables.link_rows(spark, folder)
    joined = lines.drop("link_found", "url").join(links, list(names), "left")
    found = joined.withColumn("link_found", F.when(F.col("url").isNull(), "false").otherwise("true"))
    rows = found.withColumn("url", F.coalesce("url", F.lit(""))).select(*lines.columns)
    target = out or scratch_dir(spark, "combined-links")
    write_combined_links(rows, target)
    return read_combined_links(spark, target)


# ---------------------------------------------------------------- resume


def read_marker(spark: SparkSession, folder: str) -> tuple[str | None, str | None]:
    """The stored resume marker (year, make); (None, None) when there is none.

    The marker table holds at most one row; more is an error.
    """
    rows = tables.resume_marker(spark, folder).limit(2).collect()
    if len(rows) > 1:
        raise ValueError("resume marker holds more than one row")
    if not rows:
        return None, None
    return rows[0]["year"], rows[0]["make"]


def resume_filter(marker_year: str | None, marker_make: str | None):
    """Predicate on options rows: True for rows a resumed walk still processes."""
    if not marker_year:
        return F.lit(True)
    last_year = int(marker_year)
    skip = year_int("year") < F.lit(last_year)
    if marker_make:
        skip = skip | ((F.col("year") == F.lit(marker_year)) & (F.lower(F.col("make")) <= F.lit(marker_make.lower())))
    return ~skip


def _resumed_options(spark, folder) -> DataFrame:
    marker_year, marker_make = read_marker(spark, folder)
    opts = options_in_order(spark, folder).filter(year_int("year") >= 2010)
    return opts.filter(resume_filter(marker_year, marker_make))


def _slice_ends(sizes: list[tuple[int, str, int]], slices: int) -> list[tuple[int, str]]:
    """The last (year, make) of each slice; slices hold whole makes and about as many models each."""
    ends, models, total = [], 0, sum(n for *_, n in sizes)
    for year, make, n in sizes:
        models += n
        if models * slices >= total * (len(ends) + 1):
            ends.append((year, make))
    return ends


def catalog_links_resume(
    spark: SparkSession,
    folder: str,
    run_ts: str = DEFAULT_RUN_TS,
    site: str = DEFAULT_SITE,
    out: str | None = None,
    slices: int = 8,
) -> DataFrame:
    """Catalog links of a walk restarted after the slices the stored marker says are done.

    The walk goes through years and makes in ascending order, in ``slices``
    steps.  Each step adds its links to the CSV output at ``out`` (by default a
    fresh folder beside the checkpoints) and stores its last (year, make) in
    one commit, so a walk that was stopped goes on from there when it is run
    again.  The marker is cleared at the end; the next run then adds a new
    walk to the output.  Returns the links of this walk.
    """
    snapshots = Snapshots(spark, out or scratch_dir(spark, "catalog-walk"))
    number, state = snapshots.latest()
    if not state.get("marker"):
        state = {"folders": state.get("folders", []), "walk": []}
    place = F.struct(year_int("year").alias("year"), F.lower("make").alias("make"))

    def at(marker) -> "F.Column":
        return F.struct(F.lit(marker[0]).alias("year"), F.lit(marker[1]).alias("make"))

    def commit(changes: dict) -> dict:
        if not snapshots.commit(number, state | changes):
            raise RuntimeError(f"another walk is writing to {snapshots.root}")
        return state | changes

    options = _resumed_options(spark, folder)
    if state.get("marker"):
        options = options.where(place > at(state["marker"]))
    # One row a year and make: bounded by the catalog's dropdowns, not by its models.
    sizes = options.groupBy(place.alias("place")).count().orderBy("place").collect()
    for end in _slice_ends([(*r["place"], r["count"]) for r in sizes], slices):
        due = options.where(place <= at(end))
        if state.get("marker"):
            due = due.where(place > at(state["marker"]))
        links = snapshots.new_folder("links")
        write_links_csv(expand_options(due, site, run_ts), snapshots.path(links))
        number += 1
        state = commit({"folders": [*state["folders"], links], "walk": [*state["walk"], links], "marker": end})
    number += 1
    state = commit({"marker": None})
    if not state["walk"]:
        return spark.createDataFrame([], LINK_SCHEMA)
    return read_links_csv(spark, [snapshots.path(name) for name in state["walk"]])


def resume_marker_update(spark: SparkSession, folder: str, finished: bool = False) -> DataFrame:
    """Marker to store: the last processed (year, make) slice, or none when finished."""
    stored = tables.resume_marker(spark, folder)
    if finished:
        return stored.limit(0)
    marker_year, marker_make = read_marker(spark, folder)
    opts = options_in_order(spark, folder).filter(year_int("year") >= 2010)
    opts = opts.filter(resume_filter(marker_year, marker_make))
    last = opts.agg(
        F.max(
            F.struct(
                year_int("year").alias("y"),
                F.lower("make").alias("lm"),
                F.col("make").alias("m"),
                F.col("year").alias("ys"),
            )
        ).alias("s")
    )
    # With no processed slice the stored marker is kept unchanged.
    keep = F.col("s").isNull()
    return last.select(
        F.when(keep, F.lit(marker_year)).otherwise(F.col("s.ys")).cast("string").alias("year"),
        F.when(keep, F.lit(marker_make)).otherwise(F.col("s.m")).cast("string").alias("make"),
    ).filter(~keep | F.lit(marker_year is not None or marker_make is not None))


def store_resume_marker(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The updated resume marker, stored as one file in a single step and read back.

    It replaces the file ``out``, by default a fresh one beside the checkpoints.
    """
    target = out or scratch_dir(spark, "resume-marker")
    write_marker(resume_marker_update(spark, folder), target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- capped


def catalog_links_capped(
    spark: SparkSession,
    folder: str,
    max_links: int = 25,
    run_ts: str = DEFAULT_RUN_TS,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Test-size expansion that stops once ``max_links`` real links are collected.

    Rows follow the dropdown walk: years in listed order, makes within a
    year in listed order, models in listed order, then part order.  A row is
    kept while fewer than ``max_links`` real links precede it, placeholders
    included.

    The links are counted per model row first, and only the rows before the
    cut are expanded.  The count before each row is a distributed prefix sum:
    rows are range-partitioned on the walk order and written once, the driver
    receives one count per partition (not the rows), and a running sum inside
    each range partition adds that partition's offset.
    """
    if max_links <= 0:
        raise ValueError("max_links must be positive")
    opts = options_in_order(spark, folder).filter(year_int("year") >= 2010)
    row = ["opt_file", "opt_row"]
    # First listed position of each year and each (year, make): grouped
    # minimums with map-side partial steps, so a hot make never lands in
    # one task, joined back on their (small) keys.
    year_first = opts.groupBy("year").agg(F.min(F.struct(*row)).alias("year_first"))
    make_first = opts.groupBy("year", "make").agg(F.min(F.struct(*row)).alias("make_first"))
    real = F.when(F.col("load_failed"), 0).otherwise(F.coalesce(F.size(_usable_parts()), F.lit(0))).cast("long").alias("real")
    sizes = opts.select("year", "make", *row, real).join(year_first, "year").join(make_first, ["year", "make"])
    order = ["year_first", "make_first", *row]
    sizes = sizes.select(*order, "real").repartitionByRange(*order).withColumn("pid", F.spark_partition_id())
    sizes = materialize(sizes, "links-per-model")
    offsets, total = [], 0
    for r in sorted(sizes.groupBy("pid").agg(F.sum("real").alias("n")).collect()):
        offsets.append((r["pid"], total))
        total += r["n"]
    offset_df = spark.createDataFrame(offsets, "pid int, offset long")
    before = Window.partitionBy("pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.col("offset") + F.coalesce(F.sum("real").over(before), F.lit(0))
    # One offset per range partition: bounded by the partition count.
    reached = sizes.join(F.broadcast(offset_df), "pid").select(*row, prior.alias("prior")).filter(F.col("prior") < max_links)
    reached = materialize(reached, "models-before-cut")
    links = expand_options(opts.join(reached, row, "left_semi"), site, run_ts).join(reached, row)
    return links.filter(F.col("prior") + F.col("part_pos") < max_links).select(*LINK_COLUMNS)


# ---------------------------------------------------------------- counts


def catalog_level_counts(spark: SparkSession, folder: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Options listed per dropdown level, plus the number of real links (years >= 2010)."""
    opts = tables.catalog_options(spark, folder).select("year", "make", "model")
    years = opts.agg(F.count_distinct("year").alias("n")).select(
        F.lit("year").alias("level"), F.lit("").alias("parent"), "n"
    )
    makes = opts.groupBy("year").agg(F.count_distinct("make").alias("n")).select(
        F.lit("make").alias("level"), F.col("year").alias("parent"), "n"
    )
    models = opts.groupBy("year", "make").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("model").alias("level"), F.concat_ws("|", "year", "make").alias("parent"), "n"
    )
    links = (
        _links(spark, folder, site, DEFAULT_RUN_TS, lambda y: y >= 2010)
        .agg(F.count_if(has_text(F.col("url"))).alias("n"))
        .select(F.lit("link").alias("level"), F.lit("").alias("parent"), "n")
    )
    return years.unionByName(makes).unionByName(models).unionByName(links)


def catalog_failed_models(spark: SparkSession, folder: str) -> DataFrame:
    """Models whose part list failed to load or had no usable part, to crawl again."""
    opts = tables.catalog_options(spark, folder)
    usable = F.exists(F.col("parts"), lambda p: F.coalesce(p["slug"], F.lit("")) != F.lit(""))
    bad = opts.filter(F.col("load_failed") | ~F.coalesce(usable, F.lit(False)))
    return bad.groupBy("year", "make", "model").agg(
        F.when(F.bool_or("load_failed"), F.lit("failed")).otherwise(F.lit("no_parts")).alias("reason"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def catalog_link_count(spark: SparkSession, folder: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Real links, placeholder rows and listed models per year (years >= 2010)."""
    links = _links(spark, folder, site, DEFAULT_RUN_TS, lambda y: y >= 2010)
    return links.groupBy("year").agg(
        F.count_if(has_text(F.col("url"))).alias("links"),
        F.count_if(~has_text(F.col("url"))).alias("placeholders"),
        F.count_if(F.col("part_pos") == 0).alias("models"),
    )


def catalog_new_links(spark: SparkSession, folder: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Real catalog links not yet in the combined link table, for their first fetch."""
    links = _links(spark, folder, site, DEFAULT_RUN_TS, lambda y: y >= 2010).filter(has_text(F.col("url")))
    known = tables.link_rows(spark, folder).select("url").filter(F.col("url").isNotNull())
    fresh = links.join(known, "url", "left_anti")
    first = fresh.groupBy("url").agg(
        F.min(
            F.struct(
                year_int("year").alias("y"),
                F.col("make"),
                F.col("model"),
                F.col("part_pos"),
                F.col("year"),
                F.col("part_name"),
                F.col("part_slug"),
            )
        ).alias("f")
    )
    return first.select(
        "url",
        F.col("f.year").alias("year"),
        F.col("f.make").alias("make"),
        F.col("f.model").alias("model"),
        F.col("f.part_name").alias("part_name"),
        F.col("f.part_slug").alias("part_slug"),
    )


def links_csv_export(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Write catalog links as header CSV to a fresh folder and read them back by name."""
    target = out or scratch_dir(spark, "catalog-links-csv")
    write_links_csv(catalog_links(spark, folder, run_ts, site), target)
    return read_links_csv(spark, target).select(*LINK_COLUMNS)
