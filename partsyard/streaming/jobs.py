"""Streaming jobs over landed pages, link rows and the fetch log.

Each job reads its table as a file stream with a checkpoint.  Runs use
``trigger(availableNow=True)``: process all input present, then stop; a
restart goes on from the checkpoint without redoing finished input.  Page
content comes parsed from the page store, so no html is kept in streaming
state.  Each function returns the final table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsyard.functions import rules as R
from partsyard.plans.listings import CORE_COLUMNS, listings_of_pages
from partsyard.plans.page_store import PageStore
from partsyard.plans.pages import counts_from
from partsyard.plans.run import MAX_PAGES
from partsyard.plans.targets import TARGET_COLUMNS, first_line_per_url, usable_lines
from partsyard.session import scratch_dir
from partsyard.sources import tables
from partsyard.streaming.upsert import KeyedTable, run_available_now


def _stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """File stream over a table, which is a folder of Parquet files or one file; ``max_files`` at a time."""
    path = tables.table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(folder)


def _locations(spark: SparkSession, out_root: str | None, name: str) -> tuple[str, str]:
    root = (out_root or scratch_dir(spark, name)).rstrip("/")
    return f"{root}/table", f"{root}/_checkpoint"


# ---------------------------------------------------------------- listings

STREAM_LISTING_COLUMNS = ["page_url", "row_no", "fetched_at"] + CORE_COLUMNS[2:]


def _listing_rows(pages: DataFrame) -> DataFrame:
    rows = listings_of_pages(pages, keep=("url", "fetched_at"))
    return rows.select(F.col("url").alias("page_url"), "row_no", "fetched_at", *CORE_COLUMNS[2:])


def stream_listings_upsert(
    spark: SparkSession, folder: str, out_root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Listings of each url's current page, kept current by a restartable stream.

    A micro-batch replaces the listings of the urls that landed with those of
    their current pages, so pages may land in any order.
    """
    location, checkpoint = _locations(spark, out_root, "stream-listings")
    store = PageStore(spark, folder).refresh()
    table = KeyedTable(spark, location, _listing_rows(store.current()).schema, "page_url")
    landed = _stream(spark, folder, "landed_pages", max_files).select("url")

    def upsert(batch: DataFrame, batch_no: int) -> None:
        urls = batch.select("url", R.base_url_of(F.col("url")).alias("base_url"))
        rows = _listing_rows(store.refresh().current(urls))
        table.upsert(batch_no, rows, urls.select(F.col("url").alias("page_url")))

    run_available_now(landed.writeStream.foreachBatch(upsert), checkpoint)
    return table.read()


# ---------------------------------------------------------------- crawl progress


def crawl_progress(pages: DataFrame) -> DataFrame:
    """How far each paginated target has been read, and the page to fetch next.

    ``pages`` holds current pages, all those of a target or none.  A target is
    read up to the first page that is missing or has no listings; it is
    finished if that page is there, or after MAX_PAGES pages.
    """
    base, n = F.col("base_url"), F.col("page_no")
    counted = counts_from(pages).select(
        "url", R.base_url_of(F.col("url")).alias("base_url"), R.page_no_of(F.col("url")).alias("page_no"),
        (F.col("layout") != "empty").alias("there"), "n_listings", "bytes",
    )
    belongs = n.between(1, MAX_PAGES) & (F.col("url") == R.page_url(base, n))
    placed = counted.withColumn("page_no", F.when(belongs, n))
    good = F.col("page_no").isNotNull() & (F.col("n_listings") > 0)
    before = Window.partitionBy("base_url").orderBy(F.col("page_no").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.count_if(good).over(before), F.lit(0)) == F.col("page_no") - 1
    run = placed.withColumn("good", good).withColumn("reached", F.coalesce(reached, F.lit(False)))
    done = F.col("reached") & F.col("good")
    total = run.groupBy("base_url").agg(
        F.count_if(done).cast("int").alias("pages_done"),
        F.coalesce(F.sum(F.when(done, F.col("n_listings"))), F.lit(0)).cast("long").alias("listings"),
        F.coalesce(F.sum(F.when(done, F.col("bytes"))), F.lit(0)).cast("long").alias("bytes"),
        F.bool_or(F.col("reached") & ~F.col("good") & F.col("there")).alias("finished"),
    )
    following = F.col("pages_done") + 1
    open_ = ~F.col("finished") & (following <= MAX_PAGES)
    return total.select("base_url", "pages_done", "listings", "bytes", F.when(open_, R.page_url(base, following)).alias("next_url"))


def stream_crawl_progress(
    spark: SparkSession, folder: str, out_root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Progress of every paginated target of a running crawl; see :func:`crawl_progress`."""
    location, checkpoint = _locations(spark, out_root, "stream-crawl-progress")
    fields = "base_url string, pages_done int, listings long, bytes long, next_url string"
    table = KeyedTable(spark, location, fields, "base_url")
    store = PageStore(spark, folder)
    landed = _stream(spark, folder, "landed_pages", max_files).select(R.base_url_of(F.col("url")).alias("base_url"))

    def upsert(batch: DataFrame, batch_no: int) -> None:
        table.upsert(batch_no, crawl_progress(store.refresh().current(batch)), batch)

    run_available_now(landed.writeStream.foreachBatch(upsert), checkpoint)
    return table.read()


# ---------------------------------------------------------------- link targets


def stream_link_targets(
    spark: SparkSession, folder: str, out_root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Link targets (first line per url wins) maintained by a restartable stream."""
    location, checkpoint = _locations(spark, out_root, "stream-link-targets")
    fields = "line_no long, year string, make string, model string, part_name string, part_slug string, url string, ic_description string"
    table = KeyedTable(spark, location, fields, "url")
    lines = tables.with_optional_columns(_stream(spark, folder, "link_rows", max_files), tables.LINK_COLUMNS)

    def earliest(rows: DataFrame) -> DataFrame:
        return first_line_per_url(rows.withColumnsRenamed({"make": "manufacturer", "model": "model_name"}))

    def upsert(batch: DataFrame, batch_no: int) -> None:
        firsts = first_line_per_url(batch)
        table.upsert(batch_no, firsts, firsts, settle=earliest)

    run_available_now(usable_lines(lines).writeStream.foreachBatch(upsert), checkpoint)
    return table.read().select(*TARGET_COLUMNS)


# ---------------------------------------------------------------- windows


def _pages_by_hour(landed: DataFrame) -> DataFrame:
    html = F.col("html")
    hours = landed.groupBy(F.window("fetched_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum(F.octet_length(html)), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(~R.has_text(html)).alias("empty_pages"),
    )
    return hours.select(F.col("window.start").alias("window_start"), "pages", "bytes", "empty_pages")


def stream_pages_hourly(
    spark: SparkSession, folder: str, out_root: str | None = None, lateness: str = "3 days", max_files: int | None = None
) -> DataFrame:
    """Landed pages, bytes and empty pages per UTC hour of fetch time, late rows included.

    An hour is written to the output once, when no row of it is awaited any
    more: the greatest fetch time seen is ``lateness`` past its end.  The
    hours after the last written one are still open; the result has them as
    they stand, counted from the rows landed since.
    """
    location, checkpoint = _locations(spark, out_root, "stream-pages-hourly")
    landed = _stream(spark, folder, "landed_pages", max_files).withWatermark("fetched_at", lateness)
    closed = _pages_by_hour(landed).writeStream.outputMode("append").format("parquet").option("path", location)
    run_available_now(closed, checkpoint)
    written = spark.read.schema("window_start timestamp, pages long, bytes long, empty_pages long").parquet(location)
    last = written.agg(F.max("window_start")).first()[0]
    recent = tables.landed_pages(spark, folder)
    if last is not None:
        recent = recent.where(F.col("fetched_at") >= F.lit(last) + F.expr("INTERVAL 1 HOUR"))
    return written.unionByName(_pages_by_hour(recent))


def stream_fetch_failures(
    spark: SparkSession, folder: str, out_root: str | None = None, lateness: str = "1 day", max_files: int | None = None
) -> DataFrame:
    """Fetch attempts, failures and 404s in 30-minute windows sliding every 10 minutes."""
    location, checkpoint = _locations(spark, out_root, "stream-fetch-failures")
    log = _stream(spark, folder, "fetch_log", max_files).withWatermark("started_at", lateness)
    status = F.col("http_status")
    agg = log.groupBy(F.window("started_at", "30 minutes", "10 minutes")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status.isNull() | (status >= 500)).alias("failures"),
        F.count_if(status == 404).alias("not_found"),
    )
    out = agg.select(F.col("window.start").alias("window_start"), "attempts", "failures", "not_found")
    table = KeyedTable(spark, location, "window_start timestamp, attempts long, failures long, not_found long", "window_start")
    changed = out.writeStream.outputMode("update").foreachBatch(lambda batch, batch_no: table.upsert(batch_no, batch, batch))
    run_available_now(changed, checkpoint)
    return table.read()
