"""Jobs of the listing run, each ``(spark, folder, **params) -> DataFrame``.

All of them read the link table and the landed pages through one
``ListingRun``; see ``partsyard.plans.run`` for the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partsyard.functions import rules as R
from partsyard.plans.catalog import DEFAULT_RUN_TS
from partsyard.plans.run import LISTING_COLUMNS, ListingRun
from partsyard.session import materialize, scratch_dir
from partsyard.sources.files import read_json_lines, write_json_lines


def application_match(spark: SparkSession, folder: str) -> DataFrame:
    """Fitment applications of each record's base page matching its description."""
    return ListingRun(spark, folder).application_match


def application_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Records with applications and a description but no matching application."""
    return ListingRun(spark, folder).application_unmatched


def closest_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The application most like the description of each record that matches none, and what it would bring.

    Likeness is the share of words that both texts have, of the words in
    either.  ``listings`` counts those of the application's page run.
    """
    run = ListingRun(spark, folder)

    def words(text: str) -> F.Column:
        return F.array_distinct(F.filter(F.split(R.norm_text(F.col(text)), r"[ ,()]+"), lambda w: w != ""))

    unmatched = materialize(run.application_unmatched.select("line_no", "record_key", "ic_description"), "unmatched-records")
    pairs = run.record_apps.drop("record_key", "ic_description").join(unmatched, "line_no")
    pairs = pairs.withColumn("a", words("ic_description")).withColumn("b", words("application_text"))
    either = F.size(F.array_union("a", "b"))
    alike = F.when(either > 0, F.size(F.array_intersect("a", "b")) / either).otherwise(0.0)
    fields = ["app_pos", "application_text", "application_id", "application_url"]
    best = F.max(F.struct(alike.alias("similarity"), (-F.col("app_pos")).alias("first"), *fields)).alias("best")
    found = pairs.groupBy("line_no").agg(best).select("line_no", "best.*").filter(F.col("similarity") > 0)
    found = materialize(found.drop("first"), "closest-applications")
    run.targets = found.withColumn("target_url", F.col("application_url"))
    listings = run.page_prefix.groupBy("line_no").agg(F.sum("n_listings").alias("listings"))
    return unmatched.join(found, "line_no", "left").join(listings, "line_no", "left").select(
        "line_no", "record_key", "ic_description", *fields,
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"), F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
    )


def scrape_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Paginated targets of every selected record."""
    return ListingRun(spark, folder).targets.select(
        "line_no", "record_key", "target_url", "app_pos", "application_text", "application_id", "application_url"
    )


def application_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: applications shown (lenient, strict), matched, and targets."""
    run = ListingRun(spark, folder)
    lenient = run.lenient_apps.groupBy("page_url").agg(F.count(F.lit(1)).alias("lenient"))
    targets = run.targets.groupBy("line_no").agg(F.count(F.lit(1)).alias("targets"))
    status = run.record_status.join(lenient, run.record_status["url"] == lenient["page_url"], "left")
    status = status.join(targets, "line_no", "left")
    return status.select(
        "line_no",
        "record_key",
        R.norm_text(F.col("ic_description")).alias("norm_description"),
        F.coalesce("lenient", F.lit(0)).cast("long").alias("lenient"),
        F.col("strict").cast("long").alias("strict"),
        F.col("matched").cast("long").alias("matched"),
        F.coalesce("targets", F.lit(0)).cast("long").alias("targets"),
    )


def page_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Contiguous run of result pages of every target, up to the first missing or empty page."""
    return ListingRun(spark, folder).page_prefix.select(
        "line_no", "app_pos", "target_url", "page_no", "page_url", "n_listings", "bytes"
    )


def next_pages_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch frontier: the page that stopped each unfinished target's run."""
    return ListingRun(spark, folder).next_pages


def missing_base_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Selected records whose own URL never landed with content."""
    from partsyard.plans.pages import page_index

    run = ListingRun(spark, folder)
    idx = page_index(spark, folder).select(F.col("url").alias("p_url"), "has_html")
    rec = run.records.select("line_no", "record_key", "url")
    joined = rec.join(idx, rec["url"] == idx["p_url"], "left")
    return joined.filter(F.coalesce(~F.col("has_html"), F.lit(True))).select(
        "line_no",
        "record_key",
        "url",
        F.when(F.col("p_url").isNull(), F.lit("not_landed")).otherwise(F.lit("empty_html")).alias("reason"),
    )


def listings_failed_records(spark: SparkSession, folder: str, dead_letter_out: str | None = None) -> DataFrame:
    """Records whose reached pages break extraction, written as dead letters and read back.

    They go to ``dead_letter_out``, by default a fresh folder beside the checkpoints.
    """
    return _stored(ListingRun(spark, folder).failed, dead_letter_out, "dead-letters")


def record_metrics(
    spark: SparkSession, folder: str, results_out: str | None = None, run_date: str = DEFAULT_RUN_TS[:8]
) -> DataFrame:
    """Per record: result pages scraped, their total and average size.

    One result per record is stored under its key and the run date in
    ``results_out``, by default a fresh folder beside the checkpoints.
    """
    metrics = ListingRun(spark, folder).record_metrics.withColumn("run_date", F.lit(run_date))
    return _stored(metrics, results_out, "record-results").drop("run_date")


def _stored(rows: DataFrame, out: str | None, name: str) -> DataFrame:
    target = out or scratch_dir(rows.sparkSession, name)
    rows.write.mode("errorifexists").parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, pages and bytes of the whole run."""
    return ListingRun(spark, folder).run_totals


def listings_full(
    spark: SparkSession,
    folder: str,
    run_ts: str = DEFAULT_RUN_TS,
    out_root: str | None = None,
    run_date: str | None = None,
) -> DataFrame:
    """The whole listing job: 32-column listings of every selected record.

    Writes listings as JSON lines under the run date, record metrics, run
    totals and the dead-letter records, and returns the listings read back.
    They go below ``out_root``, by default a fresh folder beside the checkpoints.
    """
    run = ListingRun(spark, folder, run_ts)
    paths = run.write(out_root or scratch_dir(spark, "listing-run"), run_date or run_ts[:8])
    return read_json_lines(spark, paths["listings"], run.listings.schema)


def listing_images(spark: SparkSession, folder: str) -> DataFrame:
    """One row per gallery image of every extracted listing."""
    listings = ListingRun(spark, folder).listings
    ex = listings.select("line_no", "page_url", "row_no", "yard_id", F.posexplode("images").alias("pos", "image_url"))
    return ex.select(
        "line_no", "page_url", "row_no", (F.col("pos") + 1).cast("int").alias("image_pos"), "image_url", "yard_id"
    )


def record_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How the run ended for each selected record, counted per make."""
    run = ListingRun(spark, folder)
    failed = run.failed.select("line_no", F.lit(True).alias("is_failed"))
    metrics = run.record_metrics.select("line_no", "pages_scraped")
    listings = run.listings.groupBy("line_no").agg(F.count(F.lit(1)).alias("n_listings"))
    rec = (
        run.record_status.select("line_no", "make", "match_state")
        .join(failed, "line_no", "left")
        .join(metrics, "line_no", "left")
        .join(listings, "line_no", "left")
    )
    outcome = (
        F.when(F.col("is_failed").isNotNull(), F.lit("failed"))
        .when(F.col("match_state") == "unmatched", F.lit("unmatched"))
        .when(F.coalesce("pages_scraped", F.lit(0)) == 0, F.lit("no_pages"))
        .when(F.col("match_state") == "matched", F.lit("matched"))
        .otherwise(F.lit("fallback"))
    )
    return rec.groupBy("make", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("n_listings"), F.lit(0)).cast("long").alias("listings"),
    )


JSON_EXPORT_COLUMNS = ["line_no", "page_url", "row_no", "detail_url", "price", "address", "images", "image_count", "source_url"]


def listing_schema() -> T.StructType:
    arr = T.ArrayType(T.StringType())
    types = {"line_no": T.LongType(), "row_no": T.IntegerType(), "image_count": T.IntegerType(), "address": arr, "images": arr}
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in LISTING_COLUMNS])


def listings_json_export(
    spark: SparkSession,
    folder: str,
    run_ts: str = DEFAULT_RUN_TS,
    run_date: str = "2026-03-01",
    out_root: str | None = None,
) -> DataFrame:
    """Write the listings as JSON lines under a run-date folder and read them back."""
    root = out_root or scratch_dir(spark, "listings-json")
    path = f"{root.rstrip('/')}/run_date={run_date}"
    write_json_lines(ListingRun(spark, folder, run_ts).listings, path)
    return read_json_lines(spark, path, listing_schema()).select(*JSON_EXPORT_COLUMNS)

