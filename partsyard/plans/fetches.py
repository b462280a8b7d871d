"""Fetch log views: retries per URL, latency quantiles, reconciliation with landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsyard.functions import rules as R
from partsyard.plans.page_store import PageStore
from partsyard.sources import tables


def is_failure(status) -> "F.Column":
    """Timeout or connection error (NULL status) or a server error."""
    return status.isNull() | (status >= 500)


def fetch_retry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL: attempts, failures, final status, success, total time."""
    log = tables.fetch_log(spark, folder)
    status = F.col("http_status")
    agg = log.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_failure(status)).alias("failures"),
        F.max(F.struct("started_at", "attempt", "fetch_id", "http_status")).alias("last"),
        F.bool_or(F.coalesce(status == 200, F.lit(False))).alias("ok"),
        F.sum("elapsed_ms").cast("long").alias("total_elapsed_ms"),
    )
    return agg.select(
        "url", "attempts", "failures", F.col("last.http_status").alias("last_status"), "ok", "total_elapsed_ms"
    )


def fetch_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily p50 / p90 / p99 latency of successful fetches."""
    log = tables.fetch_log(spark, folder).filter((F.col("http_status") == 200) & F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], 10000)
    agg = log.groupBy(R.utc_date(F.col("started_at")).alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "day",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def fetch_page_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Successful fetches without a landed page, and landed pages without a logged success."""
    ok = tables.fetch_log(spark, folder).filter(F.col("http_status") == 200).select("url").distinct()
    landed = tables.landed_pages(spark, folder, with_html=False).select("url").distinct()
    both = ok.withColumn("fetched", F.lit(True)).join(landed.withColumn("landed", F.lit(True)), "url", "full_outer")
    issue = F.when(F.col("landed").isNull(), F.lit("fetched_not_landed")).when(
        F.col("fetched").isNull(), F.lit("landed_not_logged")
    )
    return both.select("url", issue.alias("issue")).filter(F.col("issue").isNotNull())


def page_fetch_trace(spark: SparkSession, folder: str) -> DataFrame:
    """The fetch that delivered each landed page, and how many of its bytes are missing.

    That is the latest successful fetch of the url that began by the time the
    page landed.  Pages and fetches of a url are put in one order of time, and
    each page takes the last fetch before it: no pairs are formed.
    """
    log = tables.fetch_log(spark, folder).filter(F.col("http_status") == 200)
    fetches = log.select("url", F.col("started_at").alias("at"), F.struct("fetch_id", "started_at", "attempt", "bytes_received").alias("fetch"))
    pages = PageStore(spark, folder).refresh().sizes().withColumn("at", F.col("fetched_at"))
    events = fetches.unionByName(pages, allowMissingColumns=True)
    # fetches come before pages of the same time
    order = [F.col("at"), F.col("fetch").isNull(), F.col("fetch.attempt"), F.col("fetch.fetch_id")]
    so_far = Window.partitionBy("url").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    traced = events.withColumn("by", F.last("fetch", ignorenulls=True).over(so_far)).filter(F.col("fetched_at").isNotNull())
    return traced.select(
        "url", "fetched_at", "by.fetch_id", "by.started_at", "by.attempt", (F.col("by.bytes_received") - F.col("bytes")).alias("missing_bytes")
    )
