"""Stored per-record results: cache hits, merges, staleness and drift.

The results store holds one row per finished record run, keyed by
``record_key`` and dated by ``finished_at`` (UTC).  A record is cached for
a run date when its key has a stored row on that date; records sharing a
key share that result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsyard.functions import rules as R
from partsyard.plans.run import ListingRun
from partsyard.plans.targets import listing_records
from partsyard.session import materialize, scratch_dir
from partsyard.sources import tables

DEFAULT_RUN_DATE = "2026-03-01"
DEFAULT_AS_OF = "2026-04-01T00:00:00"


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _instant(value: str | dt.datetime) -> dt.datetime:
    ts = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def latest_result_per_key(results: DataFrame) -> DataFrame:
    """Newest stored row of each record key (ties: greatest url), plus run count."""
    agg = results.groupBy("record_key").agg(
        F.max(
            F.struct(
                "finished_at",
                "url",
                "pages_scraped",
                "total_bytes",
                "avg_page_size",
                "record_runtime_seconds",
            )
        ).alias("r"),
        F.count(F.lit(1)).alias("n_runs"),
    )
    return agg.select("record_key", "n_runs", "r.*")


def results_on(spark: SparkSession, folder: str, run_date) -> DataFrame:
    results = tables.record_results(spark, folder)
    return results.filter(R.utc_date(F.col("finished_at")) == F.lit(_date(run_date)))


def record_cache_pending(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Selected records with no stored result for their key on the run date."""
    done = results_on(spark, folder, run_date).select("record_key").distinct()
    records = ListingRun(spark, folder).records
    return records.join(done, "record_key", "left_anti").select("line_no", "record_key", "url")


def record_cache_merge(
    spark: SparkSession,
    folder: str,
    run_date=DEFAULT_RUN_DATE,
    results_out: str | None = None,
) -> DataFrame:
    """Per record: the stored result of the run date, else freshly computed metrics.

    Pages of records with a stored result are not parsed.
    The computed, non-failed results are appended to the results store
    ``results_out``, by default a fresh folder beside the checkpoints
    (earlier rows stay untouched).
    """
    done = results_on(spark, folder, run_date)
    run = ListingRun(spark, folder, finished=done)
    cached = latest_result_per_key(done).select(
        "record_key",
        F.col("pages_scraped").alias("c_pages"),
        F.col("total_bytes").alias("c_total"),
        F.col("avg_page_size").alias("c_avg"),
        F.col("record_runtime_seconds").alias("c_runtime"),
        F.lit(True).alias("is_cached"),
    )
    failed = run.failed.select("line_no", F.lit(True).alias("is_failed"))
    metrics = run.record_metrics.select("line_no", "pages_scraped", "total_bytes", "avg_page_size")
    joined = (
        listing_records(spark, folder)
        .select("line_no", "record_key", "url")
        .join(cached, "record_key", "left")
        .join(metrics, "line_no", "left")
        .join(failed, "line_no", "left")
    )
    hit = F.col("is_cached").isNotNull()
    source = F.when(hit, F.lit("cache")).when(F.col("is_failed").isNotNull(), F.lit("failed")).otherwise(F.lit("computed"))
    merged = joined.select(
        "line_no",
        "record_key",
        "url",
        source.alias("source"),
        F.when(hit, F.col("c_pages")).otherwise(F.col("pages_scraped")).cast("int").alias("pages_scraped"),
        F.when(hit, F.col("c_total")).otherwise(F.col("total_bytes")).cast("long").alias("total_bytes"),
        F.when(hit, F.col("c_avg")).otherwise(F.col("avg_page_size")).cast("long").alias("avg_page_size"),
        F.when(hit, F.col("c_runtime")).cast("double").alias("record_runtime_seconds"),
    )
    merged = materialize(merged, "merged-results")
    fresh = merged.filter(F.col("source") == "computed").select(
        "record_key",
        "url",
        F.lit(dt.datetime.combine(_date(run_date), dt.time(), dt.timezone.utc)).alias("finished_at"),
        "pages_scraped",
        "total_bytes",
        "avg_page_size",
        "record_runtime_seconds",
        F.lit(str(_date(run_date))).alias("run_date"),
    )
    fresh.write.mode("append").partitionBy("run_date").parquet(results_out or scratch_dir(spark, "record-results"))
    return merged.drop("url")


def stale_cache_records(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, max_age_days: int = 14
) -> DataFrame:
    """Record keys whose newest stored run is older than ``max_age_days`` before ``as_of``."""
    cutoff = _instant(as_of) - dt.timedelta(days=max_age_days)
    latest = latest_result_per_key(tables.record_results(spark, folder))
    return latest.filter(F.col("finished_at") < F.lit(cutoff)).select(
        "record_key",
        F.col("finished_at").alias("last_finished_at"),
        "n_runs",
        F.col("pages_scraped").alias("last_pages"),
    )


def cache_metrics_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored versus recomputed page counts and bytes of each cached record."""
    run = ListingRun(spark, folder)
    stored = latest_result_per_key(tables.record_results(spark, folder)).select(
        "record_key", F.col("pages_scraped").alias("stored_pages"), F.col("total_bytes").alias("stored_bytes")
    )
    current = run.record_metrics.select(
        "line_no", "record_key", F.col("pages_scraped").alias("current_pages"), F.col("total_bytes").alias("current_bytes")
    )
    joined = current.join(stored, "record_key")
    return joined.select(
        "line_no",
        "record_key",
        F.col("stored_pages").cast("int").alias("stored_pages"),
        F.col("current_pages").cast("int").alias("current_pages"),
        (F.col("current_pages") - F.col("stored_pages")).cast("int").alias("page_delta"),
        F.col("stored_bytes").cast("long").alias("stored_bytes"),
        F.col("current_bytes").cast("long").alias("current_bytes"),
    )


def pace_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds per scraped page of every stored record result."""
    results = tables.record_results(spark, folder)
    pages = F.col("pages_scraped")
    pace = F.when(F.coalesce(pages, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.round(F.col("record_runtime_seconds") / pages, 2)
    )
    return results.select(
        "record_key",
        "finished_at",
        "pages_scraped",
        "record_runtime_seconds",
        F.when(F.col("record_runtime_seconds").isNull(), F.lit(None).cast("double")).otherwise(pace).alias("seconds_per_page"),
    )
