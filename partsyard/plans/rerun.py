"""Running the listing job again on a day that already has stored results.

A record stored on the run date keeps its listings as they were; only the
pages of the other records are read and extracted.  What they give is stored
for the next run, one row per record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsyard.functions import rules as R
from partsyard.plans.run import LISTING_COLUMNS, ListingRun
from partsyard.plans.targets import listing_records
from partsyard.session import materialize, scratch_dir
from partsyard.sources import tables

RERUN_TS = "20260331000000"

# The columns of a stored listing: those of a run without its place on the page.
PART_COLUMNS = [c for c in LISTING_COLUMNS if c not in ("line_no", "page_url", "row_no")]


def stored_on(runs: DataFrame, run_date: dt.date) -> DataFrame:
    """``record_key, parts``: the latest stored run of each record on a UTC date (ties: greatest url)."""
    on_date = runs.where(R.utc_date(F.col("finished_at")) == F.lit(run_date))
    latest = on_date.groupBy("record_key").agg(F.max(F.struct("finished_at", "url", "parts")).alias("last"))
    return latest.select("record_key", "last.parts")


def record_results(run: ListingRun, run_date: dt.date) -> DataFrame:
    """One row to store per record that did not fail: its metrics and all its listings.

    A record's listings are bounded by the 1000 pages a target may have.
    """
    parts = run.listings.groupBy("line_no").agg(F.collect_list(F.struct(*PART_COLUMNS)).alias("found"))
    metrics = run.record_metrics.join(run.failed.select("line_no"), "line_no", "left_anti")
    kind = parts.schema["found"].dataType.simpleString()
    return metrics.join(parts, "line_no", "left").select(
        "line_no", "record_key", "url",
        F.lit(dt.datetime.combine(run_date, dt.time(), dt.timezone.utc)).alias("finished_at"),
        "pages_scraped", "total_bytes", "avg_page_size",
        F.lit(None).cast("double").alias("record_runtime_seconds"),
        F.coalesce("found", F.array().cast(kind)).alias("parts"),
        F.lit(run_date).alias("run_date"),
    )


def listings_rerun(
    spark: SparkSession,
    folder: str,
    run_date: dt.date | None = None,
    run_ts: str = RERUN_TS,
    results_out: str | None = None,
) -> DataFrame:
    """Listings of every selected record: stored ones of the run date as they are, the others extracted now.

    ``run_date`` is by default the latest date with stored runs.  New results
    go to a folder of their own below ``results_out``, by default beside the
    checkpoints, so earlier ones stay as they are.
    """
    runs = tables.record_runs(spark, folder)
    run_date = run_date or runs.agg(F.max(R.utc_date(F.col("finished_at")))).first()[0] or dt.date.fromisoformat(
        f"{run_ts[:4]}-{run_ts[4:6]}-{run_ts[6:8]}"
    )
    stored = materialize(stored_on(runs, run_date), "stored-runs")
    fresh = record_results(ListingRun(spark, folder, run_ts, finished=stored), run_date)
    out = scratch_dir(spark, "record-runs") if results_out is None else f"{results_out.rstrip('/')}/run_ts={run_ts}"
    fresh.write.mode("errorifexists").parquet(out)
    computed = spark.read.schema(fresh.schema).parquet(out)

    def listings(records: DataFrame, source: str) -> DataFrame:
        one = records.select("line_no", F.explode("parts").alias("part")).where("part is not null")
        return one.select("line_no", F.lit(source).alias("source"), *[F.col(f"part.{c}").alias(c) for c in PART_COLUMNS])

    kept = listing_records(spark, folder).select("line_no", "record_key").join(stored, "record_key")
    return listings(kept, "cache").unionByName(listings(computed, "computed"))
