"""Views derived from the listing run and the page table, checked by brute force.

Listing images are re-exploded in plain Python from the collected listings;
the record cache merge is rebuilt from the stored results and the record
metrics; catalog links new to the link table are rebuilt from the catalog
links and the link table's urls; the review sample is checked for its
stated properties (size per stratum, strata membership, same seed same
choice).
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from partsyard.plans import cache, catalog, listing_jobs, pages
from partsyard.plans.cache import DEFAULT_RUN_DATE


@pytest.fixture(scope="module")
def folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")


def test_listing_images(spark, folder):
    want = Counter()
    for r in listing_jobs.listings_full(spark, folder).collect():
        for i, url in enumerate(r["images"] or [], start=1):
            want[(r["line_no"], r["page_url"], r["row_no"], i, url, r["yard_id"])] += 1
    cols = ["line_no", "page_url", "row_no", "image_pos", "image_url", "yard_id"]
    got = Counter(tuple(r[c] for c in cols) for r in listing_jobs.listing_images(spark, folder).collect())
    assert got == want


def test_record_cache_merge(spark, folder, tmp_path):
    run_date = DEFAULT_RUN_DATE if isinstance(DEFAULT_RUN_DATE, dt.date) else dt.date.fromisoformat(str(DEFAULT_RUN_DATE))
    stored = pq.read_table(f"{folder}/record_results.parquet").to_pylist()
    best: dict = {}
    for s in stored:
        if s["finished_at"].astimezone(dt.timezone.utc).date() != run_date:
            continue
        cur = best.get(s["record_key"])
        if cur is None or (s["finished_at"], s["url"]) > (cur["finished_at"], cur["url"]):
            best[s["record_key"]] = s
    failed = {r["line_no"] for r in listing_jobs.listings_failed_records(spark, folder).collect()}
    want = []
    for m in listing_jobs.record_metrics(spark, folder).collect():
        s = best.get(m["record_key"])
        if s is not None:
            row = ("cache", s["pages_scraped"], s["total_bytes"], s["avg_page_size"], round(s["record_runtime_seconds"], 6))
        elif m["line_no"] in failed:
            row = ("failed", 0, 0, 0, None)
        else:
            row = ("computed", m["pages_scraped"], m["total_bytes"], m["avg_page_size"], None)
        want.append((m["line_no"], m["record_key"], *row))
    got = [
        (r["line_no"], r["record_key"], r["source"], r["pages_scraped"], r["total_bytes"], r["avg_page_size"],
         None if r["record_runtime_seconds"] is None else round(r["record_runtime_seconds"], 6))
        for r in cache.record_cache_merge(spark, folder, results_out=str(tmp_path / "results")).collect()
    ]
    assert Counter(got) == Counter(want)
    stored_now = spark.read.parquet(str(tmp_path / "results")).select("record_key", "pages_scraped", "total_bytes").collect()
    assert Counter(map(tuple, stored_now)) == Counter((w[1], w[3], w[4]) for w in want if w[2] == "computed")


def test_catalog_new_links(spark, folder):
    known = {r["url"] for r in pq.read_table(f"{folder}/link_rows.parquet", columns=["url"]).to_pylist() if r["url"] is not None}
    candidates: dict = {}
    for r in catalog.catalog_links(spark, folder).collect():
        if r["url"] and r["url"] not in known:
            candidates.setdefault(r["url"], set()).add((r["year"], r["make"], r["model"], r["part_name"], r["part_slug"]))
    got = catalog.catalog_new_links(spark, folder).collect()
    assert sorted(r["url"] for r in got) == sorted(candidates)
    for r in got:
        assert (r["year"], r["make"], r["model"], r["part_name"], r["part_slug"]) in candidates[r["url"]]


def test_sample_pages_for_review(spark, folder):
    strata: dict = {}
    for r in pages.page_listing_counts(spark, folder).join(
        pages.page_index(spark, folder).select("url", "last_fetched_at"), "url"
    ).collect():
        day = r["last_fetched_at"].date() if r["last_fetched_at"].tzinfo is None else r["last_fetched_at"].astimezone(dt.timezone.utc).date()
        strata.setdefault((day, r["layout"]), set()).add(r["url"])
    k = 3
    first = [(r["day"], r["layout"], r["url"]) for r in pages.sample_pages_for_review(spark, folder, k=k, seed=11).collect()]
    again = [(r["day"], r["layout"], r["url"]) for r in pages.sample_pages_for_review(spark, folder, k=k, seed=11).collect()]
    assert sorted(first) == sorted(again)
    assert len({u for _, _, u in first}) == len(first)
    per = Counter((d, lay) for d, lay, _ in first)
    assert set(per) == set(strata)
    for key, urls in strata.items():
        assert per[key] == min(k, len(urls))
    for d, lay, u in first:
        assert u in strata[(d, lay)]


def test_application_coverage(spark, folder):
    from partsyard.plans import targets

    records = targets.listing_records(spark, folder).collect()
    lenient = Counter(r["page_url"] for r in pages.page_applications_lenient(spark, folder).collect())
    strict = Counter(r["page_url"] for r in pages.page_applications_strict(spark, folder).collect())
    matched = Counter(r["line_no"] for r in listing_jobs.application_match(spark, folder).collect())
    norm = {r["line_no"]: r["norm_text"] for r in listing_jobs.application_match(spark, folder).collect()}
    n_targets = Counter(r["line_no"] for r in listing_jobs.scrape_targets(spark, folder).collect())
    got = {r["line_no"]: r for r in listing_jobs.application_coverage(spark, folder).collect()}
    assert set(got) == {r["line_no"] for r in records}
    for r in records:
        g = got[r["line_no"]]
        assert g["record_key"] == r["record_key"]
        assert (g["lenient"], g["strict"], g["matched"], g["targets"]) == (
            lenient[r["url"]], strict[r["url"]], matched[r["line_no"]], n_targets[r["line_no"]]
        )
        if r["line_no"] in norm:
            assert g["norm_description"] == norm[r["line_no"]]


def test_record_outcomes(spark, folder):
    from partsyard.plans import targets

    failed = {r["line_no"] for r in listing_jobs.listings_failed_records(spark, folder).collect()}
    unmatched = {r["line_no"] for r in listing_jobs.application_unmatched(spark, folder).collect()}
    pages_scraped = {r["line_no"]: r["pages_scraped"] for r in listing_jobs.record_metrics(spark, folder).collect()}
    matched = {r["line_no"] for r in listing_jobs.application_match(spark, folder).collect()}
    listings = Counter(r["line_no"] for r in listing_jobs.listings_full(spark, folder).select("line_no").collect())
    records, counts = Counter(), Counter()
    for r in targets.listing_records(spark, folder).collect():
        n = r["line_no"]
        if n in failed:
            outcome = "failed"
        elif n in unmatched:
            outcome = "unmatched"
        elif pages_scraped.get(n, 0) == 0:
            outcome = "no_pages"
        elif n in matched:
            outcome = "matched"
        else:
            outcome = "fallback"
        records[(r["make"], outcome)] += 1
        counts[(r["make"], outcome)] += listings[n]
    got = {(r["make"], r["outcome"]): (r["records"], r["listings"]) for r in listing_jobs.record_outcomes(spark, folder).collect()}
    assert got == {k: (records[k], counts[k]) for k in records}


def test_cache_metrics_drift(spark, folder):
    stored = pq.read_table(f"{folder}/record_results.parquet").to_pylist()
    latest: dict = {}
    for s in stored:
        cur = latest.get(s["record_key"])
        if cur is None or (s["finished_at"], s["url"]) > (cur["finished_at"], cur["url"]):
            latest[s["record_key"]] = s
    want = Counter()
    for m in listing_jobs.record_metrics(spark, folder).collect():
        s = latest.get(m["record_key"])
        if s is not None:
            want[(m["line_no"], m["record_key"], s["pages_scraped"], m["pages_scraped"],
                  m["pages_scraped"] - s["pages_scraped"], s["total_bytes"], m["total_bytes"])] += 1
    cols = ["line_no", "record_key", "stored_pages", "current_pages", "page_delta", "stored_bytes", "current_bytes"]
    assert Counter(tuple(r[c] for c in cols) for r in cache.cache_metrics_drift(spark, folder).collect()) == want


def test_stream_listings_upsert_equals_batch(spark, folder):
    from pyspark.sql import functions as F

    from partsyard.plans import listings
    from partsyard.streaming import jobs as streaming

    core = listings.listing_core(spark, folder)
    times = pages.page_index(spark, folder).select(F.col("url").alias("page_url"), F.col("last_fetched_at").alias("fetched_at"))
    batch = core.join(times, "page_url")
    cols = ["page_url", "row_no", "fetched_at", "layout", "part_name", "detail_url", "price", "mileage", "grade", "condition_description"]
    want = Counter(tuple(r[c] for c in cols) for r in batch.select(*cols).collect())
    got = Counter(tuple(r[c] for c in cols) for r in streaming.stream_listings_upsert(spark, folder).collect())
    assert got == want
