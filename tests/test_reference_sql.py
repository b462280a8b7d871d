"""Jobs whose result SQL can state, compared with their reference SQL (DuckDB)."""

from __future__ import annotations

import pytest

from partsyard.plans import cache, catalog, fetches, listing_jobs, pages, targets
from partsyard.plans.reference_sql import reference_sql
from partsyard.streaming import jobs as streaming

from compare import assert_same_bag

CASES = [
    ("link_targets", targets.link_targets),
    ("listing_records", targets.listing_records),
    ("record_limit", targets.record_limit),
    ("record_key_collisions", targets.record_key_collisions),
    ("link_dedup_conflicts", targets.link_dedup_conflicts),
    ("link_found_rate_by_make", targets.link_found_rate_by_make),
    ("catalog_links", catalog.catalog_links),
    ("catalog_links_by_year", catalog.catalog_links_by_year),
    ("catalog_links_resume", catalog.catalog_links_resume),
    ("resume_marker_update", catalog.resume_marker_update),
    ("catalog_level_counts", catalog.catalog_level_counts),
    ("catalog_failed_models", catalog.catalog_failed_models),
    ("catalog_link_count", catalog.catalog_link_count),
    ("page_index", pages.page_index),
    ("landed_page_versions", pages.landed_page_versions),
    ("fetch_retry_summary", fetches.fetch_retry_summary),
    ("fetch_page_reconcile", fetches.fetch_page_reconcile),
    ("record_cache_pending", cache.record_cache_pending),
    ("stale_cache_records", cache.stale_cache_records),
    ("missing_base_pages", listing_jobs.missing_base_pages),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pace_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_bag(cache.pace_per_record(spark, folder), folder, reference_sql("pace_per_record"), float_cols=["seconds_per_page"])


def test_stream_link_targets_equal_batch(spark, odd):
    assert_same_bag(streaming.stream_link_targets(spark, odd), odd, reference_sql("link_targets"))


def test_stream_pages_hourly_equal_batch(spark, sf001):
    assert_same_bag(streaming.stream_pages_hourly(spark, sf001), sf001, reference_sql("pages_hourly"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_fetch_failures_equal_batch(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_bag(streaming.stream_fetch_failures(spark, folder), folder, reference_sql("fetch_failure_windows"))
