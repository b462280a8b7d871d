"""A second run on a day with stored results, against the full run and the stored rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from partsyard.plans import listing_jobs, rerun


@pytest.fixture(scope="module")
def folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")


def _plain(value):
    return tuple(value) if isinstance(value, list) else value


def test_stored_records_keep_their_listings(spark, folder, tmp_path):
    latest, date = {}, None
    runs = [r for r in pq.read_table(f"{folder}/record_runs.parquet").to_pylist() if r["finished_at"]]
    date = max(r["finished_at"].astimezone(dt.timezone.utc).date() for r in runs)
    for r in sorted(runs, key=lambda r: (r["finished_at"], r["url"] or "")):
        if r["finished_at"].astimezone(dt.timezone.utc).date() == date and r["record_key"] is not None:
            latest[r["record_key"]] = r["parts"] or []
    metrics = {r["line_no"]: r for r in listing_jobs.record_metrics(spark, folder).collect()}
    want = Counter()
    for line_no, record in metrics.items():
        for part in latest.get(record["record_key"], []):
            if part is not None:
                want[line_no, "cache", *(_plain(part[c]) for c in rerun.PART_COLUMNS)] += 1
    for row in listing_jobs.listings_full(spark, folder).collect():
        if metrics[row["line_no"]]["record_key"] not in latest:
            part = row.asDict() | {"run_timestamp": "20260331000000"}
            want[row["line_no"], "computed", *(_plain(part[c]) for c in rerun.PART_COLUMNS)] += 1
    got = rerun.listings_rerun(spark, folder, results_out=str(tmp_path / "runs"))
    assert got.columns == ["line_no", "source", *rerun.PART_COLUMNS]
    assert Counter(tuple(map(_plain, r)) for r in got.collect()) == want
    assert {k[1] for k in want} == {"cache", "computed"}
    written = {r["line_no"] for r in spark.read.parquet(str(tmp_path / "runs")).collect()}
    failed = {r["line_no"] for r in listing_jobs.listings_failed_records(spark, folder).collect()}
    assert written == {n for n, m in metrics.items() if m["record_key"] not in latest} - failed
