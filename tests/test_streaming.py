"""Streams over several files, in steps and with a restart, against the answer over all rows at once."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from partsyard.streaming import jobs
from partsyard.streaming.upsert import KeyedTable
from tests.fixtures import LANDED, LINKS, new_row, new_table, page

BASE = "https://parts.example.test/engine"
START = dt.datetime(2026, 3, 1)


def land(spark, folder, rows, name="landed_pages", schema=LANDED):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def listing_page(n):
    return page(new_table([new_row(item=i) for i in range(n)]))


def crawl(seed):
    """Made-up landings of a few targets in random order: refetches, empty pages, gaps and pages without listings."""
    rng = random.Random(seed)
    rows = []
    for target in range(6):
        base = f"{BASE}?application={target}"
        for n in range(1, rng.randint(2, 7)):
            url = base if n == 1 else f"{base}&currentpage={n}"
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                html = rng.choice([None, "", listing_page(0), *[listing_page(k) for k in (1, 2, 3, 1, 2, 3)]])
                rows.append((url, html, START + dt.timedelta(hours=rng.randint(0, 5))))
    rows.append((f"{BASE}?application=9&currentpage=3", listing_page(1), START))
    rng.shuffle(rows)
    return [rows[i::4] for i in range(4)]


def plain_progress(rows):
    latest = {}
    for url, html, at in sorted(rows, key=lambda r: (r[2], r[1] is not None, r[1] or "")):
        latest[url] = html
    out = set()
    for base in {url.split("&currentpage=")[0] for url in latest}:
        k, listings, size = 1, 0, 0
        while True:
            url = base if k == 1 else f"{base}&currentpage={k}"
            html = latest.get(url)
            found = (html or "").count("/itemdetail?id=")
            if not found:
                break
            k, listings, size = k + 1, listings + found, size + len(html.encode())
        out.add((base, k - 1, listings, size, None if html else url))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_crawl_progress_in_any_order_and_after_a_restart(spark, tmp_path, seed):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    files = crawl(seed)
    for rows in files[:2]:
        land(spark, folder, rows)
    first = jobs.stream_crawl_progress(spark, folder, out, max_files=1)
    assert {tuple(r) for r in first.collect()} == plain_progress(sum(files[:2], []))
    for rows in files[2:]:
        land(spark, folder, rows)
    assert {tuple(r) for r in jobs.stream_crawl_progress(spark, folder, out, max_files=1).collect()} == plain_progress(sum(files, []))


def test_an_older_page_that_arrives_last_replaces_nothing(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, folder, [(BASE, listing_page(2), START + dt.timedelta(days=1))])
    assert jobs.stream_listings_upsert(spark, folder, out).count() == 2
    land(spark, folder, [(BASE, listing_page(5), START)])
    assert jobs.stream_listings_upsert(spark, folder, out).count() == 2
    land(spark, folder, [(BASE, "", START + dt.timedelta(days=2))])
    assert jobs.stream_listings_upsert(spark, folder, out).count() == 0


def test_each_hour_is_written_once(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    rng = random.Random(3)
    landed = []
    for day in range(0, 20, 2):  # every file also brings rows up to two days late
        rows = [(f"u{i}", "é" * rng.randint(0, 3), START + dt.timedelta(days=day, hours=-rng.randint(0, 47))) for i in range(30)]
        land(spark, folder, rows)
        landed += rows
        if day % 6 == 0:
            found = jobs.stream_pages_hourly(spark, folder, out, max_files=1).collect()
            want = defaultdict(lambda: [0, 0, 0])
            for _, html, at in landed:
                hour = want[at.replace(minute=0)]
                hour[0], hour[1], hour[2] = hour[0] + 1, hour[1] + len(html.encode()), hour[2] + (not html)
            assert Counter(map(tuple, found)) == Counter((hour, *counts) for hour, counts in want.items())
    written = [r["window_start"] for r in spark.read.parquet(f"{out}/table").collect()]
    assert len(written) == len(set(written)) > 100
    assert max(written) <= START + dt.timedelta(days=18 - 3)


def test_link_targets_keep_the_first_line_of_all_files(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")

    def line(no, url, make):
        return (no, "true", url, "2012", make, "M", "p", "p", "d")

    land(spark, folder, [line(5, "a", "five"), line(6, "b", "six")], "link_rows", LINKS)
    jobs.stream_link_targets(spark, folder, out)
    land(spark, folder, [line(2, "a", "two"), line(9, "b", "nine"), line(7, "c", "seven")], "link_rows", LINKS)
    found = {r["url"]: r["make"] for r in jobs.stream_link_targets(spark, folder, out).collect()}
    assert found == {"a": "two", "b": "six", "c": "seven"}


def test_an_upsert_writes_only_the_parts_it_touches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key long, value string", "key", parts=16)
    rows = spark.range(1000).selectExpr("id as key", "'old' as value")
    table.upsert(0, rows, rows)
    (first,) = table.snapshots.latest()[1]["folders"]
    change = spark.createDataFrame([(7, "new")], "key long, value string")
    gone = spark.createDataFrame([(7,), (8,), (None,)], "key long")
    table.upsert(1, change, gone)
    table.upsert(1, rows, rows)  # run again after a crash: already there
    want = Counter({(k, "old"): 1 for k in range(1000) if k not in (7, 8)}) + Counter([(7, "new")])
    assert Counter(map(tuple, table.read().collect())) == want
    (changed,) = set(table.snapshots.latest()[1]["folders"]) - {first}
    assert spark.read.parquet(str(tmp_path / changed)).count() < 300
    for batch_no in (2, 3):  # folders that no part is read from any more are removed
        table.upsert(batch_no, rows, rows)
    assert len(list(tmp_path.glob("rows-*"))) == 2
