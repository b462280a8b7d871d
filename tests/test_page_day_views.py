"""Per-day page views checked against a plain-Python pass over every landed row.

Each landed row is staged with the same page-staging function the jobs
use, outside Spark; the day grouping, byte sums and first-seen logic are
then done in plain Python and compared with the Spark jobs.
"""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from partsyard.functions.html_dom import stage_page
from partsyard.plans import listings, pages


def _landed(folder):
    table = pq.read_table(f"{folder}/landed_pages.parquet", columns=["url", "html", "fetched_at"]).to_pandas()
    table["day"] = table["fetched_at"].dt.tz_convert("UTC").dt.date
    return table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_page_layout_mix(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    pages_by = Counter()
    for row in _landed(folder).itertuples(index=False):
        html = row.html if isinstance(row.html, str) else None
        staged = stage_page(html)
        layout = "empty" if staged is None else staged["layout"]
        key = (row.day, layout)
        pages_by[key] += 1
        want[key] += len(html.encode("utf-8")) if html else 0
    got = {(r["day"], r["layout"]): (r["pages"], r["bytes"]) for r in pages.page_layout_mix(spark, folder).collect()}
    assert got == {k: (pages_by[k], want[k]) for k in pages_by}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_new_listings_per_day(spark, request, which):
    folder = request.getfixturevalue(which)
    first: dict = {}
    for row in _landed(folder).itertuples(index=False):
        staged = stage_page(row.html if isinstance(row.html, str) else None)
        if staged is None or staged["layout"] not in ("old", "new"):
            continue
        rows = staged["forms"] if staged["layout"] == "old" else staged["trows"]
        for item in rows:
            url = item["link_href"]
            if url is None:
                continue
            day, old = first.get(url, (None, False))
            if day is None or row.day < day:
                first[url] = (row.day, staged["layout"] == "old")
            elif row.day == day:
                first[url] = (day, old or staged["layout"] == "old")
    items, old_items = Counter(), Counter()
    for day, old in first.values():
        items[day] += 1
        old_items[day] += old
    got = {r["day"]: (r["new_items"], r["new_old_layout"]) for r in listings.new_listings_per_day(spark, folder).collect()}
    assert got == {d: (items[d], old_items[d]) for d in items}
