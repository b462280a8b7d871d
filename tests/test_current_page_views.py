"""Views over each url's current page, rebuilt in plain Python.

The current row of a url is picked in Python (latest fetched_at, ties:
greatest html), staged with the same page-staging function outside Spark,
and the stated rules (listing counts, application ids, interchange label)
are applied in plain Python, then compared with the Spark jobs.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from partsyard.functions.html_dom import stage_page
from partsyard.plans import pages

TRAILING_COUNT = re.compile(r"\(\d+\)$")


def _current(folder):
    rows = pq.read_table(f"{folder}/landed_pages.parquet", columns=["url", "html", "fetched_at"]).to_pylist()
    best: dict = {}
    for r in rows:
        key = (r["fetched_at"], r["html"] is not None, r["html"] or "")
        if r["url"] not in best or key > best[r["url"]][0]:
            best[r["url"]] = (key, r["html"])
    return {url: html for url, (_, html) in best.items()}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def staged(request):
    folder = request.getfixturevalue(request.param)
    return folder, {url: (html, stage_page(html)) for url, html in _current(folder).items()}


def test_page_listing_counts(spark, staged):
    folder, pages_by_url = staged
    want = Counter()
    for url, (html, st) in pages_by_url.items():
        if st is None:
            want[(url, "empty", 0, 0, 0)] += 1
            continue
        layout = st["layout"]
        n = len(st["forms"]) if layout == "old" else len(st["trows"]) if layout == "new" else 0
        short = st["n_short_rows"] if layout == "new" else 0
        want[(url, layout, n, short, len(html.encode("utf-8")))] += 1
    cols = ["url", "layout", "n_listings", "n_short_rows", "bytes"]
    got = Counter(tuple(r[c] for c in cols) for r in pages.page_listing_counts(spark, folder).collect())
    assert got == want


def _app_id(href):
    if href is None or "application=" not in href:
        return None
    return href.split("application=")[1]


def test_page_applications(spark, staged):
    folder, pages_by_url = staged
    lenient, strict = Counter(), Counter()
    for url, (_, st) in pages_by_url.items():
        for a in (st or {}).get("apps", []):
            row = (url, a["app_pos"], a["text"], _app_id(a["href"]), a["href"])
            lenient[row] += 1
            if a["href"] is not None and "application=" in a["href"]:
                strict[row] += 1
    cols = ["page_url", "app_pos", "application_text", "application_id", "application_url"]
    assert Counter(tuple(r[c] for c in cols) for r in pages.page_applications_lenient(spark, folder).collect()) == lenient
    assert Counter(tuple(r[c] for c in cols) for r in pages.page_applications_strict(spark, folder).collect()) == strict


def test_interchange_label(spark, staged):
    folder, pages_by_url = staged
    want = Counter()
    for url, (_, st) in pages_by_url.items():
        if st is None:
            continue
        label = st["label_text"]
        want[(url, None if label is None else TRAILING_COUNT.sub("", label))] += 1
    got = Counter((r["url"], r["interchange"]) for r in pages.interchange_label(spark, folder).collect())
    assert got == want


DISTANCE = re.compile(r"\(([0-9]+)\s*mi\.\)")


def test_yard_distances(spark, staged):
    folder, pages_by_url = staged
    want = Counter()
    for url, (_, st) in pages_by_url.items():
        if st is None:
            continue
        last: dict = {}
        for y in st["yards"]:
            m = DISTANCE.search(y["text"] or "")
            href = y["href"]
            if m is None or href is None or "yard=" not in href:
                continue
            last[href.split("yard=")[1].upper()] = m.group(1)
        for yard_id, dist in last.items():
            want[(url, yard_id, dist)] += 1
    got = Counter((r["url"], r["yard_id"], r["distance_miles"]) for r in pages.yard_distances(spark, folder).collect())
    assert got == want


def test_page_extract_errors(spark, staged):
    folder, pages_by_url = staged
    want = Counter()
    for url, (_, st) in pages_by_url.items():
        if st is None:
            continue
        old = st["layout"] == "old"
        new = st["layout"] == "new"
        if old and any(f["has_anchor"] and f["link_href"] is None for f in st["forms"]):
            want[(url, "anchor_without_href")] += 1
        elif (old and any(f["has_img"] and f["img_src"] is None for f in st["forms"])) or (
            new and any(t["has_img"] and t["img_src"] is None for t in st["trows"])
        ):
            want[(url, "img_without_src")] += 1
        elif any(DISTANCE.search(y["text"] or "") and y["has_link"] and y["href"] is None for y in st["yards"]):
            want[(url, "yard_link_without_href")] += 1
    got = Counter((r["url"], r["reason"]) for r in pages.page_extract_errors(spark, folder).collect())
    assert got == want


def test_page_prefix_and_next_pages(spark, staged):
    from partsyard.plans import listing_jobs

    folder, pages_by_url = staged
    prefix, frontier = Counter(), Counter()
    for t in listing_jobs.scrape_targets(spark, folder).collect():
        base = t["target_url"]
        n = 1
        while n <= 1000:
            url = base if n == 1 else f"{base}&currentpage={n}"
            html, st = pages_by_url.get(url, (None, None))
            if st is None:
                frontier[(t["line_no"], t["app_pos"], base, n, url, "not_landed" if url not in pages_by_url else "empty_html")] += 1
                break
            count = len(st["forms"]) if st["layout"] == "old" else len(st["trows"]) if st["layout"] == "new" else 0
            if count == 0:
                break
            prefix[(t["line_no"], t["app_pos"], base, n, url, count, len(html.encode("utf-8")))] += 1
            n += 1
    cols = ["line_no", "app_pos", "target_url", "page_no", "page_url", "n_listings", "bytes"]
    assert Counter(tuple(r[c] for c in cols) for r in listing_jobs.page_prefix(spark, folder).collect()) == prefix
    cols = ["line_no", "app_pos", "target_url", "page_no", "next_url", "reason"]
    assert Counter(tuple(r[c] for c in cols) for r in listing_jobs.next_pages_to_fetch(spark, folder).collect()) == frontier


def test_listings_reduced(spark, staged):
    from partsyard.plans import listings

    folder, pages_by_url = staged
    want = Counter()
    for url, (_, st) in pages_by_url.items():
        if st is None:
            continue
        for i, t in enumerate(st["trows"], start=1):
            price = None if t["price_any_text"] is None else t["price_any_text"].replace("$", "")
            vins = [tok for tok in t["tokens"] if tok.startswith("Vin:")]
            vin = vins[-1][len("Vin:"):].strip() if vins else None
            want[(url, i, t["link_text"], t["link_href"], price, t["mileage"], t["grade"], vin, t["img_src"])] += 1
    cols = ["page_url", "row_no", "part_name", "detail_url", "price", "mileage", "grade", "vin", "thumbnail"]
    assert Counter(tuple(r[c] for c in cols) for r in listings.listings_reduced(spark, folder).collect()) == want


def test_interchange_probe(spark, staged, tmp_path):
    from partsyard.plans import listings

    folder, pages_by_url = staged
    with_apps = sorted(u for u, (_, st) in pages_by_url.items() if st and st["apps"])[0]
    with_rows = sorted(u for u, (_, st) in pages_by_url.items() if st and st["trows"])[0]
    for i, url in enumerate((with_apps, with_rows)):
        st = pages_by_url[url][1]
        apps_out, parts_out = str(tmp_path / f"apps{i}"), str(tmp_path / f"parts{i}")
        got = {
            r["kind"]: r["n"]
            for r in listings.interchange_probe(spark, folder, probe_url=url, applications_out=apps_out, parts_out=parts_out).collect()
        }
        assert got == {"applications": len(st["apps"]), "parts": len(st["trows"])}
        assert spark.read.json(apps_out).count() == len(st["apps"])
        assert spark.read.json(parts_out).count() == len(st["trows"])
    with pytest.raises(Exception):
        listings.interchange_probe(spark, folder, probe_url="https://parts.example.test/never-landed").collect()
