"""Nearest applications, seller identities and fetch traces against plain searches over all pairs."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from partsyard.plans import analytics, fetches, listing_jobs
from partsyard.plans.analytics import same_sellers
from tests.fixtures import LANDED, LINKS, SITE, new_row, new_table, page, ts, write_table


def test_every_page_gets_the_last_good_fetch_before_it(spark, odd):
    good = defaultdict(list)
    for f in pq.read_table(f"{odd}/fetch_log.parquet").to_pylist():
        if f["http_status"] == 200:
            good[f["url"]].append((f["started_at"], f["attempt"], f["fetch_id"], f["bytes_received"]))
    html = defaultdict(list)
    for p in pq.read_table(f"{odd}/landed_pages.parquet").to_pylist():
        html[p["url"], p["fetched_at"]].append(p["html"] or "")
    want = set()
    for (url, at), versions in html.items():
        by = max((f for f in good[url] if f[0] <= at), default=None)
        size = len(max(versions).encode())
        want.add((url, at.replace(tzinfo=None), *((by[2], by[0].replace(tzinfo=None), by[1], by[3] - size) if by else (None,) * 4)))
    assert {tuple(r) for r in fetches.page_fetch_trace(spark, odd).collect()} == want
    assert any(r[2] is None for r in want) and any(r[5] for r in want)


def test_listings_that_the_closest_application_would_bring(spark, tmp_path):
    folder, url = str(tmp_path), f"{SITE}/engine"
    apps = "".join(f'<a class="name" href="{url}?application={i}">{text}</a>' for i, text in [(1, "2.0L, auto (9)"), (2, "3.5L, manual (2)")])
    two = f"{url}?application=2"
    pages = [(url, apps)] + [(u, new_table([new_row(item=i) for i in range(n)])) for u, n in [(two, 3), (f"{two}&currentpage=2", 1), (f"{two}&currentpage=4", 5)]]
    write_table(spark, folder, "landed_pages", [(u, page("", apps=body) if u == url else page(body), ts(1)) for u, body in pages], LANDED)
    line = (1, "true", url, "2012", "Ma", "Mo", "Engine Assembly", "engine", "MANUAL  3.5l (x)")
    write_table(spark, folder, "link_rows", [line], LINKS)
    (row,) = listing_jobs.closest_applications(spark, folder).collect()
    assert (row["application_id"], row["similarity"], row["listings"]) == ("2", 2 / 3, 4)


def edits(a, b):
    """Edit distance of two short names."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("seed", [1, 2])
def test_sellers_with_spelling_variants_are_one(spark, seed):
    rng = random.Random(seed)
    rows = {(None, "Dayton", "OH", "555"), ("", None, None, "(555)"), ("***", "Dayton", "OH", None)}
    for n in range(40):  # made-up names and numbers, some spelled differently
        name, city, phone = "".join(rng.choice("abcd ") for _ in range(6)), rng.choice(["Dayton", "York", None]), rng.choice([None, f"(555) 0{n % 9}"])
        for _ in range(rng.randint(1, 4)):
            at = rng.randint(0, 5)
            spelled = rng.choice([name, name.upper(), name[:at] + name[at + 1 :], name[:at] + "x" + name[at:], name + "."])
            rows.add((spelled, city, "OH", rng.choice([phone, phone and re.sub(r"\D", "-", phone), None])))
    rows = sorted(((s or "", *rest) for s, *rest in rows), key=str)
    frame = spark.createDataFrame(rows, "seller string, seller_city string, seller_state string, seller_phone string")
    found = {tuple(r[:4]): r["seller_id"] for r in same_sellers(frame.distinct()).collect()}
    assert set(found) == set(rows) and None not in found.values()

    def facts(r):
        return re.sub(r"\W", "", r[0].lower()), re.sub(r"\W", "", (r[1] or "").lower()), re.sub(r"\D", "", r[3] or "")

    may = defaultdict(set)
    for r, s in combinations(sorted(found, key=str), 2):
        (name, city, phone), (name2, city2, phone2) = facts(r), facts(s)
        if phone and phone == phone2 and edits(name, name2) <= 1:
            assert found[r] == found[s], (r, s)
        if phone and phone == phone2 or edits(name, name2) <= 2 and (city == city2 or not city or not city2):
            may[r].add(s)
            may[s].add(r)
    for r in found:  # all rows of one seller hang together by links that are allowed
        seen, todo = {r}, [r]
        while todo:
            new = {s for s in may[todo.pop()] if found[s] == found[r]} - seen
            seen |= new
            todo += new
        assert seen == {s for s in found if found[s] == found[r]}
    assert len(set(found.values())) > 5


def test_only_sellers_that_share_a_phone_are_linked(spark, monkeypatch):
    links = []
    join = analytics.connected_components
    monkeypatch.setattr(analytics, "connected_components", lambda nodes, edges, *names: links.append(edges.count()) or join(nodes, edges, *names))
    # made-up names and numbers: one yard with many phones, many yards with a phone each, and two spellings
    rows = [("Yard", "York", "PA", str(n)) for n in range(10)] + [(f"Parts {n * 111}", "Dayton", "OH", f"1{n}") for n in range(10)]
    rows += [("Acme", "York", "PA", "99"), ("Acmee", "Dayton", "OH", "99")]
    frame = spark.createDataFrame(rows, "seller string, seller_city string, seller_state string, seller_phone string")
    found = same_sellers(frame).collect()
    assert len(found) == 22 and len({r["seller_id"] for r in found}) == 12
    assert links == [11]  # the two spellings, whole and each without one character
