"""Listing analytics checked against brute-force pandas versions.

Each view is recomputed in plain pandas from the collected 32-column
listings of the same run and compared row for row (exact counts; the
approximate views within their stated error).
"""

from __future__ import annotations

import math
import re

import pytest

from partsyard.plans import analytics, listing_jobs

FOLDERS = ("odd",)
DECIMAL = re.compile(r"^[0-9]+(\.[0-9]+)?$")


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    import os
    from pathlib import Path

    folder = str(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    rows = listing_jobs.listings_full(spark, folder).toPandas()
    return spark, folder, rows


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(v)
    if isinstance(v, float):
        return round(v, 4)
    return v


def _bag(records):
    out = {}
    for r in records:
        k = tuple(_key(v) for v in r)
        out[k] = out.get(k, 0) + 1
    return out


def _spark_bag(df, cols):
    return _bag([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def _nn(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def _price_value(p):
    if not _nn(p):
        return None
    s = p.strip()
    return float(s) if DECIMAL.match(s) else None


def _groups(rows, cols):
    """Group rows by ``cols`` with null equal to null, preserving values."""
    out: dict = {}
    for r in rows.itertuples(index=False):
        d = r._asdict()
        out.setdefault(tuple(d[c] if _nn(d[c]) else None for c in cols), []).append(d)
    return out


def test_seller_directory(case):
    spark, folder, rows = case
    key = ["seller", "seller_city", "seller_state", "seller_phone"]
    want = []
    for k, grp in _groups(rows[rows["seller"].notna()], key).items():
        yards = sorted({g["yard_id"] for g in grp if _nn(g["yard_id"])})
        makes = len({g["source_make"] for g in grp if _nn(g["source_make"])})
        want.append((*k, len(grp), tuple(yards), makes))
    got = _spark_bag(analytics.seller_directory(spark, folder), key + ["listings", "yards", "makes"])
    assert got == _bag(want)


def test_top_sellers_per_part(case):
    spark, folder, rows = case
    k = 5
    want = []
    for (part,), grp in _groups(rows[rows["seller"].notna()], ["source_part_name"]).items():
        counts: dict = {}
        for g in grp:
            counts[g["seller"]] = counts.get(g["seller"], 0) + 1
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        want += [(part, i + 1, s, n) for i, (s, n) in enumerate(ordered)]
    got = _spark_bag(analytics.top_sellers_per_part(spark, folder, k=k), ["source_part_name", "rank", "seller", "listings"])
    assert got == _bag(want)


def test_price_by_application(case):
    spark, folder, rows = case
    key = ["source_year", "source_make", "source_model", "source_part_name", "application_id"]
    want = []
    for k, grp in _groups(rows, key).items():
        vals = [v for v in (_price_value(g["price"]) for g in grp) if v is not None]
        want.append(
            (*k, len(grp), len(vals), min(vals, default=None), max(vals, default=None), sum(vals) / len(vals) if vals else None)
        )
    cols = key + ["listings", "priced", "min_price", "max_price", "avg_price"]
    assert _spark_bag(analytics.price_by_application(spark, folder), cols) == _bag(want)


def test_approx_distinct_vins(case):
    spark, folder, rows = case
    got = {r["source_make"]: r for r in analytics.approx_distinct_vins(spark, folder).collect()}
    with_vin = rows[rows["vin"].notna() & (rows["vin"] != "")]
    groups = _groups(with_vin, ["source_make"])
    assert set(got) == {k[0] for k in groups}
    for (make,), grp in groups.items():
        exact = len({g["vin"] for g in grp})
        assert got[make]["listings"] == len(grp)
        assert abs(got[make]["approx_vins"] - exact) <= 0.05 * exact


def test_duplicate_detail_urls(case):
    spark, folder, rows = case
    want = []
    for (url,), grp in _groups(rows[rows["detail_url"].notna()], ["detail_url"]).items():
        if len(grp) >= 2:
            srcs = sorted({g["source_url"] for g in grp if _nn(g["source_url"])})
            want.append((url, len(grp), len({g["line_no"] for g in grp}), tuple(srcs)))
    got = _spark_bag(analytics.duplicate_detail_urls(spark, folder), ["detail_url", "occurrences", "records", "urls"])
    assert got == _bag(want)


def test_yard_listing_counts(case):
    spark, folder, rows = case
    want = []
    for (yard,), grp in _groups(rows, ["yard_id"]).items():
        dists = [int(g["distance_miles"]) for g in grp if _nn(g["distance_miles"])]
        sellers = {g["seller"] for g in grp if _nn(g["seller"])}
        want.append((yard, len(grp), len(dists), min(dists, default=None), len(sellers)))
    cols = ["yard_id", "listings", "with_distance", "min_distance", "sellers"]
    assert _spark_bag(analytics.yard_listing_counts(spark, folder), cols) == _bag(want)


def test_nearest_listing_per_record(case):
    spark, folder, rows = case
    want = []
    for (line_no,), grp in _groups(rows[rows["distance_miles"].notna()], ["line_no"]).items():
        best = min(grp, key=lambda g: (int(g["distance_miles"]), g["page_url"], g["row_no"]))
        want.append(
            (line_no, best["page_url"], best["row_no"], int(best["distance_miles"]), best["detail_url"], best["price"], best["yard_id"])
        )
    cols = ["line_no", "page_url", "row_no", "distance", "detail_url", "price", "yard_id"]
    assert _spark_bag(analytics.nearest_listing_per_record(spark, folder), cols) == _bag(want)


def test_vin_offers_across_records(case):
    spark, folder, rows = case
    want = []
    for (vin,), grp in _groups(rows[rows["vin"].notna() & (rows["vin"] != "")], ["vin"]).items():
        records = {g["line_no"] for g in grp}
        if len(records) >= 2:
            models = {(g["source_make"], g["source_model"]) for g in grp}
            prices = [g["price"] for g in grp if _nn(g["price"])]
            want.append((vin, len(records), len(models), min(prices, default=None), max(prices, default=None)))
    cols = ["vin", "records", "models", "min_price", "max_price"]
    assert _spark_bag(analytics.vin_offers_across_records(spark, folder), cols) == _bag(want)


def test_interchange_groups(case):
    spark, folder, rows = case

    def part(v):
        return v if _nn(v) else ""

    parent: dict = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    nodes = {}
    by_item: dict = {}
    for r in rows.itertuples(index=False):
        key = (r.source_year if _nn(r.source_year) else None, r.source_make if _nn(r.source_make) else None,
               r.source_model if _nn(r.source_model) else None)
        name = "|".join(part(v) for v in key)
        nodes[key] = name
        parent.setdefault(name, name)
        if _nn(r.detail_url):
            by_item.setdefault(r.detail_url, set()).add(name)
    for names in by_item.values():
        names = sorted(names)
        for other in names[1:]:
            a, b = find(names[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict = {}
    for name in set(nodes.values()):
        members.setdefault(find(name), []).append(name)
    smallest = {root: min(m) for root, m in members.items()}
    want = [(*key, smallest[find(name)], len(members[find(name)])) for key, name in nodes.items()]
    cols = ["source_year", "source_make", "source_model", "group_id", "group_size"]
    assert _spark_bag(analytics.interchange_groups(spark, folder), cols) == _bag(want)


def test_price_quantiles_per_part(case):
    spark, folder, rows = case
    got = {r["source_part_name"]: r for r in analytics.price_quantiles_per_part(spark, folder).collect()}
    values: dict = {}
    for r in rows.itertuples(index=False):
        v = _price_value(r.price)
        if v is not None:
            values.setdefault(r.source_part_name if _nn(r.source_part_name) else None, []).append(v)
    assert set(got) == set(values)
    for part, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[part]["n"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = got[part][col]
            assert v in vals
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            target = math.ceil(q * n)
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_condition_mix_by_make(case):
    spark, folder, rows = case
    conditions = {"A": "Very Good", "B": "Good", "C": "Fair"}
    totals = {k: len(g) for k, g in _groups(rows, ["source_make"]).items()}
    want = []
    for (make, grade), grp in _groups(rows, ["source_make", "grade"]).items():
        want.append((make, grade, conditions.get(grade), len(grp), len(grp) / totals[(make,)]))
    cols = ["source_make", "grade", "condition_description", "listings", "share"]
    assert _spark_bag(analytics.condition_mix_by_make(spark, folder), cols) == _bag(want)
