"""The change feed of stored runs against runs compared one by one, and replayed into the latest run."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq

from partsyard.plans.watched import listing_change_feed
from tests.fixtures import ts


def contents(rows):
    """Per url and time, the values of each field of every item."""
    runs = defaultdict(dict)
    for r in rows:
        items = runs[r["url"]].setdefault(r["finished_at"].replace(tzinfo=None), {})
        for part in r["parts"] or []:
            if part and part["detail_url"] is not None:
                item = items.setdefault(part["detail_url"], defaultdict(set))
                for name, value in part.items():
                    if name != "run_timestamp":
                        item[name].add(tuple(value) if isinstance(value, list) else value)
    return runs


def changes(runs):
    out = set()
    for url, by_time in runs.items():
        before = {}
        for at, items in sorted(by_time.items()):
            for item in items.keys() | before.keys():
                if item not in before:
                    out.add((url, at, item, "added", ()))
                elif item not in items:
                    out.add((url, at, item, "removed", ()))
                elif fields := tuple(sorted(f for f in items[item] if items[item][f] != before[item][f])):
                    out.add((url, at, item, "changed", fields))
            before = items
    return out


def feed(spark, folder):
    rows = [(*r[:4], tuple(r["changed_fields"])) for r in listing_change_feed(spark, folder).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_feed_of_stored_runs(spark, odd):
    runs = contents(pq.read_table(f"{odd}/record_runs.parquet").to_pylist())
    found = feed(spark, odd)
    assert found == changes(runs) and {r[3] for r in found} >= {"added", "removed"}
    for url, by_time in runs.items():
        listed = set()
        for _, _, item, change, _ in sorted((r for r in found if r[0] == url), key=lambda r: r[1]):
            (listed.discard if change == "removed" else listed.add)(item)
        assert listed == set(by_time[max(by_time)])


def test_null_differs_from_empty(spark, tmp_path):
    part = "struct<run_timestamp: string, detail_url: string, price: string, images: array<string>>"
    versions = [("a", None, None), ("b", None, None), ("b", "", None), ("b", "", []), ("b", "", [None])]
    rows = [("u", ts(1) + timedelta(days=i), [(stamp, "item", price, images), None]) for i, (stamp, price, images) in enumerate(versions)]
    rows += [("u", ts(9), []), ("u", ts(10), None), ("u", ts(11), [("x", "item", "1", []), ("x", "item", "1", []), ("x", None, "1", [])])]
    frame = spark.createDataFrame(rows, f"url string, finished_at timestamp, parts array<{part}>")
    frame.write.parquet(f"{tmp_path}/record_runs.parquet")
    got = [(r[1].day, r[3], list(r[4])) for r in sorted(feed(spark, str(tmp_path)))]
    assert got == [(1, "added", []), (3, "changed", ["price"]), (4, "changed", ["images"]), (5, "changed", ["images"]), (9, "removed", []), (11, "added", [])]
