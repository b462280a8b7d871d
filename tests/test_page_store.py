"""The store of parsed pages, filled in steps, against the landed rows themselves."""

from __future__ import annotations

import pytest

from partsyard.plans import listing_jobs
from partsyard.plans.page_store import PageStore
from partsyard.sources.snapshots import Snapshots
from tests.fixtures import LANDED, page, ts

URL = "https://parts.example.test/engine"


def land(spark, folder, rows):
    spark.createDataFrame(rows, LANDED).coalesce(1).write.mode("append").parquet(f"{folder}/landed_pages.parquet")


def current(store):
    return {r["url"]: (r["fetched_at"], r["bytes"], r["has_html"]) for r in store.current().collect()}


def latest(rows):
    """Of each url, the row with the latest time and, at one time, the greatest html (null is the smallest)."""
    out = {}
    for url, html, at in sorted(rows, key=lambda r: (r[2], r[1] is not None, r[1] or "")):
        out[url] = (at, len((html or "").encode()), bool(html))
    return out


def test_only_new_files_are_parsed(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "store")
    rows = [(URL, page("a"), ts(2)), (f"{URL}&currentpage=2", page("b"), ts(2)), (URL, page("older"), ts(1)), (URL, page("a"), ts(2))]
    land(spark, folder, rows)
    store = PageStore(spark, folder, root).refresh()
    assert current(store) == latest(rows) and store.landings().count() == 4
    again = PageStore(spark, folder, root).refresh()
    assert again.number == store.number  # nothing parsed, nothing written

    late = [(URL, page("late, but older"), ts(1, 5)), (f"{URL}&currentpage=2", None, ts(3)), ("other", "", ts(1))]
    land(spark, folder, late)
    more = PageStore(spark, folder, root).refresh()
    batches = more._rows(more.state).groupBy("batch").count().collect()
    assert sorted(r["count"] for r in batches) == [3, 4] and more.number == store.number + 1
    assert current(more) == latest(rows + late)


def test_different_html_of_one_time_is_settled_across_files(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "store")
    land(spark, folder, [("u", "zz", ts(1)), ("v", "b", ts(1)), ("w", None, ts(1))])
    PageStore(spark, folder, root).refresh()
    land(spark, folder, [("u", "abc", ts(1)), ("v", "ccc", ts(1)), ("w", "", ts(1))])
    found = current(PageStore(spark, folder, root).refresh())
    assert {url: facts[1:] for url, facts in found.items()} == {"u": (2, True), "v": (3, True), "w": (0, False)}


def test_chosen_pages_are_the_same_before_and_after_the_store_is_filled(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "store")
    land(spark, folder, [(URL, "b", ts(2)), (URL, "ccc", ts(2)), (URL, "b", ts(2)), (URL, "zzzz", ts(1)), (f"{URL}&currentpage=2", None, ts(1)), ("other", "x", ts(1))])
    wanted = spark.createDataFrame([(URL,), ("never landed",), (URL,)], "base_url string")
    store = PageStore(spark, folder, root)
    before = sorted(store.chosen(wanted).collect())
    assert store.number == -1 and [r["bytes"] for r in before] == [3, 0]
    assert sorted(store.refresh().chosen(wanted).collect()) == before


def test_a_replaced_file_builds_the_store_anew(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "store")
    land(spark, folder, [("u", "first", ts(9))])
    PageStore(spark, folder, root).refresh()
    spark.createDataFrame([("v", "second", ts(1))], LANDED).write.mode("overwrite").parquet(f"{folder}/landed_pages.parquet")
    assert set(current(PageStore(spark, folder, root).refresh())) == {"v"}


def test_batches_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("partsyard.plans.page_store.MERGED_BATCHES", 2)
    folder, root = str(tmp_path / "in"), str(tmp_path / "store")
    for day in (1, 2, 3):
        land(spark, folder, [("u", "x" * day, ts(day))])
        store = PageStore(spark, folder, root).refresh()
    assert len(store.state["batches"]) == 1 and store.landings().count() == 3
    assert current(store)["u"][1] == 3


def test_no_pages(spark, tmp_path):
    land(spark, str(tmp_path), [])
    assert PageStore(spark, str(tmp_path), str(tmp_path / "store")).refresh().current().count() == 0


def test_the_listing_run_shuffles_no_html(spark, odd):
    run = listing_jobs.ListingRun(spark, odd)
    for frame in (run.store.current(), run.base_pages, run.listings):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "html#" not in plan.replace("has_html#", "")
    pages = run.store.current()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in pages and "Bucketed: true" in pages


def test_a_snapshot_number_is_taken_once(spark, tmp_path):
    first, second = Snapshots(spark, str(tmp_path)), Snapshots(spark, str(tmp_path))
    assert first.latest() == (-1, {})
    assert first.commit(0, {"by": 1}) and not second.commit(0, {"by": 2})
    assert second.latest() == (0, {"by": 1})


@pytest.mark.parametrize("kept", [True, False])
def test_folders_go_when_two_snapshots_no_longer_list_them(spark, tmp_path, kept):
    snapshots = Snapshots(spark, str(tmp_path))
    name = snapshots.new_folder("part")
    spark.range(1).write.parquet(snapshots.path(name))
    snapshots.commit(0, {"folders": [name]})
    snapshots.commit(1, {"folders": [name] if kept else []})
    assert (tmp_path / name).exists()
    snapshots.commit(2, {"folders": [name] if kept else []})
    assert (tmp_path / name).exists() == kept
