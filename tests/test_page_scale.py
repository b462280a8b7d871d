"""Page jobs keep their memory, their parsing and what passes the driver small, however many pages there are."""

from __future__ import annotations

import gc
import sys

import pyarrow as pa
import pytest

from partsyard.functions import html_dom
from partsyard.operators import extract
from partsyard.plans import analytics, listing_jobs, listings, pages, watched
from partsyard.plans.page_store import PageStore
from tests.fixtures import LANDED, LINKS, new_row, new_table, old_item, page, ts, write_table

URL = "https://parts.example.test/engine"


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_a_staged_page_leaves_nothing_to_the_garbage_collector():
    html = page(old_item() * 3 + new_table([new_row()] * 3))
    gc.collect()
    gc.disable()
    try:
        html_dom.stage_page(html)
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_a_batch_is_staged_in_slices(monkeypatch):
    held = []
    monkeypatch.setattr(extract, "STAGED_AT_ONCE", 2)
    monkeypatch.setattr(extract.pa, "array", lambda rows, type: held.append(len(rows)) or pa.Array.from_pandas(rows, type=type))
    htmls = [page(old_item(price=f"${n}")) if n else None for n in range(5)]
    staged = extract.stage_batch(pa.Array.from_pandas(htmls, type=pa.string())).to_pylist()
    assert held == [2, 2, 1]
    assert staged[0] is None and [s["forms"][0]["price_text"] for s in staged[1:]] == ["$1", "$2", "$3", "$4"]


def test_a_probe_parses_its_own_page_only(spark, tmp_path, monkeypatch):
    rows = [(URL, page(new_table([new_row()])), ts(1)), (URL, page(new_table([new_row(), new_row(item=2)])), ts(2)), (URL + "2", page(""), ts(1))]
    write_table(spark, str(tmp_path), "landed_pages", rows, LANDED)
    monkeypatch.setattr(pages.PageStore, "refresh", lambda store: pytest.fail("parses every page"))
    assert {r["kind"]: r["n"] for r in listings.interchange_probe(spark, str(tmp_path)).collect()} == {"applications": 0, "parts": 2}


def test_the_page_index_sorts_no_pages(spark, tmp_path):
    rows = [("a", "x", ts(1)), ("a", None, ts(2)), ("b", "", ts(2)), ("b", "x", ts(2)), ("c", None, ts(1)), ("d", "x", ts(1)), ("d", "x", ts(1))]
    write_table(spark, str(tmp_path), "landed_pages", rows, LANDED)
    index = pages.page_index(spark, str(tmp_path))
    assert "Sort" not in plan(index)
    found = {r["url"]: (r["n_fetches"], r["last_fetched_at"], r["has_html"]) for r in index.collect()}
    assert found == {"a": (2, ts(2), False), "b": (2, ts(2), True), "c": (1, ts(1), False), "d": (2, ts(1), True)}


@pytest.mark.parametrize("job", [watched.item_inventory, watched.yard_inventory_turnover])
def test_watched_items_are_not_broadcast(spark, tmp_path, job):
    rows = [(URL, page(old_item()), ts(1)), (URL, page(old_item(price="$2")), ts(2))]
    write_table(spark, str(tmp_path), "watched_pages", rows, LANDED)
    assert "Broadcast" not in plan(job(spark, str(tmp_path)))


def test_most_tags_of_a_page_cost_no_call():
    html = page(old_item() * 5 + new_table([new_row()] * 10))
    html_dom.stage_page(html)  # from now on its tags are known
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event) if event == "call" else None)
    try:
        html_dom.parse(html)
    finally:
        sys.setprofile(None)
    assert len(calls) < html.count("<") / 4


def test_a_landed_page_moves_once_on_its_way_to_the_store(spark, tmp_path, monkeypatch):
    write_table(spark, str(tmp_path), "landed_pages", [(URL, page(old_item()), ts(1))], LANDED)
    plans, write = [], PageStore._write
    monkeypatch.setattr(PageStore, "_write", lambda store, rows, *to: plans.append(plan(rows)) or write(store, rows, *to))
    store = PageStore(spark, str(tmp_path), str(tmp_path / "store")).refresh()
    assert len(plans) == 1 and plans[0].count("Exchange") == 1 and store.current().count() == 1


def test_page_facts_are_not_worked_out_for_every_listing(spark, tmp_path):
    write_table(spark, str(tmp_path), "landed_pages", [(URL, page(old_item()), ts(1))], LANDED)
    rows = listings.raw_listing_rows(PageStore(spark, str(tmp_path), str(tmp_path / "store")).refresh().current())
    per_listing, per_page = plan(rows).split("Generate", 1)
    assert "yard=" in per_page and "yard=" not in per_listing


def test_a_listing_run_parses_the_pages_of_its_records_only(spark, tmp_path, monkeypatch):
    links = [(1, "True", URL, "2010", "Make", "Model", "Engine Assembly", "engine-assembly", None)]
    write_table(spark, str(tmp_path), "link_rows", links, LINKS)
    rows = [(URL, page(old_item()), ts(1)), (URL, page(old_item() * 2), ts(2)), (URL + "2", page(old_item()), ts(1))]
    write_table(spark, str(tmp_path), "landed_pages", rows, LANDED)
    monkeypatch.setattr(PageStore, "refresh", lambda store: pytest.fail("parses every page"))
    assert [r["row_no"] for r in listing_jobs.ListingRun(spark, str(tmp_path)).listings.orderBy("row_no").collect()] == [1, 2]


def test_the_applications_of_a_page_are_read_without_its_listings():
    facet = '<div class="panel-body"><label class="checkbox">AT (2)</label><a class="name" href="?application=7">AT</a></div>'
    once = page(old_item() * 20, apps=facet)
    assert len(html_dom.parse(once, "applications-facet").tags) < len(html_dom.parse(once).tags) / 4
    coded = once.replace("applications-facet", "applications&#45;facet")
    for html in (once, once + once, coded, once + coded, page(old_item()), once[:-9], once.replace("</div>", "", 1), "<p", ""):
        full, part = html_dom.stage_page(html), html_dom.stage_applications(html)
        assert part == (full and {name: full[name] for name in ("label_text", "apps")})
    assert len(html_dom.stage_applications(once + coded)["apps"]) == 2


def test_listings_join_their_records_without_being_broadcast(spark, tmp_path):
    links = [(1, "True", URL, "2010", "Make", "Model", "Engine Assembly", "engine-assembly", None)]
    write_table(spark, str(tmp_path), "link_rows", links, LINKS)
    write_table(spark, str(tmp_path), "landed_pages", [(URL, page(old_item()), ts(1))], LANDED)
    rows = listing_jobs.ListingRun(spark, str(tmp_path)).listings
    assert "ShuffledHashJoin [page_url" in plan(rows) and rows.count() == 1


def test_price_quantiles_keep_no_other_fields_of_their_listings(spark, tmp_path, monkeypatch):
    links = [(1, "True", URL, "2010", "Make", "Model", "Engine Assembly", "engine-assembly", None)]
    write_table(spark, str(tmp_path), "link_rows", links, LINKS)
    write_table(spark, str(tmp_path), "landed_pages", [(URL, page(old_item(price="$7") * 2), ts(1))], LANDED)
    kept, chosen = [], PageStore.chosen
    monkeypatch.setattr(PageStore, "chosen", lambda *args: kept.append(chosen(*args)) or kept[-1])
    assert [tuple(r) for r in analytics.price_quantiles_per_part(spark, str(tmp_path)).collect()] == [("Engine Assembly", 2, 7.0, 7.0, 7.0)]
    forms = kept[-1].select("page.forms").first()[0]
    known = {name for form in forms for name, value in form.asDict().items() if value is not None}
    assert len(forms) == 2 and known <= {"has_anchor", "link_href", "price_text", "has_img", "img_src"}


def test_prices_are_read_as_with_all_fields():
    for html in (page(old_item() * 2), page(new_table([new_row()] * 3)), page(""), "<p", ""):
        full, part = html_dom.stage_page(html), html_dom.stage_prices(html)
        assert (part is None) == (full is None)
        for name, value in (part or {}).items():
            rows = name in ("forms", "trows")
            assert value == ([{c: row[c] for c in read} for row, read in zip(full[name], value, strict=True)] if rows else full[name])
