"""Repricing, inventory and turnover of items on hand-built refetched pages, with results written out."""

from __future__ import annotations


import pytest

from partsyard.plans import watched
from tests.fixtures import LANDED, new_row, new_table, old_item, page, ts, write_table

A, B = "https://parts.example.test/a", "https://parts.example.test/b"
ITEM = "https://parts.example.test/itemdetail?id="


def _old(*items: tuple[int, str]) -> str:
    return page("".join(old_item(href=f"{ITEM}{i}", price=price) for i, price in items))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("watched"))
    first = (A, _old((1, "$ 100"), (2, "$ 50")), ts(1, 8))
    rows = [
        first, first,
        (A, _old((1, "$ 90"), (3, "$ 1,200")), ts(1, 20)),
        (A, "", ts(2)), (A, None, ts(2, 1)),
        (A, page("<p>No results</p>"), ts(3)),
        (A, _old((1, "$ 90.00")), ts(4)),
        (B, page(new_table([new_row("$ 70", item=2)])), ts(2)),
    ]
    write_table(spark, out, "watched_pages", rows, LANDED)
    return out


def test_price_changes(spark, folder):
    got = {(r[0].removeprefix(ITEM), r[1].day): tuple(r[2:]) for r in watched.price_changes_per_item(spark, folder).collect()}
    assert got == {
        ("1", 1): (90.0, None, None), ("1", 4): (90.0, 90.0, 0.0),
        ("2", 1): (50.0, None, None), ("2", 2): (70.0, 50.0, 20.0),
    }


def test_inventory(spark, folder):
    got = {r[0].removeprefix(ITEM): tuple(r[1:]) for r in watched.item_inventory(spark, folder).collect()}
    assert got == {
        "1": ("listed", ts(1, 8), ts(4), 1, 90.0),
        "2": ("listed", ts(1, 8), ts(2), 2, 70.0),
        "3": ("gone", ts(1, 20), ts(1, 20), 1, None),
    }


def test_turnover(spark, folder):
    rows = watched.yard_inventory_turnover(spark, folder).collect()
    assert len({r["yard_id"] for r in rows}) == 1
    assert {r["day"].day: (r["appeared"], r["disappeared"]) for r in rows} == {1: (1, 1), 3: (0, 2), 4: (1, 0)}


def test_markdown_of_items_that_disappeared(spark, tmp_path):
    def shown(*items):
        return page(new_table([new_row(price, item=i) for i, price in items]))

    rows = [
        (A, shown((1, "$ 100"), (2, "$ 80"), (3, "Call"), (5, "$ 9")), ts(1)),
        (A, shown((2, "$ 85"), (5, "$ 9")), ts(3)),
        (A, shown((1, "$ 75"), (2, "$ 60"), (5, "$ 9")), ts(5)),  # item 1 is back
        (A, shown((5, "$ 5")), ts(9)),
    ]
    write_table(spark, str(tmp_path), "watched_pages", rows, LANDED)
    got = {r[0].removeprefix(ITEM): (r["first_price"], r["last_price"], r["markdown"], r["markdown_share"]) for r in watched.markdown_before_sale(spark, str(tmp_path)).collect()}
    assert got == {"1": (100.0, 75.0, 25.0, 0.25), "2": (80.0, 60.0, 20.0, 0.25), "3": (None, None, None, None)}
    # watched for 4 (sold), 4 (sold), 0 (sold) and 8 days (still listed)
    curve = [tuple(r)[1:] for r in watched.sale_time_curves(spark, str(tmp_path)).orderBy("days").collect()]
    assert curve == [(0, 4, 1, 0.75), (4, 3, 2, pytest.approx(0.25))]


def test_record_history(spark, tmp_path):
    schema = "record_key string, url string, finished_at timestamp, pages_scraped int, total_bytes long"
    rows = [("k", "u", ts(2), 5, 50), ("k", "u", ts(1), 7, 90), ("k", "v", ts(2), 5, 40), ("j", "u", ts(1), 1, 1), ("j", "u", ts(1), 1, 1)]
    write_table(spark, str(tmp_path), "record_runs", rows, schema)
    got = sorted((r["record_key"], r["run_no"], r["page_change"], r["byte_change"]) for r in watched.record_results_history(spark, str(tmp_path)).collect())
    assert got == [("j", 1, None, None), ("j", 2, 0, 0), ("k", 1, None, None), ("k", 2, -2, -40), ("k", 3, 0, -10)]


def test_fair_prices_do_not_see_held_out_prices(spark, tmp_path):
    def estimates(factor: int) -> dict:
        # every part has its price; those of held-out items are changed by the factor
        items = [(i, "$ %d" % ((100 + 300 * (i % 2)) * (factor if i in hidden else 1))) for i in range(60)]
        html = page("".join(old_item(f"Part {i % 2}", f"{ITEM}{i}", price) for i, price in items))
        out = str(tmp_path / str(factor))
        write_table(spark, out, "watched_pages", [(A, html, ts(1))], LANDED)
        return {int(r[0].removeprefix(ITEM)): tuple(r[1:]) for r in watched.fair_price_estimates(spark, out).collect()}

    hidden: set = set()
    first = estimates(1)
    hidden |= {i for i, (_, _, held_out) in first.items() if held_out}
    changed = estimates(7)
    assert 0 < len(hidden) < 30 and len(first) == 60
    for i, (price, estimate, _) in first.items():
        assert estimate == pytest.approx(price, rel=0.05) and changed[i][1] == pytest.approx(estimate)
