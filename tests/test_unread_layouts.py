"""Made-up pages in a layout that nobody reads yet, beside pages in the two known ones."""

from __future__ import annotations

from partsyard.plans.pages import unread_listing_layouts
from tests.fixtures import LANDED, new_row, new_table, old_item, page, ts, write_table

CARD = '<section class="grid wide"><article class="Card"><h2><a class="t" href="/itemdetail?id={}">Gearbox</a></h2></article></section>'


def test_an_unknown_layout_is_a_group_of_its_own(spark, tmp_path):
    known = new_table([new_row(item=1), new_row(item=2)])
    rows = [
        ("new", page(known), ts(1)), ("old", page(old_item()), ts(1)), ("none", page("<p>No results</p>"), ts(1)), ("empty", "", ts(1)),
        ("third", page(CARD.format(7) + CARD.format(8) + CARD.format(8)), ts(3)),
        ("fourth", page(CARD.format(9)), ts(2)), ("fourth", page(CARD.format(9)), ts(2)),
        ("fixed", page(CARD.format(9)), ts(2)), ("fixed", page(known), ts(4)),
        # read as a table; a teaser repeats one of its items and brings another
        ("mixed", page(known + '<div class=x><a href="https://parts.example.test/itemdetail?id=2">a</a><b><a href="itemdetail">b</a></b></div>'), ts(5)),
    ]
    write_table(spark, str(tmp_path), "landed_pages", rows, LANDED)
    assert {tuple(r) for r in unread_listing_layouts(spark, str(tmp_path)).collect()} == {
        ("html/body/section.grid.wide/article.Card/h2/a.t", 2, 4, "fourth", ts(2)),
        ("html/body/div.x/b/a", 1, 1, "mixed", ts(5)),
    }


def test_known_layouts_leave_few_links_unread(spark, odd):
    assert unread_listing_layouts(spark, odd).count() < 10
