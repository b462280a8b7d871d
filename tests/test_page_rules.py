"""Extraction rules on hand-built pages, one edge case per assertion."""

from __future__ import annotations

import pytest

from partsyard.plans import listings, pages

from fixtures import LANDED, new_row, new_table, old_item, page, ts, write_table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("pages"))
    yards = (
        '<li><label><a href="/s?q=1&yard=ab12">AB12</a> (40 mi.)</label></li>'
        '<li><label><a href="/s?q=1&yard=ab12">AB12</a> (30 mi.)</label></li>'
        '<li><label><a href="/s?q=1&yard=zz99">ZZ99</a> (1,234 mi.)</label></li>'
        '<li><label><a href="/s?yard=cd34&x=1">CD34</a> (7 mi.)</label></li>'
    )
    apps = (
        '<label class="checkbox">2.4L <span>(3)</span></label>'
        '<a class="name" href="https://parts.example.test/p?application=11">2.4L (3)</a>'
        '<a class="name" href="https://parts.example.test/p?other=1">3.0L (2)</a>'
        '<a class="name">no link</a>'
    )
    rows = [
        ("https://parts.example.test/old", page(old_item() + old_item(address="", cells=("Z", "Vin:Q", [])), apps, yards), ts(1)),
        ("https://parts.example.test/old-noaddr", page(old_item(address=None, script=None, tooltip="")), ts(1)),
        ("https://parts.example.test/new", page(new_table([new_row(), new_row(cells=4, item=2), new_row(item=3)]), yards=yards), ts(2)),
        ("https://parts.example.test/broken-img", page(old_item(img='alt="x"')), ts(2)),
        ("https://parts.example.test/broken-anchor", page(old_item(href=None)), ts(2)),
        ("https://parts.example.test/empty", "", ts(2)),
        ("https://parts.example.test/twice", page(old_item(price="$1")), ts(1)),
        ("https://parts.example.test/twice", page(old_item(price="$2")), ts(3)),
        ("https://parts.example.test/twice", page(old_item(price="$0")), ts(2)),
    ]
    write_table(spark, root, "landed_pages", rows, LANDED)
    return root


def _by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_old_layout_fields(spark, folder):
    core = _by_key(listings.listing_core(spark, folder), "page_url", "row_no")
    first = core[("https://parts.example.test/old", 1)]
    assert first["price"] == "100" and first["layout"] == "old"
    assert first["condition_description"] == "Very Good"
    assert core[("https://parts.example.test/old", 2)]["condition_description"] is None


def test_new_layout_price_untrimmed_and_short_rows_skipped(spark, folder):
    core = _by_key(listings.listing_core(spark, folder), "page_url", "row_no")
    new_rows = sorted(k for k in core if k[0].endswith("/new"))
    assert new_rows == [("https://parts.example.test/new", 1), ("https://parts.example.test/new", 2)]
    assert core[("https://parts.example.test/new", 1)]["price"] == " 100"
    counts = _by_key(pages.page_listing_counts(spark, folder), "url")
    assert counts[("https://parts.example.test/new",)]["n_listings"] == 2
    assert counts[("https://parts.example.test/new",)]["n_short_rows"] == 1
    assert counts[("https://parts.example.test/empty",)]["layout"] == "empty"


def test_tokens_last_wins_and_upper_case_colour(spark, folder):
    tok = _by_key(listings.listing_info_tokens(spark, folder), "page_url", "row_no")
    old = tok[("https://parts.example.test/old", 1)]
    assert (old["color"], old["position"], old["vin"]) == ("BLUE", "Left", "ABC123")
    new = tok[("https://parts.example.test/new", 1)]
    assert (new["vin"], new["position"], new["color"]) == ("XYZ789", "Rear", "4X4")
    assert old["show_info"] == "Runs well"


def test_address_rules(spark, folder):
    addr = _by_key(listings.listing_seller_address(spark, folder), "page_url", "row_no")
    full = addr[("https://parts.example.test/old", 1)]
    assert full["seller_city"] == "St. Louis, MO" and full["seller_state"] == "US"
    assert full["seller_phone"] == "(555) 000-0000" and full["seller"] == "Acme Yard"
    assert addr[("https://parts.example.test/old", 2)]["address"] == [""]
    assert addr[("https://parts.example.test/old-noaddr", 1)]["address"] == []
    assert addr[("https://parts.example.test/new", 2)]["seller"] == "Table Yard"


def test_yards_last_duplicate_wins_and_thousands_do_not_match(spark, folder):
    yd = _by_key(pages.yard_distances(spark, folder), "url", "yard_id")
    assert yd[("https://parts.example.test/new", "AB12")]["distance_miles"] == "30"
    assert ("https://parts.example.test/new", "ZZ99") not in yd
    assert yd[("https://parts.example.test/new", "CD34&X=1")]["distance_miles"] == "7"


def test_media_and_distance(spark, folder):
    media = _by_key(listings.listing_media_yard(spark, folder), "page_url", "row_no")
    old = media[("https://parts.example.test/old", 1)]
    assert old["yard_id"] == "AB12" and old["image_count"] == 2
    assert media[("https://parts.example.test/old-noaddr", 1)]["images"] == []
    new = media[("https://parts.example.test/new", 1)]
    assert new["yard_id"] == "CD34" and new["images"] == [new["thumbnail"]]


def test_applications_and_label(spark, folder):
    lenient = _by_key(pages.page_applications_lenient(spark, folder), "page_url", "app_pos")
    assert len(lenient) == 3
    assert lenient[("https://parts.example.test/old", 2)]["application_id"] is None
    assert lenient[("https://parts.example.test/old", 3)]["application_url"] is None
    strict = pages.page_applications_strict(spark, folder).collect()
    assert [(r.app_pos, r.application_id) for r in strict] == [(1, "11")]
    label = _by_key(pages.interchange_label(spark, folder), "url")
    assert label[("https://parts.example.test/old",)]["interchange"] == "2.4L"


def test_broken_pages(spark, folder):
    errors = _by_key(pages.page_extract_errors(spark, folder), "url")
    assert errors[("https://parts.example.test/broken-img",)]["reason"] == "img_without_src"
    assert errors[("https://parts.example.test/broken-anchor",)]["reason"] == "anchor_without_href"
    assert ("https://parts.example.test/old",) not in errors


def test_current_version_is_latest(spark, folder):
    core = _by_key(listings.listing_core(spark, folder), "page_url", "row_no")
    assert core[("https://parts.example.test/twice", 1)]["price"] == "2"
    idx = _by_key(pages.page_index(spark, folder), "url")
    assert idx[("https://parts.example.test/twice",)]["n_fetches"] == 3
