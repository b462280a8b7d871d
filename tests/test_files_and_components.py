"""CSV sinks give back every text unchanged; odd urls and attributes; long chains; intermediates can be removed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from partsyard.functions import rules
from partsyard.functions.html_dom import unescape_attribute
from partsyard.operators.components import component_labels
from partsyard.plans import catalog
from partsyard.session import materialize, release_intermediates
from partsyard.sources.files import read_links_csv, write_marker
from tests.fixtures import LINKS, MARKER, OPTIONS, SITE, write_table

ODD_PARTS = [(' Engine, x ', "engine"), ('say "hi"', "q"), ("two\nlines", "é/ü"), ("", "")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("odd-links"))
    options = [(y, "Ma", "Mo 1", ODD_PARTS, False) for y in ("2007", "2012", "2012")]
    write_table(spark, out, "catalog_options", options, OPTIONS)
    lines = [
        (7, "x", "old", "2012", "Ma", "Mo 1", " n ", "engine", ' a "b", c\nd '),
        (3, None, None, "2012", "ma", "Mo 1", None, "engine", None),
        (5, None, None, None, "Ma", "Mo 1", "", "q", ""),
        (9, "x", "old", "2012", "Ma", "Mo 1", " n ", "engine", ' a "b", c\nd '),
    ]
    write_table(spark, out, "link_rows", lines, LINKS)
    return out


def test_links_by_year_come_back_unchanged(spark, folder, tmp_path):
    out = str(tmp_path / "years")
    rows = catalog.catalog_links_by_year(spark, folder, out=out).collect()
    assert sorted(n for n in os.listdir(out) if n.startswith("model_year")) == ["model_year=2007", "model_year=2012"]
    assert {r["part_name"] for r in rows if r["part_slug"]} == {p for p, slug in ODD_PARTS if slug}
    one = read_links_csv(spark, f"{out}/model_year=2012")
    assert one.count() == sum(r["year"] == "2012" for r in rows) and {r["year"] for r in one.collect()} == {"2012"}


def test_combined_links(spark, folder):
    got = [tuple(r) for r in catalog.combined_links_build(spark, folder).orderBy("line_no").collect()]
    url = f"{SITE}/catalog-6/vehicle/Ma/2012/Mo 1/engine"
    whole = ("true", url, "2012", "Ma", "Mo 1", " n ", "engine", ' a "b", c\nd ')
    assert got == [
        (2, "false", "", "2012", "ma", "Mo 1", "", "engine", ""),
        (3, "false", "", "", "Ma", "Mo 1", "", "q", ""),
        (4, *whole),
        (5, *whole),
    ]


def test_overlong_page_number_is_outside_every_run(spark):
    urls = spark.createDataFrame([("a&currentpage=99999999999",), ("a&currentpage=3",), ("a",)], "url string")
    assert [r[0] for r in urls.select(rules.page_no_of(F.col("url"))).collect()] == [2**31 - 1, 3, 1]


@pytest.mark.parametrize(
    "raw, value",
    [("?a=5&currentpage=2", "?a=5&currentpage=2"), ("&region=3", "&region=3"), ("a&amp;b=1&copy=2", "a&b=1&copy=2"), ("&copy; &lt", "© <")],
)
def test_raw_ampersands_in_attributes(raw, value):
    assert unescape_attribute(raw) == value


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert component_labels(chain).groupBy("component").count().collect() == [(0, 300)]


def test_intermediates_are_removed_on_request(spark):
    kept, gone = materialize(spark.range(3), "kept"), materialize(spark.range(4), "gone")
    assert release_intermediates(spark, gone) == 1
    assert kept.count() == 3 and not os.path.exists(gone.inputFiles()[0].removeprefix("file://"))


def test_marker_is_replaced_in_one_file(spark, tmp_path):
    path = str(tmp_path / "resume_marker.parquet")
    for rows in ([("2011", "ma")], [("2012", "mo")], []):
        write_marker(spark.createDataFrame(rows, MARKER), path)
        assert [tuple(r) for r in spark.read.parquet(path).collect()] == rows
        assert [n for n in os.listdir(tmp_path) if not n.endswith(".crc")] == ["resume_marker.parquet"]
