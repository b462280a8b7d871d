"""Listing rows of landed pages, both layouts, as Catalyst expressions.

A staged page carries its old-layout blocks (``forms``) and new-layout
table rows (``trows``).  The page layout picks one list; one ``posexplode``
turns it into listing rows, and the field rules of
``partsyard.functions.rules`` run over the exploded columns.  New-layout
rows share the page-level seller block; old-layout rows carry their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsyard.functions import rules as R
from partsyard.operators.extract import staged_rows
from partsyard.plans.page_store import PageStore
from partsyard.plans.pages import applications_from, kept_yards, last_per_yard, page_index, staged_pages
from partsyard.session import materialize, scratch_dir
from partsyard.sources import tables
from partsyard.sources.files import read_json_lines, write_json_lines

_RAW_FIELDS = (
    "has_anchor",
    "link_text",
    "link_href",
    "price_text",
    "price_any_text",
    "seller_text",
    "address",
    "mileage",
    "grade",
    "tokens",
    "vin_bold",
    "stock_text",
    "has_img",
    "img_src",
    "script_text",
    "tooltip",
)


def _unified(layout_rows: str, fields: dict) -> "F.Column":
    return F.transform(
        F.col(layout_rows),
        lambda r: R.named_struct(**{name: fields[name](r) for name in _RAW_FIELDS}),
    )


def _null(t="string"):
    return lambda r: F.lit(None).cast(t)


_OLD = {
    "has_anchor": lambda r: r["has_anchor"],
    "link_text": lambda r: r["link_text"],
    "link_href": lambda r: r["link_href"],
    "price_text": lambda r: r["price_text"],
    "price_any_text": _null(),
    "seller_text": lambda r: r["seller_text"],
    "address": lambda r: r["address"],
    "mileage": lambda r: r["mileage"],
    "grade": lambda r: r["grade"],
    "tokens": lambda r: r["tokens"],
    "vin_bold": lambda r: r["vin_bold"],
    "stock_text": lambda r: r["stock_text"],
    "has_img": lambda r: r["has_img"],
    "img_src": lambda r: r["img_src"],
    "script_text": lambda r: r["script_text"],
    "tooltip": lambda r: r["tooltip"],
}

_NEW = {
    "has_anchor": lambda r: r["link_text"].isNotNull(),
    "link_text": lambda r: r["link_text"],
    "link_href": lambda r: r["link_href"],
    "price_text": lambda r: r["price_text"],
    "price_any_text": lambda r: r["price_any_text"],
    "seller_text": lambda r: F.col("page.page_seller"),
    "address": lambda r: F.col("page.page_address"),
    "mileage": lambda r: r["mileage"],
    "grade": lambda r: r["grade"],
    "tokens": lambda r: r["tokens"],
    "vin_bold": _null(),
    "stock_text": lambda r: r["stock_text"],
    "has_img": lambda r: r["has_img"],
    "img_src": lambda r: r["img_src"],
    "script_text": _null(),
    "tooltip": lambda r: r["tooltip"],
}


def raw_listing_rows(pages: DataFrame, keep=("url",)) -> DataFrame:
    """Explode staged pages into raw listing rows with ``row_no`` (1-based)."""
    rows = (
        F.when(F.col("layout") == "old", _unified("page.forms", _OLD))
        .when(F.col("layout") == "new", _unified("page.trows", _NEW))
    )
    staged = pages.filter(F.col("layout").isin("old", "new")).select(
        *keep,
        "layout",
        kept_yards().alias("yards"),
        R.strip_trailing_count(F.col("page.label_text")).alias("interchange"),
        rows.alias("rows"),
    )
    # what holds for the page is worked out before its rows are taken apart, once and not for every row
    staged = staged.withColumn("yards", last_per_yard(F.col("yards")))
    return staged.select(*keep, "layout", "yards", "interchange", F.posexplode("rows").alias("pos", "r")).withColumn(
        "row_no", (F.col("pos") + 1).cast("int")
    ).drop("pos")


def listing_fields(rows: DataFrame, keep=("url",)) -> DataFrame:
    """All 26 listing fields from raw listing rows."""
    old = F.col("layout") == "old"

    def r(name):
        return F.col(f"r.{name}")

    tokens = r("tokens")
    thumbnail = r("img_src")
    address = F.coalesce(r("address"), F.array().cast("array<string>"))
    yard_id = F.when(old, R.yard_id_old(thumbnail)).otherwise(R.yard_id_new(thumbnail))
    images = F.when(old, R.gallery_images(r("script_text"))).otherwise(R.single_image(thumbnail))
    base = rows.select(
        *keep,
        "row_no",
        "layout",
        "interchange",
        "yards",
        r("link_text").alias("part_name"),
        r("link_href").alias("detail_url"),
        F.when(old, R.price_old(r("price_text"))).otherwise(R.price_new(r("price_text"))).alias("price"),
        r("seller_text").alias("seller"),
        address.alias("address"),
        r("mileage").alias("mileage"),
        r("grade").alias("grade"),
        R.condition_description(r("grade")).alias("condition_description"),
        F.when(old, R.vin_old(r("vin_bold"))).otherwise(R.vin_from_tokens(tokens)).alias("vin"),
        r("stock_text").alias("stock_no"),
        F.when(old, R.position_from_tokens(tokens, False)).otherwise(R.position_from_tokens(tokens, True)).alias("position"),
        F.when(old, R.color_from_tokens(tokens, False)).otherwise(R.color_from_tokens(tokens, True)).alias("color"),
        r("tooltip").alias("show_info"),
        thumbnail.alias("thumbnail"),
        yard_id.alias("yard_id"),
        images.alias("images"),
        r("price_any_text").alias("price_any_text"),
    )
    return base.select(
        "*",
        R.seller_city(F.col("address")).alias("seller_city"),
        R.seller_state(F.col("address")).alias("seller_state"),
        R.seller_phone(F.col("address")).alias("seller_phone"),
        F.size("images").cast("int").alias("image_count"),
        F.try_element_at(
            F.filter("yards", lambda y: y["yard_id"] == F.col("yard_id")), F.lit(-1)
        )["distance_miles"].alias("distance_miles"),
    ).drop("yards")


def listings_of_pages(pages: DataFrame, keep=("url",)) -> DataFrame:
    return listing_fields(raw_listing_rows(pages, keep), keep)


def _page_listings(spark, folder) -> DataFrame:
    return listings_of_pages(staged_pages(spark, folder)).withColumnRenamed("url", "page_url")


CORE_COLUMNS = ["page_url", "row_no", "layout", "part_name", "detail_url", "price", "mileage", "grade", "condition_description"]


def listing_core(spark: SparkSession, folder: str) -> DataFrame:
    """Name, detail link, price, mileage, grade and condition of every listing row."""
    return _page_listings(spark, folder).select(*CORE_COLUMNS)


def listing_info_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """VIN, position, colour, stock number and info tooltip of every listing row."""
    return _page_listings(spark, folder).select("page_url", "row_no", "vin", "position", "color", "stock_no", "show_info")


def listing_seller_address(spark: SparkSession, folder: str) -> DataFrame:
    """Seller, address lines, city, state and phone of every listing row."""
    return _page_listings(spark, folder).select(
        "page_url", "row_no", "seller", "address", "seller_city", "seller_state", "seller_phone"
    )


def listing_media_yard(spark: SparkSession, folder: str) -> DataFrame:
    """Thumbnail, gallery images, yard id and yard distance of every listing row."""
    return _page_listings(spark, folder).select(
        "page_url", "row_no", "thumbnail", "images", "image_count", "yard_id", "distance_miles"
    )


# ---------------------------------------------------------------- reduced list


def reduced_rows(pages: DataFrame) -> DataFrame:
    """Seven-column parts list from the listing tables of any page layout."""
    ex = pages.filter(F.col("has_html")).select(
        F.col("url").alias("page_url"), F.posexplode("page.trows").alias("pos", "t")
    )

    def t(name):
        return F.col(f"t.{name}")

    return ex.select(
        "page_url",
        (F.col("pos") + 1).cast("int").alias("row_no"),
        t("link_text").alias("part_name"),
        t("link_href").alias("detail_url"),
        R.price_new(t("price_any_text")).alias("price"),
        t("mileage").alias("mileage"),
        t("grade").alias("grade"),
        R.vin_from_tokens(t("tokens")).alias("vin"),
        t("img_src").alias("thumbnail"),
    )


def listings_reduced(spark: SparkSession, folder: str) -> DataFrame:
    """Reduced parts list (interchange probe form) of every current page."""
    return reduced_rows(staged_pages(spark, folder))


def interchange_probe(
    spark: SparkSession,
    folder: str,
    probe_url: str | None = None,
    applications_out: str | None = None,
    parts_out: str | None = None,
) -> DataFrame:
    """Probe one landed page: its applications and reduced parts, with counts.

    Without ``probe_url`` the smallest url whose current page has html is probed.  A url
    without a landed page or with empty html fails the job.  The two lists are
    written as two JSON-lines outputs, by default fresh ones beside the checkpoints.
    """
    if probe_url is None:
        probe_url = page_index(spark, folder).filter("has_html").agg(F.min("url")).first()[0]
    # one page is parsed from its own landings, so that a probe does not wait for all other pages
    landed = tables.landed_pages(spark, folder).filter(F.col("url") == F.lit(probe_url))
    current = landed.groupBy("url").agg(F.max(F.struct("fetched_at", "html")).alias("now")).select("url", "now.*")
    one = materialize(staged_rows(current), "probe-page")
    found = one.select("has_html").collect()
    if not found or not found[0]["has_html"]:
        raise ValueError(f"probe page not landed or empty: {probe_url}")
    outputs = {
        "applications": (applications_from(one).drop("page_url", "app_pos"), applications_out),
        "parts": (reduced_rows(one).drop("page_url", "row_no"), parts_out),
    }
    counts = []
    for kind, (rows, out) in outputs.items():
        out = out or scratch_dir(spark, f"probe-{kind}")
        write_json_lines(rows, out)
        written = read_json_lines(spark, out, rows.schema)
        counts.append(written.agg(F.count("*").alias("n")).select(F.lit(kind).alias("kind"), "n"))
    return counts[0].unionByName(counts[1])


# ---------------------------------------------------------------- every landing


def new_listings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Detail links seen for the first time per UTC fetch day (all landings)."""
    rows = PageStore(spark, folder).refresh().landings().withColumn("day", R.utc_date(F.col("fetched_at")))
    ex = raw_listing_rows(rows, keep=("day",)).select(
        "day", F.col("r.link_href").alias("detail_url"), (F.col("layout") == "old").alias("is_old")
    ).filter(F.col("detail_url").isNotNull())
    per_day = ex.groupBy("detail_url", "day").agg(F.bool_or("is_old").alias("is_old"))
    # One row per (detail_url, day): the smallest struct is the first day with its flag.
    first = per_day.groupBy("detail_url").agg(F.min(F.struct("day", "is_old")).alias("f"))
    return first.groupBy(F.col("f.day").alias("day")).agg(
        F.count(F.lit(1)).alias("new_items"), F.count_if("f.is_old").alias("new_old_layout")
    )
