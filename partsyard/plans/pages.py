"""Landed pages: current versions, staged DOM facts and page-level views.

A URL may land several times.  Its *current* row is the one with the latest
``fetched_at`` (ties: greatest html).  Views of page content read the parsed
pages of :mod:`partsyard.plans.page_store`.  Views that only need to know
whether the current row has content never parse: among the rows at the latest
time the greatest html is non-empty exactly when any of them is, so it has
content if the latest time of any row equals that of the rows with content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsyard.functions import rules as R
from partsyard.plans.page_store import PageStore
from partsyard.sources import tables


def staged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Current page of every landed url with its staged DOM facts."""
    return PageStore(spark, folder).refresh().current()


# ---------------------------------------------------------------- page views


def page_index(spark: SparkSession, folder: str) -> DataFrame:
    """Landed urls indexed by paginated target (base url) and page number."""
    landed = tables.landed_pages(spark, folder).select("url", "fetched_at", R.has_text(F.col("html")).alias("full"))
    # Maxima of plain times are kept in a hash table; that of a struct would have every task sort its rows.
    agg = landed.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(F.col("full"), F.col("fetched_at"))).alias("last_full_at"),
        F.bool_or("full").alias("ever_full"),
    )
    return agg.select(
        "url",
        R.base_url_of(F.col("url")).alias("base_url"),
        R.page_no_of(F.col("url")).alias("page_no"),
        "n_fetches",
        "last_fetched_at",
        (F.col("ever_full") & F.col("last_full_at").eqNullSafe(F.col("last_fetched_at"))).alias("has_html"),
    )


def listing_count_expr() -> "F.Column":
    return (
        F.when(F.col("layout") == "old", F.size("page.forms"))
        .when(F.col("layout") == "new", F.size("page.trows"))
        .otherwise(F.lit(0))
        .cast("int")
    )


def counts_from(pages: DataFrame) -> DataFrame:
    return pages.select(
        "url",
        "layout",
        listing_count_expr().alias("n_listings"),
        F.when(F.col("layout") == "new", F.col("page.n_short_rows")).otherwise(F.lit(0)).cast("int").alias("n_short_rows"),
        F.when(F.col("has_html"), F.col("bytes")).otherwise(F.lit(0)).cast("long").alias("bytes"),
    )


def page_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Layout, listing rows and byte size of every landed url's current page."""
    return counts_from(staged_pages(spark, folder))


def page_layout_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows per UTC day and layout, repeats included, with their bytes."""
    rows = PageStore(spark, folder).refresh().landings()
    return rows.groupBy(R.utc_date(F.col("fetched_at")).alias("day"), "layout").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("bytes").cast("long").alias("bytes")
    )


def landed_page_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Urls landed more than once: plain repeats versus changed content.

    Html is compared through its SHA-256 digest, so only 32 bytes per row
    cross the shuffle; the rows are hash-partitioned on ``url`` once and
    the three aggregation levels run inside those partitions.
    """
    landed = tables.landed_pages(spark, folder).select(
        "url", "fetched_at", F.sha2(F.col("html"), 256).alias("d")
    )
    by_url = landed.repartition("url")
    pairs = by_url.groupBy("url", "d", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    per_version = pairs.groupBy("url", "d").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
    )
    per_url = per_version.groupBy("url").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum("n_pairs").cast("long").alias("pairs"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("first_fetched_at"),
        F.max("last").alias("last_fetched_at"),
    )
    return per_url.filter(F.col("rows") >= 2).select(
        "url",
        "rows",
        (F.col("rows") - F.col("pairs")).alias("exact_repeats"),
        "versions",
        "first_fetched_at",
        "last_fetched_at",
    )


def interchange_label(spark: SparkSession, folder: str) -> DataFrame:
    """Interchange label of the applications facet of each current page."""
    pages = staged_pages(spark, folder).filter(F.col("has_html"))
    return pages.select("url", R.strip_trailing_count(F.col("page.label_text")).alias("interchange"))


def kept_yards(page_col: str = "page") -> "F.Column":
    """Yard facet entries with a distance and a yard link, as (yard_id, distance)."""
    entries = F.transform(
        F.col(f"{page_col}.yards"),
        lambda y: R.named_struct(
            yard_id=R.yard_key(y["href"]),
            distance_miles=R.yard_distance(y["text"]),
            href=y["href"],
        ),
    )
    return F.filter(
        entries, lambda e: e["distance_miles"].isNotNull() & F.coalesce(e["href"].contains("yard="), F.lit(False))
    )


def last_per_yard(kept: "F.Column") -> "F.Column":
    """Keep the last entry of each yard id (a later facet entry overrides)."""
    return F.filter(
        kept,
        lambda e, i: ~F.exists(F.slice(kept, i + 2, F.size(kept) + 1), lambda z: z["yard_id"] == e["yard_id"]),
    )


def yard_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Yard id -> distance list of each current page's yard facet (last entry wins)."""
    pages = staged_pages(spark, folder).filter(F.col("has_html"))
    ex = pages.select("url", F.explode(last_per_yard(kept_yards())).alias("y"))
    return ex.select("url", F.col("y.yard_id").alias("yard_id"), F.col("y.distance_miles").alias("distance_miles"))


def applications_from(pages: DataFrame) -> DataFrame:
    ex = pages.filter(F.col("has_html")).select(F.col("url").alias("page_url"), F.explode("page.apps").alias("a"))
    return ex.select(
        "page_url",
        F.col("a.app_pos").cast("int").alias("app_pos"),
        F.col("a.text").alias("application_text"),
        R.application_id(F.col("a.href")).alias("application_id"),
        F.col("a.href").alias("application_url"),
    )


def strict_only(apps: DataFrame) -> DataFrame:
    return apps.filter(F.coalesce(F.col("application_url").contains("application="), F.lit(False)))


def page_applications_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Every fitment application option of each current page, with or without id."""
    return applications_from(staged_pages(spark, folder))


def page_applications_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Fitment applications whose link carries an application id."""
    return strict_only(applications_from(staged_pages(spark, folder)))


# ---------------------------------------------------------------- broken pages


def error_reason() -> "F.Column":
    """First extraction error of a staged page, NULL for a page that parses."""
    anchor = (F.col("layout") == "old") & F.exists(
        "page.forms", lambda f: f["has_anchor"] & f["link_href"].isNull()
    )
    img_old = (F.col("layout") == "old") & F.exists("page.forms", lambda f: f["has_img"] & f["img_src"].isNull())
    img_new = (F.col("layout") == "new") & F.exists("page.trows", lambda t: t["has_img"] & t["img_src"].isNull())
    yard = F.exists(
        "page.yards", lambda y: R.yard_distance(y["text"]).isNotNull() & y["has_link"] & y["href"].isNull()
    )
    return (
        F.when(~F.col("has_html"), F.lit(None).cast("string"))
        .when(anchor, F.lit("anchor_without_href"))
        .when(img_old | img_new, F.lit("img_without_src"))
        .when(yard, F.lit("yard_link_without_href"))
    )


def page_extract_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Current pages that break extraction, with their first cause, for quarantine."""
    pages = staged_pages(spark, folder)
    return pages.select("url", error_reason().alias("reason")).filter(F.col("reason").isNotNull())


def unread_listing_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Links to items that no listing row was read from, by the page structure around them.

    An unknown page layout shows up here as a structure of its own as soon as
    its first page lands.
    """
    pages = staged_pages(spark, folder).filter(F.col("has_html"))
    links = pages.select("url", "fetched_at", F.explode("page.unread_links").alias("link"))
    per_page = links.groupBy("link.structure", "url").agg(F.count("*").alias("links"), F.min("fetched_at").alias("fetched_at"))
    return per_page.groupBy("structure").agg(
        F.count("*").alias("pages"),
        F.sum("links").alias("links"),
        F.min("url").alias("example_url"),
        F.min("fetched_at").alias("first_fetched_at"),
    )


# ---------------------------------------------------------------- sampling


def sample_pages_for_review(spark: SparkSession, folder: str, k: int = 3, seed: int = 7) -> DataFrame:
    """Up to ``k`` random current pages per (UTC fetch day, layout), reproducible by seed.

    A two-level top-k keeps any single stratum from landing in one task:
    each stratum is split into 64 salt buckets, each bucket keeps its ``k``
    best-ranked urls, and only those candidates are ranked per stratum.
    """
    pages = staged_pages(spark, folder).select(
        "url", R.utc_date(F.col("fetched_at")).alias("day"), "layout"
    )
    ranked = pages.withColumn("h", F.xxhash64(F.lit(seed), F.col("url"))).withColumn(
        "salt", F.pmod(F.xxhash64(F.col("url")), F.lit(64))
    )
    w1 = Window.partitionBy("day", "layout", "salt").orderBy("h", "url")
    cand = ranked.withColumn("r1", F.row_number().over(w1)).filter(F.col("r1") <= k)
    w2 = Window.partitionBy("day", "layout").orderBy("h", "url")
    return cand.withColumn("r2", F.row_number().over(w2)).filter(F.col("r2") <= k).select("day", "layout", "url")
