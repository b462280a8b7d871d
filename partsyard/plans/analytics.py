"""Analytical views over the extracted listings of a run.

All of them start from ``ListingRun.listings`` (32-column listings) and
are single aggregations, a two-level top-k, or label propagation for
interchange families.  Exact distinct counts that could grow with a hot
group are computed as two-step aggregations (group then count) rather
than per-row sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsyard.functions import rules as R
from partsyard.operators.components import connected_components
from partsyard.operators.ranking import top_k_per_group
from partsyard.plans.run import ListingRun
from partsyard.session import materialize

_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def price_value(price) -> "F.Column":
    """Listing price as a number: stripped text of digits with an optional fraction."""
    p = R.strip_ws(price)
    return F.when(p.rlike(_DECIMAL), p.cast("double"))


def _listings(spark, folder) -> DataFrame:
    return ListingRun(spark, folder).listings


def seller_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sellers with location, listing volume, yards and makes."""
    rows = _listings(spark, folder).filter(F.col("seller").isNotNull())
    key = ["seller", "seller_city", "seller_state", "seller_phone"]
    fine = rows.groupBy(*key, "yard_id", "source_make").agg(F.count("*").alias("n"))
    return fine.groupBy(*key).agg(
        F.sum("n").alias("listings"),
        F.sort_array(F.collect_set("yard_id")).alias("yards"),
        F.size(F.collect_set("source_make")).cast("long").alias("makes"),
    )


def seller_identities(spark: SparkSession, folder: str) -> DataFrame:
    """One ``seller_id`` for all spellings of a seller in the seller directory."""
    key = ["seller", "seller_city", "seller_state", "seller_phone"]
    return same_sellers(_listings(spark, folder).filter(F.col("seller").isNotNull()).select(*key).distinct())


def same_sellers(sellers: DataFrame) -> DataFrame:
    """Adds ``seller_id``, equal for rows that are one seller.

    Rows are one seller if they share a phone number and their names are equal
    or a typing error apart, or if they share name and city.  Case, spaces and
    punctuation do not count.  Rows of one name and city are one place from the
    start, so only places that share a phone number are left to be linked.
    Names one character apart become equal when one or both lose a character,
    so places meet under such shortened names, and no two of them are compared.
    """
    plain = {c: F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "") for c in ("seller", "seller_city")}
    rows = sellers.select(
        "*",
        F.to_json(F.struct(*sellers.columns), {"ignoreNullFields": "false"}).alias("node"),
        plain["seller"].alias("name"),
        F.nullif(plain["seller_city"], F.lit("")).alias("city"),
        F.nullif(F.regexp_replace("seller_phone", r"[^0-9]", ""), F.lit("")).alias("phone"),
    )
    placed = F.col("city").isNotNull() & (F.col("name") != "")
    rows = materialize(rows.withColumn("place", F.when(placed, F.to_json(F.struct("name", "city"))).otherwise(F.col("node"))), "sellers")
    places = rows.groupBy("place").agg(F.min("node").alias("first"))

    spellings = rows.filter(F.col("phone").isNotNull()).select("phone", "name", "place").distinct()
    ends = spellings.groupBy("phone").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    spellings = spellings.join(ends.where("low <> high").select("phone"), "phone", "left_semi")
    without = F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1)))
    shorter = F.transform(without, lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    shared = spellings.select("place", "phone", F.explode(F.array_append(shorter, F.col("name"))).alias("name"))
    groups = connected_components(places, shared.select("place", F.struct("phone", "name").alias("item")), "place")

    members = materialize(places.join(groups, "place"), "seller-places")
    ids = members.groupBy("component").agg(F.md5(F.min("first")).alias("seller_id"))
    return rows.join(members.join(ids, "component").select("place", "seller_id"), "place").select(*sellers.columns, "seller_id")


def top_sellers_per_part(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` sellers with most listings for each source part name."""
    counts = (
        _listings(spark, folder)
        .filter(F.col("seller").isNotNull())
        .groupBy("source_part_name", "seller")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    ranked = top_k_per_group(
        counts,
        ["source_part_name"],
        [F.col("listings").desc(), F.col("seller").asc()],
        k,
        salt_cols=["seller"],
    )
    return ranked.select("source_part_name", "rank", "seller", "listings")


def price_by_application(spark: SparkSession, folder: str) -> DataFrame:
    """Listing count and price range per vehicle, part and fitment application."""
    rows = _listings(spark, folder).withColumn("pv", price_value(F.col("price")))
    return rows.groupBy("source_year", "source_make", "source_model", "source_part_name", "application_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("pv").alias("priced"),
        F.min("pv").alias("min_price"),
        F.max("pv").alias("max_price"),
        F.avg("pv").alias("avg_price"),
    )


def approx_distinct_vins(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct VINs offered per make (HyperLogLog++, ~1% error)."""
    rows = _listings(spark, folder).filter(R.has_text(F.col("vin")))
    return rows.groupBy("source_make").agg(
        F.count(F.lit(1)).alias("listings"), F.approx_count_distinct("vin", rsd=0.01).alias("approx_vins")
    )


def duplicate_detail_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Items shown under more than one record, page or row."""
    rows = _listings(spark, folder).filter(F.col("detail_url").isNotNull())
    # a record has one source url
    per_record = rows.groupBy("detail_url", "line_no", "source_url").agg(F.count("*").alias("n"))
    items = per_record.groupBy("detail_url").agg(
        F.sum("n").alias("occurrences"), F.count("*").alias("records"), F.sort_array(F.collect_set("source_url")).alias("urls")
    )
    return items.filter(F.col("occurrences") >= 2)


def yard_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, distance coverage, nearest distance and sellers per yard."""
    per_seller = _listings(spark, folder).groupBy("yard_id", "seller").agg(
        F.count("*").alias("n"),
        F.count("distance_miles").alias("measured"),
        F.min(F.col("distance_miles").try_cast("int")).alias("nearest"),
    )
    return per_seller.groupBy("yard_id").agg(
        F.sum("n").alias("listings"),
        F.sum("measured").alias("with_distance"),
        F.min("nearest").alias("min_distance"),
        F.count("seller").alias("sellers"),
    )


def nearest_listing_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the listing whose yard is nearest (ties: page url, row)."""
    rows = _listings(spark, folder).filter(F.col("distance_miles").isNotNull())
    best = rows.groupBy("line_no").agg(
        F.min(
            F.struct(
                F.col("distance_miles").try_cast("int").alias("distance"),
                "page_url",
                "row_no",
                "detail_url",
                "price",
                "yard_id",
            )
        ).alias("b")
    )
    return best.select(
        "line_no",
        "b.page_url",
        "b.row_no",
        "b.distance",
        "b.detail_url",
        "b.price",
        "b.yard_id",
    )


def vin_offers_across_records(spark: SparkSession, folder: str) -> DataFrame:
    """VINs offered under several catalog records (interchange between models)."""
    rows = _listings(spark, folder).filter(R.has_text(F.col("vin")))
    # a record has one make and model
    per_record = rows.groupBy("vin", "line_no", "source_make", "source_model").agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    offers = per_record.groupBy("vin").agg(
        F.count("*").alias("records"),
        F.size(F.collect_set(F.struct("source_make", "source_model"))).cast("long").alias("models"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
    )
    return offers.filter(F.col("records") >= 2)


def interchange_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle models grouped into families linked by listings of the same item."""
    rows = _listings(spark, folder)
    node = F.concat_ws(
        "|",
        F.coalesce("source_year", F.lit("")),
        F.coalesce("source_make", F.lit("")),
        F.coalesce("source_model", F.lit("")),
    )
    keyed = rows.select("source_year", "source_make", "source_model", node.alias("node"), "detail_url").distinct()
    keyed = materialize(keyed, "model-items")
    nodes = keyed.select("source_year", "source_make", "source_model", "node").distinct()
    edges = keyed.filter(F.col("detail_url").isNotNull()).select("node", F.col("detail_url").alias("item")).distinct()
    comp = connected_components(nodes.select("node").distinct(), edges)
    sized = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        nodes.join(comp, "node")
        .join(sized, "component")
        .select("source_year", "source_make", "source_model", F.col("component").alias("group_id"), "group_size")
    )


def price_quantiles_per_part(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quartiles per source part name (values present in the group)."""
    listings = ListingRun(spark, folder, prices_only=True).listings
    rows = listings.withColumn("pv", price_value(F.col("price"))).filter(F.col("pv").isNotNull())
    q = F.percentile_approx("pv", [0.25, 0.5, 0.75], 10000)
    agg = rows.groupBy("source_part_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("source_part_name", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def condition_mix_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each listing grade per make, with its condition text."""
    per_grade = _listings(spark, folder).groupBy("source_make", "grade").agg(F.count("*").alias("listings"))
    # one row per make and grade: a make's window is small
    total = F.sum("listings").over(Window.partitionBy("source_make"))
    return per_grade.select(
        "source_make", "grade", R.condition_description(F.col("grade")).alias("condition_description"), "listings",
        (F.col("listings") / total).alias("share"),
    )
