"""What repeated crawls of the same pages tell: repricing, turnover and an inventory of items.

A fetch is one url at one time; rows without html are no fetch, and of
several versions of one fetch the greatest html counts.

Items are joined by sorting both sides.  Spark judges their size by that of the
compressed pages they are read from, which is many times smaller, and would
otherwise send all items through its driver to broadcast them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsyard.functions import rules as R
from partsyard.plans.analytics import price_value
from partsyard.plans.listings import listings_of_pages
from partsyard.operators.extract import parse_partitions, staged_rows
from partsyard.session import materialize
from partsyard.sources import tables

FETCH = ("url", "fetched_at")


def _watched(spark: SparkSession, folder: str) -> DataFrame:
    return tables.watched_pages(spark, folder).filter(R.has_text(F.col("html")))


def fetches(spark: SparkSession, folder: str) -> DataFrame:
    """``url, fetched_at, fetch_no, next_at``: the fetches of every url, numbered from 1."""
    by_time = Window.partitionBy("url").orderBy("fetched_at")
    return _watched(spark, folder).select(*FETCH).distinct().select(
        *FETCH, F.row_number().over(by_time).alias("fetch_no"), F.lead("fetched_at").over(by_time).alias("next_at")
    )


def watched_items(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """``url, fetched_at, detail_url, yard_id, price`` and ``more`` fields of every listing with a detail link on a watched page."""
    pages = _watched(spark, folder).repartition(parse_partitions(spark), *FETCH)
    pages = pages.groupBy(*FETCH).agg(F.max("html").alias("html"))
    rows = listings_of_pages(staged_rows(pages), FETCH).filter(F.col("detail_url").isNotNull())
    return rows.select(*FETCH, "detail_url", "yard_id", price_value(F.col("price")).alias("price"), *more)


def _latest_price() -> F.Column:
    """Price at the latest fetch that shows one; the smallest of several at that time."""
    seen = F.when(F.col("price").isNotNull(), F.struct((-F.unix_micros("fetched_at")).alias("age"), "price"))
    return F.min(seen)["price"]


def price_changes_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's price on every day it was fetched with one, and the change since the day before it had one."""
    priced = watched_items(spark, folder).filter(F.col("price").isNotNull())
    days = priced.groupBy("detail_url", R.utc_date(F.col("fetched_at")).alias("day")).agg(_latest_price().alias("price"))
    before = F.lag("price").over(Window.partitionBy("detail_url").orderBy("day"))
    return days.withColumn("previous_price", before).withColumn("change", F.col("price") - F.col("previous_price"))


def item_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each item ever seen: whether a page still lists it, since when, until when, and at what last price."""
    return _inventory(watched_items(spark, folder), fetches(spark, folder))


def _inventory(items: DataFrame, fetched: DataFrame) -> DataFrame:
    latest = fetched.filter(F.col("next_at").isNull()).select("url", F.col("fetched_at").alias("latest_at"))
    shown = items.hint("merge").join(latest, "url")
    per_page = shown.groupBy("detail_url", "url").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        (F.max("fetched_at") == F.first("latest_at")).alias("listed"),
        F.min(F.when(F.col("price").isNotNull(), F.struct((-F.unix_micros("fetched_at")).alias("age"), "price"))).alias("paid"),
    )
    return per_page.groupBy("detail_url").agg(
        F.when(F.bool_or("listed"), "listed").otherwise("gone").alias("status"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("*").alias("pages"),
        F.min("paid")["price"].alias("last_price"),
    )


def markdown_before_sale(spark: SparkSession, folder: str) -> DataFrame:
    """How far the price of each item that disappeared had fallen since it was first offered.

    An item that came back in between is one item with its whole history.
    """
    items = materialize(watched_items(spark, folder), "watched-items")
    time = F.col("fetched_at")
    traits = items.groupBy("detail_url").agg(
        F.min(F.when(F.col("price").isNotNull(), F.struct(time, "price")))["price"].alias("first_price"),
        F.min(F.when(F.col("yard_id").isNotNull(), F.struct((-F.unix_micros(time)).alias("age"), "yard_id")))["yard_id"].alias("yard_id"),
    )
    gone = _inventory(items, fetches(spark, folder)).filter(F.col("status") == "gone").join(traits, "detail_url")
    markdown = F.col("first_price") - F.col("last_price")
    return gone.select(
        "detail_url", "yard_id", "first_seen", "last_seen", "first_price", "last_price",
        markdown.alias("markdown"), (markdown / F.nullif(F.col("first_price"), F.lit(0.0))).alias("markdown_share"),
    )


def sale_time_curves(spark: SparkSession, folder: str) -> DataFrame:
    """For each part name and number of days: the share of items estimated to be still on offer after them.

    Kaplan-Meier estimate: items that are still listed count as long as they
    have been watched, so slow sellers are not left out.
    """
    items = materialize(watched_items(spark, folder, "part_name"), "watched-items")
    latest = F.min(F.struct((-F.unix_micros("fetched_at")).alias("age"), F.col("part_name").isNull().alias("none"), "part_name"))
    names = items.groupBy("detail_url").agg(latest["part_name"].alias("part_name"))
    days = F.floor((F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(86_400_000_000)).cast("int")
    offered = _inventory(items, fetches(spark, folder)).join(names, "detail_url").groupBy("part_name", days.alias("days"))
    # one row for each part name and number of days
    counts = offered.agg(F.count("*").alias("items"), F.count_if(F.col("status") == "gone").alias("sold"))
    at_risk = F.sum("items").over(Window.partitionBy("part_name").orderBy(F.desc("days")))
    curve = counts.withColumn("at_risk", at_risk)
    stayed = F.product(1 - F.col("sold") / F.col("at_risk")).over(Window.partitionBy("part_name").orderBy("days"))
    return curve.withColumn("still_listed", stayed).filter(F.col("sold") > 0).select("part_name", "days", "at_risk", "sold", "still_listed")


def fair_price_estimates(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """What each priced item should cost by its part, grade and mileage, to spot under- and overpriced offers.

    About one item in five is held out: its prices take no part in the fit,
    so its error shows how good the estimates are. ``seed`` picks which.
    Without any other priced item there is nothing to learn from, and every
    estimate is 1.
    """
    items = materialize(watched_items(spark, folder, "part_name", "grade", "mileage"), "watched-items")
    priced = _inventory(items, fetches(spark, folder)).filter(F.col("last_price") > 0)
    traits = items.groupBy("detail_url").agg(F.max(F.struct("fetched_at", "part_name", "grade", "mileage")).alias("t"))
    miles = F.regexp_replace(F.upper("t.mileage"), "K", "000")
    rows = priced.join(traits, "detail_url").select(
        "detail_url",
        F.col("last_price").alias("price"),
        (F.pmod(F.xxhash64("detail_url", F.lit(seed)), F.lit(5)) == 0).alias("held_out"),
        F.log("last_price").alias("log_price"),
        F.coalesce(F.nullif(F.col("t.part_name"), F.lit("")), F.lit("unknown")).alias("part"),
        F.coalesce(F.nullif(F.col("t.grade"), F.lit("")), F.lit("unknown")).alias("grade"),
        F.coalesce(F.regexp_replace(miles, "[^0-9]", "").try_cast("double") / 100_000, F.lit(0.0)).alias("miles"),
    )
    rows = materialize(rows, "priced-items")
    known = rows.filter(~F.col("held_out"))
    if known.isEmpty():
        return rows.select("detail_url", "price", F.lit(1.0).alias("estimate"), "held_out")
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=["part", "grade"], outputCols=["part_no", "grade_no"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["part_no", "grade_no"], outputCols=["part_is", "grade_is"], handleInvalid="keep"),
            VectorAssembler(inputCols=["part_is", "grade_is", "miles"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="log_price", regParam=1e-4),
        ]
    ).fit(known)
    return model.transform(rows).select("detail_url", "price", F.exp("prediction").alias("estimate"), "held_out")


def yard_inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per yard and day, how many items appeared on and disappeared from refetched pages."""
    items = watched_items(spark, folder).select(*FETCH, "yard_id", "detail_url").distinct()
    placed = items.hint("merge").join(fetches(spark, folder), list(FETCH))
    by_fetch = Window.partitionBy("url", "yard_id", "detail_url").orderBy("fetch_no")
    no = F.col("fetch_no")
    steps = placed.select(
        "yard_id",
        F.when((no > 1) & ~F.lag("fetch_no").over(by_fetch).eqNullSafe(no - 1), R.utc_date(F.col("fetched_at"))).alias("came"),
        F.when(~F.lead("fetch_no").over(by_fetch).eqNullSafe(no + 1), R.utc_date(F.col("next_at"))).alias("went"),
    )
    moves = steps.select(
        "yard_id",
        F.explode(F.array(F.struct(F.col("came").alias("day"), F.lit(1).alias("up")), F.struct(F.col("went").alias("day"), F.lit(0).alias("up")))).alias("m"),
    ).filter("m.day is not null")
    return moves.groupBy("yard_id", F.col("m.day").alias("day")).agg(
        F.sum("m.up").alias("appeared"), F.sum(1 - F.col("m.up")).alias("disappeared")
    )


def record_results_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored run of each record, with its change in pages and bytes against the run before."""
    runs = Window.partitionBy("record_key").orderBy("finished_at", "url", "pages_scraped", "total_bytes")
    stored = tables.record_runs(spark, folder)
    return stored.select(
        "record_key",
        F.row_number().over(runs).alias("run_no"),
        "finished_at", "url", "pages_scraped", "total_bytes",
        (F.col("pages_scraped") - F.lag("pages_scraped").over(runs)).alias("page_change"),
        (F.col("total_bytes") - F.lag("total_bytes").over(runs)).alias("byte_change"),
    )


def listing_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing that a stored run added, removed or changed against the run before of the same url.

    Applied in order of time, the changes give the listings of the latest run.
    Each run's items are set beside those of the next run by one aggregation,
    with a hash for the values of each field, so no runs are joined.
    """
    stored = tables.record_runs(spark, folder).select("url", "finished_at", "parts")
    listing = stored.schema["parts"].dataType.elementType
    fields = sorted(f.name for f in listing if f.name not in ("detail_url", "run_timestamp"))
    run = ["url", "finished_at"]
    next_at = F.lead("finished_at").over(Window.partitionBy("url").orderBy("finished_at")).alias("next_at")
    runs = stored.select(*run).distinct().select(*run, next_at)
    rows = stored.select(*run, F.explode("parts").alias("part")).filter(F.col("part.detail_url").isNotNull())

    def values(field: str) -> F.Column:
        # null is a value too, and differs from an empty text or list
        found = F.sort_array(F.collect_set(F.struct(F.col(f"part.{field}").alias("v"))))
        return F.xxhash64(F.to_json(found, {"ignoreNullFields": "false"})).alias(field)

    items = rows.groupBy(*run, F.col("part.detail_url").alias("detail_url")).agg(*map(values, fields))
    items = items.join(runs, run).withColumn("item", F.struct(*fields))
    sides = F.array(
        F.struct(F.col("finished_at").alias("at"), F.col("item").alias("now"), F.lit(None).cast(items.schema["item"].dataType).alias("before")),
        F.struct(F.col("next_at").alias("at"), F.lit(None).cast(items.schema["item"].dataType).alias("now"), F.col("item").alias("before")),
    )
    met = items.select("url", "detail_url", F.explode(sides).alias("s")).filter("s.at is not null")
    both = met.groupBy("url", F.col("s.at").alias("finished_at"), "detail_url").agg(F.max("s.now").alias("now"), F.max("s.before").alias("before"))
    differing = F.array_compact(F.array(*[F.when(F.col("now")[f] != F.col("before")[f], F.lit(f)) for f in fields]))
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    changes = both.select("url", "finished_at", "detail_url", change.alias("change"), differing.alias("changed_fields"))
    return changes.filter((F.col("change") != "changed") | (F.size("changed_fields") > 0))
