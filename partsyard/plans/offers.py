"""Offers worth a buyer's look: those that no other offer of the same record beats.

An offer beats another if it is at least as good in price, distance, mileage
and grade, and better in one.  Only the lowest price of each (distance,
mileage, grade) can stay, so what has to be compared is bounded by the
distances of yards and the mileages there are, however many offers a record
has.  Sweeps along distance and along mileage thin it out further before the
rest of a record is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsyard.functions import rules as R
from partsyard.plans.analytics import price_value
from partsyard.plans.run import ListingRun
from partsyard.session import materialize

_MEASURES = ["far", "used", "worse"]


def mileage_value(mileage: Column) -> Column:
    """Mileage text as a number: digits, or digits and a K for thousands; null for any other text."""
    text = R.strip_ws(mileage)
    digits = F.regexp_extract(text, r"^([0-9]+)[Kk]?$", 1).try_cast("double")
    return digits * F.when(F.lower(text).endswith("k"), 1000.0).otherwise(1.0)


def _beats(a: Column, b: Column) -> Column:
    """Whether a point beats another of the same record; no two points are equal in all measures."""
    better = a["price"] <= b["price"]
    for name in _MEASURES:
        better = better & (a[name] <= b[name])
    return better & (a != b)


def unbeaten(offers: DataFrame) -> DataFrame:
    """The rows of ``offers`` that no other row of the same ``line_no`` beats.

    ``offers`` has ``line_no``, ``price``, ``distance``, ``mileage`` (numbers)
    and ``grade``.  Lower numbers are better, and any is better than null; A
    is better than B, B than C, and C than any other grade or none.  Equal
    offers don't beat each other.  Rows without a price are left out.
    """
    grade = F.when(F.col("grade") == "A", 0).when(F.col("grade") == "B", 1).when(F.col("grade") == "C", 2).otherwise(3)
    # NaN is equal to itself and greater than any number
    far, used = (F.coalesce(c, F.lit(float("nan"))) for c in ("distance", "mileage"))
    measured = offers.where("price is not null").select("*", far.alias("far"), used.alias("used"), grade.alias("worse"))
    points = measured.groupBy("line_no", *_MEASURES).agg(F.min("price").alias("price"))
    for along, others in (("far", ["used", "worse"]), ("used", ["far", "worse"])):
        before = Window.partitionBy("line_no", *others).orderBy(along).rowsBetween(Window.unboundedPreceding, -1)
        points = points.withColumn("lowest", F.min("price").over(before)).where("lowest is null or price < lowest").drop("lowest")
    # cheap points come first, as they beat most others
    per_record = points.groupBy("line_no").agg(F.sort_array(F.collect_list(F.struct("price", *_MEASURES))).alias("all"))
    best = per_record.select(
        "line_no", F.inline(F.filter("all", lambda p: ~F.exists("all", lambda q: _beats(q, p))))
    )
    return measured.join(best, ["line_no", "price", *_MEASURES], "left_semi").select(*offers.columns)


def best_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog record, the offers that no other beats on price, distance, mileage and grade together."""
    offers = ListingRun(spark, folder).listings.select(
        "line_no", "page_url", "row_no", "detail_url",
        price_value(F.col("price")).alias("price"),
        F.col("distance_miles").try_cast("double").alias("distance"),
        mileage_value(F.col("mileage")).alias("mileage"),
        "grade",
    )
    # a page can be reached through several targets of one record
    once = offers.where("price is not null").dropDuplicates(["line_no", "page_url", "row_no"])
    return unbeaten(materialize(once, "priced-offers"))
