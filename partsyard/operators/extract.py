"""Page extraction operator: landed page rows -> staged DOM columns.

The DOM walk is the one step Spark has no built-in for, so it runs in a
single scalar Arrow UDF (``arrow_udf``): pages travel to Python in Arrow
batches, each page is parsed once, and one nested struct comes back.  All
later rules are Catalyst expressions over that struct, and the wide ``html``
column is dropped right after this step.

The UDF is narrow (no shuffle); it runs wherever the page rows already are.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from partsyard.functions.html_dom import stage_applications, stage_page, stage_prices
from partsyard.functions.rules import has_text

_S = T.StringType()
_B = T.BooleanType()
_I = T.IntegerType()
_ARR_S = T.ArrayType(_S)

OLD_ROW = T.StructType(
    [
        T.StructField("has_anchor", _B),
        T.StructField("link_text", _S),
        T.StructField("link_href", _S),
        T.StructField("price_text", _S),
        T.StructField("seller_text", _S),
        T.StructField("address", _ARR_S),
        T.StructField("mileage", _S),
        T.StructField("grade", _S),
        T.StructField("tokens", _ARR_S),
        T.StructField("vin_bold", _S),
        T.StructField("stock_text", _S),
        T.StructField("has_img", _B),
        T.StructField("img_src", _S),
        T.StructField("script_text", _S),
        T.StructField("tooltip", _S),
    ]
)

NEW_ROW = T.StructType(
    [
        T.StructField("link_text", _S),
        T.StructField("link_href", _S),
        T.StructField("price_text", _S),
        T.StructField("price_any_text", _S),
        T.StructField("mileage", _S),
        T.StructField("grade", _S),
        T.StructField("tokens", _ARR_S),
        T.StructField("stock_text", _S),
        T.StructField("has_img", _B),
        T.StructField("img_src", _S),
        T.StructField("tooltip", _S),
    ]
)

APP = T.StructType(
    [T.StructField("app_pos", _I), T.StructField("text", _S), T.StructField("href", _S)]
)
YARD = T.StructType(
    [T.StructField("text", _S), T.StructField("has_link", _B), T.StructField("href", _S)]
)
LINK = T.StructType([T.StructField("href", _S), T.StructField("structure", _S)])

PAGE = T.StructType(
    [
        T.StructField("layout", _S),
        T.StructField("n_short_rows", _I),
        T.StructField("label_text", _S),
        T.StructField("apps", T.ArrayType(APP)),
        T.StructField("yards", T.ArrayType(YARD)),
        T.StructField("page_seller", _S),
        T.StructField("page_address", _ARR_S),
        T.StructField("forms", T.ArrayType(OLD_ROW)),
        T.StructField("trows", T.ArrayType(NEW_ROW)),
        T.StructField("unread_links", T.ArrayType(LINK)),
    ]
)

_PAGE_ARROW = to_arrow_type(PAGE)


# Pages that are Python objects at a time.  As such they take many times the memory
# of their Arrow form, and an Arrow batch can hold thousands of pages.
STAGED_AT_ONCE = 100


@F.arrow_udf(PAGE)
def _stage_pages(html: pa.Array) -> pa.Array:
    return stage_batch(html)


@F.arrow_udf(PAGE)
def _stage_applications(html: pa.Array) -> pa.Array:
    return stage_batch(html, stage_applications)


@F.arrow_udf(PAGE)
def _stage_prices(html: pa.Array) -> pa.Array:
    return stage_batch(html, stage_prices)


_STAGED = {None: _stage_pages, "applications": _stage_applications, "prices": _stage_prices}


def stage_batch(html: pa.Array, staged: Callable[[str | None], dict | None] = stage_page) -> pa.Array:
    slices = [html.slice(i, STAGED_AT_ONCE) for i in range(0, max(len(html), 1), STAGED_AT_ONCE)]
    return pa.concat_arrays([pa.array([staged(h) for h in part.to_pylist()], type=_PAGE_ARROW) for part in slices])


def stage(html: Column, only: str | None = None) -> Column:
    """Staged DOM struct of a page's html (NULL for NULL or empty html).

    With ``only="applications"``, all fields but those of the applications facet are NULL.
    With ``only="prices"``, every listing row is there, with its price and the
    fields that show extraction errors; the other fields are NULL.
    """
    return _STAGED[only](html)


def parse_partitions(spark: SparkSession) -> int:
    """Tasks for the page parse: the configured shuffle width, at least one a core.

    The parse is the costliest step per byte.  An explicit partition count is
    not merged away by adaptive coalescing, which would otherwise pack a few MB
    of compressed pages into a single Python task.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def staged_rows(rows: DataFrame, only: str | None = None) -> DataFrame:
    """Add byte size, content flag and the staged DOM struct; drop the html."""
    html = F.col("html")
    return rows.select(
        *[c for c in rows.columns if c != "html"],
        F.coalesce(F.octet_length(html), F.lit(0)).cast("long").alias("bytes"),
        has_text(html).alias("has_html"),
        stage(html, only).alias("page"),
    ).withColumn("layout", F.when(F.col("has_html"), F.col("page.layout")).otherwise(F.lit("empty")))
