"""Shards of limited size by extendible hashing.

A shard is a prefix of hash bits.  All rows start in one shard, and only a
shard over its byte limit splits on one more bit, until every shard fits.
Shards of a grown table are therefore those of the smaller one or parts of
them.  Row sizes are first summed by hash cell, so the splits work on these
sums and not on the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsyard.session import materialize
from partsyard.sources.tables import read_table

SHARD_BYTES = 64 << 20
HASH_BITS = 62
# Cells are this many bits finer than shards of equal size would be.
_SPARE_BITS = 4


def _prefix(bits: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of a hash of HASH_BITS bits, as a number."""
    return F.call_function("shiftright", bits, (F.lit(HASH_BITS) - depth).cast("int"))


def assign_shards(rows: DataFrame, key_hash: Column, size: Column, limit: int = SHARD_BYTES, carry: tuple[str, ...] = ()) -> DataFrame:
    """``carry`` columns, ``row_bytes``, ``shard`` (its hash bits as text) and ``shard_bits`` of every row.

    ``key_hash`` is a 64-bit hash and ``size`` the bytes of a row (null: 0).
    Rows with equal hashes stay together, so a shard exceeds ``limit`` only if
    all its rows have one hash.  A table within the limit is one shard, named
    by no bits.
    """
    kept = F.struct(*carry) if carry else F.lit(None).cast("int")
    left = materialize(
        rows.select(
            kept.alias("row"),
            F.shiftrightunsigned(key_hash, 64 - HASH_BITS).alias("bits"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("row_bytes"),
        ),
        "shard-rows",
    )
    total = left.agg(F.sum("row_bytes")).first()[0] or 0
    depth = min(HASH_BITS, max(0, math.ceil(math.log2(max(total, 1) / limit))) + _SPARE_BITS)
    done: DataFrame | None = None
    while True:
        # Bytes below every prefix of every cell: the first prefix within the limit is the cell's shard.
        cells = left.groupBy(_prefix(F.col("bits"), depth).alias("cell")).agg(F.sum("row_bytes").alias("cell_bytes"))
        prefixes = cells.select(
            "cell", "cell_bytes", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("shard_bits")
        ).withColumn("prefix", F.call_function("shiftright", F.col("cell"), F.lit(depth) - F.col("shard_bits")))
        fits = prefixes.groupBy("shard_bits", "prefix").agg(F.sum("cell_bytes").alias("bytes")).where(
            (F.col("bytes") <= limit) | (F.lit(depth) == HASH_BITS) & (F.col("shard_bits") == HASH_BITS)
        )
        directory = (
            prefixes.join(fits, ["shard_bits", "prefix"]).groupBy("cell").agg(F.min("shard_bits").alias("shard_bits"))
        )
        placed = left.withColumn("cell", _prefix(F.col("bits"), depth)).join(directory, "cell", "left")
        placed = materialize(placed, "shard-places")
        here = placed.where(F.col("shard_bits").isNotNull())
        done = here if done is None else done.unionByName(here)
        left = placed.where(F.col("shard_bits").isNull()).select("row", "bits", "row_bytes")
        if depth == HASH_BITS or left.isEmpty():
            break
        depth = min(HASH_BITS, depth + 8)
    name = F.when(F.col("shard_bits") == 0, "").otherwise(
        F.lpad(F.bin(_prefix(F.col("bits"), F.col("shard_bits"))), F.col("shard_bits"), F.lit("0"))
    )
    return done.select(*[F.col(f"row.{c}") for c in carry], "row_bytes", name.alias("shard"), "shard_bits")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, each shard holding at most 64 MB of text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(docs, F.xxhash64("doc_id", "text"), F.octet_length("text"), carry=("doc_id",))
