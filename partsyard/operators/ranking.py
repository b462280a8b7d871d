"""Top-k per group without letting one group land in a single task.

``top_k_per_group`` ranks in two levels: rows are first spread over
``salt_buckets`` buckets per group (by a hash of a tie-free key), each
bucket keeps its own ``k`` best rows, and only those candidates --
at most ``salt_buckets * k`` per group -- are ranked per group.  The result
equals a plain ``row_number() <= k`` over the whole group, because every
row of the true top-k is among the top-k of its own bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt_cols: list[str],
    rank_col: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must break all ties)."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    cand = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        cand.withColumn(rank_col, F.row_number().over(w2).cast("int"))
        .filter(F.col(rank_col) <= k)
        .drop("_salt", "_r1")
    )
