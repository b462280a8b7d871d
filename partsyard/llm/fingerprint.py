"""Order-independent text fingerprints: a homomorphic hash of a text's paragraphs.

Every paragraph hashes to a wide vector, and a text's fingerprint is the sum
of its paragraphs' vectors, each number modulo 2**60.  So the order of
paragraphs does not matter, and adding or removing a paragraph adds or
subtracts its vector without reading the rest.  The first numbers of a vector
come from the whole paragraph and decide equality.  The others count random
signs of its clauses, three 20-bit lanes to a number; the distance of two such
sums estimates how many clauses the texts do not share.

All functions build Spark columns: nothing leaves the JVM and a fingerprint
needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsyard.sources.tables import read_table

MODULUS_BITS = 60
EQUALITY_NUMBERS = 4
SIGN_NUMBERS = 40
_MASK = (1 << MODULUS_BITS) - 1
_LANE_BITS = 20
_LANES = 1 | 1 << _LANE_BITS | 1 << 2 * _LANE_BITS
_PARAGRAPH_END = r"\n\s*"
# A clause ends at a full stop or a line's end, and after six words.
_CLAUSE = r"(?:[^\s.]+ ?){1,6}"


def _sum(hashes: Column, width: int, numbers) -> Column:
    """Sums ``numbers(h)`` over an array of hashes, each modulo 2**60."""
    zero = F.array(*[F.lit(0).cast("long")] * width)

    def add(total: Column, h: Column) -> Column:
        return F.array(*[(total[i] + n).bitwiseAND(F.lit(_MASK)) for i, n in enumerate(numbers(h))])

    return F.aggregate(hashes, zero, add)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of numbers; a null text counts as empty.

    The last number counts the clauses.  Empty paragraphs do not count, so an
    empty text has all zeros.
    """
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.filter(F.split(text, _PARAGRAPH_END), lambda x: x != "")
    clauses = F.regexp_extract_all(text, F.lit(_CLAUSE), F.lit(0))
    whole = F.transform(
        paragraphs, lambda p: F.struct(*[F.xxhash64(p, F.lit(k)).alias(f"h{k}") for k in range(EQUALITY_NUMBERS)])
    )
    signs = F.transform(clauses, lambda c: F.struct(F.xxhash64(c).alias("h0"), F.xxhash64(c, F.lit(1)).alias("h1")))

    def lanes(h: Column) -> list[Column]:
        return [
            F.shiftrightunsigned(h[f"h{k // _LANE_BITS}"], k % _LANE_BITS).bitwiseAND(F.lit(_LANES))
            for k in range(SIGN_NUMBERS)
        ]

    equality = _sum(whole, EQUALITY_NUMBERS, lambda h: [h[f"h{k}"].bitwiseAND(F.lit(_MASK)) for k in range(EQUALITY_NUMBERS)])
    return F.concat(equality, _sum(signs, SIGN_NUMBERS, lanes), F.array(F.size(clauses).cast("long")))


def combine(left: Column, right: Column, remove: bool = False) -> Column:
    """The fingerprint of both texts' paragraphs together, or of ``left`` without those of ``right``."""
    return F.zip_with(left, right, lambda a, b: (a - b if remove else a + b).bitwiseAND(F.lit(_MASK)))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of clauses that two texts have in common, from 0 to 1 (two empty texts: 1).

    It estimates 1 - |x - y|^2 / (|x|^2 + |y|^2) for the texts' clause counts
    x and y; for texts that repeat no clause that is 2 * shared / (n + m).
    A text of one short sentence has few clauses, so a single edit can leave 0.
    """
    lane, half = (1 << _LANE_BITS) - 1, 1 << (_LANE_BITS - 1)
    numbers = F.slice(
        F.zip_with(left, right, lambda a, b: F.struct(a.alias("a"), b.alias("b"))), EQUALITY_NUMBERS + 1, SIGN_NUMBERS
    )
    n, m = F.element_at(left, -1), F.element_at(right, -1)

    def square(ones: Column, clauses: Column) -> Column:
        # a lane counts the clauses of sign +1; counts above its range have wrapped
        signed = 2 * (F.pmod(ones + half, F.lit(lane + 1)) - half) - clauses
        return signed.cast("double") * signed

    def squares(total: Column, x: Column) -> Column:
        apart, both = total["apart"], total["both"]
        for shift in (0, _LANE_BITS, 2 * _LANE_BITS):
            a, b = (F.shiftright(x[side], shift).bitwiseAND(F.lit(lane)) for side in "ab")
            apart, both = apart + square(a - b, n - m), both + square(a, n) + square(b, m)
        return F.struct(apart.alias("apart"), both.alias("both"))

    sums = F.aggregate(numbers, F.struct(F.lit(0.0).alias("apart"), F.lit(0.0).alias("both")), squares)
    near = 1.0 - sums["apart"] / F.greatest(sums["both"], F.lit(1.0))
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), near)))


def printed(print_: Column) -> Column:
    """A fingerprint as text of fixed length."""
    return F.array_join(F.transform(print_, lambda n: F.lpad(F.lower(F.hex(n)), 15, "0")), "")


def with_next_row(rows: DataFrame, order: str, carry: list[str]) -> DataFrame:
    """Adds ``next_<c>`` for each column in ``carry``: its value in the row that follows by descending ``order``.

    The first row follows the last; nulls come last, and rows with equal
    ``order`` follow each other by the carried values.  Rows are divided into
    ranges of ``order``, several to a shuffle partition, and each range also
    gets a copy of the row after its end: every row moves once and no task
    sees the whole order.
    """
    spark = rows.sparkSession
    ranges = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(F.col(order).alias("key"))
    cuts = keys.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 20 * ranges).alias("cuts")).first()
    bounds = sorted(set(cuts["cuts"] or ()))
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]

    def range_of(key: Column) -> Column:
        # binary search: how many bounds lie below the key; rows without a key form a range of their own
        if not bounds:
            return F.when(key.isNull(), -1).otherwise(0)
        below = F.array(*map(F.lit, bounds))
        last = len(bounds)
        found = F.aggregate(
            F.array(*map(F.lit, steps)), F.lit(0),
            lambda at, step: F.when((at + step <= last) & (F.element_at(below, F.least(at + step, F.lit(last))) < key), at + step).otherwise(at),
        )
        return F.when(key.isNull(), -1).otherwise(found)

    firsts = keys.select("key", range_of(F.col("key")).alias("part")).groupBy("part").agg(F.max("key").alias("first")).collect()
    firsts = sorted(((r["part"], r["first"]) for r in firsts), reverse=True)
    # one row to a range: the key that opens it, and the range before it
    guests = spark.createDataFrame(
        [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)],
        f"first_key {rows.schema[order].dataType.simpleString()}, before_part int",
    )
    placed = rows.join(F.broadcast(guests), F.col(order).eqNullSafe(F.col("first_key")), "left")
    own = F.struct(range_of(F.col(order)).alias("part"), F.lit(False).alias("guest"))
    copy = F.struct(F.col("before_part").alias("part"), F.lit(True).alias("guest"))
    dealt = placed.withColumn("place", F.explode(F.when(F.col("before_part").isNull(), F.array(own)).otherwise(F.array(own, copy))))
    along = Window.partitionBy("place.part").orderBy("place.guest", F.col(order).desc_nulls_last(), *carry)
    return (
        dealt.select(*rows.columns, "place", *[F.lead(c).over(along).alias(f"next_{c}") for c in carry])
        .where(~F.col("place.guest"))
        .drop("place")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, with how near they are.

    The edited copy has the last third of the text replaced by the beginning
    of the next document's.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_row(docs, "doc_id", ["text"])
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    prints = pairs.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("own"), fingerprint(edited).alias("edited"), fingerprint(F.col("next_text")).alias("next"),
    )
    return prints.select(
        "doc_id", "n_chars", "edited_sha256",
        printed(F.col("own")).alias("fingerprint"), printed(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
