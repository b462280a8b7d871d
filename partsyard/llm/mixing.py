"""Mixing sources to target weights.

Each source gets a word budget from its weight.  Whole passes over the source
come first; what is left of the budget goes to documents drawn without
replacement in proportion to their quality: every document gets an
exponential key scaled by its weight, and the documents of smallest key are
taken until their sizes add up to the budget.

No source is sorted in one task: the key at which the budget ends is found by
summing sizes over ever finer ranges of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsyard.session import materialize
from partsyard.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_PASSES = 2
KEY_BITS = 48
_RANGE_BITS = 12
_WORD = r"[^ \t-\r]+"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; null has none."""
    begun = F.regexp_replace(text, r"^[ \t-\r]+", "")
    # every word and the space after it become one character
    return F.coalesce(F.length(F.regexp_replace(begun, r"[^ \t-\r]+[ \t-\r]*", "x")), F.lit(0)).cast("long")


def quality(text: Column) -> Column:
    """A weight from 0.1 to 1: the share of letters and spaces in a text, squared so that junk counts little."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L} \n.,]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), F.pow(F.coalesce(plain, F.lit(1.0)), F.lit(2.0)))


def draw_key(identity: Sequence[Column], weight: Column, seed: int) -> Column:
    """An exponential key of rate ``weight`` as a whole number below 2**KEY_BITS; small keys are drawn first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    passed = 1 - F.exp(F.log(uniform) / F.greatest(weight, F.lit(1e-6)))
    return F.least(F.floor(passed * F.lit(float(1 << KEY_BITS))), F.lit((1 << KEY_BITS) - 1)).cast("long")


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE, passes: float = MAX_PASSES
) -> dict[str | None, float]:
    """Target size of each source: ``share`` of all sizes, divided by weight.

    Sources in code point order, null last, take the weights in turn.  None
    gets more than ``passes`` times its size; the excess goes to the others by
    weight until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), list(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > passes * sizes[s]]
        for s in full or open_:
            targets[s] = float(passes * sizes[s] if full else weight[s] * unit)
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def mix_plan(keyed: DataFrame, targets: dict[str | None, float] | None = None) -> DataFrame:
    """How much of each source to take: one row per source.

    ``keyed`` has ``source``, ``size`` and ``key`` of every document, and is
    read several times.  Returns ``source, source_size, target``, the number
    of ``passes`` over the whole source, the key ``edge`` below which
    documents are taken once more, and ``edge_words``: what each document at
    the edge itself adds.  The list of sources is taken to be small, as the
    weights are set by hand.
    """
    spark = keyed.sparkSession
    sizes = {r["source"]: r["size"] for r in keyed.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = targets or source_targets(sizes)
    rows = []
    for source, size in sizes.items():
        passes = int(targets[source] // size) if size else 0
        rows.append((source, size, targets[source], passes, round(targets[source] - passes * size)))
    plan = spark.createDataFrame(rows, "source string, source_size long, target double, passes long, budget long")
    edges = {source: (0, budget) for source, *_, budget in rows if budget > 0}
    for bits in range(KEY_BITS - _RANGE_BITS, -1, -_RANGE_BITS):
        if not edges:
            break
        # Where the budget ends so far: a range of keys that starts at ``low``, and what is left for it.
        at = spark.createDataFrame([(s, low, left) for s, (low, left) in edges.items()], "source string, low long, left long")
        inside = keyed.join(F.broadcast(at), keyed["source"].eqNullSafe(at["source"])).where(
            (F.col("key") >= F.col("low")) & (F.col("key") < F.col("low") + F.lit(1 << bits + _RANGE_BITS))
        )
        ranges = inside.groupBy(at["source"], "left", F.shiftright("key", bits).alias("range")).agg(
            F.sum("size").alias("size"), F.count("*").alias("n")
        )
        along = Window.partitionBy("source").orderBy("range")
        sums = ranges.withColumn("upto", F.sum("size").over(along)).withColumn("before", F.col("upto") - F.col("size"))
        ends = sums.where("before < left and upto >= left").select(
            "source", F.shiftleft("range", bits).alias("low"), (F.col("left") - F.col("before")).alias("left"), "n"
        )
        edges = {r["source"]: (r["low"], r["left"], r["n"]) for r in ends.collect()}
        if bits:
            edges = {s: (low, left) for s, (low, left, _) in edges.items()}
    edge = spark.createDataFrame(
        [(s, low, left // n) for s, (low, left, n) in edges.items()], "edge_source string, edge long, edge_words long"
    )
    return plan.join(edge, plan["source"].eqNullSafe(edge["edge_source"]), "left").select(
        "source", "source_size", "target", "passes", F.coalesce("edge", F.lit(0)).alias("edge"), F.coalesce("edge_words", F.lit(0)).alias("edge_words")
    )


def with_taken(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the plan's columns and ``taken``, the words the mix takes of each document, to rows with ``source, size, key``."""
    plan = plan.withColumnRenamed("source", "plan_source")
    once_more = F.when(F.col("key") < F.col("edge"), F.col("size")).when(
        F.col("key") == F.col("edge"), F.least("size", "edge_words")
    )
    return (
        docs.join(F.broadcast(plan), docs["source"].eqNullSafe(plan["plan_source"]))
        .drop("plan_source")
        .withColumn("taken", F.col("passes") * F.col("size") + F.coalesce(once_more, F.lit(0)))
    )


def keyed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, source, size`` in words and draw ``key`` of every row of ``docs``.

    Repeated rows have equal keys and are taken alike.
    """
    return docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        draw_key([F.col("doc_id"), F.col("text")], quality(F.col("text")), seed).alias("key"),
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: once per pass, and the drawn ones once more.

    A document at the edge of its source's budget is cut after the last word
    taken.  Columns are those of ``docs``; ``n_chars``, if there, follows the text.
    """
    plan = mix_plan(materialize(keyed_documents(docs, seed), "mix-keys"))
    text = F.col("text")
    rows = docs.select(
        F.struct("*").alias("row"), "source", word_count(text).alias("size"), draw_key([F.col("doc_id"), text], quality(text), seed).alias("key")
    )
    rest = F.col("taken") - F.col("passes") * F.col("size")
    whole = F.array_repeat(F.lit(None).cast("long"), F.col("passes").cast("int"))
    once = F.when(rest == F.col("size"), F.array(F.lit(None).cast("long"))).when(rest > 0, F.array(rest))
    copies = F.when(F.col("size") > 0, F.concat(whole, F.coalesce(once, F.array().cast("array<bigint>")))).otherwise(F.array().cast("array<bigint>"))
    taken = with_taken(rows, plan).select("row", F.explode(copies).alias("words"))
    begun = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(_WORD), F.lit(0)), 1, F.col("words").cast("int")), " ")
    new_text = F.when(F.col("words").isNull(), F.col("row.text")).otherwise(begun)
    changed = {"text": new_text, "n_chars": F.length(new_text).cast("long")}
    return taken.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted, with its source's size and target."""
    keyed = materialize(keyed_documents(read_table(spark, folder, "documents")), "mix-keys")
    return with_taken(keyed, mix_plan(keyed)).select("doc_id", "size", "source_size", "target", "taken")
