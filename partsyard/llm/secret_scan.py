"""Secrets in texts: long tokens, with false positives removed by a random forest.

Every long unbroken token is a candidate, and so is any value, short or quoted,
that is assigned to a credential's name.  The forest looks at its length, its
character transitions against those of the corpus' words, how much of it is
dictionary words, whether it is part of a path, and the words before it.  It
is trained from labelled findings; where there are none, findings whose
surroundings leave no doubt are labelled by rule and the forest decides the
others.  Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsyard.session import materialize
from partsyard.sources.tables import read_table

_CREDENTIAL = r"(?i:token(?!i[sz])|secret(?!ar)|passw|pwd|api.?key|access.?key|private.?key|credential|auth(?!or(?!i[sz]))|bearer)"
# Any value that is assigned to a credential's name: up to the closing quote, or else up to white space, the
# next parameter of an address, or closing punctuation.  The name and what follows it fit into CONTEXT_CHARS.
_SCHEME = r"(?i:bearer|basic|token)\s{1,2}"
_NAMED_VALUE = (
    r"(?<=[=:>\s\"'])(?<=[=:]>?\s{0,8}[\"']?|(?i:bearer|basic|token)\s{1,2})"
    rf"(?<={_CREDENTIAL}\w{{0,16}}[\"']?\]?\s{{0,8}}[=:]>?\s{{0,8}}[\"']?(?:{_SCHEME})?)(?!{_SCHEME}\S)"
    r"(?:(?<=\")(?:[^\"\\\r\n]|\\.)++(?=\")|(?<=')(?:[^'\\\r\n]|\\.)++(?=')"
    r"|(?![\"'=>])(?:(?![\"',;.)\]}]*+(?:\s|$)|[&;][\w.-]{1,40}=)\S)++)"
)
# Any unbroken run of 16 or more characters that keys are written in, long words and numbers included.
# Within a run, what follows a name and "=" is a candidate without them; "=" at the end is padding.
_LONG_RUN = (
    r"(?<![\p{L}\p{N}+/_-])[A-Za-z0-9+/_-]++(?:=++(?![A-Za-z0-9+/_-]))?+"
    r"(?<=[A-Za-z0-9+/_=-]{16})(?!\p{L})"
)
CANDIDATE = f"{_NAMED_VALUE}|{_LONG_RUN}"
CONTEXT_CHARS = 60
# A dictionary word occurs in this many different texts, and makes up this share of the different words of all texts.
DICTIONARY_TEXTS = 20
DICTIONARY_SHARE = 5e-7
# Labelled findings used to fit the forest; which of them does not depend on their order.
TRAINING_FINDINGS = 20_000
TREES = 24
REPLACEMENT = "<SECRET>"

_ASSIGNED = rf"{_CREDENTIAL}\w*[\"']?\]?\s*[=:]>?\s*[\"']?(?:{_SCHEME})?$"
# Values that only stand for a credential: empty ones, placeholders, variables and calls.
_STAND_IN = r"^(?i:null|none|nil|true|false|undefined|[*x.]+|<.*>?|[$%]?\{.*|\$[A-Z_]+|(?:self|os|process|settings|config)\..*|[a-z_][\w.]*\(.*)$"
_UNSEEN = -12.0
FEATURES = ("length", "digits", "switches", "transition", "dictionary", "path", "credential_words", "assigned")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``id, text_key, text`` of every row, equal only for rows with the same id and text; null texts are empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("doc_id", text).alias("text_key"), text.alias("text"))


def candidates(texts: DataFrame) -> DataFrame:
    """``id, text_key, nth, value, before, after``: the candidates of every text, numbered from 0.

    ``before`` are the last CONTEXT_CHARS characters in front of the value,
    earlier candidates included.  Repeated rows count once.
    """
    found = texts.select(
        "id", "text_key", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"), "text"
    ).where(F.size("values") > 0)
    around = found.select("id", "text_key", "values", F.split("text", CANDIDATE).alias("between"))
    # The end of every candidate with the text in front of it; each has two characters or more.
    tails = F.expr(f"transform(arrays_zip(between, values), x -> right(concat(x.between, coalesce(x.values, '')), {CONTEXT_CHARS}))")
    one = around.withColumn("tails", tails).select("id", "text_key", "between", "tails", F.posexplode("values").alias("nth", "value"))
    first = f"greatest(nth - {CONTEXT_CHARS // 2}, 0)"
    return one.select(
        "id", "text_key", "nth", "value",
        F.expr(f"right(concat(array_join(slice(tails, {first} + 1, nth - {first}), ''), between[nth]), {CONTEXT_CHARS})").alias("before"),
        F.expr(f"left(between[nth + 1], {CONTEXT_CHARS})").alias("after"),
    ).dropDuplicates(["id", "text_key", "nth"])


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n``: in how many different texts each lower-case word of three letters or more occurs."""
    different = texts.groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"))
    words = different.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    return words.where(F.length("word") >= 3).groupBy("word").agg(F.count("*").alias("n"))


def transition_scores(words: DataFrame) -> list[float]:
    """Log2 probability of each letter a-z after each other letter in the corpus' words, 676 numbers."""
    pairs = words.select("n", F.explode(F.regexp_extract_all("word", F.lit("(?=([a-z]{2}))"), F.lit(1))).alias("pair"))
    counts = {r["pair"]: r["n"] for r in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    letters = "abcdefghijklmnopqrstuvwxyz"
    totals = {a: sum(counts.get(a + b, 0) for b in letters) for a in letters}
    return [
        math.log2(counts[a + b] / totals[a]) if counts.get(a + b) else _UNSEEN for a in letters for b in letters
    ]


def _transition(value: Column, scores: list[float]) -> Column:
    """Mean score of a value's neighbouring characters; pairs other than letters count as unseen."""
    table = F.array(*map(F.lit, scores))
    lower = F.lower(value)

    def score(i: Column) -> Column:
        a, b = F.ascii(F.substring(lower, i, F.lit(1))) - 97, F.ascii(F.substring(lower, i + 1, F.lit(1))) - 97
        return F.when(a.between(0, 25) & b.between(0, 25), F.element_at(table, F.greatest(F.lit(1), F.least(F.lit(676), a * 26 + b + 1)))).otherwise(_UNSEEN)

    pairs = F.greatest(F.length(value) - 1, F.lit(1))
    return F.aggregate(F.sequence(F.lit(1), pairs), F.lit(0.0), lambda total, i: total + score(i)) / pairs


def with_features(found: DataFrame, words: DataFrame, scores: list[float]) -> DataFrame:
    """Adds the columns FEATURES to candidates."""
    runs = found.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    least = max(DICTIONARY_TEXTS, DICTIONARY_SHARE * (words.agg(F.sum("n")).first()[0] or 0))
    known = words.where(F.col("n") >= least).select("word")
    covered = runs.join(known, "word").groupBy("value").agg(F.sum(F.length("word")).alias("known_chars"))
    size = F.length("value")
    path = F.col("before").rlike(r"[/\\@.]$|://[^\s?#]*$") | F.col("after").rlike(r"^[/\\@]|^\.\w") | F.col("value").rlike("/.*/")
    return found.join(covered, "value", "left").select(
        *found.columns,
        size.cast("double").alias("length"),
        (F.regexp_count("value", F.lit("[0-9]")) / size).alias("digits"),
        (F.regexp_count("value", F.lit("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])")) / size).alias("switches"),
        _transition(F.col("value"), scores).alias("transition"),
        (F.coalesce("known_chars", F.lit(0)) / size).alias("dictionary"),
        path.cast("double").alias("path"),
        F.regexp_count("before", F.lit(_CREDENTIAL)).cast("double").alias("credential_words"),
        F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double").alias("assigned"),
    )


def rule_labels(found: DataFrame) -> DataFrame:
    """Adds ``label``: 1 for values assigned to a credential's name, 0 for paths, addresses and words, else null.

    Of the values assigned to such a name, those that only stand for one have
    label 0, and short ones of nothing but letters or nothing but digits null.
    """
    named = F.col("before").rlike(_ASSIGNED)
    clear = (F.col("length") >= 16) | ~F.col("value").rlike(r"^(\p{L}+|\p{N}+)$")
    return found.withColumn(
        "label",
        F.when(named & F.col("value").rlike(_STAND_IN), 0.0)
        .when(named & clear & (F.col("dictionary") < 0.5), 1.0)
        .when(~named & ((F.col("path") > 0) | (F.col("dictionary") >= 0.5) | (F.col("switches") < 0.05)), 0.0),
    )


def fit_forest(labelled: DataFrame) -> PipelineModel | None:
    """A forest from findings with FEATURES, ``value`` and ``label``; None without labels of both kinds.

    Fits on at most TRAINING_FINDINGS of each label, chosen by a hash of the value.
    """
    picked = Window.partitionBy("label", "part").orderBy(F.xxhash64("value", "id", "nth"))
    parts = 64
    known = labelled.where("label is not null").withColumn("part", F.pmod(F.xxhash64("value", "id", "nth", F.lit(1)), F.lit(parts)))
    sample = known.withColumn("rank", F.row_number().over(picked)).where(F.col("rank") <= TRAINING_FINDINGS // parts)
    sample = materialize(sample.select("label", *FEATURES), "labelled-findings")
    if sample.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=7, labelCol="label", featuresCol="features")
    return PipelineModel([assembler, forest.fit(assembler.transform(sample))])


def classified(found: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Adds ``probability`` and ``is_secret``; without a model the rules' label decides, and no label means no secret."""
    if model is None:
        return found.withColumn("probability", F.coalesce("label", F.lit(0.0))).withColumn("is_secret", F.col("probability") > 0.5)
    scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*found.columns, F.col("score").alias("probability"), (F.col("score") > 0.5).alias("is_secret"))


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate in ``docs`` (``doc_id``, ``text``) with its features, probability and verdict.

    ``labelled`` are findings as returned here with a ``label`` of 0 or 1,
    from earlier reviews; without them the rules' labels train the forest.
    Texts that are null, empty or have no candidate give no row; repeated
    rows give their findings once.
    """
    texts = keyed_texts(docs)
    words = materialize(word_counts(texts), "word-counts")
    found = materialize(candidates(texts), "secret-candidates")
    found = materialize(rule_labels(with_features(found, words, transition_scores(words))), "secret-features")
    return classified(found, fit_forest(found if labelled is None else labelled))


def redacted(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with every secret found in a text replaced; other columns and rows stay as they are."""
    secrets = findings.where("is_secret").groupBy("id", "text_key").agg(F.collect_set("nth").alias("nths"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("key_a"), F.xxhash64("doc_id", text).alias("key_b"))
    secrets = secrets.select(F.coalesce("id", F.lit(-1)).alias("key_a"), F.col("text_key").alias("key_b"), "nths")
    joined = rows.join(secrets.hint("merge"), ["key_a", "key_b"], "left")
    between = F.split("row.text", CANDIDATE)
    values = F.regexp_extract_all("row.text", F.lit(CANDIDATE), F.lit(0))
    pieces = F.transform(
        F.arrays_zip(between.alias("gap"), values.alias("value")),
        lambda x, i: F.concat(x["gap"], F.when(F.array_contains("nths", i), REPLACEMENT).otherwise(F.coalesce(x["value"], F.lit("")))),
    )
    clean = F.when(F.col("nths").isNull(), F.col("row.text")).otherwise(F.array_join(pieces, ""))
    return joined.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate secret in the documents with its verdict; values appear as digests only."""
    return scan(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "nth", F.sha2("value", 256).alias("value_sha256"), *FEATURES, "probability", "is_secret"
    )
