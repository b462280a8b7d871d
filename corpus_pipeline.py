"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, folder)`` whose result is written
as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsyard.llm.mixing import mixed_documents
from partsyard.llm.near_dedup import without_near_duplicates
from partsyard.llm.packing import pack, token_pieces, tokenizer_file
from partsyard.llm.repetition import text_measures
from partsyard.llm.secret_scan import redacted, scan
from partsyard.session import materialize
from partsyard.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    others = tuple(c for c in docs.columns if c != "text")
    kept = text_measures(docs, carry=others).where("kept")
    return kept.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    clean = redacted(docs, scan(docs))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast("long"))
    return clean


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources mixed to their target weights; documents taken several times are repeated."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of 4096: one row per piece of a document."""
    pieces = pack(materialize(token_pieces(docs, tokenizer_file()), "token-pieces"))
    return pieces.select("sequence_id", "offset", "doc_id", "start", "length", "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
