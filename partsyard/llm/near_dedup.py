"""Near-duplicate documents: groups of texts that share most of their word shingles.

Documents with the same shingle set form one class, and one member stands for
it.  SuperMinHash signatures are cut into bands, and documents with an equal
band are candidates.  Full shingle sets are compared, never signatures alone,
in two passes over blocks of limited size:

* every document meets the smallest document it shares most bands with, so a
  family of near copies of any size is joined by one comparison each;
* bands whose documents are still in several groups are compared in pairs of
  blocks, but never within the largest group.  Where that takes many blocks,
  as for texts that share half their words with thousands of others, only
  documents that have one of their rarest shingles in common are compared.

The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsyard.llm.minhash import band_keys, shingle_sets, signatures
from partsyard.llm.words import mix, text_slices
from partsyard.operators.components import component_labels
from partsyard.session import materialize
from partsyard.sources.tables import read_table

SIMILARITY_PERCENT = 75
# Four slots a band: two sets of similarity 0.75 share none of the 32 bands once in 190,000 pairs.
BAND_SLOTS = 4
BLOCK_DOCS = 200
BLOCK_SHINGLES = 1_000_000
# Documents that hang together by shared bands are compared in pairs of blocks up to this many blocks.
CLUSTER_BLOCKS = 12
# A little more than log(100 / SIMILARITY_PERCENT), the largest difference of two near sets' log sizes.
SIZE_CLASS = 0.288


def shingle_sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, class_a, class_b`` (equal for equal sets) and ``bands`` of every text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                hashes, first = shingle_sets(data, offsets)
                sums = [np.r_[np.uint64(0), np.cumsum(h)] for h in (hashes, mix(hashes))]
                bands = band_keys(signatures(hashes, first), BAND_SLOTS).view(np.int64)
                ends = pa.array(np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1])
                columns = [
                    batch["doc_id"][row:end], pa.array(np.diff(first)),
                    *[pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums],
                    pa.ListArray.from_arrays(ends, pa.array(bands.ravel())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "class_a", "class_b", "bands"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, class_a long, class_b long, bands array<long>")


def linked_sets(
    doc_ids: np.ndarray, sets: list[np.ndarray], labels: np.ndarray, percent: int = SIMILARITY_PERCENT
) -> list[tuple[int, int]]:
    """Links of a similarity of at least ``percent`` that join all groups of the given sets.

    Sets of one label are in one group already.  Each set is compared with all
    sets not yet in its group; beyond the first set, those in the largest
    group need no turn of their own, as the others take theirs.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    group = np.unique(labels, return_inverse=True)[1]
    largest = int(np.argmax(group == np.argmax(np.bincount(group))))
    has = np.zeros(codes.max() + 1, dtype=np.int64)
    links = []
    for i in range(len(sets)):
        if i and group[i] == group[largest]:
            continue
        own = codes[starts[i] : starts[i] + sizes[i]]
        has[own] = 1
        shared = np.add.reduceat(has[codes], starts)
        has[own] = 0
        near = 100 * shared >= percent * (sizes + sizes[i] - shared)
        for j in np.flatnonzero(near & (group != group[i])):
            if group[j] != group[i]:
                links.append((int(doc_ids[i]), int(doc_ids[j])))
                group[group == group[j]] = group[i]
    return links


def _link_block(table: pa.Table) -> pa.Table:
    table = table.sort_by("doc_id")
    sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table["shingles"]]
    links = linked_sets(table["doc_id"].to_numpy(), sets, table["label"].to_numpy())
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def links_in_blocks(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Links (``a, b``) between documents that share a block and whose full shingle sets are near enough.

    ``places`` has ``id``, the ``label`` of the group a document is known to
    be in, and its ``blocks``.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                hashes, first = shingle_sets(data, offsets)
                packed = pa.Array.from_buffers(
                    pa.large_binary(), end - row, [None, pa.py_buffer(first * 8), pa.py_buffer(hashes)]
                )
                columns = [*(batch[c][row:end] for c in ("doc_id", "label", "blocks")), packed.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "blocks", "shingles"])

    # The candidates grow with the corpus, so they are never broadcast to the texts.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        places.hint("merge"), F.col("doc_id") == F.col("id")
    )
    shingled = texts.select("doc_id", "label", "blocks", "text").mapInArrow(
        sets, "doc_id long, label long, blocks array<long>, shingles binary"
    )
    dealt = shingled.select("doc_id", "label", "shingles", F.explode("blocks").alias("block"))
    return dealt.groupBy("block").applyInArrow(_link_block, "a long, b long")


def _blocks(docs: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(docs / BLOCK_DOCS), F.ceil(shingles / BLOCK_SHINGLES)).cast("long")


def star_places(met: DataFrame) -> DataFrame:
    """``id, n_shingles, star, own, blocks``: each document placed with the smallest one it shares most bands with.

    ``met`` has ``doc_id, n_shingles, band`` and the ``head``, the smallest
    document of the band.  A large star has several blocks, its head in each;
    ``own`` is the block a document joins.
    """
    votes = met.groupBy("doc_id", "head").agg(F.count("*").alias("n"), F.max("n_shingles").alias("n_shingles"))
    nearest = F.min(F.when(F.col("doc_id") != F.col("head"), F.struct((-F.col("n")).alias("less"), "head")))
    chosen = votes.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), nearest.alias("nearest"))
    chosen = materialize(chosen.select(F.col("doc_id").alias("id"), "n_shingles", F.col("nearest.head").alias("star")), "shingle-stars")
    sizes = chosen.where("star is not null").groupBy("star").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("size"))
    led = sizes.select(F.col("star").alias("led"), F.col("size").alias("led_size"))
    own = F.when(F.col("star").isNotNull(), F.xxhash64("star", F.pmod(F.xxhash64("id"), F.col("size"))))
    heading = F.transform(F.sequence(F.lit(0).cast("long"), F.col("led_size") - 1), lambda k: F.xxhash64("id", k))
    placed = chosen.join(sizes, "star", "left").join(led, F.col("id") == F.col("led"), "left").withColumn("own", own)
    return placed.select(
        "id", "n_shingles", "star", "own",
        F.concat(F.array_compact(F.array("own")), F.coalesce(heading, F.array().cast("array<bigint>"))).alias("blocks"),
    )


def open_places(docs: DataFrame, met: DataFrame, stars: DataFrame, links: DataFrame) -> DataFrame:
    """``id, label, blocks`` of documents whose bands hold pairs that are neither compared nor in one group.

    ``links`` are those found among ``stars``.  Of the documents that hang
    together by such bands, the largest group is only compared with the rest.
    """
    labels = component_labels(links)
    known = stars.join(labels, F.col("id") == F.col("node"), "left").select(
        "id", "star", "own", F.coalesce("component", "id").alias("label"), F.col("n_shingles").alias("shingles")
    )
    known = materialize(known, "shingle-labels")
    marked = materialize(met.join(known, F.col("doc_id") == F.col("id")), "shingle-bands-met")
    joined = F.when(F.col("id") != F.col("head"), F.col("own"))
    bands = marked.groupBy("band").agg(
        (F.min("label") == F.max("label")).alias("one_group"),
        ((F.min(joined) == F.max(joined)) & F.bool_and((F.col("id") == F.col("head")) | (F.col("star") == F.col("head")))).alias("compared"),
    )
    still = marked.join(bands.where("not one_group and not coalesce(compared, false)").select("band"), "band")
    clusters = component_labels(still.select(F.col("id").alias("a"), F.col("head").alias("b")))
    members = known.join(clusters, F.col("id") == F.col("node")).select("id", "label", "shingles", F.col("component").alias("cluster"))
    members = materialize(members, "open-clusters")
    sizes = members.groupBy("cluster").agg(_blocks(F.count("*"), F.sum("shingles")).alias("size"))
    crowds = materialize(sizes.where(F.col("size") > CLUSTER_BLOCKS).select("cluster"), "crowded-clusters")
    if crowds.isEmpty():
        return cluster_places(members)
    crowded = materialize(members.join(crowds, "cluster", "left_semi").drop("cluster"), "crowded-documents")
    return cluster_places(members.join(crowds, "cluster", "left_anti").unionByName(rare_clusters(docs, crowded)))


def cluster_places(members: DataFrame) -> DataFrame:
    """``id, label, blocks`` such that any two documents of a cluster meet, but for those of its largest group.

    ``members`` has ``id, label, shingles`` (their number) and ``cluster``; a
    document can be in several clusters.
    """
    groups = members.groupBy("cluster", "label").agg(F.count("*").alias("docs"), F.sum("shingles").alias("total"))
    sizes = groups.groupBy("cluster").agg(
        F.max(F.struct("docs", "total", "label")).alias("main"), F.sum("docs").alias("docs"), F.sum("total").alias("total")
    ).select(
        "cluster", F.col("main.label").alias("main"), _blocks(F.col("main.docs"), F.col("main.total")).alias("first"),
        _blocks(F.col("docs") - F.col("main.docs"), F.col("total") - F.col("main.total")).alias("others"),
    )
    # blocks of the largest group come first; each is compared with all later ones but its own group's
    in_main, nth = F.col("label") == F.col("main"), F.xxhash64("id")
    placed = members.join(sizes, "cluster").withColumn(
        "block", F.when(in_main, F.pmod(nth, F.col("first"))).otherwise(F.col("first") + F.pmod(nth, F.greatest("others", F.lit(1))))
    )
    start = F.when(in_main, F.col("first")).otherwise(F.lit(0))
    partners = F.filter(F.sequence(start, F.col("first") + F.col("others") - 1), lambda k: k != F.col("block"))
    pairs = F.transform(partners, lambda k: F.xxhash64("cluster", F.least(k, "block"), F.greatest(k, "block")))
    dealt = placed.where("others > 0").select("id", "label", pairs.alias("blocks"))
    return dealt.groupBy("id", "label").agg(F.flatten(F.collect_list("blocks")).alias("blocks"))


def rare_clusters(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` (``id, label, shingles``) with a ``cluster`` for every rare shingle that several groups share.

    Sets of a similarity of 75 % share 75 % of the larger one.  So in any
    common order of shingles they share one of the first quarter of each.
    With the rarest first, texts that have only frequent passages in common
    share none.  Of shingles with the same documents one is kept.
    """

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                hashes, first = shingle_sets(data, offsets)
                sizes = np.diff(first)
                at = pa.array(np.repeat(np.arange(end - row), sizes))
                columns = [*(batch[c][row:end].take(at) for c in ("id", "label")), pa.array(np.repeat(sizes, sizes)), pa.array(hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "shingles", "shingle"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(members.hint("merge"), F.col("doc_id") == F.col("id"))
    shingled = texts.select("id", "label", "text").mapInArrow(flat, "id long, label long, shingles long, shingle long")
    shingled = materialize(shingled, "crowded-shingles")
    # written first, so that Spark can split the rows of a frequent shingle in the join
    often = materialize(shingled.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "frequent-shingles")
    rarest = Window.partitionBy("id", "shingles").orderBy(F.coalesce("n", F.lit(1)), "shingle")
    needed = F.ceil(F.col("shingles") * SIMILARITY_PERCENT / 100)
    ranked = shingled.join(often.hint("merge"), "shingle", "left").withColumn("rank", F.dense_rank().over(rarest))
    rare = ranked.where((F.col("rank") <= F.col("shingles") - needed + 1) & (F.col("n") > 1))
    # the smaller of two near sets has 75 % of the larger one's size: they are of one size class or of neighbouring ones
    size_class = F.floor(F.log("shingles") / SIZE_CLASS)
    rare = rare.withColumn("class", F.explode(F.array(size_class, size_class + 1)))
    rare = materialize(rare.select("id", "label", "shingles", F.xxhash64("shingle", "class").alias("cluster")).distinct(), "rare-shingles")
    shared = rare.groupBy("cluster").agg(
        (F.min("label") < F.max("label")).alias("several"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids")
    )
    chosen = materialize(shared.where("several").groupBy("n", "ids").agg(F.min("cluster").alias("cluster")).select("cluster"), "rare-clusters")
    return rare.join(chosen.hint("merge"), "cluster", "left_semi")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked if at least 75 % of their distinct five-word shingles
    are common; ``component_id`` is the smallest id reachable by links, and
    the document of that id is kept.  A null or empty text is linked with
    nothing.  Rows with the same id count as one document.  A row without an
    id is in no group: its ``component_id`` is null and it is kept.
    """
    sketches = materialize(shingle_sketches(docs), "shingle-sketches")
    same = ["n_shingles", "class_a", "class_b"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.min("bands").alias("bands"))
    members = filled.join(classes.drop("bands"), same).where("doc_id <> first_id")
    banded = materialize(
        classes.select(F.col("first_id").alias("doc_id"), "n_shingles", F.explode("bands").alias("band")), "shingle-bands"
    )
    heads = banded.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head <> last")
    met = materialize(banded.join(heads.drop("last"), "band"), "shingle-heads")
    stars = materialize(star_places(met), "shingle-places")
    links = materialize(links_in_blocks(docs, stars.withColumn("label", F.col("id"))), "near-links")
    links = links.unionByName(links_in_blocks(docs, open_places(docs, met, stars, links)))
    copies = members.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = component_labels(links.unionByName(copies))
    labelled = sketches.join(groups, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; repeated rows of it count as one document.

    Rows without an id all stay.
    """
    groups = near_duplicate_groups(docs)
    rows = groups.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"), F.first("kept").alias("kept"))
    fate = materialize(rows.where("n > 1 or not kept").select(F.col("doc_id").alias("fate_id"), "kept"), "duplicate-ids")
    marked = docs.join(fate.hint("merge"), F.col("doc_id") == F.col("fate_id"), "left").drop("fate_id")
    once = marked.where("kept").drop("kept").dropDuplicates(["doc_id"])
    return marked.where("kept is null").drop("kept").unionByName(once)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
