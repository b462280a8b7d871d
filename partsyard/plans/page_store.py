"""Landed pages parsed once and kept: the table behind every job that reads page content.

Parsing html is the costliest step there is, so each landed file is parsed once,
for the first job that reads all pages.  The parsed landings go to a table bucketed by the pages'
base url, which the pages of one target share: picking current pages, or the
pages of some targets, then moves neither html nor parsed pages between tasks.
A ledger lists the input files that the table covers.
"""

from __future__ import annotations

import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partsyard.functions import html_dom
from partsyard.functions import rules as R
from partsyard.operators.extract import PAGE, parse_partitions, staged_rows
from partsyard.session import ensure_checkpoint_dir, materialize
from partsyard.sources import tables
from partsyard.sources.snapshots import Snapshots

# From this many batches on, the next refresh also puts all of them into one.
MERGED_BATCHES = 24

_FILE = ["path", "modificationTime", "length"]
_FACTS = ["fetched_at", "bytes", "has_html", "layout", "page"]


class PageStore:
    """Parsed landings of the ``landed_pages`` table in ``folder``.

    They are kept at ``root``, by default below the shared checkpoint folder
    under a name that goes with the input's path and the parser, so
    later sessions find them again.  Nothing there is removed by later runs:
    to free the space of merged or outdated batches, remove the whole folder.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None) -> None:
        self.spark, self.folder = spark, folder
        self.source = tables.table_path(folder, "landed_pages")
        key = hashlib.sha256(f"{self.source} {PAGE.json()} {inspect.getsource(html_dom)}".encode()).hexdigest()[:16]
        self.snapshots = Snapshots(spark, root or f"{ensure_checkpoint_dir(spark).rstrip('/')}/page-store-{key}")
        self.number, self.state = self.snapshots.latest()
        self._entered: int | None = None

    def refresh(self) -> PageStore:
        """Parses the input files that the ledger does not list yet.

        Where a listed file has changed or is gone, the table is built anew.
        """
        while (missing := self._missing()) is not None and not self._add(missing):
            self.number, self.state = self.snapshots.latest()  # another session was faster
        return self

    def _missing(self) -> DataFrame | None:
        """The input files that the table lacks; None if it covers the input."""
        listed = self.spark.read.format("binaryFile").load(self.source).select(*_FILE)  # reads no contents
        if self.state:
            known = self.spark.read.schema(listed.schema).parquet(*[self.snapshots.path(f) for f in self.state["ledger"]])
            if known.join(listed, _FILE, "left_anti").isEmpty():
                listed = listed.join(known, _FILE, "left_anti")
            else:
                self.state = {}
        # The new files' names: Spark's driver lists them for every read as well.
        new = listed.collect()
        return self.spark.createDataFrame(new, listed.schema) if new or not self.state else None

    def _add(self, listed: DataFrame) -> bool:
        """Adds these files; False if the table has changed meanwhile."""
        files = [r["path"] for r in listed.collect()]
        new = {"table": self.snapshots.new_folder("pages"), "buckets": parse_partitions(self.spark), "batches": [], "ledger": []}
        state = self.state or new
        batch, ledger = self.snapshots.new_folder("batch"), self.snapshots.new_folder("ledger")
        schema = self.spark.read.parquet(self.source).schema
        landed = self.spark.read.schema(schema).parquet(*files) if files else self.spark.createDataFrame([], schema)
        # pages are parsed where their bucket is written, so that each moves once
        self._write(staged_rows(_keyed(landed).repartition(state["buckets"], "base_url")), batch, state)
        listed.write.parquet(self.snapshots.path(ledger))
        state = state | {"batches": [*state["batches"], batch], "ledger": [*state["ledger"], ledger]}
        if len(state["batches"]) >= MERGED_BATCHES:
            merged = self.snapshots.new_folder("batch")
            self._write(self._rows(state).drop("batch").repartition(state["buckets"], "base_url"), merged, state)
            state["batches"] = [merged]
        state["ties"] = self._ties(self._rows(state))
        state["folders"] = [state["table"], *state["ledger"], *filter(None, [state["ties"]])]
        self.number, self.state = self.number + 1, state
        return self.snapshots.commit(self.number, state)

    def _table(self, state: dict, schema: StructType | None = None) -> str:
        """Enters the table, or its newest batches, in the session's catalog."""
        name = state["table"].replace("-", "_")
        if not self.spark.catalog.tableExists(name):
            fields = schema or self.spark.read.parquet(self.snapshots.path(state["table"])).drop("batch").schema
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}, batch string) USING parquet PARTITIONED BY (batch) "
                f"CLUSTERED BY (base_url) INTO {state['buckets']} BUCKETS LOCATION '{self.snapshots.path(state['table'])}'"
            )
        if schema is None and self._entered != self.number:
            self.spark.catalog.recoverPartitions(name)
            self._entered = self.number
        return name

    def _write(self, rows: DataFrame, batch: str, state: dict) -> None:
        """Writes ``rows``, which are partitioned as the table's buckets are."""
        name = self._table(state, None if state["batches"] else rows.schema)
        rows = rows.select(*[c for c in self.spark.table(name).columns if c != "batch"], F.lit(batch).alias("batch"))
        rows.write.insertInto(name)

    def _rows(self, state: dict) -> DataFrame:
        return self.spark.table(self._table(state)).where(F.col("batch").isin(state["batches"]))

    def _ties(self, rows: DataFrame) -> str | None:
        """Where one url has different html of the same time, the greatest counts: a table of those, if there are any."""
        keys = ["url", "fetched_at"]
        tied = rows.groupBy("base_url", *keys).agg(F.min("html_key").alias("low"), F.max("html_key").alias("high"))
        tied = tied.where("low <> high").select(*keys)
        if tied.isEmpty():
            return None
        ties = self.snapshots.new_folder("ties")
        html = tables.landed_pages(self.spark, self.folder).join(tied, keys, "left_semi").groupBy(*keys).agg(F.max("html").alias("html"))
        html.select(*keys, F.xxhash64("html").alias("greatest")).write.parquet(self.snapshots.path(ties))
        return ties

    def landings(self) -> DataFrame:
        """Every landed row, repeats included, with its parsed fields."""
        return self._rows(self.state).drop("batch", "html_key")

    def _settled(self, rows: DataFrame, ties: str | None) -> DataFrame:
        """``rows`` without those whose html is not the greatest of their url and time."""
        if not ties:
            return rows
        greatest = self.spark.read.parquet(self.snapshots.path(ties))
        return rows.join(greatest, ["url", "fetched_at"], "left").where("greatest is null or greatest = html_key")

    def sizes(self) -> DataFrame:
        """``url, fetched_at, bytes``: the different landings of each url and their size."""
        rows = self._settled(self._rows(self.state), self.state["ties"])
        return rows.groupBy("base_url", "url", "fetched_at").agg(F.first("bytes").alias("bytes")).drop("base_url")

    def _latest(self, rows: DataFrame, ties: str | None) -> DataFrame:
        latest = self._settled(rows, ties).groupBy("base_url", "url").agg(F.max_by(F.struct(*_FACTS), "fetched_at").alias("now"))
        return latest.select("url", "now.*")

    def current(self, wanted: DataFrame | None = None) -> DataFrame:
        """The latest landing of each url, or only of those whose ``base_url`` (and ``url``) are in ``wanted``."""
        if not self.state:
            self.refresh()
        rows = self._rows(self.state)
        if wanted is not None:
            rows = rows.join(wanted, wanted.columns, "left_semi")
        return self._latest(rows, self.state["ties"])

    def chosen(self, wanted: DataFrame, only: str | None = None) -> DataFrame:
        """The rows of ``current(wanted)``, written once.

        If the table does not cover the input yet, only these pages are parsed
        and the table stays as it is: who needs few pages does not wait for all.
        With ``only`` (see :func:`partsyard.operators.extract.stage`), other fields of these pages can be missing.
        """
        if self._missing() is None:
            return materialize(self.current(wanted), "chosen-pages")
        landed, tasks = tables.landed_pages(self.spark, self.folder).select("url", "fetched_at", "html"), parse_partitions(self.spark)
        times = landed.groupBy(R.base_url_of(F.col("url")).alias("base_url"), "url").agg(F.max("fetched_at").alias("latest"))
        times = times.join(wanted, wanted.columns, "left_semi")
        # the side without html is the one that is held in memory, and pages are not sorted
        times = times.drop("base_url").repartition(tasks, "url").hint("shuffle_hash")
        newest = landed.repartition(tasks, "url").join(times, "url").where("fetched_at = latest").drop("latest")
        rows = materialize(staged_rows(_keyed(newest), only), "parsed-pages")
        return materialize(self._latest(rows, self._ties(rows)), "chosen-pages")


def _keyed(landed: DataFrame) -> DataFrame:
    """Landed rows with their ``base_url`` and a key that tells different html apart."""
    return landed.select("url", R.base_url_of(F.col("url")).alias("base_url"), "fetched_at", F.xxhash64("html").alias("html_key"), "html")
