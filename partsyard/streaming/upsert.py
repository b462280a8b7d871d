"""Tables of rows by key that streaming micro-batches keep up to date.

Rows are dealt into parts by a hash of their key.  A micro-batch rewrites only
the parts that hold its keys, into a new folder, and then commits a snapshot
that says where each part is now (see ``partsyard.sources.snapshots``).  The
snapshot carries the micro-batch's number: one that is run again after a crash
finds its result committed, or starts from the snapshot before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from partsyard.operators.extract import parse_partitions
from partsyard.sources.snapshots import Snapshots


class KeyedTable:
    """The table at ``root`` with the fields of ``schema``, keyed by the column ``key``."""

    def __init__(self, spark: SparkSession, root: str, schema: str | T.StructType, key: str, parts: int | None = None) -> None:
        self.spark, self.key = spark, key
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self.snapshots = Snapshots(spark, root)
        self.parts = parts or parse_partitions(spark)

    def read(self) -> DataFrame:
        """All rows of the newest snapshot."""
        return self._read(self.snapshots.latest()[1].get("places", {}))

    def _read(self, places: dict[str, str]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self.snapshots.path(f"{folder}/part={part}") for part, folder in places.items()])

    def upsert(self, batch_no: int, rows: DataFrame, touched: DataFrame, settle: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Puts ``rows`` in place of all rows with a key in ``touched``; such keys may have no new rows.

        With ``settle``, the old and new rows of those keys go through it together instead.
        """
        if self.snapshots.latest()[0] >= batch_no:
            return
        _, state = self.snapshots.latest(before=batch_no)
        parts = state.get("parts", self.parts)
        part = F.pmod(F.xxhash64(self.key), F.lit(parts)).cast("int").alias("part")
        keys = touched.select(self.key).distinct()
        places: dict[str, str] = dict(state.get("places", {}))
        hit = {str(r["part"]) for r in keys.select(part).distinct().collect()}
        old = self._read({p: places.pop(p) for p in hit & set(places)})
        same = old[self.key].eqNullSafe(keys[self.key])
        rows = rows.select(*self.schema.fieldNames())
        if settle:
            rows = settle(old.join(keys, same, "left_semi").unionByName(rows))
        folder = self.snapshots.new_folder("rows")
        kept = old.join(keys, same, "left_anti").unionByName(rows).select("*", part)
        kept.repartition(max(len(hit), 1), "part").write.partitionBy("part").parquet(self.snapshots.path(folder))
        places |= {name.removeprefix("part="): folder for name in self.snapshots.inside(folder) if name.startswith("part=")}
        self.snapshots.commit(batch_no, {"parts": parts, "places": places, "folders": sorted(set(places.values()))})


def run_available_now(stream_writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input, then stop; progress is kept in ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
