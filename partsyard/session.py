"""Session helpers: a ready-made local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around.  AQE re-plans joins and coalesces
# shuffle partitions at run time and splits skewed join partitions (one
# make holds a large share of all rows).  Arrow batches into the page
# extraction UDF are kept small because each row carries a whole page.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "partsyard", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for command-line runs and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a folder every executor can reach and
    is used as is; a cluster session without it is an error, because each
    executor would write to its own disk.  Only a local session gets a
    fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="partsyard-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


# Intermediate folders written by this process and not yet removed.
_written: set[str] = set()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared checkpoint folder."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _written.add(path)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts lineage like a reliable checkpoint, but computes the input only once
    and keeps column pruning and filter pushdown for later readers.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_intermediates(spark: SparkSession, *frames: DataFrame) -> int:
    """Remove intermediate folders this process wrote; returns how many.

    With ``frames``, only the folders behind those materialized frames go;
    without, all of them.  Call it once the results that read them have been
    written: results are lazy and read their intermediates when they run.
    """
    if frames:
        files = [f for df in frames for f in df.inputFiles()[:1]]
        doomed = {p for p in _written if any(f"/{p.rsplit('/', 1)[1]}/" in f for f in files)}
    else:
        doomed = set(_written)
    for path in doomed:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        _written.discard(path)
    return len(doomed)
