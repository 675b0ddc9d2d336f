"""Session helpers: shared output folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a lookup table may have before it is joined by shuffle
# instead of being broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000

# Spark's setting that ends the life of shuffle files with their query.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and job outputs.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Jobs that must write tables use a
    fresh sub-folder of it, so that every executor can read what another
    wrote and a lost executor never loses a committed table.
    """
    jsc = spark.sparkContext._jsc
    opt = jsc.getCheckpointDir()
    if opt.isPresent():
        return str(opt.get()).rstrip("/")
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf is None:
        conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        # Unset: fall back to a folder beside the warehouse, which a cluster
        # keeps on shared storage, and register it for checkpoint().
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        conf = f"{warehouse}/_flowtier_checkpoints"
        spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The place of what later applications look up, such as models: the same in each of them.

    It is the checkpoint folder as configured, without the sub-folder that
    Spark gives every application in it.
    """
    folder = shared_dir(spark)
    own = spark.sparkContext._jsc.getCheckpointDir()
    return folder.rsplit("/", 1)[0] if own.isPresent() else folder


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a parquet table in the shared folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the input only
    once (a checkpoint of an uncached plan computes it twice), and later
    reads can prune columns.  Executors lost after the write cannot lose it,
    so its shuffle files are deleted at once and don't fill the local disks.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` has a shared folder; return that folder."""
    return shared_dir(spark)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/flowtier/{job}/{uuid.uuid4().hex}"


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a stored lookup table for broadcast when it has at most ``max_rows`` rows.

    Lookup tables (label tiers, response policy, model runs) are tiny, but
    their size is checked rather than assumed: a larger table is returned
    unhinted and Spark joins it with a shuffle.  Use it on stored tables
    only; for a table derived inside a plan, adaptive execution measures
    the materialised side at run time and makes the same choice.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``flowtier`` importable in Python workers (once per SparkContext).

    Steps that run numpy inside tasks need the package on the executors;
    when it is not installed there, a zip of it is added with ``addPyFile``,
    which Spark distributes to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="flowtier-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for base, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.join("flowtier", os.path.relpath(full, root)))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def cluster_conf(executor_cores: int, executors: int) -> dict[str, str]:
    """Settings for running flowtier jobs over very large flow tables.

    Shuffles start with several partitions per core and adaptive execution
    coalesces them to about ``advisoryPartitionSizeInBytes``; skewed join
    partitions (a capture file or port holding a large share of rows) are
    split; scan splits stay at 256 MB so a task's input fits in memory.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(max(200, 4 * executor_cores * executors)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
