"""Session settings and the shared working folder.

Jobs that write models, prediction logs, quarantine tables or stream
checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. A local session
without that setting gets a fresh folder of its own, so tests and single-machine
runs work out of the box; a cluster session without it is an error rather than a
silent write to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every moodlens session wants: UTC, AQE with skew handling, Arrow.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "moodlens") -> SparkSession:
    """A local session with the library's defaults (tests, benchmarks, demos)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs (``spark.checkpoint.dir``).

    Reads the setting from the session. Only a local session without it gets a
    new folder, which is also registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder all executors share"
            )
        root = tempfile.mkdtemp(prefix="moodlens-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared folder, for one run."""
    return f"{work_root(spark)}/moodlens/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def partitions_for_rows(n_rows: int, rows_per_partition: int = 50_000, cores: int = 1) -> int:
    """Partitions for ``n_rows`` rows that an iterative fit passes over many times.

    Every task adds scheduling time to each pass. So data gets one partition for
    each ``rows_per_partition`` rows until all ``cores`` have one; after that the
    partitions grow, up to ten times as many rows, before their number does.
    """
    wanted = -(-n_rows // rows_per_partition)
    return max(1, min(wanted, cores), -(-n_rows // (10 * rows_per_partition)))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin an under-partitioned input over the cluster's cores.

    A single large file with one row group is read by one task; CPU-heavy text
    and model work then runs on one core. Inputs that already have enough
    partitions pass through without a shuffle.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
