"""Session helpers: a local session for development, and shared work folders.

Jobs that must cut lineage or persist intermediate output (checkpoints, model
folders, streaming sinks, CSV exports) write under the folder the cluster
names in ``spark.checkpoint.dir``. That setting is read from the running
session; only a local-mode session without it falls back to a fresh temporary
folder, because a machine-local folder is not visible to a cluster's
executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# The driver tracks a block per map task and shuffle partition, so both numbers stay bounded.
MAX_PARTITIONS = 50_000


def local_session(app_name: str = "shelfwise", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    On a cluster, build the session with the cluster's own launcher instead;
    the jobs only need adaptive execution on and a shared checkpoint folder.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def cluster_conf(total_cores: int, input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for a cluster and an input volume.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    of input (at least two per core), which keeps sort and aggregation buffers
    within executor memory, and at most ``MAX_PARTITIONS``; adaptive execution then merges small partitions,
    splits skewed ones and broadcasts join sides only after measuring them.
    Pass the result to ``SparkSession.builder.config(map=...)`` or
    ``spark-submit --conf``; ``spark.checkpoint.dir`` must be set separately
    to a folder every executor can reach.
    """
    partitions = max(2 * total_cores, min(MAX_PARTITIONS, -(-input_bytes // target_partition_bytes)))
    split_bytes = max(target_partition_bytes, -(-input_bytes // (2 * MAX_PARTITIONS)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        # De-duplication state of long-running streams belongs on disk, not on the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.default.parallelism": str(2 * total_cores),
        "spark.sql.session.timeZone": "UTC",
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir`` when the session names one. A local session
    without it gets a new temporary folder, which is also registered as the
    checkpoint folder. A cluster session without it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="shelfwise-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder path under the shared root for one job run; Spark creates it when it writes."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and return the copy.

    A reliable checkpoint survives executor loss, unlike a local one, and it
    freezes non-deterministic choices such as sampled range boundaries.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
