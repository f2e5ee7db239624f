"""Session helpers: a configured local session for tests and scripts, and
scratch locations under the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (coalescing, skew
# splitting, runtime broadcast), UTC session time, ANSI SQL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "starhouse") -> SparkSession:
    """A local session for tests and scripts. The UI is off; a checkpoint
    folder is created only when the session has none."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        # Small local data: let adaptive coalescing keep more, smaller
        # partitions, so a partitioned write with thousands of output
        # directories is spread over all cores instead of one task.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the
    context's checkpoint folder). When neither is set, a local session gets a
    fresh temporary folder; on a cluster, whose machines would each see a
    folder of their own, that is an error."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="starhouse-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's
    tables (nothing is created until Spark writes there)."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
