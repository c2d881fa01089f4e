"""Session settings and shared work folders.

Jobs that write tables (sorted panels, quarantines, forecast checkpoints,
streaming state) put them under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, read from the running session.  A folder of the
machine running the driver would not be visible to executors on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the library relies on: UTC session time, adaptive execution with
#: partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sellcast") -> SparkSession:
    """A local session for tests, benchmarks and single-machine use."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    if d:
        # The context appends its own id folder; use the configured root.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        return configured or os.path.dirname(d)
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when the
    session names none and runs in local mode (tests, single machine)."""
    d = checkpoint_dir(spark)
    if d:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(d)
        except Exception:
            pass
        return d
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="sellcast-ckpt-")
    spark.sparkContext.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def work_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "sellcast", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Checkpoint ``df`` into the shared checkpoint folder and return it.

    Used for intermediate tables that several parts of one job read (per-key
    totals, panels): they are computed once, survive executor loss, and the
    plans that read them no longer repeat the fact-table scan and shuffle."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
