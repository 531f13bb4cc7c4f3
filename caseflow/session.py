"""Session settings and shared scratch space for the jobs.

Every job works in UTC (business, landing and warehouse clocks are all UTC) and
relies on adaptive query execution to size shuffles, split skewed join
partitions and turn joins against small inputs into broadcasts at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job needs; they can be changed on a live session.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "caseflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    On a cluster leave ``master`` unset so the launcher decides; the number of
    shuffle partitions then follows ``spark.sql.shuffle.partitions`` and AQE.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach; it is read from
    the session, and a cluster session without one is an error. A local session
    gets a fresh local folder, registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = _checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    if not is_local(spark.conf.get("spark.master", "")):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    local = tempfile.mkdtemp(prefix="caseflow-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def is_local(master: str) -> bool:
    """True when driver and executors are one process and share its disk."""
    return master == "local" or master.startswith("local[")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    """The context's checkpoint folder; None when unset or when the session has
    no local context (Spark Connect, where the server's setting applies)."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder."""
    folder = shared_dir(spark)
    if _checkpoint_dir(spark) is None and not spark.conf.get("spark.remote", None):
        spark.sparkContext.setCheckpointDir(folder)


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run's tables."""
    ensure_checkpoint_dir(spark)
    return f"{shared_dir(spark)}/caseflow-runs/{label}-{uuid.uuid4().hex[:12]}"
