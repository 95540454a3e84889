"""Spark session settings and the shared work folder.

Written tables and checkpoints go under the folder named by the session's
``spark.checkpoint.dir``: on a cluster it is shared storage that survives the
loss of an executor. A local session without that setting gets a fresh
folder of its own; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution (runtime re-planning,
# skew-join splitting, partition coalescing), UTC time and Arrow transfer.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[8]", app: str = "genocall",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the session names one. A local-mode
    session without it gets a fresh folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        # Spark checkpoints in a new subfolder each session; tables that a
        # later session should find lie in the configured folder itself.
        return (configured or current).rstrip("/")
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running genocall jobs")
        configured = tempfile.mkdtemp(prefix="genocall-ckpt-")
    sc.setCheckpointDir(configured)
    named = sc.getConf().get("spark.checkpoint.dir", None)
    return (named or sc.getCheckpointDir() or configured).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder (not created here)."""
    return "/".join([checkpoint_root(spark), "genocall", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder, for one run's output."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage.

    The files survive executor loss, unlike cached data, and are compressed
    column by column, unlike Spark's own checkpoints.
    """
    path = fresh_work_path(df.sparkSession, "part")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffle_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Shuffles planned inside have ``tasks`` partitions, or the session's number if that is more."""
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(max(tasks, int(usual))))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


# Largest row count of a table that joins as a broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``small`` marked for broadcast if it really has few rows.

    ``small`` is an aggregate (one row per run, class or fold). It is
    persisted and counted first, so the decision rests on its real size;
    above ``max_rows`` it is returned unmarked and joins by shuffle.
    """
    small = small.persist()
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small
