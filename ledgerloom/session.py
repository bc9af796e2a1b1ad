"""Session settings and the shared work folder.

Jobs that write tables put every output under a fresh folder inside the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that no run
overwrites a version another run is reading and no job depends on a
machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every ledgerloom job relies on: exact decimals (ANSI), UTC dates,
# adaptive execution with skew splitting for hot keys.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerloom",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing elsewhere would put job state
    on one machine's disk.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/ledgerloom/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def tasks_for(table: DataFrame, rows: int = 200_000) -> int:
    """Partitions that give each task about ``rows`` rows of ``table``.

    The memory of a task then stays the same however large the table grows.
    Meant for tables as read, whose rows are counted from the file footers.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // rows))
