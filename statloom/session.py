"""Session helpers: a local session for tests and tools, and the shared folder for job output.

Jobs never pick a machine-local scratch folder. Everything they write (result tables,
quarantine tables, streaming checkpoints and sinks) goes below the folder the cluster names
in ``spark.checkpoint.dir``; a fresh sub-folder is taken for every run so that no run ever
has to delete another run's files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings every statloom session wants: UTC timestamps (the tables store UTC instants),
# adaptive execution with skew-join splitting, Arrow for pandas UDFs, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: str | int = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "statloom",
    extra_conf: dict | None = None,
) -> SparkSession:
    """Build (or reuse) a local session with statloom's settings.

    ``checkpoint_dir`` is applied only when the environment does not already name one in
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.setdefault("spark.driver.memory", "8g")
    conf["spark.statloom.textPartitions"] = str(shuffle_partitions)  # local test files are single row groups
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not _configured_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The folder, reachable from every executor, that the cluster names for checkpoints."""
    value = _configured_dir(spark)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
            "(for example an HDFS or object-store path)"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/statloom/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
