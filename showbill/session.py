"""Spark session settings the listing jobs are tuned for.

The jobs are plain DataFrame code and run on any session; this module only
collects the settings that matter for them so that a notebook, a test or a
scheduled job start from the same place:

* adaptive execution on, with skew-join splitting, so a hot act name or venue
  that holds a large share of rows is split across tasks at run time;
* UTC session time zone, because every input timestamp is UTC;
* small Arrow batches, because one landed page can be tens of kilobytes of
  HTML and the single Python stage (HTML extraction) receives whole batches;
* no web UI.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Listing pages average about 50 KB; 256 rows per Arrow batch keeps one batch
# near 12 MB in the Python worker instead of the default 10,000 rows (~500 MB).
ARROW_BATCH_ROWS = 256
# A batch is also cut at this many bytes, so a few very large pages never make
# one oversized batch.
ARROW_BATCH_BYTES = 64 * 1024 * 1024


# Landed pages are read in splits of this size: each scan task then holds a
# bounded amount of markup for the single Python (HTML) stage.
PAGE_SPLIT_BYTES = 64 * 1024 * 1024
# Target size of a shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(total_cores: int) -> int:
    """A starting shuffle width for a cluster: three tasks per core.

    Adaptive execution coalesces small partitions toward
    :data:`ADVISORY_PARTITION_BYTES` and splits skewed ones, so erring wide
    is cheap while erring narrow makes tasks spill.
    """
    return max(8, 3 * total_cores)


def tuned_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings applied by :func:`build_session`, as a plain dict.

    The number of shuffle partitions is left as submitted unless one is given.
    """
    given = {} if shuffle_partitions is None else {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
    return given | {
        "spark.sql.files.maxPartitionBytes": str(PAGE_SPLIT_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(ARROW_BATCH_ROWS),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(
    master: str | None = None,
    app_name: str = "showbill",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :func:`tuned_conf` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**tuned_conf(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside hand at most :data:`ARROW_BATCH_ROWS` rows at once to Python, whatever the session's setting."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    if 0 < int(before) <= ARROW_BATCH_ROWS:
        yield
        return
    spark.conf.set(setting, str(ARROW_BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set.

    Intended for tests and local runs: on a cluster the folder is configured
    by the deployment and this function leaves it untouched.
    """
    existing = checkpoint_dir(spark)
    if existing:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(existing)
        return existing
    os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, for whatever the driver and all executors must read again.

    A session on one machine that names none gets a new temporary folder.  On
    a cluster a missing setting is an error, since executors could not see
    each other's local folders.
    """
    if checkpoint_dir(spark) is None and spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return ensure_checkpoint_dir(spark, checkpoint_dir(spark) or tempfile.mkdtemp(prefix="showbill-"))
