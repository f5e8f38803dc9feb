"""Session helpers: a configured SparkSession and folders every executor can reach."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_made = threading.local()


def build_session(app_name: str = "rivulet", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the settings the jobs assume.

    UTC session time, adaptive execution (coalescing and skew-join splitting), a
    RocksDB state store for streaming state, and no web UI.  Extra ``conf`` keys use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="400"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Streaming state (seen record ids, open windows) kept on local disk, not on the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update({k.replace("_", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``).

    Jobs put checkpoints, working tables and archives they create for themselves
    there, so that a lost executor never takes data with it.  On a cluster the setting must name
    a folder every executor can reach.  A session that runs in this one process
    (master ``local``) gets a new temporary folder where nothing is set.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and re.fullmatch(r"local(\[[^]]*\])?", sc.master):
        folder = tempfile.mkdtemp(prefix="rivulet-")
        sc.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that all executors share"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`shared_dir` for one run of a job."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    for scope in getattr(_made, "scopes", []):
        scope.append(path)
    return path


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete, on leaving, the working folders that :func:`run_dir` handed out inside the block.

    Only folders made by this thread inside the block are removed, so a long-running
    stream that writes working tables every micro-batch does not fill the shared
    folder.  Every DataFrame reading them must be consumed before the block ends.
    """
    scopes = getattr(_made, "scopes", None)
    if scopes is None:
        scopes = _made.scopes = []
    made: list[str] = []
    scopes.append(made)
    try:
        yield made
    finally:
        scopes.remove(made)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
