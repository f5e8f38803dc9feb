"""The console preview prints each micro-batch; a subprocess is watched, as printing happens beside the test."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
from pathlib import Path

SCRIPT = textwrap.dedent("""
    import sys, tempfile
    from rivulet.session import build_session
    from rivulet.sinks.console import preview
    spark = build_session("console-test", master="local[2]", spark_ui_showConsoleProgress="false")
    spark.sparkContext.setLogLevel("ERROR")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(i, "line-%d" % i) for i in range(7)], "id BIGINT, rsvp STRING").write.mode("append").parquet(src)
    stream = spark.readStream.schema("id BIGINT, rsvp STRING").parquet(src)
    q = preview(stream, num_rows=3, truncate=False, trigger={"availableNow": True})
    q.awaitTermination()
    spark.stop()
""")


def test_preview_prints_batches_with_a_row_limit():
    root = Path(__file__).resolve().parents[1]
    env = dict(os.environ, PYTHONPATH=str(root) + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, env=env, timeout=300,
                          cwd="/tmp")
    assert done.returncode == 0, done.stderr[-2000:]
    out = done.stdout
    assert "Batch: 0" in out
    assert "|rsvp" in out.replace(" ", "")
    assert "only showing top 3 rows" in out
    assert sum(1 for line in out.splitlines() if "line-" in line) == 3


WIDE = textwrap.dedent("""
    import tempfile
    from rivulet.session import build_session
    from rivulet.sinks.console import preview
    spark = build_session("console-test", master="local[2]", spark_ui_showConsoleProgress="false",
                          spark_driver_maxResultSize="1m")
    spark.sparkContext.setLogLevel("ERROR")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(100000).selectExpr("id", "sha2(string(id), 512) AS rsvp").write.mode("append").parquet(src)
    q = preview(spark.readStream.schema("id BIGINT, rsvp STRING").parquet(src), num_rows=3, trigger={"availableNow": True})
    q.awaitTermination()
    print("rows made:", sum(p.numInputRows for p in q.recentProgress))
    spark.stop()
""")


def test_preview_leaves_a_large_batch_with_its_tasks():
    root = Path(__file__).resolve().parents[1]
    env = dict(os.environ, PYTHONPATH=str(root) + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", WIDE], capture_output=True, text=True, env=env, timeout=300, cwd="/tmp")
    assert done.returncode == 0, done.stderr[-2000:]
    assert "only showing top 3 rows" in done.stdout
    assert "rows made: 100000" in done.stdout
