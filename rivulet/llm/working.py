"""Working tables between the steps of a job."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_cleanup(spark: SparkSession):
    """Have Spark drop a query's shuffle files as soon as the query ends."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def write_table(df: DataFrame, name: str, outlives: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and return the written rows.

    It cuts the lineage: later steps read files that every executor reaches, so a
    lost executor costs only its running tasks.  Within ``working_tables`` as ``made``, pass
    ``outlives=made`` for a table that is still read after the block.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    with shuffle_cleanup(spark):
        df.write.parquet(path)
    if outlives is not None:
        outlives.remove(path)
    return spark.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str] | str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with what grouping them by ``keys`` gave, where one key may hold a large part of the rows.

    The groups are written first.  The join then deals out both sides anew, and Spark can split the rows of a frequent key
    over many tasks; it cannot where one side still lies as the grouping left it.
    """
    return rows.join(write_table(groups, "grouped"), keys, how)
