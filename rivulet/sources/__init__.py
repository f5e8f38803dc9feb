"""Sources: the feed tables, the ``random_alpha`` and ``http_lines`` data sources, landing folders."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_sources(spark: SparkSession) -> None:
    """Make ``format("random_alpha")`` and ``format("http_lines")`` available in ``spark``."""


__all__ = [ "register_sources"]
