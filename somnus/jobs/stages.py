"""Written stages: tables a job writes once per set of inputs and reads back.

A stage lives under ``<work root>/<name>/<fingerprint>``, where the
fingerprint covers the input files and the library version. A stage whose
write finished (Spark's ``_SUCCESS`` marker) is read instead of rebuilt, so a
stopped job resumes from its last written stage and later jobs reuse earlier
ones; reading back also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from somnus import __version__
from somnus.session import input_fingerprint, stage_folder
from somnus.sources.io import read_bucketed, read_table, table_exists, write_bucketed, write_table


def fingerprint(*paths: str) -> str:
    return input_fingerprint(*paths) + "-" + __version__.replace(".", "_")


def stage(
    spark: SparkSession,
    name: str,
    fp: str,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Read stage ``name`` for inputs ``fp``, building and writing it first if needed."""
    path = stage_folder(spark, name, fp)
    if not table_exists(spark, path):
        write_table(build(), path, partition_by)
    return read_table(spark, path)


def bucketed_stage(spark: SparkSession, name: str, fp: str, build: Callable[[], DataFrame], keys: list[str], sort: list[str], buckets: int) -> DataFrame:
    """Like ``stage``, for a large table that later jobs join, group or rank by ``keys``."""
    path, table = stage_folder(spark, name, fp), f"somnus_{name}_{fp}".replace("-", "_")
    if not table_exists(spark, path):
        write_bucketed(build(), path, table, keys, sort, buckets)
    return read_bucketed(spark, path, table, keys, sort, buckets)


def stage_path(spark: SparkSession, name: str, fp: str) -> str:
    return stage_folder(spark, name, fp)
