"""Reading the corpus tables of a data folder and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnus.session import run_folder
from somnus.sources.io import write_bucketed


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bucketed(df: DataFrame, path: str, keys: list[str], buckets: int) -> DataFrame:
    """``df``, partitioned by ``keys``, written to ``path`` in sorted buckets and read back.

    The catalog only lends its knowledge of buckets. Its entry is dropped again, the files stay.
    """
    table = "somnus_run_" + path.rsplit("-", 1)[1]
    write_bucketed(df, path, table, keys, keys, buckets)
    rows = df.sparkSession.table(table)
    df.sparkSession.sql(f"DROP TABLE {table}")
    return rows


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later stages then start from complete files: a lost executor costs the
    tasks it ran, never the stages before.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
