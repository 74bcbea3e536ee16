"""Inputs and outputs.

Sample tables are Parquet; annotations may be Parquet or a headed CSV file.
Every reader declares its schema, so a scan never infers types and column
pruning and filter push-down reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from somnus.schemas import (
    ANNOTATION_SCHEMA,
    CANDIDATE_SCHEMA,
    EVENT_SCHEMA,
    SERIES_SCHEMA,
)


def _holds_parquet(spark: SparkSession, path: str) -> bool:
    """Whether the first data file at ``path``, in any store that Spark reads, begins like a Parquet file."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(folder, True)
    while files.hasNext():
        found = files.next()
        if found.getLen() and not found.getPath().getName().startswith(("_", ".")):
            stream = fs.open(found.getPath())
            try:
                return [stream.read() for _ in range(4)] == list(b"PAR1")
            finally:
                stream.close()
    return True


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table, or one or more headed CSV files, whatever their names. Quoted cells may hold quotes and line breaks."""
    if not _holds_parquet(spark, path):
        return spark.read.csv(path, schema=schema, header=True, multiLine=True, escape='"')
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """Raw accelerometer samples: series_id, step, timestamp text, anglez, enmo."""
    return _read(spark, path, SERIES_SCHEMA)


def read_annotations(spark: SparkSession, path: str) -> DataFrame:
    """Raw annotations: series_id, night, event, step, timestamp text."""
    return _read(spark, path, ANNOTATION_SCHEMA)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Candidate event files: row_id, submission_id, series_id, step, event, score."""
    return _read(spark, path, CANDIDATE_SCHEMA)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing a table the job wrote there before.

    Spark writes ``_SUCCESS`` last, so a folder without it is an unfinished
    write and ``table_exists`` ignores it.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table was completely written at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """The tables directly under ``folder`` that were completely written, by name."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [str(f.getPath().toString()) for f in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(f for f in found if table_exists(spark, f))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_bucketed(df: DataFrame, path: str, table: str, keys: list[str], sort: list[str], buckets: int) -> None:
    """Write a Parquet table in ``buckets`` by the hash of ``keys``, each sorted.

    Joins, groupings and windows over ``keys`` then read it without a shuffle.
    ``df`` should come from ``repartition(buckets, *keys)``: each task then
    writes the one file of its bucket.
    """
    w = df.write.mode("overwrite").format("parquet").option("path", path)
    w.bucketBy(buckets, *keys).sortBy(*sort).saveAsTable(table)


def read_bucketed(spark: SparkSession, path: str, table: str, keys: list[str], sort: list[str], buckets: int) -> DataFrame:
    """A table written by ``write_bucketed``, in this session or an earlier one that had its own catalog."""
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        clustered = f"CLUSTERED BY ({', '.join(keys)}) SORTED BY ({', '.join(sort)}) INTO {buckets} BUCKETS"
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (path '{path}') {clustered}")
    return spark.table(table)


def write_events_csv(events: DataFrame, path: str) -> None:
    """Write detected events as a headed CSV folder, no index column.

    Doubles are formatted by Spark with full round-trip precision. An empty
    frame still writes a header. Rerunning replaces the folder.
    """
    cols = [f.name for f in EVENT_SCHEMA.fields]
    (
        events.select(*cols)
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )
    spark = events.sparkSession
    if not _has_data_file(spark, path):
        # Spark writes no part file for an empty frame; keep the header anyway.
        (
            spark.createDataFrame([], EVENT_SCHEMA)
            .coalesce(1)
            .write.mode("overwrite")
            .option("header", True)
            .option("emptyValue", "")
            .csv(path)
        )


def _has_data_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(st.getPath().getName().startswith("part-") for st in fs.listStatus(hpath))


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a detected-events CSV folder back with the declared types."""
    return spark.read.csv(path, schema=EVENT_SCHEMA, header=True, enforceSchema=False)
