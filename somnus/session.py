"""Session settings the jobs rely on, and where they keep their work tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def use_utc(spark: SparkSession) -> None:
    """Calendar parts of timestamps are defined in UTC, so pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def split_wide_code(spark: SparkSession) -> None:
    """Let Spark split the code it makes for wide tables: Java compiles no method above 8,000 bytes and would interpret it for each row."""
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def spread_shuffles(spark: SparkSession, parts: int) -> None:
    """Shuffle into at least ``parts`` parts, so that a task's rows and memory don't grow with the input. Spark merges small parts again."""
    spark.conf.set("spark.sql.shuffle.partitions", max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, models and streaming checkpoints.

    It is ``spark.checkpoint.dir`` (the folder the cluster shares for
    checkpoints), with a ``somnus`` sub-folder. Only when the setting is absent
    and Spark runs in local mode, a fresh scratch folder is made and registered
    as the checkpoint folder; on a cluster an absent setting is an error,
    because a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        key = id(sc)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="somnus-")
        root = _LOCAL_FALLBACK[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/") + "/somnus"


def _file_stats(path: str) -> list[str]:
    """``name:size:mtime`` of every file under ``path``, through Hadoop's file system.

    Hadoop's ``FileSystem`` reaches every store Spark reads (local, HDFS,
    object stores); without an active session the local file system is used.
    """
    spark = SparkSession.getActiveSession()
    if spark is not None:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        found = []
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            found.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime() // 1000}")
        return sorted(found)
    if not os.path.exists(path):
        return []
    entries = [path] if os.path.isfile(path) else [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs]
    return sorted(f"{e}:{os.stat(e).st_size}:{int(os.stat(e).st_mtime)}" for e in entries)


def input_fingerprint(*paths: str) -> str:
    """Short stable id of input files (path, size, modification time).

    Written stages are stored under this id, so a rerun over the same inputs
    resumes from them and a changed input starts fresh.
    """
    h = hashlib.sha1()
    for p in paths:
        h.update(p.rstrip("/").encode())
        for entry in _file_stats(p):
            h.update(entry.encode())
    return h.hexdigest()[:16]


def input_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files under ``path``, in any store that Spark reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job that keeps nothing between runs."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stage_folder(spark: SparkSession, job: str, fingerprint: str) -> str:
    """The folder of a job's resumable stages for one set of inputs."""
    return f"{work_root(spark)}/{job}/{fingerprint}"
