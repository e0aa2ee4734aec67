"""Session helpers and the shared work area.

Jobs that persist intermediate tables, models or stream state write them
under one work area.  On a cluster that area must be shared storage, so it is
taken from the session's ``spark.checkpoint.dir``.  Only when that setting is
missing is a fallback chosen: a fresh temporary folder for a local master, or
a folder under the SQL warehouse (shared storage on a cluster) otherwise.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "fundlens",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    Adaptive execution stays on so that shuffle partitions coalesce and skewed
    joins split at run time; the UI stays off.  Streaming state lives in
    RocksDB (off-heap, spilled to local disk, snapshotted to the checkpoint
    location), since running word counts keep one entry per distinct word.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="fundlens-checkpoints-")
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_fundlens_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a small intermediate result (aggregated, not raw rows) feeds
    several branches: it is computed once, survives executor loss, and later
    branches read it instead of re-scanning the input.
    """
    _checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_area(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work area; nothing is created here."""
    root = _checkpoint_root(spark).rstrip("/")
    return "/".join([root, "fundlens", *parts])


def durable_area(spark: SparkSession, *parts: str) -> str:
    """A path that stays the same across sessions, for artifacts such as models.

    Spark appends a fresh folder per application to the checkpoint directory,
    so durable artifacts sit under the configured root itself when there is one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured.rstrip("/") if configured else _checkpoint_root(spark).rstrip("/")
    return "/".join([root, "fundlens", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work area that no earlier run has used."""
    return work_area(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it is missing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (commit markers, metadata) through Hadoop.

    The file gets its name only when it is complete, so no reader sees half of it.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    unfinished = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f"_{uuid.uuid4().hex}.tmp")
    out = fs.create(unfinished, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(unfinished, hpath):
        raise FileExistsError(f"{path} exists already")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text_file`."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local paths work with ``os``."""
    return path[len("file:"):] if path.startswith("file:") else path
