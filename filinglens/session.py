"""Session settings and shared storage locations.

Every job works in UTC: run dates, filing days and day windows are UTC
dates, so the session time zone is pinned before any plan is built.
Scratch output (written intermediate tables, read-back sinks, streaming
checkpoints) lives below the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Most html that Spark hands to a page parser at once. A worker holds a few copies of it, whatever an archive's size.
PAGE_BATCH_BYTES = 8 * 1024 * 1024

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpointed intermediates are removed once no plan refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(PAGE_BATCH_BYTES),
}


def build_session(app_name: str = "filinglens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the runtime settings every job relies on (UTC days, dynamic overwrite, small batches of pages)."""
    for name in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode",
                 "spark.sql.execution.arrow.maxBytesPerBatch"):
        spark.conf.set(name, SESSION_CONF[name])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session without the setting gets a fresh private folder; a
    cluster session must name a shared folder, since executors on other
    machines read what is written there.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="filinglens-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/filinglens/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def replace_data_files(spark: SparkSession, folder: str, written: str) -> None:
    """Let the only data file of ``written``, a new folder inside ``folder``, take the place of all data files there.

    Files are renamed onto each other, so at least one is there at any moment.
    ``written`` goes afterwards.
    """
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    files = hadoop.Path(folder).getFileSystem(conf)

    def data_files(path: str) -> list:
        found = [status for status in files.listStatus(hadoop.Path(path))
                 if status.isFile() and status.getPath().getName()[0] not in "_."]
        return [status.getPath() for status in sorted(found, key=lambda status: status.getModificationTime())]

    old, (new,) = data_files(folder), data_files(written)
    place = old[0] if old else hadoop.Path(f"{folder}/{new.getName()}")
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(files.getUri(), conf)
    for path in [*old[1:], new]:
        context.rename(path, files.makeQualified(place), overwrite)
    files.delete(hadoop.Path(written), True)


__all__ = ["build_session", "ensure_utc", "checkpoint_root", "scratch_path",
           "path_exists", "replace_data_files", "SESSION_CONF"]
