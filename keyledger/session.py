"""Session and scratch-space helpers.

Jobs keep intermediate tables in the session's checkpoint folder, which driver
and executors share.  Only a local session without one gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "keyledger") -> SparkSession:
    """A local session configured the way these jobs expect to run.

    Timestamps are handled in UTC, adaptive execution (with skew-join
    splitting) is on, and the web UI is off.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir``, or else the folder given to
    ``setCheckpointDir``.  A local session with neither gets a fresh private
    folder; on a cluster that is an error, because executors would each write
    to a disk of their own.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder that driver and executors share")
        root = tempfile.mkdtemp(prefix="keyledger-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the scratch root for one run of ``name``."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write ``df`` as a table and read it back, which cuts its lineage.

    The table is the new folder ``out``, or one in scratch space.  A folder that
    exists is an error, so running a job again never adds rows to a table.
    """
    path = out or scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application.

    Stream jobs run per-key state machines defined in this package inside
    Python workers.  The package is zipped in memory, written to the shared
    scratch folder through Hadoop's file system API (so any scheme works) and
    added with ``addPyFile``, which hands it to every executor.
    """
    import io
    import os
    import zipfile

    import keyledger

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(keyledger.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{scratch_path(spark, 'package')}.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(buf.getvalue()))
    finally:
        stream.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
