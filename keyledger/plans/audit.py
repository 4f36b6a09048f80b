"""The scheduled store audit: clean every log, then write the plans and reports.

One run writes, under ``<out>/<run_id>/``: the five clean logs and their
quarantines, the recovery plan, the clean-up list, the listing drift report,
the fenced write audit and the session leases.  Each output is written to a
staging folder and then renamed into place, so a reader sees it whole or not
at all.  Started again with the same ``out`` and ``run_id`` after a stop, the
run skips the outputs already published and writes the rest, so the outputs
equal those of one uninterrupted run.  Later steps read the published clean
logs, which also keeps their plans short.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from keyledger.plans import checkpoints, leaders, sessions, store
from keyledger.plans.ingest import CLEAN_TABLE_CONF, CLEANERS, leader_versions, split_versions
from keyledger.session import scratch_path
from keyledger.sources.tables import read_table

DEFAULT_N = 3


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _published(spark: SparkSession, path: str) -> bool:
    fs, target, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS"))


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = (),
            check: Callable[[str], None] | None = None) -> bool:
    """Write ``df`` to ``path`` whole: into a staging folder, then renamed into place.

    ``check`` gets the staging folder and raises if it must not be published.
    Returns False without writing when ``path`` is already published.
    """
    spark = df.sparkSession
    fs, target, jvm = _fs(spark, path)
    if fs.exists(jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS")):
        return False
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(staging)
    if check:
        check(staging)
    fs.mkdirs(target.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        raise RuntimeError(f"could not publish {staging} as {path}")
    return True


def _row_count(spark: SparkSession, path: str) -> int:
    """Rows of a published parquet folder, from the file footers (no data is read)."""
    jvm = spark.sparkContext._jvm
    fs, root, _ = _fs(spark, path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.endswith(".parquet") and not name.startswith(("_", ".")):
            footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
                conf, status.getPath(), jvm.org.apache.parquet.format.converter.ParquetMetadataConverter.NO_FILTER)
            for block in footer.getBlocks():
                total += block.getRowCount()
    return total


def _claim(spark: SparkSession, root: str, base: str, n: int) -> None:
    """Note what a run reads in its folder; fail if the folder belongs to a run over something else."""
    fs, folder, jvm = _fs(spark, base)
    files, found = fs.listFiles(folder, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    inputs = "\n".join([f"n = {n}", *sorted(found)])
    fs, note, _ = _fs(spark, f"{root}/inputs.txt")
    if not fs.exists(note):
        stream = fs.create(note, False)
        stream.write(bytearray(inputs.encode()))
        stream.close()
    elif spark.read.text(f"{root}/inputs.txt", wholetext=True).first().value != inputs:
        raise ValueError(f"{root} holds a run over other tables or with another n; choose another run id")


def run_audit(spark: SparkSession, base: str, out: str, run_id: str = "latest",
              n: int = DEFAULT_N) -> dict[str, str]:
    """Write every output of one audit run; returns output name -> published folder.

    A run that was stopped goes on where it was, as long as tables and ``n`` are the same.
    """
    checkpoints._check_n(n)
    root = f"{out.rstrip('/')}/{run_id}"
    _claim(spark, root, base, n)
    paths: dict[str, str] = {}
    for name, (table, cleaner) in CLEANERS.items():
        paths[name] = f"{root}/{name}"
        quarantine_path = f"{root}/{name}_quarantine"
        if _published(spark, paths[name]) and _published(spark, quarantine_path):
            continue
        # What both outputs would compute again is kept on the executors' memory and disk
        # while the two are written.  Most logs have no such step: their rows are judged
        # one by one, before repeats are removed, so each output only handles its own.
        rows, kept = read_table(spark, base, table), None
        if table == "leader_watch":
            kept = leader_versions(rows).persist(StorageLevel.MEMORY_AND_DISK)
            clean, quarantine = split_versions(kept)
        elif table == "checkpoint_log":
            kept = rows.dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK)
            clean, quarantine = cleaner(kept, deduplicated=True)
        else:
            clean, quarantine = cleaner(rows)
        try:
            publish(clean, paths[name])
            publish(quarantine, quarantine_path)
        finally:
            if kept:
                kept.unpersist()
    saved = {t: spark.conf.get(CLEAN_TABLE_CONF.format(name=t), None) for t, _ in CLEANERS.values()}
    try:
        for name, (table, _) in CLEANERS.items():
            spark.conf.set(CLEAN_TABLE_CONF.format(name=table), paths[name])
        steps = {
            "recovery_plan": lambda: checkpoints.recovery_rows(spark, base, n),
            "store_cleanup_plan": lambda: checkpoints.store_cleanup_plan(spark, base, n),
            "listing_drift": lambda: store.listing_drift(spark, base, n),
            "fenced_write_audit": lambda: leaders.fenced_write_audit(spark, base),
            "session_leases": lambda: sessions.session_leases(spark, base),
        }
        for name, build in steps.items():
            paths[name] = f"{root}/{name}"
            if not _published(spark, paths[name]):
                publish(build(), paths[name])
    finally:
        for table, value in saved.items():
            key = CLEAN_TABLE_CONF.format(name=table)
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return paths


def nightly_store_audit(spark: SparkSession, base: str, n: int = DEFAULT_N,
                        out: str | None = None, run_id: str = "latest") -> DataFrame:
    """Run the audit and return one row per output: its name and row count."""
    out = out or scratch_path(spark, "nightly_store_audit")
    paths = run_audit(spark, base, out, run_id, n)
    counts = [(name, _row_count(spark, path)) for name, path in paths.items()]
    return spark.createDataFrame(counts, "output string, n_rows bigint")
