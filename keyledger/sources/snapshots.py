"""Parquet tables that change in whole snapshots and can replace rows by key.

Every change writes a new folder of data and then publishes a new manifest, a
small file that lists the folders of the table.  Publishing is one rename that
fails if another writer was faster, so readers see all of a change or nothing.

New folders are small.  Once several of one level have gathered they are folded
into one of the next level, which keeps their number low at any age: a row is
written again once per level, not once per change.  In a table with a key,
folding keeps a key's newest row only, and so does reading.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLD = 8
KEPT_SNAPSHOTS = 100
MANIFESTS = "_snapshots"


class SnapshotTable:
    """The table in the folder ``path``, which appears with its first change.

    With a ``key``, the row with the highest ``order`` replaces the others of its
    key.  Without one all rows stay, sorted by ``order`` within files, so that a
    filter on it skips most of them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = (), order: str | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.order = list(key), order
        self.columns = spark.createDataFrame([], schema).columns
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._made: list[tuple[int, str]] = []

    # -------------------------------------------------------------- manifests
    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _manifest(self, before: int | None = None) -> dict:
        """The newest manifest, or the newest one of a batch before ``before``."""
        folder = self._at(MANIFESTS)
        fs = folder.getFileSystem(self._conf)
        names = sorted((s.getPath().getName() for s in fs.listStatus(folder)), reverse=True) if fs.exists(folder) else []
        for name in names:
            if name.endswith(".json"):
                stream = fs.open(self._at(f"{MANIFESTS}/{name}"))
                found = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                stream.close()
                if before is None or found["batch"] < before:
                    return found
        return {"number": -1, "batch": -1, "own": None, "parts": []}

    def _publish(self, manifest: dict) -> None:
        fs_package = self._jvm.org.apache.hadoop.fs
        new, target = (self._at(f"{MANIFESTS}/{name}") for name in (
            f".{uuid.uuid4().hex}.tmp", f"{manifest['number']:012d}.json"))
        fs = new.getFileSystem(self._conf)
        stream = fs.create(new, False)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        rename = getattr(fs_package, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.NONE  # an error if the snapshot exists
        fs_package.FileContext.getFileContext(fs.makeQualified(new).toUri(), self._conf).rename(new, target, options)
        self._forget(manifest["number"])

    def _forget(self, number: int) -> None:
        """Remove folders that this object made and that no snapshot of late refers to."""
        used = {part["path"] for part in self._manifest()["parts"]}
        for made, name in list(self._made):
            if made < number - KEPT_SNAPSHOTS and name not in used:
                self._at(name).getFileSystem(self._conf).delete(self._at(name), True)
                self._made.remove((made, name))

    # ------------------------------------------------------------------- data
    def _newest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.key]
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*others), F.col(self.order)).alias("_row"))
        return newest.select(*[F.col(c) if c in self.key else F.col(f"_row.{c}").alias(c) for c in rows.columns])

    def _frame(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{name}" for name in names))

    def _write(self, rows: DataFrame, number: int) -> str:
        name = f"data-{number:012d}-{uuid.uuid4().hex[:8]}"
        if self.key:
            rows = self._newest(rows)
        elif self.order:
            rows = rows.sortWithinPartitions(self.order)
        rows.write.parquet(f"{self.path}/{name}")
        self._made.append((number, name))
        return name

    def _folded(self, parts: list[dict], number: int) -> list[dict]:
        while len(parts) >= FOLD and len({part["level"] for part in parts[-FOLD:]}) == 1:
            old = parts[-FOLD:]
            folded = self._write(self._frame([part["path"] for part in old]), number)
            parts = [*parts[:-FOLD], {"path": folded, "level": old[0]["level"] + 1}]
        return parts

    def add(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Add or replace rows as one change, and return them as written.

        A ``batch`` number that the table has is not added again, so a batch may be
        repeated after a failure; by default the change gets the next number.
        """
        own = None
        while True:
            now = self._manifest()
            own_batch = now["batch"] + 1 if batch is None else batch
            if now["batch"] >= own_batch:
                return self._frame([self._manifest(own_batch + 1)["own"]])
            number = now["number"] + 1
            own = own or self._write(rows.select(*self.columns), number)
            parts = self._folded([*now["parts"], {"path": own, "level": 0}], number)
            try:
                self._publish({"number": number, "batch": own_batch, "own": own, "parts": parts})
                return self._frame([own])
            except Py4JJavaError as error:  # another writer was faster: add to its snapshot
                if "FileAlreadyExists" not in str(error):
                    raise

    def replace(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Make ``rows`` the whole content, once for a ``batch`` number."""
        now = self._manifest()
        if batch is not None and now["batch"] >= batch:
            return self._frame([self._manifest(batch + 1)["own"]])
        own = self._write(rows.select(*self.columns), now["number"] + 1)
        self._publish({"number": now["number"] + 1, "own": own,
                       "batch": now["batch"] + 1 if batch is None else batch,
                       "parts": [{"path": own, "level": 0}]})
        return self._frame([own])

    def fold(self) -> None:
        """Bring all folders into one; with a key it then holds one row for each."""
        now = self._manifest()
        if len(now["parts"]) > 1:
            number = now["number"] + 1
            path = self._write(self._frame([part["path"] for part in now["parts"]]), number)
            level = 1 + max(part["level"] for part in now["parts"])
            self._publish({**now, "number": number, "parts": [{"path": path, "level": level}]})

    def read(self, before: int | None = None) -> DataFrame:
        """The rows now, or as they were before batch ``before``."""
        parts = self._manifest(before)["parts"]
        rows = self._frame([part["path"] for part in parts])
        return self._newest(rows) if self.key and len(parts) > 1 else rows
