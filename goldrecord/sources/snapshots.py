"""Versioned master snapshots on any Hadoop-compatible file system.

A master is never rewritten in place: overwriting the Parquet folder a job is
reading fails the job and can leave no data at all. Each publish writes a new
folder `version=<n>` and then commits it by creating `_log/<n>.json`, a small
file carrying the version's metadata (for example the last applied feed date).
Readers take the newest committed version, so a writer stopped halfway leaves
an uncommitted folder that nobody reads; the next publish takes a higher
number and never touches it. One writer per store is assumed; creating the log
file fails if another writer committed the same number first.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

LOG_DIR = "_log"
#: Partition column of row versions: 1 if the row is still valid after the last date written with it.
CURRENT = "__current"


class SnapshotStore:
    """A folder of committed master versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._io = jvm.org.apache.commons.io.IOUtils

    def _path(self, *parts: str):
        return self._Path("/".join([self.root, *parts]))

    def version_path(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        log = self._path(LOG_DIR)
        if not self._fs.exists(log):
            return []
        out = []
        for st in self._fs.listStatus(log):
            name = st.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.latest() is not None

    def metadata(self, version: int | None = None) -> dict:
        version = self.latest() if version is None else version
        if version is None:
            return {}
        stream = self._fs.open(self._path(LOG_DIR, f"{version:06d}.json"))
        try:
            return json.loads(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def path_of(self, version: int) -> str:
        """Where a committed version's files are; a version may name its own folder."""
        rel = self.metadata(version).get("path")
        return f"{self.root}/{rel}" if rel else self.version_path(version)

    def read(self, version: int | None = None, table: str | None = None) -> DataFrame | None:
        """The committed version (default: newest), or None when the store is empty.

        `table` names one of several tables that were committed together.
        """
        version = self.latest() if version is None else version
        if version is None:
            return None
        meta = self.metadata(version)
        df = self.spark.read.parquet("/".join([self.path_of(version), *([table] if table else [])]))
        if meta.get("spans"):
            d = int(meta["as_of"])
            # After the last date of a batch its open rows are valid, and no others: one partition.
            df = df.where(f"{CURRENT} = 1" if meta.get("last") else
                          f"(__from IS NULL OR __from <= {d}) AND (__until IS NULL OR __until > {d})")
            df = df.drop("__from", "__until", "__first", "__changed", CURRENT)
        return df

    def span_batches(self) -> dict[str, list[tuple[int, str]]]:
        """Folders of row versions with validity ranges, each with its (version, as_of) commits."""
        out: dict[str, list[tuple[int, str]]] = {}
        for v in self.versions():
            meta = self.metadata(v)
            if meta.get("spans"):
                out.setdefault(f"{self.root}/{meta['path']}", []).append((v, str(meta["as_of"])))
        return out

    def _next_number(self) -> int:
        """One above every committed version and every folder left by a stopped writer."""
        taken = self.versions()
        if self._fs.exists(self._path()):
            for st in self._fs.listStatus(self._path()):
                name = st.getPath().getName()
                for prefix in ("version=", "batch="):
                    if name.startswith(prefix) and name[len(prefix):].isdigit():
                        taken.append(int(name[len(prefix):]))
        return max(taken, default=0) + 1

    def publish(self, df: DataFrame, partition_by: list[str] | None = None, **meta) -> int:
        """Write `df` as the next version and commit it; returns the version number."""
        version = self._next_number()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        self.commit(version, **meta)
        return version

    def publish_tables(self, tables: dict[str, DataFrame], **meta) -> int:
        """Write several tables as the next version and make all of them visible in one commit."""
        version = self._next_number()
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.version_path(version)}/{name}")
        self.commit(version, tables=sorted(tables), **meta)
        return version

    def publish_spans(self, df: DataFrame, dates: list[int], **meta) -> list[int]:
        """Write row versions with validity ranges once; commit one snapshot per date.

        `df` has integer columns `__from` (NULL: valid since before the first
        date) and `__until` (NULL: still valid). The snapshot of date d is the
        rows with __from <= d < __until. All files are written before the first
        commit, so a stopped job commits nothing, and no row is copied per date.
        `__first` and `__changed`, if present, tell how a row differs from the one
        before; snapshots leave them out.
        Rows that are valid after the last date lie in a partition of their own,
        so reading the newest snapshot skips all closed ones.
        """
        first = self._next_number()
        folder = f"batch={first:06d}"
        df.withColumn(CURRENT, df["__until"].isNull().cast("int")).write.mode("errorifexists") \
            .partitionBy(CURRENT).parquet(f"{self.root}/{folder}")
        versions = []
        for i, d in enumerate(dates):
            self.commit(first + i, path=folder, as_of=str(d), spans=True, last=d == dates[-1], **meta)
            versions.append(first + i)
        return versions

    def commit(self, version: int, **meta) -> None:
        """Make a fully written version folder visible to readers."""
        body = json.dumps({"version": version, **meta}, sort_keys=True).encode("utf-8")
        self._fs.mkdirs(self._path(LOG_DIR))
        pending = self._path(LOG_DIR, f".{version:06d}.json.pending")
        out = self._fs.create(pending, False)
        try:
            out.write(bytearray(body))
        finally:
            out.close()
        if not self._fs.rename(pending, self._path(LOG_DIR, f"{version:06d}.json")):
            raise RuntimeError(f"could not commit version {version} in {self.root}")
