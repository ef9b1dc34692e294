"""Written tables: where jobs persist curated data, panels, predictions and reports.

Tables live under the session's ``spark.checkpoint.dir`` (the shared folder a
cluster names for lineage cuts), in a sub-folder per landing folder so that runs
over different inputs never mix. Writing a table and reading it back also cuts
the lineage of long plans, which keeps plans small and lets a lost executor
recompute only from the last written table.

No file is ever overwritten. Each write goes to a new version folder, which
counts once its success marker is there, and readers take the newest one. A
DataFrame that a caller still holds goes on reading its own version, and a write
that is stopped half-way changes nothing. ``tidy`` merges small files and removes
the outdated versions that the same ``TableStore`` wrote, sparing those marked as
in use; versions of other runs stay until whoever runs the jobs deletes them.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROOT_KEY = "spark.checkpoint.dir"
FILE_BYTES = 128 << 20


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """Hash of this package's source, so tables written by other code are never reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(f for f in files if f.endswith(".py")):
            with open(os.path.join(folder, name), "rb") as fh:
                digest.update(name.encode() + fh.read())
    return digest.hexdigest()


def session_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and written tables."""
    root = spark.conf.get(ROOT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{ROOT_KEY} is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: dict[str, set[str]] = {}  # versions written by this object, by table

    @classmethod
    def for_inputs(cls, spark: SparkSession, input_dir: str, namespace: str = "alphapanel") -> "TableStore":
        """Store for the tables derived from one landing folder."""
        absolute = os.path.abspath(input_dir) if "://" not in input_dir else input_dir
        tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(absolute.rstrip("/"))) or "inputs"
        digest = hashlib.sha1(absolute.encode()).hexdigest()[:10]
        return cls(spark, f"{session_root(spark)}/{namespace}/{tag}-{digest}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _matching(self, pattern: str) -> list:
        """Paths under the root that match a pattern, sorted by name."""
        jpath, fs = self._fs(self.path(pattern))
        return [status.getPath() for status in fs.globStatus(jpath) or []]

    def _newest(self, name: str) -> str | None:
        jpath, fs = self._fs(self.path(f"{name}/version=*/_SUCCESS"))
        found = fs.globStatus(jpath)  # sorted by name
        return found[len(found) - 1].getPath().getParent().getName() if found else None

    def _write_version(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
        """Write a new version of a table and return its folder's name."""
        newest = self._newest(name)
        number = int(newest.split("=")[1].split("-")[0]) + 1 if newest else 1
        version = f"version={number:08d}-{uuid.uuid4().hex[:8]}"
        self._made.setdefault(name, set()).add(version)
        if partition_by:  # each partition gets files of even size instead of one from every task
            df = df.hint("rebalance", *partition_by)
        df.write.partitionBy(*partition_by).parquet(self.path(f"{name}/{version}"))
        return version

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a table and return a DataFrame that reads this very version back."""
        version = self._write_version(df, name, partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(f"{name}/{version}"))

    def read(self, name: str) -> DataFrame:
        """The newest complete version of a table."""
        return self.spark.read.parquet(self.path(f"{name}/{self._newest(name)}"))

    def exists(self, name: str) -> bool:
        """True when a complete version of the table is present."""
        return self._newest(name) is not None

    @contextmanager
    def staged(self, df: DataFrame, name: str) -> Iterator[DataFrame]:
        """A written table that lasts for one ``with`` block."""
        path, fs = self._fs(self.path(f"{name}/{self._write_version(df, name)}"))
        try:
            yield self.spark.read.schema(df.schema).parquet(path.toString())
        finally:
            fs.delete(path, True)

    @contextmanager
    def holding(self, name: str) -> Iterator[DataFrame]:
        """The newest version of a table, marked as in use for one ``with`` block so that no upkeep removes it."""
        version = self._newest(name)
        mark, fs = self._fs(self.path(f"{name}/{version}/_reader-{uuid.uuid4().hex}"))
        fs.create(mark).close()
        try:
            yield self.spark.read.parquet(self.path(f"{name}/{version}"))
        finally:
            fs.delete(mark, False)

    def discard(self, name: str, keep: str | None = None) -> None:
        """Remove the versions of a table that this object wrote, but for ``keep`` and those in use."""
        for version in sorted(self._made.get(name, set()) - {keep}):
            path, fs = self._fs(self.path(f"{name}/{version}"))
            if not fs.globStatus(self._fs(f"{path.toString()}/_reader-*")[0]):
                fs.delete(path, True)
                self._made[name].discard(version)

    def size(self, name: str, version: str = "version=*") -> tuple[int, int]:
        """Number and bytes of a table's data files, by default of all versions; Spark lists and adds them up."""
        files = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                 .option("recursiveFileLookup", True).load(self.path(f"{name}/{version}")))
        return tuple(files.selectExpr("count(1)", "coalesce(sum(length), 0)").first())

    def tidy(self, name: str, file_bytes: int = FILE_BYTES) -> None:
        """Merge the small files of an unpartitioned table's newest version and remove outdated versions.

        The merged copy is a new version, so a stop at any point leaves a table that reads in full. It is
        only kept if it is no larger. Versions that other objects or runs wrote are never removed.
        """
        newest = self._newest(name)
        if newest is None:
            return
        files, size = self.size(name, newest)
        wanted = max(1, -(-size // file_bytes))
        if files > wanted and newest in self._made.get(name, ()):
            merged = self._write_version(self.read(name).coalesce(wanted), name)
            if self.size(name, merged)[1] <= size:
                newest = merged
            else:
                self._fs(self.path(f"{name}/{merged}"))[1].delete(self._fs(self.path(f"{name}/{merged}"))[0], True)
                self._made[name].discard(merged)
        self.discard(name, keep=newest)

    def parts(self, name: str, column: str) -> dict[str, str]:
        """Folder of the newest version of every table written as ``name/column=value``, by value."""
        return {path.getParent().getParent().getName().split("=", 1)[1]: path.getParent().toString()
                for path in self._matching(f"{name}/{column}=*/version=*/_SUCCESS")}

    def read_parts(self, name: str, column: str, schema: str) -> DataFrame:
        """All tables written as ``name/column=value``, each in its newest version, with ``column`` added.

        ``schema`` names the columns, ``column`` included, for when no such table has been written.
        """
        newest = self.parts(name, column)
        if not newest:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.option("basePath", self.path(name)).parquet(*newest.values()).drop("version")

    def replace_partitions(self, df: DataFrame, name: str, column: str, replaced: Sequence[int]) -> None:
        """Put ``df`` in place of the partitions ``replaced`` of a table partitioned by ``column``.

        The rows go to new folders. A small index table says which folder holds
        each partition, and writing it is the switch: until then readers see the
        table as it was. ``column`` must have few values, such as months or buckets.
        """
        if not self.exists(f"{name}/layout"):
            self.write(df.limit(0), f"{name}/layout")
        version = self._write_version(df, f"{name}/parts", [column])
        index = {}
        if self.exists(f"{name}/index"):
            index = {r["value"]: r["version"] for r in self.read(f"{name}/index").collect() if r["value"] not in replaced}
        for path in self._matching(f"{name}/parts/{version}/{column}=*"):
            index[int(path.getName().split("=")[1])] = version
        self.write(self.spark.createDataFrame(sorted(index.items()), "value long, version string").coalesce(1),
                   f"{name}/index")

    def read_partitions(self, name: str, column: str) -> DataFrame:
        """The table kept by ``replace_partitions``."""
        index = self.read(f"{name}/index").collect()
        if not index:
            return self.read(f"{name}/layout")
        base = self.path(f"{name}/parts")
        paths = [f"{base}/{r['version']}/{column}={r['value']}" for r in index]
        return self.spark.read.option("basePath", base).parquet(*paths).drop("version")

    def input_fingerprint(self, inputs: Sequence[str]) -> str:
        """Hash of the code version and of every input file's path, size and modification time.

        Spark lists the files and sums their hashes up, so the driver gets one row however many there are.
        """
        digest = hashlib.sha1(code_version().encode())
        found = []
        for path in sorted(inputs):
            jpath, fs = self._fs(path)
            if fs.exists(jpath):
                found.append(path)
            else:
                digest.update(f"missing:{path}".encode())
        if found:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(found)
            mark = "xxhash64(path, length, modificationTime)"
            digest.update(repr(files.selectExpr("count(1)", f"bit_xor({mark})", f"sum({mark} >> 20)").first()).encode())
        return digest.hexdigest()

    def materialize(self, name: str, build: Callable[[], DataFrame], inputs: Sequence[str]) -> DataFrame:
        """Write ``build()`` as ``name`` unless the same code already wrote it from the same input files."""
        table = f"{name}/inputs-{self.input_fingerprint(inputs)[:20]}"
        return self.read(table) if self.exists(table) else self.write(build(), table)
