"""Snapshot store: tables written as immutable versions, published last.

There is no MERGE on plain Parquet, so every change writes a new version of a
table into its own directory: the complete table or, for a partitioned one, only
the partitions that change. A version becomes visible only when rows naming it
are appended to the store's catalog, which happens after all data files of a
publish are written. Readers take the newest published version of every
partition, so they never see a half-written table, and a failed load leaves the
previous versions current.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesight.sources.tables import SCHEMAS

CATALOG = "_catalog"
# A row without a part stands for a whole table; a part without a path has no rows left.
_CATALOG_SCHEMA = "table_name string, version string, path string, published_at timestamp, part string"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset (a local session, as in tests) a fresh local folder is
    made and registered; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="telesight-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system it names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(where)
    return [f.getPath().getName() for f in found if f.isDirectory()]


def part_name(column: str, value: object) -> str:
    """The folder that holds the rows with a date or plain text in a partition column."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's outputs."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(checkpoint_root(spark), "telesight", f"{purpose}-{stamp}-{uuid.uuid4().hex[:8]}")


def remove_at_exit(spark: SparkSession, path: str) -> str:
    """Have a folder that this run makes removed when the session's JVM ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def temporary_folder(spark: SparkSession, purpose: str) -> str:
    """A new run folder that is removed when the session's JVM ends."""
    return remove_at_exit(spark, new_run_folder(spark, purpose))


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a temporary folder and read it back: later steps
    scan the stored columns instead of recomputing (and re-parsing) them, and
    the lineage is cut."""
    path = temporary_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class SnapshotStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _catalog_path(self) -> str:
        return os.path.join(self.root, CATALOG)

    def _catalog(self) -> DataFrame:
        path = self._catalog_path()
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _CATALOG_SCHEMA)
        return self.spark.read.schema(_CATALOG_SCHEMA).parquet(path)

    def current(self) -> dict[str, dict[str | None, str]]:
        """Folders of the newest published rows of each table, by partition; a
        table that is stored whole has one under None. Reads one catalog row
        per table and changed partition."""
        newest = F.struct("published_at", "version")
        rows = self._catalog().groupBy("table_name", "part").agg(F.max(newest).alias("at"), F.max_by("path", newest).alias("path")).collect()
        whole = {r["table_name"]: r for r in rows if r["part"] is None}
        tables: dict[str, dict[str | None, str]] = {name: {None: r["path"]} for name, r in whole.items()}
        for r in rows:
            name = r["table_name"]
            if r["part"] is None or r["at"] <= whole[name]["at"]:
                continue
            if None in tables[name]:
                path = tables[name].pop(None)
                tables[name] = {part: os.path.join(path, part) for part in folders_in(self.spark, path)}
            tables[name][r["part"]] = r["path"]
        return {name: {part: path for part, path in parts.items() if path} for name, parts in tables.items()}

    def has(self, name: str) -> bool:
        return name in self.current()

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The newest published rows, of all partitions or of ``parts``;
        partition columns added on write are dropped."""
        current = self.current()
        if name not in current:
            raise KeyError(f"table {name!r} has no published version in {self.root}")
        folders = current[name]
        if parts is not None:
            if None in folders:
                folders = {part: os.path.join(folders[None], part) for part in folders_in(self.spark, folders[None])}
            folders = {part: path for part, path in folders.items() if part in parts}
        if not folders:
            return self.spark.createDataFrame([], SCHEMAS[name])
        df = self.spark.read.parquet(*folders.values())
        if name in SCHEMAS:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
        return df

    def publish(
        self,
        tables: dict[str, DataFrame],
        partition_by: dict[str, list[str]] | None = None,
        parts: dict[str, list[str]] | None = None,
    ) -> dict[str, str]:
        """Write every table as a new version, then publish them together.

        For a table in ``parts`` the given rows are those of the partitions
        named there, and the other partitions stay as they are. Such a table has
        one partition column and was published whole before.
        """
        partition_by, parts = partition_by or {}, parts or {}
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        written = {name: os.path.join(self.root, name, f"v={version}") for name in tables}

        def write(name: str) -> None:
            writer = tables[name].write.mode("errorifexists")
            if partition_by.get(name):
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(written[name])

        # Independent tables are written as concurrent Spark jobs; the
        # catalog row that publishes them is appended only after all succeed.
        with ThreadPoolExecutor(max_workers=max(1, min(len(tables), 8))) as pool:
            for f in [pool.submit(write, n) for n in tables]:
                f.result()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = []
        for n, path in written.items():
            if n in parts:
                filled = set(folders_in(self.spark, path))
                rows += [(n, version, os.path.join(path, part) if part in filled else None, now, part) for part in parts[n]]
            else:
                rows.append((n, version, path, now, None))
        self.spark.createDataFrame(rows, _CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self._catalog_path()
        )
        return written

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate table of this store once and read it back; it
        is removed when the session's JVM ends."""
        path = remove_at_exit(self.spark, os.path.join(self.root, "_staging", f"{name}-{uuid.uuid4().hex[:8]}"))
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append_log(self, name: str, rows: DataFrame, entry: str | None = None) -> None:
        """Append rows to a log table kept across runs (for example the run
        log). Of several appends with the same ``entry`` the first one counts."""
        path = os.path.join(self.root, "_logs", name, f"entry={entry or uuid.uuid4().hex}")
        if not path_exists(self.spark, os.path.join(path, "_SUCCESS")):
            rows.write.mode("append").parquet(path)

    def read_log(self, name: str, schema: str) -> DataFrame:
        path = os.path.join(self.root, "_logs", name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).drop("entry")
