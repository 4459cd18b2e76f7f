"""A folder of Parquet tables: landed feeds, models, reports and run logs."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "gridmart.warehouse.dir"


def default_warehouse_root(spark: SparkSession) -> str:
    """The warehouse folder: ``gridmart.warehouse.dir`` when set, else a
    ``gridmart`` folder inside the session's SQL warehouse directory, which a
    cluster points at shared storage."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/gridmart"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: the cluster's ``spark.checkpoint.dir``,
    or a ``_checkpoints`` folder in the warehouse when that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    return default_warehouse_root(spark) + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a reliable checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark) + "/rdd"
    sc.setCheckpointDir(root)
    return root


@dataclass(frozen=True)
class Versions:
    """Complete versions of a folder's contents, side by side.

    A version is written to a folder of its own. Once it is complete an empty file named after it
    switches readers to it, which every store does at once. A version whose writer stopped is never
    read. Older versions stay, so that whoever reads one can finish; delete them when they are no
    longer needed.
    """

    spark: SparkSession
    folder: str

    def path(self, version: str) -> str:
        return f"{self.folder}/versions/{version}"

    @contextmanager
    def new(self) -> Iterator[str]:
        """The path of a new version, which readers get if the block ends without an error."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        yield self.path(version)
        fs, path = self._file_system(f"finished/{version}")
        fs.create(path).close()

    def latest(self) -> str | None:
        """The path of the complete version that was begun last, None if there is none."""
        fs, path = self._file_system("finished")
        if not fs.exists(path):
            return None
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return self.path(max(names)) if names else None

    def used(self) -> bool:
        """Whether a version was ever begun."""
        fs, path = self._file_system("versions")
        return bool(fs.exists(path))

    def _file_system(self, name: str):
        """Hadoop's file system for the folder (local, HDFS or an object store) and a path in it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Warehouse:
    """Tables stored as Parquet folders under one root path."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def replace(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        """Write df as table name. Readers find the previous contents until the new ones are
        complete, and keep them if the write fails."""
        with Versions(self.spark, self.path(name)).new() as path:
            df.write.partitionBy(*partition_by).parquet(path)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, partition_by: tuple[str, ...]) -> None:
        """Overwrite only the partitions df holds rows for."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def location(self, name: str) -> str:
        """The folder that holds the present contents of table name."""
        return Versions(self.spark, self.path(name)).latest() or self.path(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def publish(self, name: str, columns: tuple[str, ...] = ("*",)) -> None:
        """Let SQL users read table name by its name, in every session of the catalog. Spark knows
        the size of the files behind it and picks joins accordingly."""
        chosen = ", ".join(c if c == "*" else f"`{c}`" for c in columns)
        self.spark.catalog.dropTempView(name)  # it would hide the table
        self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {chosen} FROM parquet.`{self.location(name)}`")

    def exists(self, name: str) -> bool:
        """Whether table name can be read. Probing by reading would raise, and
        log, an analysis error for every absent table."""
        versions = Versions(self.spark, self.path(name))
        if versions.used():
            return versions.latest() is not None
        fs, path = versions._file_system("")
        return bool(fs.exists(path))


@dataclass(frozen=True)
class PublishedTables:
    """Tables that are replaced together, so that readers never see those of different runs."""

    spark: SparkSession
    root: str

    @contextmanager
    def new(self) -> Iterator[Warehouse]:
        """A warehouse for the next set of tables. It replaces the present one if the block ends
        without an error; otherwise nothing of it is ever read."""
        with Versions(self.spark, self.root).new() as path:
            yield Warehouse(self.spark, path)

    def latest(self) -> Warehouse:
        """The present set of tables. Whoever reads several of them takes them from one call."""
        path = Versions(self.spark, self.root).latest()
        if path is None:
            raise FileNotFoundError(f"no tables are published in {self.root}")
        return Warehouse(self.spark, path)
