"""Publishing result tables to shared storage.

A ``TableStore`` is a folder of Parquet tables, one sub-folder per table.
Publishing replaces the table whole (Spark's overwrite save mode), so a rerun
leaves exactly one copy and a stopped run is repaired by running it again.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _named_dir(spark: SparkSession) -> str | None:
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        getter = getattr(spark.sparkContext, "getCheckpointDir", None)
        path = getter() if getter else None
    return path or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Only a single-machine (``local``) session without one gets a fresh
    temporary folder, which every task of that machine can reach; a cluster
    session must name its own.
    """
    path = _named_dir(spark)
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="lengthball-")
        spark.sparkContext.setCheckpointDir(path)
        path = _named_dir(spark) or path
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return path.rstrip("/")


_passing: ContextVar[list | None] = ContextVar("passing_stages", default=None)


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Stages stored within the block are deleted at its end.

    For jobs that have published everything they return by then.
    """
    made: list = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Like ``checkpoint()`` it cuts the lineage, so a lost executor re-reads the
    stored files instead of recomputing the chain; unlike an uncached
    checkpoint, which runs the plan once to count and again to save, it
    computes the rows once.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/lengthball/stages/{label}-{uuid.uuid4().hex}"
    if _passing.get() is not None:
        _passing.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def together(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with all rows of the same ``keys`` in one partition, the same one in every table.

    Such a table that is cached can be joined on ``keys`` again and again while
    only the rows of the other side move.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


@dataclass(frozen=True)
class TableStore:
    """Parquet tables under ``root``; ``root`` must be on storage all executors share."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def publish(self, df: DataFrame, name: str, partition_by: tuple = ()) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored rows."""
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))
        stored = df.sparkSession.read.schema(df.schema).parquet(self.path(name))
        return stored.select(*[f"`{c}`" for c in df.columns]) if partition_by else stored

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jvm.org.apache.hadoop.fs.Path(self.path(name) + "/_SUCCESS"))


@dataclass(frozen=True)
class Database:
    """Tables that readers select by name, ``name.table``, knowing no path.

    Their files lie under ``root``, on storage all executors share.  A table is
    registered over its folder, so a new session's catalog picks up a database
    that an earlier session filled.
    """

    name: str
    root: str

    def table(self, name: str) -> str:
        return f"`{self.name}`.`{name}`"

    def _register(self, spark: SparkSession, name: str, schema: StructType) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION '{self.root}'")
        spark.sql(f"DROP TABLE IF EXISTS {self.table(name)}")
        spark.catalog.createTable(self.table(name), TableStore(self.root).path(name), "parquet", schema)

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored rows."""
        TableStore(self.root).publish(df, name)
        self._register(df.sparkSession, name, df.schema)
        return df.sparkSession.table(self.table(name))

    def fill(self, df: DataFrame, name: str, schema: StructType) -> DataFrame:
        """Declare table ``name`` with ``schema``, then make ``df`` its rows.

        Columns are taken by position, whatever their names, and converted to the
        declared types; a value that doesn't fit fails the job.
        """
        self._register(df.sparkSession, name, schema)
        named = df.toDF(*schema.names)
        named.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema]).write.insertInto(self.table(name), overwrite=True)
        return df.sparkSession.table(self.table(name))
