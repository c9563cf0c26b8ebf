"""Layered storage: preparation, presentation and history tables.

Tables are Parquet directories under a warehouse root.  The root defaults
to the cluster's shared checkpoint directory (``spark.checkpoint.dir``) so
that every executor sees it.  Each run writes below its own
fresh sub-folder, so concurrent runs never collide.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Stored tables hold long keys in hexadecimal, which this halves.
COMPRESSION = "zstd"
LAYERS = ("raw", "preparation", "presentation", "history", "quarantine", "published", "state")


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by jobs.

    A cluster must name it; only a session that runs in one local process may
    go without and gets its SQL warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        root = spark.conf.get("spark.sql.warehouse.dir")
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove shuffle files as soon as a table is stored.

    Otherwise they stay until the Spark driver collects its garbage, and a
    build of many tables holds those of all its steps.
    """
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


@dataclass(frozen=True)
class Warehouse:
    """Locations of the layers of one build."""

    root: str

    @classmethod
    def for_run(cls, spark: SparkSession, name: str = "run") -> "Warehouse":
        return cls(f"{work_root(spark)}/lookthrough/{name}-{uuid.uuid4().hex[:12]}")

    @classmethod
    def for_history(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """Where runs over the same landing directory keep tables that grow from run to run."""
        return cls(f"{work_root(spark)}/lookthrough/history-{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:12]}")

    def path(self, layer: str, table: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{table}"

    def write(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> str:
        """Write a table to its layer and return its path.

        A build writes each table once into its own run folder, so an existing
        table is an error rather than something to replace.
        """
        path = self.path(layer, table)
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with shuffles_removed(df.sparkSession):
            writer.parquet(path)
        return path

    def append(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> str:
        path = self.path(layer, table)
        writer = df.write.mode("append").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with shuffles_removed(df.sparkSession):
            writer.parquet(path)
        return path

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.parquet(self.path(layer, table))

    def read_if_stored(self, spark: SparkSession, schema: StructType, layer: str, table: str) -> DataFrame | None:
        """A table that earlier runs may have written; None if none has."""
        try:
            return spark.read.schema(schema).parquet(self.path(layer, table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def write_and_read(self, spark: SparkSession, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Materialise a table and continue from the stored copy (cuts lineage)."""
        self.write(df, layer, table)
        return self.read(spark, layer, table)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL users as a temporary view."""
    df.createOrReplaceTempView(name)
    return df
