"""Shared helpers of the corpus operators: reading tables, storing results, splitting text."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookthrough.sources.layers import work_root

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the corpus folder, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder below the cluster's shared work folder."""
    return f"{work_root(spark)}/lookthrough/llm/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a DataFrame to the shared work folder and continue from the stored copy.

    Costly steps run once, and a lost executor repeats none of them.
    ``options`` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null is the empty text."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def rows(batches, *names: str) -> Iterator[tuple]:
    """Values of the named columns, row by row, over Arrow batches."""
    for batch in batches:
        yield from zip(*(batch.column(n).to_pylist() for n in names))


def remainder(key, modulus: int):
    """crc32 of a key written as text, modulo ``modulus``; a null key counts as the text ``''``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus


def mix(code: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    code = (code ^ code >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return code ^ code >> np.uint64(32)
