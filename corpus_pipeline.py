"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps;
the last one returns the packed pieces.  ``run`` applies them in order, each
result stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookthrough.llm import decontaminate, packing, quality, secrets, simhash
from lookthrough.llm.common import stored, table
from lookthrough.llm.queries import PACKED_END, tokenizer_definition


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id."""
    return simhash.near_duplicates(docs).where("keep").select("document.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return decontaminate.remove_passages(docs, table(spark, source_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with credentials replaced by a mark."""
    return secrets.redact_secrets(docs, secrets.train_markov(secrets.labelled_samples(docs)))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of tokenized documents with their place in training sequences."""
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer_definition(), PACKED_END))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_passages", remove_benchmark_passages),
    ("secrets", redact_credentials),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
