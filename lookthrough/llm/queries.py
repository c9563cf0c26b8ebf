"""Applies the corpus operators to the tables of a corpus folder.

Each function takes (spark, source_dir) and returns one row per document,
piece or page, with digests in place of long texts and token lists.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookthrough.llm import collocations, context_tree, decontaminate, language_id, manifest, packing, quality, repeats, secrets, simhash, token_files, toxicity, warc
from lookthrough.llm.common import remainder, table
from lookthrough.llm.tokenizer import read_definition

#: Ids that end a document when packing and in token files.
PACKED_END, FILED_END = 2, 0


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer in a folder, by default the one named by TOKENIZER_DIR."""
    return read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def score_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out from training."""
    docs = table(spark, source_dir, "documents")
    return context_tree.score_texts(docs.select("doc_id", "text", (remainder(F.col("doc_id"), 7) == 2).alias("held_out")))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out from training."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, one row per piece."""
    pieces = packing.cut_documents(table(spark, source_dir, "documents"), tokenizer_definition(), PACKED_END)
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    grouped = simhash.near_duplicates(table(spark, source_dir, "documents").select("doc_id", "text"), drop_text=True)
    return grouped.select("document.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_report(table(spark, source_dir, "documents"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web pages written as WARC archives and read back, one row per page."""
    files = warc.write_archives(table(spark, source_dir, "pages"))
    return warc.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontaminate.find_passages(table(spark, source_dir, "documents").select("doc_id", "text"), table(spark, source_dir, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    items = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select("document.doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts, and a digest of where the exact patterns match."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train_markov(secrets.labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda m: m["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda m: m["kind"] < secrets.KINDS.index("random"))
    return found.select("document.doc_id", count("assign"), count("access"), count("hex"), F.sha2(secrets.span_list(base), 256).alias("base_sha256"), secrets.span_list(F.col("secrets")).alias("spans"))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    cut = repeats.remove_repeats(table(spark, source_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cut.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def file_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents' token ids written to binary shards and read back."""
    shards = token_files.write_token_files(table(spark, source_dir, "documents"), tokenizer_definition(), FILED_END)
    read = token_files.read_token_files(shards)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mine_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.collocations(table(spark, source_dir, "documents"))


def identify_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is held out from training."""
    docs = table(spark, source_dir, "documents")
    held_out = remainder(F.col("doc_id"), 5) == 0
    network = language_id.train(docs.where(~held_out).select("lang", "text"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def verify_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which the texts of a fifth are in lower case."""
    docs = table(spark, source_dir, "documents")
    leaf = lambda text: manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return manifest.manifest(docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), F.when(remainder(F.col("doc_id"), 5) == 0, leaf(lowered)).alias("changed")))
