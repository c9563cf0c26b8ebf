"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint takes the majority of each bit over the hashes of a document's
word shingles.  Two documents are linked when their fingerprints differ in at
most ``max_bits`` bits; a component is everything reachable over links.

Links are found with the pigeonring principle.  Cut the 64 bits into ``m``
segments on a ring.  If two fingerprints differ in at most ``t`` bits, then
from some segment on, every chain of ``l`` consecutive segments differs in at
most ``l * t / m`` bits.  Such a chain must hold a minimum number of equal
segments, so fingerprints are indexed by the segment combinations the budgets
allow, and candidates that meet in a bucket must keep every chain within its
budget before the full distance counts.

Within a bucket only a spanning forest of the links is emitted, never all
pairs: a fingerprint already reached is not compared again.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.common import LOWER, stored, text_bytes
from lookthrough.llm.components import connected_components

HASH_SEED = 42
#: Shingles hashed at a time, which bounds the memory of a very long text.
SLICE = 1 << 16
#: Index rows that one task takes at a time.
BUCKET_ROWS = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Unsigned 64-bit SimHash of a text; zero if it has no words.

    Words are runs of characters other than space, tab and line breaks, with
    A-Z lower-cased.  A text shorter than one shingle is a single shingle.
    """
    words = text_bytes(text).translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    ends = stops[width - 1 :].tolist()
    starts = [0, *(stops[: len(ends) - 1] + 1).tolist()]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(ends), SLICE):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[i : i + SLICE], ends[i : i + SLICE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprint_column(text, shingle_words: int = 4):
    """The fingerprint of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return compute(text)


def segment_bounds(segments: int) -> list[int]:
    return [round(64 * i / segments) for i in range(segments + 1)]


def segment_masks(segments: int) -> np.ndarray:
    edges = segment_bounds(segments)
    return np.array([(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])], np.uint64)


def index_keys(segments: int, max_bits: int) -> list[tuple[int, int]]:
    """(start segment, mask of segments that must be equal) for every way a pair can be within budget.

    A chain of ``l`` segments may differ in ``l * max_bits // segments`` bits,
    so at least ``l`` minus that many of its segments are equal.
    """
    need = segments - max_bits
    masks = segment_masks(segments)
    keys = []
    for start in range(segments):
        for rest in itertools.combinations(range(1, segments), need - 1):
            equal = (0, *rest)
            if all(sum(e < l for e in equal) >= l - l * max_bits // segments for l in range(1, segments + 1)):
                keys.append((start, int(sum(int(masks[(start + e) % segments]) for e in equal))))
    return keys


def segments_for(fingerprints: int, max_bits: int) -> int:
    """Fewest segments whose index keys are long enough that unrelated fingerprints rarely meet."""
    segments = max_bits + 2
    while segments < 16 and fingerprints > 2 ** (64 * (segments - max_bits) / segments):
        segments += 1
    return segments


def within_budget(differences: np.ndarray, start: np.ndarray | int, segments: int, max_bits: int) -> np.ndarray:
    """Pigeonring filter: every chain from ``start`` stays within its share; the longest is the whole distance."""
    masks = segment_masks(segments)
    total = np.zeros(differences.shape, np.int64)
    keep = np.ones(differences.shape, bool)
    for l in range(1, segments + 1):
        total += np.bitwise_count(differences & masks[(start + l - 1) % segments])
        keep &= total * segments <= l * max_bits
    return keep


def bucket_links(starts: np.ndarray, prints: np.ndarray, bounds: np.ndarray, segments: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links within buckets; ``bounds`` holds the first row of each bucket and the end."""
    sizes = np.diff(bounds)
    first = bounds[:-1][sizes == 2]
    near = within_budget(prints[first] ^ prints[first + 1], starts[first], segments, max_bits)
    left, right = [prints[first[near]]], [prints[first[near] + 1]]
    for at in np.flatnonzero(sizes > 2):
        rest = prints[bounds[at] : bounds[at + 1]]
        start = int(starts[bounds[at]])
        while len(rest) > 1:
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                one = reached.pop()
                near = within_budget(rest ^ one, start, segments, max_bits)
                if near.any():
                    new = rest[near]
                    left.append(np.full(len(new), one))
                    right.append(new)
                    reached.extend(new)
                    rest = rest[~near]
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all of the distinct longs in column ``fingerprint`` within ``max_bits``."""
    count = prints.count()
    segments = segments_for(count, max_bits)
    keys = index_keys(segments, max_bits)
    shards = max(1, -(-count * len(keys) // BUCKET_ROWS), prints.sparkSession.sparkContext.defaultParallelism)
    options = F.array(*[F.struct(F.lit(i).alias("key"), F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(mask).astype(np.int64)))).alias("value")) for i, (_, mask) in enumerate(keys)])
    index = prints.select("fingerprint", F.explode(options).alias("at")).select("fingerprint", "at.*")
    start_of = np.array([s for s, _ in keys])

    def link(part: pa.Table) -> pa.Table:
        key, value, own = (part.column(c).to_numpy() for c in ("key", "value", "fingerprint"))
        order = np.lexsort((own, value, key))
        key, value, own = key[order], value[order], own[order].view(np.uint64)
        change = np.flatnonzero((key[1:] != key[:-1]) | (value[1:] != value[:-1])) + 1
        a, b = bucket_links(start_of[key], own, np.r_[0, change, len(key)], segments, max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    shard = F.pmod(F.xxhash64("key", "value"), F.lit(shards)).alias("shard")
    return index.groupBy(shard).applyInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, drop_text: bool = False) -> DataFrame:
    """Fingerprint and component of every row, with the row itself in struct column ``document``.

    ``component_id`` is the smallest doc_id of the component (null if it has
    none) and ``keep`` is true for exactly one row of each component: one with
    that doc_id.  Exact copies share a fingerprint and are compared once.
    Null and empty texts have fingerprint zero and are linked like any other.
    ``drop_text`` leaves the texts out of ``document``.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if not (drop_text and c == "text")]
    marked = stored(docs.select(F.struct(*kept).alias("document"), fingerprint_column(F.col("text"), shingle_words).alias("fingerprint"), F.monotonically_increasing_id().alias("row")), "fingerprints")
    first = F.min(F.struct(F.col("document.doc_id").isNull().alias("missing"), F.col("document.doc_id").alias("doc_id"), "row"))
    prints = stored(marked.groupBy("fingerprint").agg(first.alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits))
    labelled = stored(prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-components")
    heads = labelled.groupBy("component").agg(F.min("first").alias("head"))
    named = labelled.join(heads, "component").select("fingerprint", "head")
    return marked.join(named, "fingerprint").select("document", "fingerprint", F.col("head.doc_id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("keep"))
