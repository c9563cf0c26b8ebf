"""Writes token ids to binary shards in document order and reads them back.

Ids are packed by Simple-8b coding: a 64-bit word holds a selector in its top
four bits and as many ids as fit at the selector's width in the other 60.  A
value beyond 60 bits is escaped: a word with the last selector announces that
the next word is the value itself.  Ids are coded in blocks; the shard's index
holds each block's first word, so blocks decode on their own, with one array
operation for each selector.

A shard holds, in this order: the blocks' words, the index (documents' ids,
whether they are null, their lengths, and the blocks' first words, each an
array of little-endian 64-bit integers), and a tail of four such integers:
number of documents, number of blocks, bytes of words, and a mark.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.llm.common import fresh_folder, stored
from lookthrough.llm.tokenizer import pack, worker_tokenizer

#: Bits of each value by selector; a word holds 60 // bits of them.
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = len(WIDTHS)
#: First value too large for each selector, and values in a word by selector.
LIMITS = np.array([1 << w for w in WIDTHS], np.uint64)
TAKES = np.array([*(60 // w for w in WIDTHS), 1])
BLOCK_IDS = 1 << 16
MARK = 0x5338_4249_4453_3031


def encode_block(values: np.ndarray) -> np.ndarray:
    """Simple-8b words of unsigned 64-bit values, each word taking as many values as it can."""
    values, n = values.astype(np.uint64), len(values)
    # The narrowest selector of each value, then the widest of those of 1, 2, 4, ... values from each place on.
    needs = np.searchsorted(LIMITS, values, "right").astype(np.uint8)
    widest = {1: needs}
    while (size := max(widest)) < min(n, 60) / 2:
        widest[2 * size] = np.maximum(widest[size][:-size], widest[size][size:])
    selector = np.where(needs < ESCAPE, ESCAPE - 1, ESCAPE)
    for s in range(len(WIDTHS) - 2, -1, -1):
        count = 60 // WIDTHS[s]
        if count <= n and (size := max(k for k in widest if k <= count)):
            room = n - count + 1
            fits = np.maximum(widest[size][:room], widest[size][count - size : count - size + room]) <= s
            selector[:room][fits] = s
    take = TAKES[selector]
    starts, at, steps = [], 0, take.tolist()
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    kind = selector[starts]
    sizes = np.where(kind == ESCAPE, 2, 1)
    place = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.uint64)
    words[place] = kind.astype(np.uint64) << np.uint64(60)
    for s in np.unique(kind):
        own = kind == s
        if s == ESCAPE:
            words[place[own] + 1] = values[starts[own]]
        else:
            for k in range(60 // WIDTHS[s]):
                words[place[own]] |= values[starts[own] + k] << np.uint64(k * WIDTHS[s])
    return words


def decode_block(words: np.ndarray) -> np.ndarray:
    """Values of Simple-8b words."""
    kind = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(kind == ESCAPE).tolist():
        if not raw[at]:
            raw[at + 1] = True
    counts = np.where(raw, 1, np.array([*(60 // w for w in WIDTHS), 0, 0])[kind])
    place = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    values[place[raw]] = words[raw]
    for s, width in enumerate(WIDTHS):
        own = (kind == s) & ~raw
        if own.any():
            for k in range(60 // width):
                values[place[own] + k] = words[own] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    return values


class ShardWriter:
    """Writes one shard; documents come in order and may span blocks."""

    def __init__(self, path: str):
        files, name = pyarrow.fs.FileSystem.from_uri(path)
        self.out = files.open_output_stream(name)
        self.ids, self.missing, self.lengths, self.firsts = [], [], [], []
        self.waiting, self.held, self.words = [], 0, 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids.append(doc_id or 0)
        self.missing.append(doc_id is None)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_IDS:
            joined = np.concatenate(self.waiting)
            whole = len(joined) - len(joined) % BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                self._write(joined[at : at + BLOCK_IDS])
            self.waiting, self.held = [joined[whole:]], len(joined) - whole

    def _write(self, ids: np.ndarray) -> None:
        words = encode_block(ids)
        self.firsts.append(self.words)
        self.words += len(words)
        self.out.write(words.astype("<u8").tobytes())

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.waiting))
        for index in (self.ids, self.missing, self.lengths, self.firsts, [len(self.ids), len(self.firsts), 8 * self.words, MARK]):
            self.out.write(np.array(index, "<i8").tobytes())
        self.out.close()


def read_shard(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of a shard, in order, as (doc_id, ids); one block is held at a time."""
    files, name = pyarrow.fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as source:
        size = source.size()
        docs, blocks, data, mark = np.frombuffer(source.read_at(32, size - 32), "<i8").tolist()
        if mark != MARK:
            raise ValueError(f"{path} is not a token shard")
        index = np.frombuffer(source.read_at(size - 32 - data, data), "<i8")
        ids, missing, lengths, firsts = np.split(index, [docs, 2 * docs, 3 * docs])
        stops = [*firsts[1:].tolist(), data // 8]
        at, held = 0, np.zeros(0, np.uint64)
        for doc_id, absent, length in zip(ids.tolist(), missing.tolist(), lengths.tolist()):
            parts = [held]
            have = len(held)
            while have < length:
                block = decode_block(np.frombuffer(source.read_at(8 * (stops[at] - int(firsts[at])), 8 * int(firsts[at])), "<u8"))
                parts.append(block)
                have += len(block)
                at += 1
            joined = np.concatenate(parts) if len(parts) > 1 else held
            held = joined[length:]
            yield None if absent else doc_id, joined[:length]


def write_token_files(docs: DataFrame, definition: str, end: int) -> DataFrame:
    """Tokenize documents and write them to shards in ascending doc_id order, nulls first.

    Rows with the same doc_id are ordered by a hash of their text.  Returns
    the shards: number, path, documents and tokens.  A shard's file name is
    new for every attempt at a task, and only files in this list count, so a
    repeated task leaves no double entries.
    """
    folder = fresh_folder(docs.sparkSession, "token-files")
    files, name = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(name, recursive=True)
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def write(batches):
        number, writer, tokens = TaskContext.get().partitionId(), None, 0
        tokenizer, last = worker_tokenizer(definition), pack([end])
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text"))):
                if writer is None:
                    path = f"{folder}/{number:06d}-{uuid.uuid4().hex}.tokens"
                    writer = ShardWriter(path)
                ids = np.frombuffer(ids + last, "<u4")
                writer.add(doc_id, ids)
                tokens += len(ids)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([number], pa.int64()), "path": [path], "documents": pa.array([len(writer.ids)], pa.int64()), "tokens": pa.array([tokens], pa.int64())})

    written = ordered.select("doc_id", "text").mapInArrow(write, "shard long, path string, documents long, tokens long")
    return stored(written, "token-shards")


def read_token_files(shards: DataFrame) -> DataFrame:
    """Documents of all shards: doc_id, ``start`` (ids of all documents before) and ``ids`` (little-endian 32-bit)."""
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.select("path", F.coalesce(before, F.lit(0)).alias("first"))

    def read(batches):
        kinds = [pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                rows, held = [], 0
                for doc_id, ids in read_shard(path):
                    rows.append((doc_id, start, ids.astype("<u4").tobytes()))
                    start += len(ids)
                    held += len(ids)
                    if held > 1 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "start", "ids"])
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "start", "ids"])

    spread = placed.repartition(max(1, shards.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")
