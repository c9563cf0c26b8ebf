"""Packs documents into as few training sequences of fixed size as possible.

Documents longer than a sequence are cut into full pieces and one shorter
one.  The shorter pieces are packed by minimum bin slack: each sequence takes
the longest piece left and then the combination of other pieces that fills it
best.  That combination comes from a subset-sum search over the available
lengths, with the reachable fillings held as bits of one integer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.common import stored
from lookthrough.llm.tokenizer import pack, worker_tokenizer

SEQUENCE_TOKENS = 1024
#: Pieces packed together; each such group wastes less than one sequence.
GROUP_PIECES = 100_000
#: Token ids returned at a time.
PIECE_BYTES = 4 << 20


def best_filling(room: int, lengths: list[int], left: dict[int, int]) -> list[int]:
    """The available lengths that fill ``room`` best, each used at most as often as it is left."""
    reached, steps, full = 1, [], (1 << room + 1) - 1
    for length in lengths:
        copies, together = min(left[length], room // length), 1
        while copies > 0:
            together = min(together, copies)
            steps.append((length, together, reached))
            reached |= reached << length * together & full
            copies -= together
            together *= 2
        if reached >> room & 1:
            break
    fill, chosen = reached.bit_length() - 1, []
    for length, copies, before in reversed(steps):
        if not before >> fill & 1:
            fill -= length * copies
            chosen += [length] * copies
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every length is between 1 and ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[order], return_index=True)
    waiting = {int(s): order[a:b].tolist() for s, a, b in zip(sizes, first, [*first[1:], len(order)])}
    left = {s: len(w) for s, w in waiting.items()}
    available = sorted(left, reverse=True)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while available:
        longest = available[0]
        left[longest] -= 1
        room, at = capacity - longest, 0
        for length in [longest, *best_filling(room, [s for s in available if s <= room and left[s]], left)]:
            piece = waiting[length].pop()
            sequence[piece], offset[piece] = number, at
            at += length
            left[length] = len(waiting[length])
            if not left[length] and length in left:
                available.remove(length)
        number += 1
    return sequence, offset


def cut_documents(docs: DataFrame, definition: str, end: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of tokenized documents: doc_id, piece, start, length and ``ids`` (little-endian 32-bit).

    ``end`` follows every document, so a null or empty text is one piece of
    one id.  Only a document's first piece may be shorter than a sequence if
    it needs more than one.
    """

    def cut(batches):
        tokenizer, last, size = worker_tokenizer(definition), pack([end]), 4 * capacity
        kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text"))):
                ids += last
                stops = range(len(ids) % size or size, len(ids) + 1, size)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - size)
                    rows.append((doc_id, piece, start // 4, (stop - start) // 4, ids[start:stop]))
                held += len(ids)
                if held > PIECE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Pieces as long as a sequence are sequences of their own.  The others are
    dealt out in groups of about ``GROUP_PIECES`` that are packed side by side.
    Offsets in a sequence run from 0 without gaps.
    """
    numbered = stored(pieces.withColumn("piece_row", F.monotonically_increasing_id()), "pieces")
    whole = numbered.where(F.col("length") == capacity).select(*pieces.columns, (-1 - F.col("piece_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = numbered.where(F.col("length") < capacity)
    groups = max(1, round(short.count() / GROUP_PIECES))
    columns = pieces.columns

    def assign(key: tuple, part: pa.Table) -> pa.Table:
        sequence, offset = pack_lengths(part["length"].to_numpy(), capacity)
        return part.select(columns).append_column("sequence_id", pa.array((key[0].as_py() << 40) + sequence)).append_column("offset", pa.array(offset))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    packed = short.groupBy(F.pmod(F.xxhash64("piece_row"), F.lit(groups)).alias("pack_group")).applyInArrow(assign, f"{fields}, sequence_id long, offset long")
    return whole.unionByName(packed)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and the joined ``ids`` of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
