"""Removes long passages that also occur earlier in the corpus.

Every string of ``length`` bytes has an anchor: the run of bytes inside it with
the lowest hash.  Equal strings have equal anchors at the same place, so only
text around anchors that occur more than once can repeat.  The stretch of text
around an anchor is first compared by its hash: where an earlier one is equal,
it repeats in full, and where all are equal, nothing is left to search.  Only
different stretches around one anchor are brought together as text and searched
as a suffix array would be: on their Burrows-Wheeler transform, intervals of
suffixes with a common prefix are extended backwards, breadth first, one byte a
round.  The round in which two neighbouring suffixes part is the length of their
common prefix; those still together after ``length`` rounds begin with equal
strings.

Different text around one common phrase can be more than a task should hold.
Its strings are then divided by the longer runs inside them, which equal
strings share too, if need be up to the whole string.

Positions are ordered by doc_id (nulls last), then by a hash of the text, then
by byte.  Rows with the same doc_id and text count as one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lookthrough.llm.common import stored, text_bytes

LENGTH = 100
ANCHOR_BYTES = 32
#: Bytes of a text hashed at a time, and anchors or bytes of text that one task takes at a time.
SLICE = 1 << 19
TASK_ANCHORS = 1 << 20
TASK_BYTES = 8 << 20
#: Bytes searched together; small enough for a processor's cache.
SEARCH_BYTES = 1 << 16
#: Different stretches around one anchor that a task compares with those of other tasks by hash.
WITNESSES = 64
#: Stands for a null doc_id, which comes last.
LAST = (1 << 63) - 1
PLACES = "array<struct<anchor: long, start: long, stop: long>>"
BREAK = b"\xff"


def word_at(raw: np.ndarray, count: int) -> np.ndarray:
    """The eight bytes from each of the first ``count`` places on, as one number."""
    word = raw.astype(np.uint64)
    for step in (1, 2, 4):
        word = word[:-step] | word[step:] << np.uint64(8 * step)
    return word[:count]


def run_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (8 or more) from each place on, put together from hashes of shorter runs."""
    mixed = word_at(raw, len(raw)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    span = 8
    while span < size:
        step = min(span, size - span)
        mixed = mixed[:-step] * np.uint64(0xBF58476D1CE4E5B9) + mixed[step:]
        mixed ^= mixed >> np.uint64(31)
        span += step
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(32)


def anchors(data: bytes, length: int, size: int = ANCHOR_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first start, last start) of runs of strings of ``length`` bytes that share an anchor of ``size`` bytes."""
    found = []
    starts = len(data) - length + 1
    for at in range(0, starts, SLICE):
        mixed = run_hashes(np.frombuffer(data, np.uint8, min(SLICE, starts - at) + length - 1, at), size)
        low = mixed & ~np.uint64((1 << 20) - 1) | np.arange(len(mixed), dtype=np.uint64)
        width, span = length - size + 1, 1
        while 2 * span <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if width > span:
            low = np.minimum(low[: span - width], low[width - span :])
        place = (low & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        found.append((mixed[place[first]].view(np.int64), first + at, np.r_[first[1:], len(place)] - 1 + at))
    if not found:
        return tuple(np.zeros((3, 0), np.int64))
    return found[0] if len(found) == 1 else tuple(np.concatenate(c) for c in zip(*found))


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Places of a text sorted by the ``length`` or more bytes that follow (by doubling)."""
    padded = np.r_[text, np.zeros(8, np.uint8)]
    word = word_at(padded, len(text)).byteswap()
    order = np.argsort(word, kind="stable")
    rank = np.zeros(len(text), np.int64)
    rank[order] = np.cumsum(np.r_[0, word[order][1:] != word[order][:-1]])
    known = 8
    while known < length and rank[order[-1]] < len(text) - 1:
        after = np.zeros(len(text), np.int64)
        after[:-known] = rank[known:] + 1
        tied = np.r_[False, rank[order][1:] == rank[order][:-1]]
        tied = np.flatnonzero(tied | np.r_[tied[1:], False])
        own = order[tied]
        own = own[np.lexsort((after[own], rank[own]))]
        order[tied] = own
        new = np.r_[0, (rank[order][1:] != rank[order][:-1]) | (after[order][1:] != after[order][:-1])]
        rank[order] = np.cumsum(new)
        known *= 2
    return order


def common_intervals(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each whether it parts from the one before within ``length`` bytes.

    ``follow`` leads from a suffix to the one without its first byte, which
    undoes a backward extension on the transform.  Two neighbours with equal
    first bytes stay together for one more round if those suffixes did so in
    the round before.  A break byte is never part of a common prefix.
    """
    order = suffix_order(text, length)
    transform = text[order - 1]
    follow = np.argsort(transform, kind="stable")
    letters = text[order]
    parted = np.r_[True, letters[1:] != letters[:-1]] | (letters == BREAK[0])
    together = np.flatnonzero(~parted)
    for _ in range(1, length):
        if not len(together):
            break
        interval = np.cumsum(parted)
        leave = interval[follow[together]] != interval[follow[together - 1]]
        parted[together[leave]] = True
        together = together[~leave]
    return order, parted


def repeated_starts(stretches: list[bytes], document: np.ndarray, start: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch the places where a string of ``length`` bytes begins that also begins earlier.

    ``document`` and ``start`` say where a stretch first occurs.
    """
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches)) + 1
    begin = np.cumsum(sizes) - sizes
    order, parted = common_intervals(np.frombuffer(BREAK.join(stretches) + BREAK, np.uint8), length)
    shared = ~parted | np.r_[~parted[1:], False]
    places, interval = order[shared], np.cumsum(parted)[shared]
    owner = np.searchsorted(begin, places, "right") - 1
    position = start[owner] + places - begin[owner]
    ranked = np.lexsort((position, document[owner], interval))
    again = ranked[np.r_[False, interval[ranked][1:] == interval[ranked][:-1]]] if len(ranked) else ranked
    again = again[np.lexsort((places[again], owner[again]))]
    edges = np.searchsorted(owner[again], np.arange(len(stretches) + 1))
    return [places[again[a:b]] - begin[i] for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def runs_of(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Bytes covered by strings of ``length`` from sorted starts, as merged (start, stop)."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.r_[0, gap + 1]].tolist(), (starts[np.r_[gap, len(starts) - 1]] + length).tolist()))


def compared(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted occurrences of anchors, and what their hashes tell.

    ``rows`` holds anchor, content, doc_id, doc, start and stop, one column per
    occurrence.  Returns the rows sorted, whether each is the earliest with its
    content, whether it repeats an earlier one, and the number of its content
    among those of its anchor, from 1.
    """
    rows = rows[:, np.lexsort(rows[4::-1])]
    change = np.ones((2, rows.shape[1]), bool)
    change[:, 1:] = rows[:2, 1:] != rows[:2, :-1]
    opens, first = change[0], change[0] | change[1]
    earliest = np.flatnonzero(first)[np.cumsum(first) - 1]
    again = (rows[2:5] != rows[2:5, earliest]).any(axis=0)
    count = np.cumsum(first)
    return rows, first, again, count - count[np.flatnonzero(opens)][np.cumsum(opens) - 1] + 1


def merged(rows: np.ndarray) -> np.ndarray:
    """Occurrences to remove, neighbours that touch within a document as one; some may still overlap."""
    rows = rows[:, np.lexsort(rows[4:1:-1])]
    if not rows.shape[1]:
        return rows
    other = np.r_[True, (rows[2:4, 1:] != rows[2:4, :-1]).any(axis=0)]
    opens = np.flatnonzero(other | np.r_[True, rows[4, 1:] > rows[5, :-1]])
    out = rows[:, opens]
    out[5] = np.maximum.reduceat(rows[5], opens)
    return out


def settled(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """What hashes tell about every document: doc_id, doc, gone, places.

    ``gone`` places repeat an earlier stretch in full; the others are stretches
    whose anchor also occurs in different text.  Tasks compare what they hold
    before anything is shuffled, so a very common passage stays small on its
    way, and so does a common phrase in ever different text.
    """

    def sent(rows: np.ndarray, key: np.ndarray, kind: str) -> pa.RecordBatch:
        part = key.view(np.uint64) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        held = [(p, rows[:, order[a:b]].tobytes()) for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return pa.RecordBatch.from_pydict({
            "part": pa.array([p for p, _ in held], pa.int64()),
            "kind": pa.array([kind] * len(held), pa.string()),
            "rows": pa.array([r for _, r in held], pa.binary()),
        })

    def ask(batches):
        held, count = [], 0

        def compare():
            rows, first, again, number = compared(np.concatenate(held, axis=1))
            asked, gone = rows[:, first & (number <= WITNESSES)], merged(rows[:, again])
            differs = rows[:, first & (number > WITNESSES)]
            yield sent(asked, asked[0], "asked")
            yield sent(gone, gone[3], "gone")
            yield sent(differs, differs[3], "differs")

        for batch in batches:
            for doc_id, doc, text in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "doc", "text"))):
                data = text_bytes(text)
                hashes, first, last = anchors(data, length)
                rows = np.empty((6, len(hashes)), np.int64)
                stop = last + length
                content = [xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), stop.tolist())]
                rows[0], rows[1], rows[2], rows[3], rows[4], rows[5] = hashes, np.array(content, np.uint64).view(np.int64), doc_id, doc, first, stop
                held.append(rows)
                count += len(hashes)
                if count >= TASK_ANCHORS:
                    yield from compare()
                    held, count = [], 0
        if count:
            yield from compare()

    def by_document(rows: np.ndarray, gone: bool) -> pa.Table:
        rows = rows[:, np.lexsort(rows[3:1:-1])]
        opens = np.flatnonzero(np.r_[True, (rows[2:4, 1:] != rows[2:4, :-1]).any(axis=0)][: rows.shape[1]])
        places = pa.StructArray.from_arrays([pa.array(rows[i]) for i in (0, 4, 5)], ["anchor", "start", "stop"])
        return pa.table({
            "doc_id": pa.array(rows[2, opens]),
            "doc": pa.array(rows[3, opens]),
            "gone": pa.array(np.full(len(opens), gone)),
            "places": pa.ListArray.from_arrays(pa.array(np.r_[opens, rows.shape[1]].astype(np.int32)), places),
        })

    def answer(part: pa.Table) -> pa.Table:
        held = {kind: [np.zeros((6, 0), np.int64)] for kind in ("asked", "gone", "differs")}
        for kind, rows in zip(part["kind"].to_pylist(), part["rows"].to_pylist()):
            held[kind].append(np.frombuffer(rows, np.int64).reshape(6, -1))
        rows, first, again, number = compared(np.concatenate(held["asked"], axis=1))
        several = np.isin(rows[0], rows[0, number > 1])
        gone = merged(np.concatenate([*held["gone"], rows[:, again]], axis=1))
        differs = np.concatenate([*held["differs"], rows[:, first & several]], axis=1)
        return pa.concat_tables([by_document(gone, True), by_document(differs, False)])

    asked = docs.select("doc_id", "doc", "text").mapInArrow(ask, "part long, kind string, rows binary")
    return asked.groupBy("part").applyInArrow(answer, f"doc_id long, doc long, gone boolean, places {PLACES}")


def differing_stretches(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The text at the given places of documents: anchor, doc_id, doc, start, stretch and its hash."""

    def cut(batches):
        for batch in batches:
            rows = {n: [] for n in ("anchor", "doc_id", "doc", "start", "stretch")}
            for doc_id, doc, text, found in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "doc", "text", "places"))):
                data = text_bytes(text)
                for place in (p for some in found for p in some):
                    for name, value in zip(rows, (place["anchor"], doc_id, doc, place["start"], data[place["start"] : place["stop"]])):
                        rows[name].append(value)
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.binary() if n == "stretch" else pa.int64()) for n, v in rows.items()], list(rows))

    wanted = docs.join(places.groupBy("doc_id", "doc").agg(F.collect_list("places").alias("places")), ["doc_id", "doc"])
    found = wanted.select("doc_id", "doc", "text", "places").mapInArrow(cut, "anchor long, doc_id long, doc long, start long, stretch binary")
    return found.withColumn("content", F.xxhash64("stretch"))


def crowded_anchors(stretches: DataFrame) -> DataFrame:
    """Anchors with more distinct text around them than one task takes."""
    distinct = stretches.select("anchor", "content", F.octet_length("stretch").alias("size")).distinct()
    return distinct.groupBy("anchor").agg(F.sum("size").alias("total")).where(F.col("total") > TASK_BYTES).select("anchor")


def divided(stretches: DataFrame, length: int, size: int) -> DataFrame:
    """Stretches cut where the anchor of ``size`` bytes changes, each under its old and new anchor together."""

    def cut(batches):
        for batch in batches:
            rows = {n: [] for n in ("anchor", "inner", "doc_id", "doc", "start", "stretch")}
            for row in batch.to_pylist():
                for inner, first, last in zip(*(a.tolist() for a in anchors(row["stretch"], length, size))):
                    own = row | {"inner": inner, "start": row["start"] + first, "stretch": row["stretch"][first : last + length]}
                    for name, values in rows.items():
                        values.append(own[name])
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.binary() if n == "stretch" else pa.int64()) for n, v in rows.items()], list(rows))

    found = stretches.select("anchor", "doc_id", "doc", "start", "stretch").mapInArrow(cut, "anchor long, inner long, doc_id long, doc long, start long, stretch binary")
    return found.select(F.xxhash64("anchor", "inner").alias("anchor"), "doc_id", "doc", "start", "stretch", F.xxhash64("stretch").alias("content"))


def repeated_runs(stretches: DataFrame, length: int, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """(doc_id, doc, start, stop) of bytes to remove, from stored stretches around anchors of ``anchor_bytes``.

    Stretches with the same content are searched once, as the earliest of
    them; the others repeat it in full.  Those of crowded anchors are divided
    by longer anchors first.
    """
    firsts = stretches.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "doc", "start", "stretch")).alias("first")).select("anchor", "content", "first.*")
    size = stretches.agg(F.sum(F.octet_length("stretch"))).first()[0] or 0
    parts = max(1 + size // TASK_BYTES, stretches.sparkSession.sparkContext.defaultParallelism)

    def search(part: pa.Table) -> pa.Table:
        part = part.sort_by("anchor")
        anchor, doc_id, doc, start = (part[n].to_numpy() for n in ("anchor", "doc_id", "doc", "start"))
        order = np.lexsort((doc, doc_id))
        rank = np.zeros(len(order), np.int64)
        rank[order] = np.cumsum(np.r_[0, (doc[order][1:] != doc[order][:-1]) | (doc_id[order][1:] != doc_id[order][:-1])])
        texts = part["stretch"].to_pylist()
        # Whole anchors are searched together, about SEARCH_BYTES at a time.
        before = np.cumsum([0, *map(len, texts)])[:-1][np.searchsorted(anchor, anchor)] // SEARCH_BYTES
        edges = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), len(texts)]
        found = [starts for a, b in zip(edges, edges[1:]) for starts in repeated_starts(texts[a:b], rank[a:b], start[a:b], length)]
        runs = [[{"start": a, "stop": b} for a, b in runs_of(starts, length)] for starts in found]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        names = ["anchor", "content", "first_id", "first_doc", "first_start"]
        return part.select(["anchor", "content", "doc_id", "doc", "start"]).rename_columns(names).append_column("runs", pa.array(runs, kind))

    spans = "array<struct<start: long, stop: long>>"
    crowded = stored(crowded_anchors(stretches), "crowded-anchors")
    divide = anchor_bytes < length and not crowded.isEmpty()
    fitting = firsts.join(crowded, "anchor", "left_anti") if divide else firsts
    searched = fitting.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(parts)).alias("part")).applyInArrow(search, f"anchor long, content long, first_id long, first_doc long, first_start long, runs {spans}")
    if divide:
        large = stored(firsts.join(crowded, "anchor", "left_semi"), "crowded-stretches")
        searched = searched.union(large.select("anchor", "content", "doc_id", "doc", "start", F.array().cast(spans)))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("stop")))
    own = (F.col("doc_id") == F.col("first_id")) & (F.col("doc") == F.col("first_doc")) & (F.col("start") == F.col("first_start"))
    all_of = stretches.select("anchor", "content", "doc_id", "doc", "start", F.octet_length("stretch").cast("long").alias("size")).join(searched, ["anchor", "content"])
    found = all_of.select("doc_id", "doc", "start", F.explode(F.when(own, F.col("runs")).otherwise(whole)).alias("run"))
    found = found.select("doc_id", "doc", (F.col("start") + F.col("run.start")).alias("start"), (F.col("start") + F.col("run.stop")).alias("stop"))
    if not divide:
        return found
    longer = min(2 * anchor_bytes, length)
    return found.union(repeated_runs(stored(divided(large, length, longer), "divided-stretches"), length, longer))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that also begins earlier in the corpus.

    Returns doc_id, ``kept`` (the remaining bytes, which may split a
    character), ``removed`` (merged byte spans) and ``n_bytes`` of every row.
    What repeats is judged on the texts as they came.  Null texts are empty.
    """
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    marked = docs.select(known.alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc"), "text", F.col("doc_id").alias("given_id"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1 + size // (40 * TASK_ANCHORS), docs.sparkSession.sparkContext.defaultParallelism)
    places = stored(settled(marked, length, parts), "settled-stretches")
    stretches = stored(differing_stretches(marked, places.where("not gone")), "differing-stretches")
    again = places.where("gone").select("doc_id", "doc", F.transform("places", lambda p: F.struct(p["start"].alias("start"), p["stop"].alias("stop"))).alias("runs"))
    searched = repeated_runs(stretches, length).select("doc_id", "doc", F.array(F.struct("start", "stop")).alias("runs"))
    runs = again.union(searched).groupBy("doc_id", "doc").agg(F.flatten(F.collect_list("runs")).alias("runs"))

    @F.pandas_udf("kept binary, removed array<struct<start: long, stop: long>>, n_bytes long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, runs in zip(texts, found):
            data, kept, spans, at = text_bytes(text), [], [], 0
            for start, stop in sorted((r["start"], r["stop"]) for r in runs) if runs is not None else []:
                if spans and start <= spans[-1]["stop"]:
                    spans[-1]["stop"] = max(stop, spans[-1]["stop"])
                else:
                    spans.append({"start": start, "stop": stop})
            for span in spans:
                kept.append(data[at : span["start"]])
                at = span["stop"]
            out.append((b"".join([*kept, data[at:]]), spans, len(data)))
        return pd.DataFrame(out, columns=["kept", "removed", "n_bytes"])

    found = marked.join(runs, ["doc_id", "doc"], "left").select(F.col("given_id").alias("doc_id"), cut("text", "runs").alias("found"))
    return found.select("doc_id", "found.*")
