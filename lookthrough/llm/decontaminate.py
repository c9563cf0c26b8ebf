"""Finds and removes passages of benchmark items in training documents.

Hashes of windows of consecutive benchmark words are sent to every task as one
sorted array.  Each document's word windows are looked up in it, and a
candidate is compared with the benchmark's own words before it counts.
Benchmarks too large for one set are scanned in slices of bounded size, one
after the other, so the set that is sent out never grows with the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.common import mix, stored, text_bytes

#: ASCII letters (as lower case) and digits stay, as does everything beyond ASCII; the rest separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WINDOW_WORDS = 10
#: Most characters of benchmark text in one set, which takes about 40 MB then.
SLICE_CHARS = 8_000_000
#: Words of documents looked up at a time, and bits of a hash that a first look goes by.
GROUP_WORDS = 1 << 17
FIRST_BITS = 24
FOUND = "n_words: long, spans: array<struct<start: long, stop: long>>, items: array<long>, left: string"


def words_of(text: str | None) -> list[bytes]:
    return text_bytes(text).translate(WORD_BYTES).split()


def union_of(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones merged."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


class Words:
    """The words of some texts in one row, with the end of its text for each word."""

    def __init__(self, texts: list[list[bytes]]):
        counts = [len(t) for t in texts]
        self.words = list(chain.from_iterable(texts))
        self.ends = np.repeat(np.cumsum(counts, dtype=np.int64), counts)
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))

    def windows(self, widths: set[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each width, where windows start and their hashes."""
        code = self.hashes
        for width in range(1, min(max(widths, default=0), len(self.words)) + 1):
            if width in widths:
                at = np.flatnonzero(np.arange(width, len(code) + width) <= self.ends[: len(code)])
                yield width, at, code[at]
            code = mix(code[:-1] * np.uint64(3) + self.hashes[width:])


class WindowSet:
    """Word windows of benchmark items; an item shorter than a window is one window of its own length."""

    def __init__(self, items: list[tuple[int | None, str | None]], size: int = WINDOW_WORDS):
        texts = [words_of(text) for _, text in items]
        own, counts = Words(texts), np.array([len(t) for t in texts], np.int64)
        lengths = np.fromiter(map(len, own.words), np.int64, len(own.words))
        stops = np.cumsum(lengths + 1) - 1
        item, width_of = np.repeat(np.arange(len(items)), counts), np.repeat(np.minimum(counts, size), counts)
        self.text, self.names = b" ".join(own.words), [name for name, _ in items]
        self.widths = {min(size, n) for n in counts.tolist() if n}
        found = [(code[mine], at[mine], width) for width, at, code in own.windows(self.widths) for mine in [width_of[at] == width]]
        codes, places = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        last = np.concatenate([f[1] + f[2] - 1 for f in found] or [places])
        order = np.argsort(codes, kind="stable")
        places, last = places[order], last[order]
        self.codes, self.items = codes[order].astype(np.uint64), item[places].astype(np.int32)
        self.starts, self.stops = (stops[places] - lengths[places]).astype(np.int32), stops[last].astype(np.int32)
        self.first = np.zeros(1 << FIRST_BITS, bool)
        self.first[self.codes >> np.uint64(64 - FIRST_BITS)] = True
        self.first = np.packbits(self.first)

    def find(self, texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int]], set]]:
        """For each text, the word spans covered by occurring windows and the items they belong to."""
        own, found = Words(texts), [([], set()) for _ in texts]
        begins = np.cumsum([0, *map(len, texts)])
        for width, at, codes in own.windows(self.widths):
            top = codes >> np.uint64(64 - FIRST_BITS)
            near = np.flatnonzero(self.first[top >> np.uint64(3)] >> (7 - (top & np.uint64(7))).astype(np.uint8) & 1)
            low, high = (np.searchsorted(self.codes, codes[near], side) for side in ("left", "right"))
            for place, a, b in zip(at[near].tolist(), low.tolist(), high.tolist()):
                if a == b:
                    continue
                window = b" ".join(own.words[place : place + width])
                owners = {self.names[self.items[i]] for i in range(a, b) if self.text[self.starts[i] : self.stops[i]] == window}
                if owners:
                    text = int(np.searchsorted(begins, place, "right")) - 1
                    found[text][0].append((place - int(begins[text]), place - int(begins[text]) + width))
                    found[text][1].update(owners)
        return [(union_of(spans), items) for spans, items in found]


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in ``spans`` and what stands between them; a line break marks each cut."""
    at = [m.span() for m in WORD.finditer(text)]
    kept, end = [], 0
    for start, stop in spans:
        kept.append(text[end : at[start][0]])
        end = at[stop - 1][1]
    return "\n".join([*kept, text[end:]])


def passages(windows, cut: bool):
    """Column function (text, found so far) that adds what the broadcast ``windows`` find.

    With ``cut``, ``left`` is what remains of a text that holds passages.
    """

    def scan(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        out, group, held = [], [], 0

        def close():
            for (text, words, spans, items), (new, owners) in zip(group, windows.value.find([g[1] for g in group])):
                covered = union_of([(s["start"], s["stop"]) for s in spans if s] + new) if spans is not None else new
                owners |= set() if items is None else set(items)
                left = cut_words(text, covered) if cut and covered else None
                out.append((len(words), [{"start": a, "stop": b} for a, b in covered], sorted(i for i in owners if i is not None), left))
            group.clear()

        for text, spans, items in zip(texts, before["spans"], before["items"]):
            group.append((text, words_of(text), spans, items))
            held += len(group[-1][1])
            if held >= GROUP_WORDS:
                close()
                held = 0
        close()
        return pd.DataFrame(out, columns=["n_words", "spans", "items", "left"])

    # Spark would repeat a deterministic function for each use of its result.
    return F.pandas_udf(scan, FOUND).asNondeterministic()


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, slice_chars: int = SLICE_CHARS, cut: bool = False) -> DataFrame:
    """Each row as struct ``document`` with ``found``: its word count, covered word spans and the items found.

    Null texts have no words.  Items without an id cover words but are not
    listed.  Repeated items count once.  With ``cut``, ``found.left`` is the
    text without its passages; it is null where there are none.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = 1 + int(1.5 * chars) // slice_chars
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.lit(None).cast(f"struct<{FOUND}>").alias("found"))
    for k in range(slices):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).select("item_id", "text").distinct()
        windows = docs.sparkSession.sparkContext.broadcast(WindowSet([tuple(r) for r in part.collect()], size))

        docs = docs.select("document", passages(windows, cut and k == slices - 1)("document.text", "found").alias("found"))
        if k < slices - 1:
            docs = stored(docs, "passages")
    return docs


def remove_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Documents with benchmark passages cut out of their texts; one left without words is removed.

    Documents without a passage stay exactly as they are.
    """
    found = find_passages(docs, benchmark, size, cut=True)
    whole = F.col("found.left").isNull()
    columns = [F.when(whole, F.col("document.text")).otherwise(F.col("found.left")).alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns]
    return found.where(whole | F.col("found.left").rlike(WORD.pattern)).select(*columns)
