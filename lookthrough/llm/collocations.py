"""Mines collocations: phrases whose parts occur together more often than chance would have it.

Phrases are counted in two passes.  The first keeps no phrases, only hashes:
every task summarizes its texts, and the summaries of each part of the hash
range are merged the Misra-Gries way.  With more counters than the part's
occurrences divided by the threshold, no phrase that reaches the threshold can
be lost.  The survivors mark bits of a filter of fixed size, and the second
pass counts exactly, as words, what the filter lets through.  When a corpus has
so many frequent phrases that the filter fills up, it saves less; counts stay exact.

Everything is counted per language; a null language counts as ``und``, and a
null text has no words.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.llm.common import LOWER, mix, shuffle_width, stored, text_bytes

PHRASE_WORDS = 5
MIN_COUNT = 100
TOP = 2000
#: A longer phrase with this share of a phrase's occurrences, in percent, takes its place.
INSIDE_SHARE = 100
#: Words that a task counts at a time, and occurrences of phrases in one part of the hash range.
SLICE_WORDS = 3 << 18
PART_PHRASES = 4 << 20
#: Bits of the survivors' filter: 16 MB, whatever the corpus.
FILTER_BITS = 27
#: Ends a piece of text; phrases never cross it.
STOP = b"."
SPLIT = LOWER.translate(bytes.maketrans(b",;:!?\n\x0b\x0c\r", STOP * 9))


class Numbers(dict):
    """Numbers words in the order in which they are met; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Slice:
    """Some texts as numbered words: ``ids`` and ``langs`` by position, ``words`` and ``names`` by number."""

    def __init__(self):
        self.numbers, self.languages = Numbers({STOP: 0}), Numbers()
        self.parts, self.spoken, self.held = [], [], 0

    def add(self, text: str | None, lang: str) -> None:
        found = text_bytes(text).translate(SPLIT).replace(STOP, b" . ").split()
        found.append(STOP)
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found)))
        self.spoken.append(self.languages[lang])
        self.held += len(found)

    def close(self) -> "Slice":
        self.ids, self.words, self.names = np.concatenate(self.parts), list(self.numbers), list(self.languages)
        self.langs = np.repeat(self.spoken, [len(p) for p in self.parts])
        return self

    def phrases(self, keep=None):
        """For each number of words, where phrases start and their hashes; only those that ``keep`` passes grow longer."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        tongues = np.array([xxhash.xxh64_intdigest(n.encode(), 1) for n in self.names], np.uint64)
        start = np.flatnonzero(self.ids)
        code = mix(hashes[self.ids[start]] ^ tongues[self.langs[start]])
        for words in range(1, PHRASE_WORDS + 1):
            if keep:
                passed = keep(code)
                start, code = start[passed], code[passed]
            yield start, code
            goes_on = self.ids[start + words] > 0
            start, code = start[goes_on], code[goes_on]
            code = mix(code * np.uint64(3) + hashes[self.ids[start + words]])


def slices(batches):
    """Texts of Arrow batches with columns lang and text, ``SLICE_WORDS`` words or one text at a time."""
    own = Slice()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            own.add(text.as_py(), lang)
            if own.held >= SLICE_WORDS:
                yield own.close()
                own = Slice()
    if own.held:
        yield own.close()


def merge_summaries(items: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Misra-Gries merge: adds up equal items and keeps at most ``capacity`` counters.

    The largest count without a counter is taken off all of them and returned:
    no item's count is too low by more than that.
    """
    order = np.argsort(items, kind="stable")
    items, counts = items[order], counts[order]
    first = np.flatnonzero(np.r_[True, items[1:] != items[:-1]][: len(items)])
    items, counts = items[first], np.add.reduceat(counts, first) if len(first) else counts
    if len(items) <= capacity:
        return items, counts, 0
    off = int(np.partition(counts, -capacity - 1)[-capacity - 1])
    left = counts > off
    return items[left], counts[left] - off, off


def frequent_filter(docs: DataFrame, min_count: int, part_bits: int) -> np.ndarray:
    """Bits, 8 to a byte, of the hash ranges that hold a phrase with at least ``min_count`` occurrences."""
    part_shift, slot_shift, bits = np.uint64(64 - part_bits), np.uint64(32 - part_bits), FILTER_BITS - part_bits

    def summarize(batches):
        for own in slices(batches):
            codes = np.concatenate([code for _, code in own.phrases()])
            codes.sort()
            first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][: len(codes)])
            counts = np.diff(np.r_[first, len(codes)]).astype("<u4")
            codes = codes[first]
            slots = (codes >> slot_shift).astype("<u4")
            parts = (codes >> part_shift if part_bits else np.zeros_like(codes)).astype(np.int64)
            bounds = np.flatnonzero(np.r_[True, np.diff(parts) > 0][: len(parts)])
            ends = np.r_[bounds[1:], len(parts)]
            cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(bounds, ends)], pa.binary())
            mass = np.add.reduceat(counts, bounds, dtype=np.int64) if len(bounds) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(parts[bounds]), pa.array(mass), cut(slots), cut(counts)], ["part", "mass", "slots", "counts"])

    def survivors(key: tuple, part: pa.Table) -> pa.Table:
        joined = lambda name: np.frombuffer(b"".join(part[name].to_pylist()), "<u4")
        mass = sum(part["mass"].to_pylist())
        slots, counts, off = merge_summaries(joined("slots"), joined("counts").astype(np.int64), mass // min_count + 1)
        marks = np.zeros(1 << bits, bool)
        marks[slots[counts + off >= min_count] >> np.uint32(32 - bits)] = True
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    summaries = docs.mapInArrow(summarize, "part long, mass long, slots binary, counts binary")
    marked = np.zeros((1 << part_bits, (1 << bits) // 8), np.uint8)
    for part, marks in summaries.groupBy("part").applyInArrow(survivors, "part long, marks binary").collect():
        marked[part] = np.frombuffer(marks, np.uint8)
    return marked.ravel()


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Exact counts of frequent phrases: lang, phrase (joined by spaces), words, total.

    A phrase has 1 to ``PHRASE_WORDS`` words and at least ``min_count``
    occurrences in its language.  The row with an empty phrase and 0 words
    has the number of all words of the language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    phrases = size * PHRASE_WORDS // 6  # a word and the space after it take about six bytes
    part_bits = min(FILTER_BITS - 3, (phrases // PART_PHRASES).bit_length())
    marked = docs.sparkSession.sparkContext.broadcast(frequent_filter(docs, min_count, part_bits))

    part_shift = np.uint64(64 - part_bits)

    def count(batches):
        filled, shift = marked.value, np.uint64(64 - FILTER_BITS)

        def keep(codes):
            at = codes >> shift
            return filled[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1 > 0

        for own in slices(batches):
            spoken = np.bincount(own.langs[own.ids > 0], minlength=len(own.names))
            found = [(0, name, "", 0, n) for name, n in zip(own.names, spoken.tolist()) if n]
            number = own.langs.copy()
            for words, (start, codes) in enumerate(own.phrases(keep), 1):
                # Equal phrases have the same number for all but the last word, and the same last word.
                pairs = number[start] * len(own.words) + own.ids[start + words - 1]
                _, first, number[start], times = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
                parts = codes[first] >> part_shift if part_bits else np.zeros(len(first), np.uint64)
                for part, at, n in zip(parts.tolist(), start[first].tolist(), times.tolist()):
                    phrase = b" ".join([own.words[i] for i in own.ids[at : at + words].tolist()])
                    found.append((part, own.names[own.langs[at]], phrase.decode("utf-8", "surrogatepass"), words, n))
            if found:
                found.sort(key=itemgetter(0))
                parts, *columns = zip(*found)
                bounds = np.flatnonzero(np.r_[True, np.diff(parts) > 0])
                ends = pa.array(np.r_[bounds, len(parts)], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(c, k)) for c, k in zip(columns, kinds.values())]
                yield pa.RecordBatch.from_arrays([pa.array(np.array(parts)[bounds], pa.int64()), *lists], ["part", *kinds])

    def add_up(part: pa.Table) -> pa.Table:
        flat = pa.table({name: pc.list_flatten(part[name]) for name in kinds})
        summed = flat.group_by(["lang", "phrase", "words"]).aggregate([("total", "sum")]).rename_columns(list(kinds))
        return summed.filter(pc.or_(pc.greater_equal(summed["total"], min_count), pc.equal(summed["words"], 0)))

    # A row holds all that a slice found in one part of the hash range; each part is added up by itself.
    kinds = {"lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "total": pa.int64()}
    counted = docs.mapInArrow(count, "part long, lang array<string>, phrase array<string>, words array<int>, total array<long>")
    return counted.groupBy("part").applyInArrow(add_up, "lang string, phrase string, words int, total long")


def joined(words, start, length):
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language by how strongly their parts attract each other.

    A phrase with ``a`` occurrences is cut where its two parts, with ``l`` and
    ``r`` occurrences, attract each other least: its score is the whole part of
    1000 * a * n / (l * r), with ``n`` words in the language, and ties go to the
    shortest first part.  A phrase that hardly occurs outside a longer one is
    left out.  ``rank`` orders by score, then occurrences, both descending,
    then the phrase.
    """
    frequent = stored(count_phrases(docs, min_count), "phrases")
    sizes = frequent.where("words = 0").select("lang", F.col("total").alias("n"))
    phrases = frequent.where("words > 0").select("lang", "phrase", "total")
    whole = frequent.where("words > 1").withColumn("word", F.split("phrase", " "))

    # What holds for a longer phrase holds for those between, so one more word is enough to look at.
    shorter = F.array(joined("word", F.lit(1), F.col("words") - 1), joined("word", F.lit(2), F.col("words") - 1))
    longer = whole.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), F.col("total").alias("inside"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))

    cuts = whole.join(sizes, "lang").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("head", joined("word", F.lit(1), F.col("k"))).withColumn("tail", joined("word", F.col("k") + 1, F.col("words") - F.col("k")))
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("head"), F.col("total").alias("l")), ["lang", "head"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("tail"), F.col("total").alias("r")), ["lang", "tail"])
    score = F.expr("cast(total as decimal(19,0)) * 1000 * n div (cast(l as decimal(19,0)) * r)")
    scored = cuts.groupBy("lang", "phrase", F.col("total").alias("a"), "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    own = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("inside") < INSIDE_SHARE * F.col("a"), F.lit(True)))
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # The first of each share of a language's phrases hold its first ones, so no task sorts a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_width(docs.sparkSession)))
    first = own.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
