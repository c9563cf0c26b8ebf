"""Context-tree weighting over bytes: a language model that gives every text a probability.

Each byte is coded as eight binary decisions.  For every context of up to
``depth`` preceding bytes and every decision there is a Krichevsky-Trofimov
estimate from its counts of zeros and ones.  Context-tree weighting mixes the
estimates of all depths: a context's weight is the probability, given the
training data, that longer contexts add nothing.  Where training never saw a
longer context, the shorter one predicts.

The model is as large as the corpus is varied, so it is never sent out whole.
Texts are dealt out in blocks.  Each block lists the byte strings and words it
holds; their counts are summed over the corpus, turned into code lengths, and
returned to the blocks that asked for them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.common import LOWER, stored, text_bytes

DEPTH = 5
#: Text in one block, on average, and the part of it that is worked on at a time.
BLOCK_BYTES = 24 << 20
SLICE_BYTES = 1 << 20
#: This version of Parquet stores sorted numbers by their differences.
BY_DIFFERENCE = {"parquet.writer.version": "PARQUET_2_0"}
#: A byte that UTF-8 never holds ends each text and stands before it.
END = b"\xff"
#: Grams that one group of contexts holds, on average, while the model is computed.
#: A context's last two bytes decide its group, or three where the two are very common.
GROUP_GRAMS = 100_000
#: Two last bytes are very common if more than a group's grams and one in this many of all grams have them.
COMMON_SHARE = 1000


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0 (Stirling's series from x + 8)."""
    z = x + 8.0
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    shifted = np.log(x)
    for k in range(1, 8):
        shifted += np.log(x + k)
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + series - shifted


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - math.log(math.pi) - log_gamma(zeros + ones + 1.0)


def grams(data: bytes, depth: int) -> np.ndarray:
    """Every byte after the first ``depth`` with the bytes before it, oldest first, as one number."""
    raw = np.frombuffer(data, np.uint8)
    keys = np.zeros(len(raw) - depth, np.int64)
    for i in range(depth + 1):
        keys = keys << 8 | raw[i : len(raw) - depth + i]
    return keys


def nodes_of(keys: np.ndarray, depth: int) -> np.ndarray:
    """For each gram, the numbers of its eight binary decisions in the context of the last ``depth`` bytes."""
    context, letter = keys >> 8 & (1 << 8 * depth) - 1, keys & 255
    return np.stack([context << 8 | 1 << k | letter >> 8 - k for k in range(8)], axis=1)


def bits_of(keys: np.ndarray) -> np.ndarray:
    return (keys & 255)[:, None] >> np.arange(7, -1, -1) & 1


class Level:
    """Counts and weights of all decisions in contexts of one length."""

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        """``below``: summed log weighted probabilities of each node's longer contexts; None at full depth."""
        self.nodes, self.zeros, self.ones = nodes, zeros, ones
        own = log_kt(zeros, ones)
        self.weighted = own if below is None else np.logaddexp(own, below) - math.log(2)
        self.stop = np.exp(own - math.log(2) - self.weighted) if below is not None else np.ones(len(nodes))
        self.estimate = (ones + 0.5) / (zeros + ones + 1.0)
        self.seen = zeros + ones > 0

    def sums_above(self, parents: np.ndarray, above: np.ndarray) -> np.ndarray:
        """Log weighted probabilities summed for each parent; ``above`` gives each node's parent."""
        return np.bincount(np.searchsorted(parents, above), self.weighted, len(parents))

    def mix(self, at: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Probability of a one: the own estimate and that of longer contexts (NaN: none were seen)."""
        own, stop = self.estimate[at], self.stop[at]
        mixed = np.where(np.isnan(longer), own, stop * own + (1 - stop) * longer)
        return np.where(self.seen[at], mixed, np.nan)


def count_level(keys: np.ndarray, counts: np.ndarray, depth: int, deeper: Level | None) -> tuple[Level, np.ndarray]:
    """A level's nodes, and for each gram which of them are its eight decisions."""
    nodes, at = np.unique(nodes_of(keys, depth).ravel(), return_inverse=True)
    ones = np.bincount(at, (bits_of(keys) * counts[:, None]).ravel(), len(nodes))
    zeros = np.bincount(at, np.repeat(counts, 8), len(nodes)) - ones
    below = None if deeper is None else deeper.sums_above(nodes, deeper.nodes & (1 << 8 * (depth + 1)) - 1)
    return Level(nodes, zeros, ones, below), at.reshape(-1, 8)


def deep_model(keys: np.ndarray, counts: np.ndarray, depth: int, top: int = 2) -> tuple[np.ndarray, Level]:
    """Mixed predictions of contexts from ``top`` to ``depth`` bytes for each gram, and the level at ``top``."""
    level, longer = None, None
    for d in range(depth, top - 1, -1):
        level, at = count_level(keys, counts, d, level)
        longer = level.mix(at, np.full(at.shape, np.nan) if longer is None else longer)
    return longer, level


class TopModel:
    """Contexts of no and of one byte, and the very common ones of two.

    That is at most 256 x 255 decisions and as many again for every 256 common
    contexts, of which there are fewer than ``COMMON_SHARE``, whatever the corpus.
    """

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray, common: Level | None = None):
        self.common = common
        order = np.argsort(nodes)
        self.one = Level(nodes[order], zeros[order], ones[order], below[order])
        roots, at = np.unique(self.one.nodes & 255, return_inverse=True)
        self.none = Level(roots, np.bincount(at, self.one.zeros), np.bincount(at, self.one.ones), self.one.sums_above(roots, self.one.nodes & 255))

    def log10_probability(self, keys: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte."""
        if self.common is not None:
            own = np.isin(keys >> 8 & 0xFFFF, self.common.nodes >> 8)
            longer = longer.copy()
            longer[own] = self.common.mix(np.searchsorted(self.common.nodes, nodes_of(keys[own], 2)), longer[own])
        for depth, level in ((1, self.one), (0, self.none)):
            longer = level.mix(np.searchsorted(level.nodes, nodes_of(keys, depth)), longer)
        one = np.where(np.isnan(longer), 0.5, longer)
        return np.log10(np.where(bits_of(keys) == 1, one, 1 - one)).sum(axis=1)


def word_key(word: bytes) -> int:
    """A word's signed 64-bit hash.  The empty word, which no text holds, stands for a text's end."""
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def slices(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Runs of texts of about ``SLICE_BYTES``, which bounds the working memory."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def text_grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Grams of all bytes of the texts and of one end each, and where each text's grams begin."""
    keys = grams(END * depth + b"".join(t + END * depth for t in texts), depth)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + depth) - depth
    scored = np.ones(len(keys), bool)
    for k in range(1, depth):
        scored[ends + k] = False
    return keys[scored], np.cumsum(sizes + 1) - sizes - 1


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with their summed counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def gram_counts(texts: Iterable[bytes], counted: bool, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of the texts with their counts (zeros unless ``counted``)."""
    merge = lambda parts: summed(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for run in slices(texts):
        keys = np.sort(text_grams(run, depth)[0])
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        found.append((keys[first], np.diff(np.r_[first, len(keys)]) * counted))
        if sum(len(k) for k, _ in found[1:]) > 2 * len(found[0][0]) + SLICE_BYTES:
            found = [merge(found)]
    return merge(found)


def lower_texts(part: pa.Table) -> Iterator[bytes]:
    """The texts in lower case, one at a time, so that a block is held only once."""
    return (text_bytes(t.as_py()).translate(LOWER) for t in part["text"])


def questions(part: pa.Table, depth: int) -> pa.Table:
    """What a block needs to know: its distinct grams (kind 0) and words (kind 1) with their training counts."""
    keys, counts = [], []
    words: Counter = Counter()
    for counted in (True, False):
        own = part.filter(pc.not_equal(part["held_out"], counted))
        found = gram_counts(lower_texts(own), counted, depth)
        keys.append(found[0])
        counts.append(found[1])
        for text in lower_texts(own):
            if counted:
                words.update(text.split())
            else:
                words.update(dict.fromkeys(text.split(), 0))
        words[b""] += len(own) * counted
    grams_, gram_count = summed(np.concatenate(keys), np.concatenate(counts))
    word_keys = np.fromiter(map(word_key, words), np.int64, len(words))
    kinds = np.repeat(np.array([0, 1], np.int8), [len(grams_), len(words)])
    block = pa.array(np.full(len(kinds), part["block"][0].as_py()), pa.int64())
    return pa.table({"block": block, "kind": kinds, "key": np.concatenate([grams_, word_keys]), "count": np.concatenate([gram_count, np.fromiter(words.values(), np.int64, len(words))])})


def answer_texts(part: pa.Table, answers: pa.Table, tokens: int, distinct: int, depth: int) -> pa.Table:
    """Scores of a block's texts from the answers to its questions."""
    kind, key, value = (answers[c].to_numpy() for c in ("kind", "key", "value"))
    own = np.flatnonzero(kind == 0)
    own = own[np.argsort(key[own])]
    known_grams, code = key[own], value[own]
    counts = dict(zip(key[kind == 1].tolist(), value[kind == 1].tolist()))
    scores, base, n_tokens, n_known, sizes = [], [], [], [], []
    words: dict[bytes, float] = {}
    for run in slices(lower_texts(part)):
        keys, starts = text_grams(run, depth)
        sizes.extend(map(len, run))
        order = np.argsort(keys)  # looking keys up in order spares the processor's cache
        values = np.empty(len(keys))
        values[order] = code[np.searchsorted(known_grams, keys[order])]
        scores.append(np.add.reduceat(values, starts))
        for text in run:
            split = [*text.split(), b""]
            for word in set(split).difference(words):
                words[word] = counts[word_key(word)]
            times = np.fromiter(map(words.__getitem__, split), np.float64, len(split))
            base.append(float((np.log10(times + 1) - math.log10(tokens + distinct + 1)).sum()))
            n_tokens.append(len(split))
            n_known.append(int((times > 0).sum()))
    score = np.concatenate(scores) if scores else np.zeros(0)
    size = np.array(sizes, np.int64) + 1
    return pa.table({
        "doc_id": part["doc_id"], "held_out": part["held_out"], "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
        "train_tokens": pa.array([tokens] * len(sizes), pa.int64()), "base_score": pa.array(base, pa.float64()), "score": score, "bits_per_byte": -score * math.log2(10) / size,
    })


def model_part(part: pa.Table, depth: int, common: list[int]) -> pa.Table:
    """Deep contexts of one group: predictions for its grams (level 0), and its decisions in contexts of two bytes.

    Grams after ``common`` pairs of bytes are spread over groups, so these stop at contexts of three bytes.
    """
    keys, counts = part["key"].to_numpy(), part["count"].to_numpy()
    spread = np.isin(keys >> 8 & 0xFFFF, common)
    found = []
    for top, own in ((2, ~spread), (3, spread)):
        if not own.any():
            continue
        longer, level = deep_model(keys[own], counts[own], depth, top)
        nothing = np.zeros(len(longer))
        found.append(pa.table({
            "level": np.repeat(np.array([0, top], np.int8), [len(longer), len(level.nodes)]),
            "key": np.concatenate([keys[own], level.nodes]),
            "zeros": np.concatenate([nothing, level.zeros]),
            "ones": np.concatenate([nothing, level.ones]),
            "weighted": np.concatenate([nothing, level.weighted]),
            "longer": pa.array([row.tobytes() for row in longer] + [None] * len(level.nodes), pa.binary()),
        }))
    return pa.concat_tables(found)


def top_model(sums: pa.Table) -> TopModel:
    """The shortest contexts from the summed decisions of the level above each (``level`` 2 or 3)."""
    level, nodes, *values = (sums[c].to_numpy() for c in ("level", "node", "zeros", "ones", "weighted"))
    deep = np.flatnonzero(level == 3)
    common = None
    if len(deep):
        deep = deep[np.argsort(nodes[deep])]
        common = Level(nodes[deep], *(v[deep] for v in values))
        nodes = np.concatenate([nodes[level == 2], common.nodes & 0xFFFF])
        values = [np.concatenate([v[level == 2], c]) for v, c in zip(values, (common.zeros, common.ones, common.weighted))]
    distinct, at = np.unique(nodes, return_inverse=True)
    return TopModel(distinct, *(np.bincount(at, v, len(distinct)) for v in values), common)


def code_lengths(counts: DataFrame, depth: int, group_grams: int = GROUP_GRAMS) -> DataFrame:
    """Log10 probability (``value``) of the last byte of every gram (key, count).  A count may be zero."""
    last_two = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    sizes = {r[0]: r[1] for r in counts.groupBy(last_two).count().collect()}
    total = sum(sizes.values())
    common = [c for c, n in sizes.items() if depth > 2 and n > max(group_grams, total / COMMON_SHARE)]
    context = F.when(last_two.isin(common), F.shiftright("key", 8).bitwiseAND(0xFFFFFF)).otherwise(last_two)
    group = F.pmod(F.xxhash64(context), F.lit(1 + total // group_grams)).alias("part")
    deep = stored(counts.groupBy(group).applyInArrow(lambda part: model_part(part, depth, common), "level byte, key long, zeros double, ones double, weighted double, longer binary"), "context-tree")
    node = F.when(F.col("level") == 2, F.col("key").bitwiseAND(0xFFFF)).otherwise(F.col("key").bitwiseAND(0xFFFFFF))
    sums = deep.where("level > 0").groupBy("level", node.alias("node")).agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")))
    model = counts.sparkSession.sparkContext.broadcast(top_model(sums.toArrow()))

    def finish(batches):
        for batch in batches:
            if batch.num_rows:
                keys = batch.column("key").to_numpy()
                longer = np.frombuffer(b"".join(batch.column("longer").to_pylist()), np.float64).reshape(-1, 8)
                yield pa.RecordBatch.from_pydict({"key": keys, "value": model.value.log10_probability(keys, longer)})

    return deep.where("level = 0").select("key", "longer").mapInArrow(finish, "key long, value double")


def score_texts(docs: DataFrame, depth: int = DEPTH, block_bytes: int = BLOCK_BYTES, group_grams: int = GROUP_GRAMS) -> DataFrame:
    """Probability of every text under a model of the texts that are not held out.

    ``docs`` has doc_id, text and ``held_out``.  Texts count as UTF-8 with A-Z
    lower-cased; null is empty.  Besides the model's ``score`` (log10) and its
    code length in ``bits_per_byte`` there is ``base_score``, that of single
    words with one added to each count.  Rows with equal doc_id and text are
    scored side by side.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    dealt = docs.select("doc_id", "text", "held_out", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    asked = stored(dealt.groupBy("block").applyInArrow(lambda part: questions(part, depth), "block long, kind byte, key long, count long"), "model-questions", **BY_DIFFERENCE)
    totals = stored(asked.groupBy("kind", "key").agg(F.sum("count").alias("count")), "model-counts")
    words = totals.where("kind = 1")
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    values = code_lengths(totals.where("kind = 0").select("key", "count"), depth, group_grams).select(F.lit(0).cast("byte").alias("kind"), "key", "value")
    answers = asked.select("block", "kind", "key").join(values.union(words.select("kind", "key", F.col("count").cast("double"))), ["kind", "key"])
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda part, own: answer_texts(part, own, tokens, distinct, depth), schema)
