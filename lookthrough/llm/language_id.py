"""Tells the language of texts with a small recurrent network over their bytes.

Two gated recurrent units read a text's bytes, one from the left and one from
the right; at every byte both states together give the probability of each
language.  A document's probabilities are the mean over the bytes of its
letters.  The network is trained by backpropagation through time on windows
drawn from labelled documents.

Texts are read in windows of ``WINDOW`` bytes, each from a fresh state, so
very long texts take no more memory than short ones and many windows are
computed side by side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.common import text_bytes

WINDOW = 64
HIDDEN = 16
#: Labelled documents drawn for each language, and windows from each of them.
DOCUMENTS_PER_LANGUAGE, WINDOWS_PER_DOCUMENT = 500, 4
TRAINING_STEPS, BATCH, RATE = 160, 256, 0.01
#: Windows computed side by side.
SIDE_BY_SIDE = 1024
UNKNOWN = "und"

#: Bytes of letters: A-Z, a-z and all parts of characters beyond ASCII.
LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of ``WINDOW``, the last of each text filled with zeros, and each row's text."""
    counts = [-(-len(t) // WINDOW) for t in texts]
    filled = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts))
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


class ByteNetwork:
    """A bidirectional gated recurrent network with one output per language at every byte.

    The weights of a direction come in threes: for the gate that resets the
    state, the gate that holds it, and the candidate for the next one.
    """

    def __init__(self, languages: list[str], seed: int = 0):
        draw, n = np.random.default_rng(seed), len(languages)
        weights = lambda scale, *shape: draw.normal(0, scale, shape).astype(np.float32)
        self.languages = languages
        # For each direction: what a byte adds and what the last state adds.
        self.weights = [weights(0.3, 3, 256, HIDDEN), weights(0.2, 3, HIDDEN, HIDDEN), weights(0.3, 3, 256, HIDDEN), weights(0.2, 3, HIDDEN, HIDDEN), weights(0.2, 2 * HIDDEN, n), np.zeros((1, n), np.float32)]

    @staticmethod
    def steps(columns, from_byte: np.ndarray, from_state: np.ndarray, keep: bool = False):
        """Reads one byte of every window at a time; yields the states before and after, the gates, the candidate and the last state's part in it.

        Unless ``keep`` is set, the next step overwrites them.
        """
        shape = (len(columns[0]), HIDDEN)
        state, spare = np.zeros(shape, from_byte.dtype), None
        for column in columns:
            if keep or spare is None:
                own, last, spare = np.empty((3, *shape), state.dtype), np.empty((3, *shape), state.dtype), np.empty_like(state)
            np.take(from_byte, column, axis=1, out=own, mode="clip")
            np.matmul(state, from_state, out=last)
            gates, candidate, after = own[:2], own[2], spare
            gates += last[:2]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            np.multiply(gates[0], last[2], out=after)
            candidate += after
            np.tanh(candidate, out=candidate)
            np.subtract(state, candidate, out=after)
            after *= gates[1]
            after += candidate
            yield state, after, gates, candidate, last[2]
            state, spare = after, state

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each language at each byte: step, window, language."""
        columns = np.ascontiguousarray(rows.T).astype(np.intp)
        right, right_state, left, left_state, out, bias = self.weights
        logits = np.empty((*columns.shape, len(self.languages)), out.dtype)
        for i, (_, state, *_) in enumerate(self.steps(columns, right, right_state)):
            np.matmul(state, out[:HIDDEN], out=logits[i])
        for i, (_, state, *_) in enumerate(self.steps(columns[::-1], left, left_state), 1):
            logits[-i] += state @ out[HIDDEN:]
        logits += bias
        return softmax(logits)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss over the bytes of letters, by backpropagation through time."""
        columns = np.ascontiguousarray(rows.T).astype(np.intp)
        right, right_state, left, left_state, out, bias = self.weights
        forth = list(self.steps(columns, right, right_state, keep=True))
        back = list(self.steps(columns[::-1], left, left_state, keep=True))
        states = np.concatenate([np.stack([s[1] for s in forth]), np.stack([s[1] for s in back[::-1]])], axis=2)
        wrong = softmax(states @ out + bias)
        wrong[:, np.arange(len(labels)), labels] -= 1
        wrong *= LETTER[columns][..., None] / np.float32(max(1, LETTER[columns].sum()))
        by_state = wrong @ out.T
        slopes = [
            *self.through_time(columns, forth, by_state[..., :HIDDEN], right_state),
            *self.through_time(columns[::-1], back, by_state[::-1, :, HIDDEN:], left_state),
        ]
        flat = wrong.reshape(-1, wrong.shape[2])
        return [*slopes, states.reshape(-1, 2 * HIDDEN).T @ flat, flat.sum(axis=0, keepdims=True)]

    @staticmethod
    def through_time(columns, trace, by_state, from_state) -> tuple[np.ndarray, np.ndarray]:
        by_sums, for_state = np.empty((3, *by_state.shape), from_state.dtype), np.zeros_like(from_state)
        carried = np.zeros_like(trace[0][0])
        turned = from_state.transpose(0, 2, 1)
        for i in range(len(columns) - 1, -1, -1):
            before, _, (reset, hold), candidate, last = trace[i]
            slope = by_state[i] + carried
            by_sums[2, i] = by_candidate = slope * (1 - hold) * (1 - candidate * candidate)
            by_sums[0, i] = by_candidate * last * 2 * reset * (1 - reset)
            by_sums[1, i] = slope * (before - candidate) * 2 * hold * (1 - hold)
            by_last = np.stack([by_sums[0, i], by_sums[1, i], by_candidate * reset])
            for_state += before.T @ by_last
            carried = slope * hold + (by_last @ turned).sum(axis=0)
        order = np.argsort(columns, axis=None, kind="stable")
        found, first = np.unique(columns.ravel()[order], return_index=True)
        for_byte = np.zeros((3, 256, HIDDEN), from_state.dtype)
        for_byte[:, found] = np.add.reduceat(by_sums.reshape(3, -1, HIDDEN)[:, order], first, axis=1)
        return for_byte, for_state

    def fit(self, rows: np.ndarray, labels: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 0) -> None:
        """Adam over random batches in which every language is as frequent."""
        draw = np.random.default_rng(seed)
        members = [np.flatnonzero(labels == i) for i in range(len(self.languages))]
        mean, square = [[np.zeros_like(w) for w in self.weights] for _ in range(2)]
        for step in range(1, steps + 1):
            chosen = np.array([draw.choice(members[i]) for i in draw.integers(len(members), size=BATCH)])
            rate = RATE * min(1, 2 * (1 - (step - 1) / steps))
            for w, m, s, slope in zip(self.weights, mean, square, self.gradients(rows[chosen], labels[chosen])):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities of each text: the mean over the bytes of its letters, zero if it has none."""
        rows, owner = windows(texts)
        total, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for at in range(0, len(rows), SIDE_BY_SIDE):
            own = rows[at : at + SIDE_BY_SIDE]
            counted = LETTER[own]
            sums = np.einsum("twl,wt->wl", self.probabilities(own), counted.astype(np.float32))
            np.add.at(total, owner[at : at + SIDE_BY_SIDE], sums)
            np.add.at(letters, owner[at : at + SIDE_BY_SIDE], counted.sum(axis=1))
        return total / np.maximum(letters, 1)[:, None]


def train(docs: DataFrame, seed: int = 0) -> ByteNetwork | None:
    """A network for the languages in column ``lang``; None if no document has both a text and a language.

    About ``DOCUMENTS_PER_LANGUAGE`` documents of each language are drawn from
    all of them, and ``WINDOWS_PER_DOCUMENT`` windows from anywhere in each.
    """
    known = docs.where("lang is not null and length(text) > 0")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    drawn = known.sampleBy("lang", {lang: min(1.0, DOCUMENTS_PER_LANGUAGE / n) for lang, n in sizes.items()}, seed)
    start = lambda i: 1 + F.floor(F.rand(seed + i) * F.greatest(F.lit(1), F.length("text") - WINDOW + 1)).cast("int")
    parts = drawn.select("lang", F.explode(F.array(*[F.substr("text", start(i), F.lit(WINDOW)) for i in range(WINDOWS_PER_DOCUMENT)])).alias("part"))
    found = sorted((r.lang, text_bytes(r.part)[:WINDOW]) for r in parts.collect())
    languages = sorted({lang for lang, _ in found})
    if not languages:
        return None
    network = ByteNetwork(languages, seed)
    network.fit(windows([part for _, part in found])[0], np.array([languages.index(lang) for lang, _ in found]), seed=seed)
    return network


def language(text: Column, network: ByteNetwork | None) -> Column:
    """Struct of ``lang``, its ``score`` from 0 to 1, and ``languages``, the score of each language.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there was nothing to learn from.
    """

    @F.pandas_udf("array<double>")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(list(network.pooled([text_bytes(t) for t in texts])), dtype=object)

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<double>")).alias("languages"))
    if network is None:
        return nothing
    names = F.array(*map(F.lit, network.languages))
    best = lambda found: F.struct(F.element_at(names, F.array_position(found, F.array_max(found)).cast("int")).alias("lang"), F.array_max(found).alias("score"), F.map_from_arrays(names, found).alias("languages"))
    return F.when(text.rlike(r"\p{L}"), F.element_at(F.transform(F.array(scores(text)), best), 1)).otherwise(nothing)
