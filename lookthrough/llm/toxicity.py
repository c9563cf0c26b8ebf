"""Toxicity scores from a learned lexicon that tolerates misspelling.

Training finds words, and stems of inflected words, that toxic documents use
far more than others.  They form a trie.  A Levenshtein automaton of distance
one runs through it, so each word of a text is matched against all terms in
one left-to-right pass; the combined automaton is built lazily and every
state is computed once.

A match is weighed by how toxic documents with that term, spelling or
distance were in training, and by the words around it: being quoted counts as
it did in training, and words that mostly surround harmless matches pull the
weight down.
The strongest match decides.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.common import shuffle_width

WORD = re.compile(r"[^\W_]+|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
STEM_LENGTHS = (4, 5, 6)
#: Shorter terms have too many ordinary words one edit away.
FUZZY_LENGTH = 5
CONTEXT_WORDS = 5
#: Labelled documents learned from; they bound the terms and features too.
MAX_TRAINING_ROWS = 60_000
MIN_SUPPORT = 5
CONTEXT_SUPPORT = 20
MIN_RATIO = 40.0


class FuzzyLexicon:
    """Trie of terms intersected with a Levenshtein automaton of distance one.

    Two neighbouring letters swapped count as one edit.  A state holds pairs of
    a node and the edits made; while a swap is half read, the letter that must
    follow stands in place of the edits.  A term ending in ``*`` is a stem and matches any word that begins with it,
    without edits.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.stems: dict[int, str] = {}
        self.fuzzy: set[int] = {0}
        for term in sorted(set(terms)):
            node, word = 0, term.removesuffix("*")
            path = [0]
            for c in word:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
                path.append(node)
            (self.stems if term.endswith("*") else self.ends)[node] = term
            if term == word and len(word) >= FUZZY_LENGTH:
                self.fuzzy.update(path)
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.stem_of: list[str | None] = []
        self.start = self._number(self._closed({(0, 0)}))

    def _closed(self, pairs: set[tuple[int, int | str]]) -> frozenset:
        """Adds what is reached by leaving out one letter of a term."""
        skipped = {(child, 1) for node, edits in pairs if edits == 0 for child in self.children[node].values() if child in self.fuzzy}
        return frozenset(pairs | skipped)

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            self.stem_of.append(next((self.stems[n] for n, edits in state if edits == 0 and n in self.stems), None))
        return self.numbers[state]

    def _step(self, at: int, letter: str) -> int:
        new = set()
        for node, edits in self.states[at]:
            if isinstance(edits, str):
                if edits == letter:
                    new.add((node, 1))
                continue
            child = self.children[node].get(letter)
            if child is not None and (edits == 0 or child in self.fuzzy):
                new.add((child, edits))
            if edits == 0 and node in self.fuzzy:
                new.add((node, 1))
                others = [(c, other) for c, other in self.children[node].items() if c != letter and other in self.fuzzy]
                new.update((other, 1) for _, other in others)
                new.update((self.children[other][letter], c) for c, other in others if self.children[other].get(letter) in self.fuzzy)
        self.steps[at][letter] = to = self._number(self._closed(new))
        return to

    def match(self, word: str) -> tuple[str, int] | None:
        """The term a word stands for and its distance (0 or 1); exact matches first, then alphabetical."""
        at, stem = self.start, None
        for letter in word:
            at = self.steps[at].get(letter, -1) if letter in self.steps[at] else self._step(at, letter)
            if not self.states[at]:
                break
            stem = stem or self.stem_of[at]
        found = [(edits, self.ends[n]) for n, edits in self.states[at] if n in self.ends and (edits == 0 or edits == 1 and len(self.ends[n]) >= FUZZY_LENGTH)]
        if found and min(found)[0] == 0:
            return min(found)[1], 0
        if stem:
            return stem, 0
        return (min(found)[1], 1) if found else None


def tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def is_quoted(words: list[str], i: int) -> bool:
    """Whether quotation marks stand close on both sides of a word."""
    return not QUOTES.isdisjoint(words[max(0, i - CONTEXT_WORDS) : i]) and not QUOTES.isdisjoint(words[i + 1 : i + 1 + CONTEXT_WORDS])


def evidence(words: list[str], lexicon: FuzzyLexicon, memo: dict) -> Iterator[tuple[list[str], list[str]]]:
    """For each match: names of the match from most to least specific, and its context."""
    for i, word in enumerate(words):
        if word not in memo:
            if len(memo) > 500_000:
                memo.clear()
            memo[word] = lexicon.match(word)
        if hit := memo[word]:
            term, edits = hit
            around = set(words[max(0, i - CONTEXT_WORDS) : i] + words[i + 1 : i + 1 + CONTEXT_WORDS]) - QUOTES
            use = "use quoted" if is_quoted(words, i) else "use plain"
            yield [f"word {word}", f"term {term} {edits}", f"edits {edits}"], [use, *sorted(f"near {w}" for w in around)]


class ToxicityModel:
    """Lexicon with the document counts (toxic, other) of every feature seen in training."""

    def __init__(self, terms: list[str], counts: dict[str, tuple[int, int]], toxic: int, other: int):
        self.terms, self.counts, self.toxic, self.other = terms, counts, toxic, other

    def weight(self, name: str) -> float:
        """Log-odds that a feature adds."""
        toxic, other = self.counts.get(name, (0, 0))
        return math.log((toxic + 0.5) / (self.toxic + 1)) - math.log((other + 0.5) / (self.other + 1))

    def scorer(self):
        """Function from a text to its probability of being toxic."""
        lexicon, memo = FuzzyLexicon(self.terms), {}
        prior = math.log((self.toxic + 0.5) / (self.other + 0.5))
        contexts = {n: self.weight(n) - self.weight("any match") for n, seen in self.counts.items() if n.startswith("use ") or n.startswith("near ") and sum(seen) >= CONTEXT_SUPPORT}
        silent = self.weight("no match")

        def score(text: str | None) -> float:
            best = None
            for names, (use, *around) in evidence(tokens(text), lexicon, memo):
                named = next((n for n in names if sum(self.counts.get(n, (0, 0))) >= MIN_SUPPORT), names[-1])
                value = self.weight(named) + contexts.get(use, 0.0) + min(0.0, min((contexts.get(n, 0.0) for n in around), default=0.0))
                best = value if best is None else max(best, value)
            logit = prior + (silent if best is None else best)
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))

        return score


def _document_counts(labelled: DataFrame, features) -> DataFrame:
    """(name, toxic, other): documents of each label that have a feature, combined in each task first."""

    def count(batches):
        toxic, other = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else other).update(set(features(text)))
        names = list(toxic.keys() | other.keys())
        for i in range(0, len(names), 50_000):
            part = names[i : i + 50_000]
            yield pd.DataFrame({"name": part, "toxic": [toxic[n] for n in part], "other": [other[n] for n in part]})

    partial = labelled.select("text", "toxic").mapInPandas(count, "name string, toxic long, other long")
    return partial.groupBy("name").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _terms_of(text: str | None) -> Iterator[str]:
    """Words and stems that a text uses itself, not those it quotes."""
    words = tokens(text)
    if not QUOTES.isdisjoint(words):
        words = [w for i, w in enumerate(words) if not is_quoted(words, i)]
    for word in set(words):
        yield word
        for length in STEM_LENGTHS:
            if len(word) > length:
                yield word[:length] + "*"


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from documents with a label ``toxic`` of 0 or 1.

    At most ``max_rows`` labels are used, those with the lowest hash of their
    doc_id; a document with contradicting labels counts as toxic.
    """
    usable = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(shuffle_width(docs.sparkSession))
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    ratio = (F.col("toxic") / max(toxic, 1)) / ((F.col("other") + 0.5) / max(other, 1))
    strong = _document_counts(labelled, _terms_of).where((F.col("toxic") >= MIN_SUPPORT) & (ratio >= MIN_RATIO))
    found = {r["name"]: r for r in strong.orderBy(F.desc("toxic"), "name").collect()}
    shorter = lambda name: (name[:n] + "*" for n in STEM_LENGTHS if n < len(name.removesuffix("*")))
    terms = [n for n in found if not any(s in found and found[s]["toxic"] > found[n]["toxic"] for s in shorter(n))]

    memo: dict = {}
    built: dict = {}

    def features(text: str | None) -> Iterator[str]:
        if not built:
            built["lexicon"] = FuzzyLexicon(terms)
        found = False
        for names, around in evidence(tokens(text), built["lexicon"], memo):
            found = True
            yield from names
            yield from around
        yield "any match" if found else "no match"

    counted = _document_counts(labelled, features).where(f"toxic + other >= {MIN_SUPPORT} or name in ('no match', 'any match', 'edits 0', 'edits 1')")
    return ToxicityModel(terms, {r["name"]: (r["toxic"], r["other"]) for r in counted.collect()}, toxic, other)


def toxicity(text, model: ToxicityModel):
    """Column: probability that a text is toxic.  Null and empty texts get the score of a text without matches."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    return score(text)
