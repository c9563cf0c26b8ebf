"""Quality rules as a short-circuit cascade.

A rule is a test that rejects a text.  What a rule costs and how many texts
it rejects is measured on a bounded sample; the cascade then runs the rules
by rejections per second of work and stops at the first that rejects.  The
order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.common import text_bytes

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
#: Texts, on average, that costs and selectivities are measured on.
SAMPLE_ROWS = 500


class Measures:
    """Counts of one text, each computed when first asked for.

    Words are runs of characters other than space, tab and line breaks.
    """

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = text_bytes(text)

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - (len(self.raw) - len(self.raw.translate(None, BLANKS)))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur twice or more."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times = Counter(windows)
        starts = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
        inside = np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift : shift + len(windows)] |= starts
        return int(inside.sum())


@dataclass(frozen=True)
class Rule:
    """``rejects`` says whether a text with these measures goes."""

    name: str
    rejects: Callable[[Measures], bool]


#: Too short to learn from, or mostly the same few words over and over.
BASE_RULES = (
    Rule("few_words", lambda m: m.n_words < 50),
    Rule("repeated_words", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)

#: Markup debris, repeated lines, shouting, and words of no language's usual length.
FURTHER_RULES = (
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("shouting", lambda m: 2 * sum(w.isupper() for w in m.words) > m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
)


def try_rules(rules: Sequence[Rule], texts: Iterable[str | None]) -> list[tuple[str, int, float]]:
    """Texts that each rule rejects, and the seconds it takes when it runs alone."""
    rejected, seconds = dict.fromkeys((r.name for r in rules), 0), dict.fromkeys((r.name for r in rules), 0.0)
    for text in texts:
        for rule in rules:
            began = time.perf_counter()
            rejected[rule.name] += bool(rule.rejects(Measures(text)))
            seconds[rule.name] += time.perf_counter() - began
    return [(name, rejected[name], seconds[name]) for name in rejected]


def plan_cascade(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejections per second, best first; in the given order where nothing is rejected.

    About ``sample_rows`` texts, drawn from all documents alike, are tried by
    the tasks that read them; only the sums for each rule leave these tasks.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))

    def attempt(batches):
        yield pd.DataFrame(try_rules(rules, (t for batch in batches for t in batch["text"])), columns=["name", "rejected", "seconds"])

    tried = docs.select("text").sample(share, seed=0).mapInPandas(attempt, "name string, rejected long, seconds double")
    worth = {r.name: r.rejected / max(r.seconds, 1e-9) for r in tried.groupBy("name").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()}
    return sorted(rules, key=lambda r: -worth.get(r.name, 0.0))


def first_rejection(measures: Measures, rules: Sequence[Rule]) -> str | None:
    """Name of the first rule that rejects; later rules are not run."""
    return next((r.name for r in rules if r.rejects(measures)), None)


def rejected_by(text, rules: Sequence[Rule]):
    """Column: the rule that rejects a text, null where it passes all."""

    @F.pandas_udf("string")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([first_rejection(Measures(t), rules) for t in texts], dtype=object)

    return judge(text)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """Documents that no rule rejects, with their columns unchanged.

    A null or empty text has no words and is rejected as too short.
    """
    return docs.where(rejected_by(F.col("text"), plan_cascade(docs, rules)).isNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed`` applies the base rules; ``kept`` is the verdict of the
    whole cascade.  Null texts have no words and fail.
    """
    cascade = plan_cascade(docs, FURTHER_RULES)
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.pandas_udf(", ".join(f"{f} long" for f in fields) + ", base_failed boolean, kept boolean")
    def measure(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            m = Measures(text)
            failed = first_rejection(m, BASE_RULES) is not None
            found.append((*(getattr(m, f) for f in fields), failed, not failed and first_rejection(m, cascade) is None))
        return pd.DataFrame(found, columns=[*fields, "base_failed", "kept"])

    return docs.select("doc_id", measure("text").alias("found")).select("doc_id", "found.*")
