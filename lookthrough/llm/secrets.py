"""Finds credentials in texts: exact patterns, and strings that look random.

The patterns name assignments such as ``password=...``, access keys and long
hexadecimal strings.  Other long strings are judged by two first-order Markov
models over characters, one of random strings and one of ordinary
identifiers: a string is reported when its log-likelihood ratio clearly
favours the random model, for which a short string needs more telling
characters than a long one.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings the Markov models judge: long, unbroken, with a letter.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
#: Ordinary strings: long words and numbers.
ORDINARY = r"\b(?:[A-Za-z_]{12,}|[0-9]{6,})\b"
#: Log-likelihood ratio from which a string counts as random; about one long string in a thousand is.
EVIDENCE = math.log(1000)
KINDS = ("assign", "access", "hex", "random")

#: Letters of either case apart, digits, and one class for everything else.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
CLASSES = len(ALPHABET) + 1
#: Weight of single-character frequencies against pair counts.
PRIOR = 10.0
#: Pairs that each kind of sample counts as, however many there are.
SAMPLE_PAIRS = 10_000.0
#: Share of each model in which all pairs are equally likely.  Keys may use any
#: character, whatever the keys in the samples are made of; identifiers rarely do.
EVEN_RANDOM, EVEN_ORDINARY = 0.5, 0.01


def character_classes(text):
    """Array of class numbers of a string's characters; 0 is any character outside the alphabet."""
    return F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def pair_codes(text):
    """Array with one number for each two neighbouring characters; empty below two characters."""
    classes = character_classes(text)
    return F.zip_with(F.slice(classes, 1, F.greatest(F.length(text) - 1, F.lit(0))), F.slice(classes, 2, F.greatest(F.length(text) - 1, F.lit(0))), lambda a, b: a * CLASSES + b)


def train_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair from samples (token string, is_random boolean).

    Positive favours random strings.  A pair seen rarely is judged by how
    common its second character is, and one with a character outside the
    alphabet, which mostly separates words, favours neither.  Only the frequencies within each kind
    matter, not how many samples it has.  There are at most two times 63 x 63
    pair counts, whatever the size of the samples.
    """
    pairs = samples.where("token is not null and is_random is not null").select("is_random", F.explode(pair_codes(F.col("token"))).alias("pair"))
    seen = {(r["is_random"], r["pair"]): r["count"] for r in pairs.groupBy("is_random", "pair").count().collect()}

    def log_probabilities(kind: bool, even: float) -> list[float]:
        everyone = range(CLASSES)
        total = sum(n for (k, _), n in seen.items() if k == kind)
        scale = (1 - even) * SAMPLE_PAIRS / total if total else 0.0
        floor = (even if total else 1.0) * SAMPLE_PAIRS / CLASSES**2
        count = [[floor + scale * seen.get((kind, a * CLASSES + b), 0) for b in everyone] for a in everyone]
        of = [sum(row[b] for row in count) / SAMPLE_PAIRS for b in everyone]
        return [math.log((row[b] + PRIOR * of[b]) / (sum(row) + PRIOR)) for row in count for b in everyone]

    ratios = [r - o for r, o in zip(log_probabilities(True, EVEN_RANDOM), log_probabilities(False, EVEN_ORDINARY))]
    return [r if pair >= CLASSES and pair % CLASSES else 0.0 for pair, r in enumerate(ratios)]


def randomness(text, ratios: list[float]):
    """Log-likelihood ratio of a string; above zero it fits random strings better than identifiers."""
    table = F.array(*[F.lit(r) for r in ratios])
    return F.aggregate(F.transform(pair_codes(text), lambda p: F.get(table, p)), F.lit(0.0), lambda s, x: s + x)


def matches(text, pattern: str, kind: str, value_group: int = 0):
    """Array of (start, stop, kind, value) of a pattern's matches; positions count code points.

    The text between matches gives their positions, and is only split where
    there is a match.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    between = F.split(text, pattern, -1)
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, stop: int, kind: int, value: string>>").alias("found"))
    pieces = F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value"))

    def step(state, piece):
        start = state["at"] + F.length(piece["gap"])
        stop = start + F.length(piece["whole"])
        one = F.struct(start.alias("start"), stop.alias("stop"), F.lit(KINDS.index(kind)).alias("kind"), piece["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, empty, step, lambda s: s["found"])).otherwise(empty["found"])


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Training strings from the documents themselves, as (token, is_random).

    Values that the exact patterns find are random strings; long unbroken
    words without digits, and numbers, are ordinary.
    """
    text = F.coalesce("text", F.lit(""))
    secret = F.concat(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)))
    word = F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0))
    labelled = lambda found, is_random: F.transform(found, lambda t: F.struct(t.alias("token"), F.lit(is_random).alias("is_random")))
    return docs.select(F.explode(F.concat(labelled(secret, True), labelled(word, False))).alias("sample")).select("sample.*").where(F.length("token") >= 6)


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Each row as struct ``document`` with ``secrets``: array of (start, stop, kind, value) by start, then kind.

    ``kind`` indexes ``KINDS``.  Random-looking strings that overlap a pattern's match
    are not reported again.  Null texts hold nothing.
    """
    text = F.coalesce("text", F.lit(""))
    exact = F.concat(
        F.filter(matches(text, ASSIGN, "assign", 2), lambda m: F.length(m["value"]) >= 6),
        matches(text, ACCESS, "access"),
        matches(text, HEX, "hex"),
    )
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), exact.alias("exact"), matches(text, TOKEN, "random").alias("tokens"))
    looks_random = F.filter("tokens", lambda t: ~F.exists("exact", lambda e: (t["start"] < e["stop"]) & (e["start"] < t["stop"])) & (randomness(t["value"], ratios) > EVIDENCE))
    return found.select("document", F.array_sort(F.concat("exact", F.when(F.size("tokens") > 0, looks_random).otherwise(F.col("tokens")))).alias("secrets"))


def redact_secrets(docs: DataFrame, ratios: list[float], mark: str = "[secret]") -> DataFrame:
    """Documents with every secret's span replaced by ``mark``; other texts stay exactly as they are."""
    found = find_secrets(docs, ratios)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state, m):
        cut = m["start"] >= state["at"]
        gap = F.substring("document.text", state["at"] + 1, m["start"] - state["at"])
        return F.struct(F.greatest(state["at"], m["stop"]).alias("at"), F.when(cut, F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"]).alias("text"))

    whole = F.aggregate("secrets", start, step, lambda s: F.concat(s["text"], F.substring("document.text", s["at"] + 1, F.length("document.text"))))
    clean = F.when(F.size("secrets") > 0, whole).otherwise(F.col("document.text"))
    return found.select(*[clean.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def span_list(spans):
    """``kind:start:stop`` of every span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", F.get(names, m["kind"]), m["start"].cast("string"), m["stop"].cast("string"))), ",")
