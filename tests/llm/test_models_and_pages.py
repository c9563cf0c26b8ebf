"""Trained models against held-out data and brute force; web archives by round trip."""

import base64
import hashlib
import io
import math
import random

import numpy as np
import pytest

from lookthrough.llm import context_tree, toxicity, warc
from tests.llm.conftest import prose


def test_context_tree_equals_definition():
    """Weights of a small tree computed node by node, as the method defines them."""
    texts, depth = [b"abracadabra", b"cadabra", b""], 2
    keys, counts = context_tree.gram_counts(texts, True, depth)
    longer, level = context_tree.deep_model(keys, counts, depth)
    top = context_tree.TopModel(*_one_byte(level))
    value = dict(zip(keys.tolist(), top.log10_probability(keys, longer)))
    seen = {}
    for text in texts:
        padded = b"\xff" * depth + text + b"\xff"
        for i in range(depth, len(padded)):
            for d in range(depth + 1):
                for k in range(8):
                    bit = padded[i] >> 7 - k & 1
                    seen.setdefault((padded[i - d : i], 1 << k | padded[i] >> 8 - k), [0, 0])[bit] += 1

    def kt(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)

    def weighted(context, node):
        own = kt(*seen[context, node])
        if len(context) == depth:
            return own
        below = sum(weighted(c, n) for c, n in seen if n == node and len(c) == len(context) + 1 and c.endswith(context))
        return math.log(0.5 * math.exp(own) + 0.5 * math.exp(below))

    def predict(context, node, bit, used=0):
        own = context[len(context) - used :]
        zeros, ones = seen[own, node]
        estimate = ((zeros, ones)[bit] + 0.5) / (zeros + ones + 1)
        if used == depth or (context[len(context) - used - 1 :], node) not in seen:
            return estimate
        stop = 0.5 * math.exp(kt(zeros, ones) - weighted(own, node))
        return stop * estimate + (1 - stop) * predict(context, node, bit, used + 1)

    for key in keys.tolist():
        context, letter = bytes([key >> 16 & 255, key >> 8 & 255]), key & 255
        expected = sum(math.log10(predict(context, 1 << k | letter >> 8 - k, letter >> 7 - k & 1)) for k in range(8))
        assert value[key] == pytest.approx(expected, abs=1e-6)


def _one_byte(level):
    nodes, at = np.unique(level.nodes & 0xFFFF, return_inverse=True)
    return nodes, *(np.bincount(at, x) for x in (level.zeros, level.ones, level.weighted))


def test_language_model_scores(spark, corpus):
    rows = [(r.doc_id, r.text, (r.doc_id or 0) % 4 == 1) for r in corpus.collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    one = {(r.doc_id, r.n_tokens): r for r in context_tree.score_texts(docs, depth=3).collect()}
    many = {(r.doc_id, r.n_tokens): r for r in context_tree.score_texts(docs, depth=3, block_bytes=20_000, group_grams=100).collect()}
    assert len(one) == len({(d, len((t or "").encode().split())) for d, t, _ in rows})
    assert all(many[k].score == pytest.approx(r.score) and many[k].base_score == pytest.approx(r.base_score) for k, r in one.items())
    held = [r for r in one.values() if r.held_out and r.n_tokens > 20]
    letters = np.bincount(np.frombuffer("".join(t or "" for _, t, _ in rows).lower().encode(), np.uint8))
    share = letters[letters > 0] / letters.sum()
    assert np.mean([r.bits_per_byte for r in held]) < 0.9 * -(share * np.log2(share)).sum()


def plain_match(word, terms):
    def near(a, b):
        if abs(len(a) - len(b)) > 1:
            return 2
        if a != b and any(a[:i] + a[i + 1] + a[i] + a[i + 2 :] == b for i in range(len(a) - 1)):
            return 1
        row = list(range(len(b) + 1))
        for i, c in enumerate(a, 1):
            row = _next(row, i, c, b)
        return row[-1]

    return min((near(word, t) for t in terms if len(t) >= toxicity.FUZZY_LENGTH or t == word), default=2)


def _next(row, i, c, b):
    new = [i]
    for j, d in enumerate(b, 1):
        new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (c != d)))
    return new


def test_fuzzy_lexicon_equals_edit_distance():
    draw = random.Random(4)
    terms = ["".join(draw.choices("abc", k=draw.randint(3, 7))) for _ in range(30)]
    lexicon = toxicity.FuzzyLexicon(terms)
    for _ in range(3000):
        word = "".join(draw.choices("abcd", k=draw.randint(1, 8)))
        found, expected = lexicon.match(word), plain_match(word, terms)
        assert (found[1] if found else 2) == min(expected, 2), word
    assert toxicity.FuzzyLexicon(["grob*"]).match("grobian") == ("grob*", 0)


def test_toxicity_on_held_out_texts(spark):
    # Insults, quotations and misspellings made up for this test.
    insults = ["numbskull", "dunderhead", "nitwitted"]
    draw = random.Random(5)

    def text(i, kind):
        words = prose(100 + i, 40).split()
        if kind:
            word = draw.choice(insults)
            words.insert(20, word if kind == 1 else f'he said "{word}" quote')
        return " ".join(words)

    rows = [(i, text(i, i % 4 if i % 4 < 3 else 0), int(i % 4 == 1)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id % 3 != 0"), labels.where("doc_id % 3 != 0"))
    score = model.scorer()
    held = [(score(t), label) for i, t, label in rows if i % 3 == 0]
    assert sum((s >= 0.5) == bool(label) for s, label in held) >= 0.97 * len(held)
    assert score(prose(999, 30) + " dunderhaed numbskul") >= 0.5
    assert all(score(f"{prose(999, 30)} {word} {prose(998, 9)}") >= 0.5 for word in ("nubmskull", "dnuderhead", "intwitted"))
    assert score(None) == score("") < 0.5


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ b", "<p>é</p>" * 50), (2, None, "<p>é</p>" * 50), (3, "http://c", ""), (4, "http://d", None), (5, "http://e", "short"), (6, "http://f", "short"), (None, "http://g", "short"), (None, "x", "alone"), (7, "u\r\nWARC-Type: revisit", "own"), (7, "again", "own"), (8, "big", prose(8, 20_000))]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    for least, size in ((0, 1 << 20), (6, 700)):
        found = warc.read_archives(warc.write_archives(docs, least), size).collect()
        assert len(found) == len(pages)
        by_payload = {}
        for page_id, _, html in pages:
            if page_id is not None:
                by_payload[html or ""] = min(page_id, by_payload.get(html or "", page_id))
        expected = []
        for page_id, _, html in pages:
            data = (html or "").encode()
            first = by_payload.get(html or "")
            revisit = len(data) >= least and first is not None and first != page_id
            expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", first if revisit else None))
        assert sorted(map(str, expected)) == sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in found)


def test_each_record_belongs_to_one_range():
    class Source(io.BytesIO):
        def read_at(self, size, at):
            return self.getvalue()[at : at + size]

    # Payloads that hold a gzip mark themselves, made up for this test.
    records = [warc.write_record(i, "u", random.Random(i).randbytes(300) + warc.MAGIC * 5, None) for i in range(20)]
    source = Source(b"".join(records))
    for size in (1, 97, 1000, 10**6):
        found = [warc.parse_record(d)["page_id"] for at in range(0, len(source.getvalue()), size) for d in warc.records_in_range(source, at, at + size)]
        assert found == list(range(20))
