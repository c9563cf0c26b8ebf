"""Collocations, languages and the manifest against plain, slow versions of what they promise."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from lookthrough.llm import collocations, language_id, manifest
from tests.llm.conftest import prose

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(docs, min_count, top):
    counts, sizes = Counter(), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = {}
    for key, a in counts.items():
        lang, *words = key
        if len(words) > 1 and a >= min_count:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
                cuts.append((1000 * a * sizes[lang] // (left * right), k, left, right))
            found[key] = (a, *min(cuts))
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(1, len(long)))
    rows = []
    for key, (a, score, _, left, right) in found.items():
        if not any(k[0] == key[0] and len(k) > len(key) and found[k][0] >= a and inside(key[1:], k) for k in found):
            rows.append((key[0], -score, -a, " ".join(key[1:]).encode(), left, right, sizes[key[0]]))
    ranked, last = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(rows):
        last[lang] += 1
        if last[lang] <= top:
            ranked.append((lang, last[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


@pytest.fixture(scope="module")
def chatter():
    """Made-up texts of few words, so that phrases repeat, and odd rows."""
    draw, words = random.Random(5), ["The", "new", "york", "é\x1cü", " x", "a-b", "日本", "river"]
    text = lambda n: "".join(draw.choices(words, range(8, 0, -1))[0] + draw.choice([" ", " ", " ", "\t ", ", ", ".\n", " new york "]) for _ in range(n))
    rows = [(i, text(draw.randint(0, 60)), draw.choice(["en", "en", "de", None]), "s", 1) for i in range(150)]
    return rows + [rows[7]] * 40 + [(900, None, "en", "s", None), (901, "", "fr", "s", 0), (902, " .,\n", "fr", "s", 4), (None, text(4000), "en", None, None)]


@pytest.mark.parametrize("slice_words, part_phrases, filter_bits", [(1 << 20, 1 << 20, 20), (50, 200, 20), (300, 1000, 12)])
def test_collocations(spark, chatter, monkeypatch, slice_words, part_phrases, filter_bits):
    for name, value in (("SLICE_WORDS", slice_words), ("PART_PHRASES", part_phrases), ("FILTER_BITS", filter_bits)):
        monkeypatch.setattr(collocations, name, value)
    docs = spark.createDataFrame(chatter, DOCUMENT).withColumn("phrase", collocations.F.lit("clash")).repartition(3)
    for min_count, top in ((5, 10**6), (12, 7)):
        expected = plain_collocations(chatter, min_count, top)
        assert len(expected) > 7
        assert sorted(map(tuple, collocations.collocations(docs, min_count, top).collect())) == expected


def test_no_documents_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_merged_summaries_keep_every_frequent_item():
    draw = np.random.default_rng(2)
    stream = np.minimum(draw.zipf(1.2, 60_000), 5000).astype(np.uint32)
    true, threshold = np.bincount(stream), 300
    items, counts, off = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    for part in np.split(stream, 30):
        own, times = np.unique(part, return_counts=True)
        items, counts, less = collocations.merge_summaries(np.r_[items, own], np.r_[counts, times], len(stream) // threshold + 1)
        off += less
    assert 0 < off < threshold and len(items) <= len(stream) // threshold + 1
    assert set(np.flatnonzero(true >= threshold)) <= set(items[counts + off >= threshold])
    assert all(c <= true[i] <= c + off for i, c in zip(items, counts))


def test_slopes_of_the_network():
    """Backpropagation against small changes of single weights."""
    network = language_id.ByteNetwork(["a", "b", "c"])
    network.weights = [w.astype(float) for w in network.weights]
    rows, labels = np.random.default_rng(1).integers(60, 130, (5, language_id.WINDOW)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    counted = language_id.LETTER[rows.T]

    def loss():
        return -(np.log(network.probabilities(rows)[:, np.arange(5), labels]) * counted).sum() / counted.sum()

    for weights, slopes in zip(network.weights, network.gradients(rows, labels)):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        weights[at] += 1e-4
        above = loss()
        weights[at] -= 2e-4
        assert slopes[at] == pytest.approx((above - loss()) / 2e-4, rel=1e-4)
        weights[at] += 1e-4


def test_languages_of_unseen_texts(spark):
    """Two made-up languages that share most letters but not their order."""
    draw = random.Random(4)
    spoken = {"xa": ["tha", "ing", "ero", "wis"], "xb": ["aht", "gni", "ore", "siw"]}
    text = lambda lang, n: " ".join("".join(draw.choices(spoken[lang], k=draw.randint(1, 3))) for _ in range(n))
    rows = [(i, text(lang, 40), lang, None, None) for i, lang in enumerate(["xa", "xb"] * 150)] + [(None, text("xa", 9), None, None, None), (7, None, "xa", None, None), (8, "", "xb", None, None)]
    network = language_id.train(spark.createDataFrame(rows, DOCUMENT))
    unseen = [(i, text(lang, n), lang) for i, (lang, n) in enumerate([("xa", 12), ("xb", 12), ("xa", 60_000), ("xb", 300)] * 10)]
    odd = [(100, None, "und"), (101, "", "und"), (102, "12 ½ ...", "und"), (103, "\n" * 500, "und")]
    found = spark.createDataFrame(unseen + odd, "doc_id long, text string, lang string").select("doc_id", "lang", language_id.language(collocations.F.col("text"), network).alias("found")).collect()
    assert sum(r.found.lang == r.lang for r in found) >= 43
    assert all(0 <= r.found.score <= 1 for r in found)
    assert all(r.found.lang == "und" and r.found.score == 0 for r in found if r.doc_id >= 100)


def test_nothing_to_learn_a_language_from(spark):
    docs = spark.createDataFrame([(1, "words", None, None, None), (2, None, "en", None, None)], DOCUMENT)
    assert language_id.train(docs) is None
    assert {tuple(r.found)[:2] for r in docs.select(language_id.language(docs.text, None).alias("found")).collect()} == {("und", 0.0)}


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes, place, value=None):
    """Root above nodes, the siblings met from a place on, and the root with another value there."""
    siblings, folded = [], value or nodes[place]
    while len(nodes) > 1:
        low = place - place % 16
        run = nodes[low : low + 16]
        siblings += run[: place - low] + run[place - low + 1 :]
        folded = digest([*run[: place - low], folded, *run[place - low + 1 :]])
        nodes, place = [digest(nodes[i : i + 16]) for i in range(0, len(nodes), 16)], place // 16
    return nodes[0], siblings, folded


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 17, "é": 256, "z": 257, "Z": 1}, {"large": 4096 + 40, "exact": 4096, "small": 2} | {f"s{i}": 1 for i in range(20)}])
def test_manifest(spark, sizes):
    """Leaves are made-up digests; every third one is changed."""
    rows = [(i, source, digest([str(source), str(i)]), digest(["new", str(i)]) if i % 3 == 0 else None) for source, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    found = {(r.doc_id, r.leaf): r for r in manifest.manifest(spark.createDataFrame(rows, "doc_id long, source string, leaf string, changed string").repartition(5)).collect()}
    assert len(found) == len(rows)
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [digest([str(s), str(i)]) for i in range(n)] for s, n in sizes.items()}
    subroots = [climb(leaves[s], 0)[0] for s in names]
    for doc_id, source, leaf, changed in rows if len(rows) < 1000 else rows[:300]:
        subroot, siblings, folded = climb(leaves[source], doc_id, changed)
        root, more, folded = climb(subroots, names.index(source), folded)
        row = found[doc_id, leaf]
        assert (row.subroot, row.root, row.proof_sha256, row.folded_root, row.verified) == (subroot, root, digest(siblings + more), folded, folded == root)
        assert row.verified == (changed is None)


def test_manifest_of_odd_rows(spark):
    assert manifest.manifest(spark.createDataFrame([], "doc_id long, source string, leaf string, changed string")).count() == 0
    leaf = digest(["same"])
    rows = manifest.manifest(spark.createDataFrame([(None, None, leaf, None)] * 3 + [(None, None, digest(["x"]), None)], "doc_id long, source string, leaf string, changed string")).collect()
    assert len(rows) == 4 and {r.root for r in rows} == {digest(sorted([leaf] * 3 + [digest(["x"])]))} and all(r.verified for r in rows)


def test_leaf_digest_of_nulls_and_long_texts(spark):
    text = prose(3, 50_000)
    docs = spark.createDataFrame([(None, None), (12, text)], "doc_id long, text string")
    found = {r[0] for r in docs.select(manifest.leaf_digest(docs.doc_id, docs.text)).collect()}
    assert found == {digest(["--"]), digest(["2:12", f"{len(text.encode())}:", text])}
