"""Token ids of texts, by a byte-level BPE file of the ``tokenizers`` library.

Such tokenizers never join characters across a space that stands between two
other characters, so a text is a sequence of words that are encoded one by
one.  Words repeat: Arrow finds the distinct words of many texts at once, and
each worker remembers the ids of those it met lately.  A word of letters goes
straight to the library's BPE model, and only the rest takes the library's
slower way through its patterns.  A text with one of the tokenizer's added
tokens is encoded by the library as a whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space between two characters that are not white space.
BREAK = re.compile(r"(?<=\S) (?=\S)")
#: Latin letters, then punctuation other than an apostrophe: two units of the tokenizer's pattern, or one.
SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]*)([!-&(-/:-@\[-`{-~]*)")
#: Words remembered before the older half of them is forgotten.
REMEMBERED = 150_000
#: Bytes of texts whose words are looked up together, and ids that are put in order at a time.
TEXT_BYTES, PLACED = 8 << 20, 1 << 20

token_id = attrgetter("id")


def pack(ids) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


def uncached_model(tokenizer):
    """The tokenizer's BPE model without its own cache, which ``Words`` replaces."""
    from tokenizers import models

    model = json.loads(tokenizer.to_str())["model"]
    pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    return models.BPE(model["vocab"], pairs, cache_capacity=0)


class Words(dict):
    """Ids of words as they stand after a space, or after the line break they begin with; encodes what it doesn't hold.

    A word that belongs together with the white space around it has none.
    """

    letters = byte_letters()

    def __init__(self, tokenizer):
        self.tokenizer, self.tokenize = tokenizer, uncached_model(tokenizer).tokenize
        self.space, self.line_break = self.letters[32], self.unit(self.letters[10])
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def unit(self, spelled: str) -> bytes:
        """Ids of characters that the pattern keeps together, spelled byte by byte."""
        found = self.tokenize(spelled)
        return struct.pack(f"<{len(found)}I", *map(token_id, found))

    def __missing__(self, word: str) -> bytes | None:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encoded(word)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encoded(self, word: str) -> bytes | None:
        if word.isascii() and word.isalpha():
            return self.unit(self.space + word)
        before, space, plain = b"", self.space, word
        if word[:1] == "\n":
            before, space, plain = self.line_break, "", word[1:]
        simple = SIMPLE.fullmatch(plain)
        if not plain or not simple and (plain[0].isspace() or plain[-1].isspace()):
            return None
        if not simple:
            return before + pack(self.tokenizer.encode(" " * len(space) + plain, add_special_tokens=False).ids)
        letters, marks = simple.groups()
        if not letters:
            return before + self.unit(space + marks)
        if marks and marks not in self.marks:
            if len(self.marks) >= REMEMBERED:
                self.marks.clear()
            self.marks[marks] = self.unit(marks)
        if marks and space:
            return self[letters] + self.marks[marks]
        spelled = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.letters)
        return before + self.unit(space + spelled) + (self.marks[marks] if marks else b"")


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = Words(self.tokenizer)

    def whole(self, text: str) -> bytes:
        return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def spaced(self, text: str) -> bytes:
        """Ids of a text in which more than single spaces separate words."""
        first, *rest = BREAK.split(text)
        return self.whole(first) + b"".join([self.whole(" " + w) if "\n" in w or w[-1].isspace() else self.words[w] for w in rest])

    def together(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each of some texts, none of them null; their distinct words are looked up once."""
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        found = lists.flatten().dictionary_encode()
        known = [self.words[w] for w in found.dictionary.to_pylist()]
        word, ends = found.indices.to_numpy(), lists.offsets.to_numpy()
        lengths = np.array([-1 if k is None else len(k) // 4 for k in known], np.int64)
        ids = np.frombuffer(b"".join([k or b"" for k in known]), "<u4")
        starts = np.cumsum(np.maximum(lengths, 0)) - np.maximum(lengths, 0)
        has_added = np.zeros(len(texts), bool)
        for content in self.added:
            has_added |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        sizes = lengths[word]
        sizes[ends[:-1]] = 0
        odd = np.minimum.reduceat(sizes, ends[:-1]) < 0
        before = np.r_[0, np.cumsum(sizes)][ends]
        at = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(before, before[at] + PLACED, "right")) - 1)
            own, own_sizes = word[ends[at] : ends[stop]], np.maximum(sizes[ends[at] : ends[stop]], 0)
            reached = np.cumsum(own_sizes)
            placed = ids[np.repeat(starts[own] - reached + own_sizes, own_sizes) + np.arange(reached[-1])]
            bounds = np.r_[0, reached][ends[at : stop + 1] - ends[at]]
            for i in range(at, stop):
                if has_added[i]:
                    yield self.whole(texts[i].as_py())
                    continue
                first = found.dictionary[int(word[ends[i]])].as_py()
                if odd[i] or not first or first[-1].isspace():
                    text = texts[i].as_py()
                    yield self.spaced(text) if text else b""
                else:
                    yield self.whole(first) + placed[bounds[i - at] : bounds[i - at + 1]].tobytes()
            at = stop

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text of an Arrow column; none for null and empty ones."""
        texts = texts.fill_null("")
        reached = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            before = reached[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(reached, before + TEXT_BYTES, "right")))
            yield from self.together(texts.slice(at, stop - at))
            at = stop


_built: dict[str, WordTokenizer] = {}


def worker_tokenizer(definition: str) -> WordTokenizer:
    """The worker process's tokenizer for a definition, kept between tasks."""
    if definition not in _built:
        _built.clear()
        _built[definition] = WordTokenizer(definition)
    return _built[definition]


def read_definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()
