import os
import random

import pytest

#: Letters and marks that the made-up texts of these tests are drawn from.
SYLLABLES = ["the", "ing", "ra", "éo", "st", "ü", "qu", "日", "er", "on"]


def prose(seed: int, words: int) -> str:
    """Made-up text of random words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) + draw.choice(["", "", "", ",", ".\n"]) for _ in range(words))


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents made up for these tests: copies, near copies, shared passages, and odd rows."""
    base, passage = prose(0, 400), prose(1, 60)
    texts = [base, base, base.replace("the", "The", 1), base + " end", prose(2, 30) + " " + passage + " " + prose(3, 30), passage + "\n" + prose(4, 90)]
    texts += ["", None, " ", "\n\n \t", "one", "two words", "a\x1c b\x85c  d\xa0e", "x" * 300, "ab" * 400, "Same line here\n" * 30, prose(5, 6000), "tail" + passage + passage]
    texts += [prose(10 + i, 20 + 7 * i) for i in range(12)]
    rows = [(i, t, "kept", "clash") for i, t in enumerate(texts)]
    rows += [(None, prose(6, 70), None, None), (None, None, None, None), (3, base + " end", "kept", "clash"), (5, "another text under a used number", "kept", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, found string").repartition(3).cache()


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
