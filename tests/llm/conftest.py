"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, row string, items int"


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def prose(seed: int, words: int) -> str:
    """Invented sentences of about ten words."""
    chance = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(chance.choice(["ka", "lo", "mi", "ter", "sun", "ber", "ou", "é"]) for _ in range(chance.randint(1, 4)))
        out.append(word + ("." if i % 10 == 9 else ""))
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_texts():
    long = prose(1, 6000)
    return [
        (1, prose(2, 120)), (2, prose(2, 120)), (3, None), (4, ""), (5, " \n\t "), (6, long), (7, long + " tail."), (None, prose(3, 80)), (None, None),
        (8, "a b c"), (9, "a b c a b c a b c\na b c\n\na b c"), (10, "<|endoftext|> x\x1cy z  \n\n w_, 12,5 it'ś"), (11, prose(4, 90)), (11, prose(4, 90)),
        (12, "$$$ ### | a | b | c\n" * 30), (13, "É É é ß\r\nX"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Documents with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "en", "s", 0, "mine", "r", 5) for i, t in odd_texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
