"""Small documents for the text corpus tests. All texts are made up."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

WORDS = "river stone garden light market winter paper silver story window forest bridge music summer letter island".split()


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, runs of white space, marks, many scripts and one long text."""
    rng = random.Random(5)
    alphabet = "abcde  \n\t'sS12 éßñ中文字ะ้🙂\x1c\x85  .,!?<|>"
    return [
        None,
        "",
        " ",
        "\n\n",
        "a",
        "A  b\n c \n\n d ",
        "<|endoftext|> it's 123 é́",
        "x" * 3000,
        " ".join(rng.choices(WORDS, k=20_000)),
        *("".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(300)),
    ]


@pytest.fixture(scope="session")
def prose():
    """A function that gives ``n`` repeatable words for a seed."""

    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + rng.choice(WORDS)[:3] for _ in range(n))

    return make


@pytest.fixture(scope="session")
def table(spark):
    """A function that makes a table of documents, with a column that some operators use inside."""

    def make(texts, langs=None, first: int = 0):
        langs = langs or [None] * len(texts)
        rows = [(first + i, text, lang, "made up", len(text or ""), "extra") for i, (text, lang) in enumerate(zip(texts, langs))]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, ids string")

    return make
