"""Spelling variants, compared with a look at all pairs of words. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from firelens.llm import spelling_variants as sv


def _near(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {word: [other for other in counts if _near(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 2 * counts[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {word: (form.get(word), root(word), counts[word], len(near[word]), counts.get(form.get(word))) for word in counts}


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(4)
    words = {"".join(rng.choices("abÿÀ", k=rng.randint(5, 9))) for _ in range(900)}
    words |= {"a" * n for n in range(5, 40)} | {"garden" + end for end in ("", "s", "er", "ers", "ed")} | {"b" * 3000, "b" * 3001}
    return {word: 3 << rng.choice([0, 0, 0, 1, 2, 3, 5, 9]) for word in sorted(words)}


@pytest.mark.parametrize("block_words", [50_000, 60])
def test_variants_equal_comparing_all_pairs(spark, counts, monkeypatch, block_words):
    monkeypatch.setattr(sv, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(sv, "SEARCHES", 100)
    rows = sv.group_variants(spark.createDataFrame([*counts.items()], "word string, n long")).collect()
    assert {row[0]: tuple(row)[1:] for row in rows} == _expected(counts)
    assert len(rows) == len(counts)


def test_word_counts_equal_a_plain_count(spark, table, odd_texts, prose):
    texts = odd_texts + [prose(i, 300) for i in range(20)] + ["ÀLPHA Élan élan naïve NAÏVE ×÷ abcde"] * 4
    expected = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "\x7f" else c for c in run)
            expected[word] += 1
    expected = {word: n for word, n in expected.items() if len(word) >= 5 and n >= 3}
    assert dict(map(tuple, sv.count_words(sv.split_words(table(texts))).collect())) == expected


def test_no_words_give_no_rows(spark, table):
    assert sv.group_variants(sv.count_words(sv.split_words(table([None, "", "one two"])))).collect() == []
