"""Repeated passages, compared with a look at every window in turn. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from firelens.llm import passage_dedup


def _kept(texts: list[str | None]) -> list[tuple[int, str]]:
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lost = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                lost.update(range(i, i + 20))
            seen.add(window)
        out.append((len(words), " ".join(w for i, w in enumerate(words) if i not in lost)))
    return out


@pytest.fixture(scope="module")
def repeats(prose, odd_texts):
    rng = random.Random(3)
    passages = [prose(i, rng.choice([19, 20, 21, 30, 45, 200])) for i in range(12)]
    texts = [" ".join(rng.choice([prose(rng.random(), rng.randint(1, 40)), rng.choice(passages)]) for _ in range(rng.randint(1, 6))) for _ in range(150)]
    texts += [prose(1, 60), prose(1, 60), prose(1, 60).upper(), "a " * 50, "b a " * 40, "a b " * 40, "x y z " * 9 + "\n\t" + "x y z " * 9]
    return texts + odd_texts[:60]


@pytest.mark.parametrize("seed_stretches", [2_000, 3])
def test_removed_passages_equal_a_look_at_every_window(spark, table, repeats, monkeypatch, seed_stretches):
    monkeypatch.setattr(passage_dedup, "SEED_STRETCHES", seed_stretches)
    monkeypatch.setattr(passage_dedup, "SHARD_STRETCHES", 50)
    rows = passage_dedup.remove_repeats(table(repeats).repartition(5)).orderBy("doc_id").collect()
    assert [(r.n_words, r.kept) for r in rows] == _kept(repeats)
    assert [r.n_removed for r in rows] == [r.n_words - len(re.findall(r"[^ ]+", r.kept)) for r in rows]


def test_null_and_repeated_ids_and_empty_tables(spark, prose):
    text = prose(5, 40)
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, "new " + text), (2, None)], "doc_id long, text string")
    rows = passage_dedup.remove_repeats(docs).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.kept) for r in rows) == [(False, 0, text), (True, 1, ""), (True, 1, ""), (True, 2, ""), (True, 2, "new")]
    assert passage_dedup.remove_repeats(docs.limit(0)).collect() == []
