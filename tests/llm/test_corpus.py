"""Near duplicates, benchmark leaks, text scores and the pipeline on small made-up corpora."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firelens.llm import decontamination, ngram_join, suffix_tree_lm
from firelens.llm.texts import text_bytes
from firelens.operators import components


def _words(text: str | None) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def _shingles(text: str | None) -> frozenset:
    words = _words(text)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.fixture(scope="module")
def copies(prose):
    """Groups of near copies with ever more changed words, exact copies, chains, short and odd texts."""
    rng, texts = random.Random(9), []
    for group in range(12):
        words = prose(group, 120).split()
        texts.append(" ".join(words))
        for _ in range(12):  # each copy changes the last one a little, so the ends of a chain are far apart
            words = list(words)
            words[rng.randrange(len(words))] = f"new{rng.random()}"
            texts.append(" ".join(words))
    shared = prose(77, 60)
    texts += [f"{shared} {prose(1000 + i, n)}" for i, n in enumerate([5, 10, 15, 20, 25, 40] * 4)]
    texts += [None, "", " ", "one two", "One  TWO", "one two three", "a b c d e", "A B c d e", texts[0], texts[0].upper()]
    rng.shuffle(texts)
    return texts


def test_near_duplicates_equal_comparing_all_pairs(spark, table, copies):
    sets, root = [*map(_shingles, copies)], [*range(len(copies))]

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        if a and b and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    rows = ngram_join.near_duplicates(table(copies).repartition(5)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, len(s), find(i)) for i, s in enumerate(sets)]


def test_texts_that_only_share_a_passage_are_not_compared_in_pairs(spark, table, prose, tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_join, "run_folder", lambda *_: str(tmp_path / "join"))
    shared = prose(55, 104)
    texts = [f"{shared} {prose(7000 + i, 25)}" for i in range(60)] + [f"{shared} {prose(7000, 24)} end"]
    rows = ngram_join.near_duplicates(table(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % 60 for i in range(61)}
    assert spark.read.parquet(str(tmp_path / "join" / "apart")).count() < 60  # of 1,770 pairs


def test_counts_of_few_filled_slots_are_packed_small():
    counts = np.zeros(4096, np.uint16)
    assert not ngram_join.unpack_counts(ngram_join.pack_counts(counts), 4096).any()
    counts[[0, 7, 4095]] = 1, 300, ngram_join.MOST
    packed = ngram_join.pack_counts(counts)
    assert len(packed) < counts.nbytes / 15 and (ngram_join.unpack_counts(packed, 4096) == counts).all()


def test_sorted_numbers_are_packed_so_that_they_compress():
    numbers = np.sort(np.random.default_rng(3).integers(0, 1 << 32, 3000, dtype=np.uint32))
    packed = ngram_join.pack_sorted(numbers)
    assert (ngram_join.unpack_sorted(packed) == numbers).all() and not len(ngram_join.unpack_sorted(ngram_join.pack_sorted(numbers[:0])))
    assert len(pa.compress(packed, "lz4", asbytes=True)) < 0.8 * len(pa.compress(numbers.tobytes(), "lz4", asbytes=True))


def test_sketch_adds_up_the_counts_of_all_tasks(spark):
    rows = spark.range(0, 6000, 1, 3).selectExpr("xxhash64(id % 2000) as hash")
    sketch = ngram_join.count_in_sketch(rows, lambda b: b.column(0).to_numpy().view(np.uint64), lambda counts: counts.astype(np.uint8))
    assert sketch.sum() == 6000 and sketch[ngram_join._slots(rows.toPandas()["hash"].to_numpy().view(np.uint64))].min() == 3


def test_places_found_twice_are_told_from_others(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "MOST_PLACES", 300)  # so that each task passes places on several times
    numbers = np.random.default_rng(6).integers(-(1 << 63), 1 << 63, 4000)
    rows = spark.createDataFrame([(int(n),) for n in [*numbers, *numbers[:500]]], "place long").repartition(3)
    marked = ngram_join.found_twice(rows, lambda batch: batch.column(0).to_numpy().view(np.uint64))(numbers)
    assert marked[:500].all() and marked[500:].sum() < 10


def test_two_long_texts_without_a_link_are_told_apart_by_their_parity_bits(spark):
    rng = np.random.default_rng(8)
    shared, own = rng.integers(0, 1 << 63, 400, dtype=np.uint64), rng.integers(0, 1 << 63, (2, 1000), dtype=np.uint64)
    sets = [np.concatenate([shared, rest]) for rest in own]
    rows = [(i, len(s), *map(int, ngram_join.parity_bits(s))) for i, s in enumerate(sets)]
    traits = ngram_join.group_traits(spark.createDataFrame(rows, ["set", "n_shingles", *ngram_join.PARITIES]), "set")
    pairs = traits.alias("x").join(traits.alias("y"), ngram_join.could_link("x.traits", "y.traits"))
    assert {(a, b) for a, _, b, _ in pairs.collect()} == {(0, 0), (1, 1)}


def test_prefix_tree_finds_all_links():
    rng = np.random.default_rng(4)
    base = rng.choice(10_000, 60, replace=False).astype(np.uint64)
    sets = [base[np.sort(rng.choice(60, rng.integers(30, 61), replace=False))] for _ in range(80)]
    tree = ngram_join.PrefixTree([*range(80)], sets)
    for own in sets:
        links = {i for i, s in enumerate(sets) if 4 * len(np.intersect1d(own, s)) >= 3 * len(np.union1d(own, s))}
        assert set(tree.links(own)) == links


def test_components_of_chains_and_stars(spark, tmp_path):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 3), (60, 59), (60, 59)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), str(tmp_path))
    roots = {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(20, 61)]}
    assert sorted(map(tuple, found.collect())) == sorted(roots.items())


def test_benchmark_passages_are_found_in_other_words(spark, table, prose):
    items = [prose(2000 + i, 15 + 2 * i) for i in range(20)] + [None, "", "tiny made up item"]
    benchmark = spark.createDataFrame([(i, text, "x") for i, text in enumerate(items)], "item_id long, text string, doc_id string")
    rng, texts = random.Random(6), []
    for item in items[:20]:
        words = [f"other{rng.random()}" if rng.random() < 0.15 else w for w in item.split()]
        texts.append(f"{prose(rng.randrange(9**9), 70)} {item.upper()}! {prose(rng.randrange(9**9), 70)}")
        texts.append(f"{prose(rng.randrange(9**9), 30)} {' '.join(words)} {prose(rng.randrange(9**9), 90)}")
    clean = [prose(5000 + i, 150) for i in range(40)] + [None, "", "made up tiny item", "a tiny made up item"]
    rows = decontamination.find_leaks(table(texts + clean), benchmark).collect()
    found = {(r["doc_id"], r["item_id"]) for r in rows}
    assert found == {(i, i // 2) for i in range(40)} | {(83, 22)}
    assert decontamination.find_leaks(table(texts), benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(table([]), benchmark).count() == 0


def test_benchmark_items_may_share_an_id_or_have_none(spark, table, prose):
    items = [(None, prose(3000, 30)), (7, prose(3001, 30)), (7, prose(3002, 30)), (8, prose(3002, 30)), (None, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"{prose(3100 + i, 60)} {text} {prose(3200 + i, 60)}" for i, (_, text) in enumerate(items[:3])] + [prose(3300, 100)]
    found = [(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(table(texts), benchmark).collect()]
    assert sorted(found, key=str) == sorted([(0, None), (1, 7), (2, 7), (2, 8)], key=str)


def test_a_large_benchmark_is_found_as_well_as_a_small_one(spark, table):
    passages = [[f"w{i}x{j}" for j in range(64)] for i in range(480)]  # more than an exact decomposition has directions
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(passages)], "item_id long, text string")
    texts, others = [], [" ".join(reversed(words)) for words in passages + passages[60:]]  # every word is in two texts
    for i, words in enumerate(passages[:60]):
        changed = {*random.Random(i).sample(range(64), 25)}
        texts.append(" ".join(f"other{i}x{j}" if j in changed else word for j, word in enumerate(words)))
        others.append(" ".join(words[j] for j in sorted(changed, reverse=True)))
    texts += others
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(table(texts), benchmark).collect()}
    assert found <= {(i, i) for i in range(60)}
    assert len(found) >= 54


def test_decomposition_keeps_the_main_directions(spark):
    rng = np.random.default_rng(8)
    matrix = (rng.normal(size=(40, 6)) * 10.0 ** -np.arange(6)) @ rng.normal(size=(6, 30))
    entries = [(i, j, float(v)) for (i, j), v in np.ndenumerate(matrix)]
    terms, vectors = decontamination.decompose(spark.createDataFrame(entries, "row long, term long, weight double"), rank=3)
    best = np.linalg.svd(matrix, full_matrices=False)[2][:3].T
    assert terms.tolist() == [*range(30)] and np.allclose(np.abs(vectors.T @ best), np.eye(3), atol=1e-4)


def test_common_words():
    assert decontamination.common_words([1, 2, 3, 4], [9, 1, 3, 9, 4, 2]) == 3
    assert decontamination.common_words([1, 1, 2], [1, 2, 1, 2]) == 3
    assert decontamination.common_words([1, 2], []) == 0


def test_text_scores(spark, table, prose):
    train = [prose(i, 80) for i in range(40)] + [None, "", "The the THE"]
    texts = [prose(900, 80), None, "", "the unseen word", "\n the \t", train[0]]
    rows = suffix_tree_lm.score_documents(table(texts), table(train)).orderBy("doc_id").collect()
    counts = collections.Counter(w for t in train for w in [*_words(t), ""])
    total = sum(counts.values())
    for row, text in zip(rows, texts, strict=True):
        tokens = [*_words(text), ""]
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(w in counts for w in tokens))
        assert row["train_tokens"] == total
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
        assert row["score"] < 0
    scrambled = " ".join("".join(random.Random(i).sample(w, len(w))) for i, w in enumerate(texts[0].split()))
    other = suffix_tree_lm.score_documents(table([scrambled]), table(train)).first()
    assert rows[0]["score"] > other["score"]  # text like the training text is likelier than its shuffled letters


def test_rows_that_share_an_id_have_their_own_scores(spark, table, prose):
    texts = [prose(901, 7), prose(901, 7), "one rare word", None]
    docs = table(texts).withColumn("doc_id", F.lit(5)).unionAll(table(texts[:1]).withColumn("doc_id", F.lit(None)))
    alone = {r["n_tokens"]: r for r in suffix_tree_lm.score_documents(table(texts), table(texts)).collect()}
    rows = suffix_tree_lm.score_documents(docs, table(texts)).collect()
    assert len(rows) == 5
    for row in rows:
        assert row["n_known"] == alone[row["n_tokens"]]["n_known"] == row["n_tokens"]
        assert math.isclose(row["base_score"], alone[row["n_tokens"]]["base_score"])


def test_next_bytes_add_up_to_one_and_contexts_stay_within_texts(spark, table, prose):
    (tree,) = suffix_tree_lm.learn_tree(table([prose(i, 50) for i in range(20)]))

    def stream(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw, offsets = text_bytes(pa.array(texts))
        return suffix_tree_lm.byte_stream(raw, suffix_tree_lm.find_words(raw, offsets))

    texts = [prose(70, 40), "", "stone", prose(71, 3000), "né 中 unseen"]
    contexts = np.unique(suffix_tree_lm._runs(*stream(texts)) >> 8)
    shares = 10.0 ** tree.log_shares((contexts[:, None] << 8 | np.arange(256)).ravel())
    assert np.allclose(shares.reshape(-1, 256).sum(axis=1), 1, atol=1e-5)
    assert np.allclose(tree.score(*stream(texts)), [tree.score(*stream([t]))[0] for t in texts])


def test_contexts_stay_however_large_the_rest_of_the_corpus_is(spark, table, prose):
    rare = "zqxjkv zqxjkw"
    many = table([rare] * 20 + [prose(i, 20_000) for i in range(30)])  # the rare text's contexts have less than 1e-5 of all places
    score = suffix_tree_lm.score_documents(table([rare]), many).first()["score"]
    assert score > -8  # of 14 bytes; without their contexts most cost several digits


def test_scores_do_not_depend_on_the_blocks_of_the_tree(spark, table, prose, monkeypatch):
    train, texts = table([prose(i, 80) for i in range(30)]), table([prose(900, 80), None, "", "the unseen word"])
    texts = texts.unionAll(texts.limit(1))  # a repeated row
    whole = sorted(r["score"] for r in suffix_tree_lm.score_documents(texts, train).collect())
    monkeypatch.setattr(suffix_tree_lm, "BLOCK_ROWS", 300)
    assert 2 < len([*suffix_tree_lm.learn_tree(train)]) < 20
    assert np.allclose(whole, sorted(r["score"] for r in suffix_tree_lm.score_documents(texts, train).collect()))


def test_pipeline_stages_tell_rows_with_one_id_apart(spark, table, prose, sf001):
    import corpus_pipeline

    same = prose(60, 80)
    texts = [(None, same), (3, same + " end"), (3, prose(61, 80)), (4, prose(61, 80)), (None, prose(62, 80)), (None, None), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, sf001)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([texts[1], texts[2], texts[4], texts[5]], key=str)
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001).count() == len(texts)


def test_pipeline_stages_keep_clean_documents(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    first, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline._stored(stage(spark, kept, sf001), "stage")
        assert kept.columns == first, name
    assert 0.7 * docs.count() < kept.count() < docs.count()
    ids = corpus_pipeline.STAGES[-1][1](spark, kept, sf001)
    same = ids.withColumnRenamed("text", "back").join(kept, "doc_id").where("back = text")
    assert same.count() == kept.count()
