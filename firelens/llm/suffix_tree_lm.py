"""Scores texts with a probabilistic suffix tree over their bytes.

The tree holds contexts of up to six bytes. A longer context stays only if it occurs often enough to tell and what
follows it differs enough from what follows its shorter form: the gain in likelihood must outweigh the cost of
describing it. So the tree grows with the corpus. The next byte's distribution in a context is smoothed with that of
the next shorter one, down to all 256 bytes.

Contexts with the same last two bytes form a subtree, which one Spark task tests and smooths. Subtrees are put together
to blocks, and texts are scored in one pass for each block, so neither the driver nor a task ever holds the whole tree.

A text is read as its words with A-Z in lower case, one space between two words and a line feed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm.texts import LOWER, Words, column, count_keys, find_words, hash_words, id_share, map_batches, store, text_bytes
from firelens.session import run_folder, table_path

#: Bytes in the longest context.
DEPTH = 6
#: Times that a context of two bytes or more must occur.
LEAST_COUNT = 8
#: Rows of the tree that are sent to every task for one pass over the texts. A larger subtree has a pass of its own.
BLOCK_ROWS = 4_000_000
#: Share of all tokens from which a word's count is sent to every task; there are at most 1 / share such words.
FREQUENT_SHARE = 2e-6

_SPACE, _END = 32, 10
_INNER = 8 * (DEPTH - 2)  # bits of a context without its last two bytes


def byte_stream(raw: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one row of bytes, and where each begins (one place more than texts).

    Each text begins with ``DEPTH`` line feeds, so no context reaches into the text before it.
    """
    lengths, count = words.ends - words.starts, np.diff(words.first)
    before = np.concatenate([[0], np.cumsum(lengths + 1)])
    starts = np.concatenate([[0], np.cumsum(DEPTH + np.diff(before[words.first]) + (count == 0))])
    stream = np.full(starts[-1], _END, np.uint8)
    places = before[:-1] + np.repeat(starts[:-1] + DEPTH - before[words.first[:-1]], count)
    inside = np.repeat(places - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    stream[inside] = raw[np.repeat(words.starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
    stream[places + lengths] = _SPACE
    stream[starts[1:] - 1] = _END
    return stream, starts


def _text_places(starts: np.ndarray) -> np.ndarray:
    """Which bytes of a stream belong to texts, not to the line feeds before them."""
    inside = np.ones(starts[-1], bool)
    inside[(starts[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return inside


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, Words]:
    raw, offsets = text_bytes(column(batch, "text"))
    return LOWER[raw], find_words(raw, offsets)


def _word_keys(batch: pa.RecordBatch) -> np.ndarray:
    return hash_words(*_read(batch))


def _runs(stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Every byte of the texts with the ``DEPTH`` bytes before it, as one number.

    The byte itself is the lowest, the one just before it the highest, so contexts with the same end stand together.
    """
    runs = stream[DEPTH:].astype(np.int64)
    for back in range(1, DEPTH + 1):
        runs |= stream[DEPTH - back : len(stream) - back].astype(np.int64) << 8 * (DEPTH + 1 - back)
    return runs[_text_places(starts)[DEPTH:]]


def _byte_runs(batch: pa.RecordBatch) -> np.ndarray:
    return _runs(*byte_stream(*_read(batch))).view(np.uint64)


class SuffixTree(NamedTuple):
    """The subtrees for some pairs of last bytes, and what follows every single byte.

    A row of a subtree holds from its key up to the next one. Keys are made of the pair, a slot and the bytes before the
    pair. Slot 0 has the log10 weight that the longest known context leaves to the single byte's distribution. Slot
    1 + b has the log10 probability of byte b in the longest context that it was seen in, less that context's weight.
    """

    single: np.ndarray
    pairs: tuple[int, int]  # the first pair, and the one after the last
    keys: np.ndarray
    values: np.ndarray

    def log_shares(self, runs: np.ndarray) -> np.ndarray:
        """The log10 probability of each run's last byte after the bytes before it."""
        pair, byte, inner = runs >> 8 * (DEPTH - 1), runs & 255, runs >> 8 & (1 << _INNER) - 1

        def look_up(slot: np.ndarray | int, default: np.ndarray | int) -> np.ndarray | int:
            if not len(self.keys):
                return default
            key = (pair << 9 | slot) << _INNER | inner
            at = np.maximum(np.searchsorted(self.keys, key, "right") - 1, 0)
            return np.where(self.keys[at] >> _INNER == key >> _INNER, self.values[at], default)

        return look_up(byte + 1, self.single[pair >> 8, byte]) + look_up(0, 0)

    def score(self, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each text of a stream, the log10 probability of all its bytes that follow one of the pairs."""
        runs = _runs(stream, starts)
        pair = runs >> 8 * (DEPTH - 1)
        mine = (pair >= self.pairs[0]) & (pair < self.pairs[1])
        distinct, codes = np.unique(runs[mine], return_inverse=True)
        each = np.zeros(len(runs))
        each[mine] = self.log_shares(distinct)[codes]
        return np.add.reduceat(each, starts[:-1] - DEPTH * np.arange(len(starts) - 1))


class _Level(NamedTuple):
    """Contexts of one length in a subtree, and the bytes that follow them."""

    contexts: np.ndarray
    weights: np.ndarray  # log10 of what is left to the single byte's distribution
    kept: np.ndarray
    entries: np.ndarray  # context and next byte as one number
    owners: np.ndarray  # index of each entry's context
    shares: np.ndarray


def build_subtree(runs: np.ndarray, n: np.ndarray, single: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Test and smooth the contexts that end in one pair of bytes: keys and values as ``SuffixTree`` has them.

    ``n`` says how often each run occurs, ``single`` what share each byte has after the last byte alone.
    """
    pair, byte, inner = int(runs[0]) >> 8 * (DEPTH - 1), runs & 255, runs >> 8 & (1 << _INNER) - 1
    levels: list[_Level] = []
    for length in range(DEPTH - 1):  # bytes before the pair
        entries, codes = np.unique(inner >> _INNER - 8 * length << 8 | byte, return_inverse=True)
        counts = np.bincount(codes, n)
        contexts, owners = np.unique(entries >> 8, return_inverse=True)
        often = np.bincount(owners, counts) >= LEAST_COUNT
        entries, counts = entries[often[owners]], counts[often[owners]]
        if not len(entries):
            break
        contexts, owners = np.unique(entries >> 8, return_inverse=True)
        size, kinds = np.bincount(owners, counts), np.bincount(owners)
        weights = np.log10(kinds / (size + kinds))
        if levels:
            less = levels[-1]
            base = less.shares[np.searchsorted(less.entries, entries >> 16 << 8 | entries & 255)]
            weights += less.weights[np.searchsorted(less.contexts, contexts >> 8)]
        else:
            base = single[entries]
        gain = np.bincount(owners, counts * np.log(counts / size[owners] / base))
        shares = (counts + kinds[owners] * base) / (size + kinds)[owners]
        levels.append(_Level(contexts, weights, gain > 2 * kinds, entries, owners, shares))
    for less, level in reversed([*zip(levels, levels[1:])]):  # the way down to a kept context stays too
        less.kept[np.searchsorted(less.contexts, level.contexts[level.kept] >> 8)] = True
    keys, values = np.zeros(0, np.int64), np.zeros(0)
    for length, level in enumerate(levels):
        kept, width = level.kept[level.owners], _INNER - 8 * length
        entries, owners = level.entries[kept], level.owners[kept]
        starts = np.concatenate([level.contexts[level.kept] << width, (entries & 255) + 1 << _INNER | entries >> 8 << width])
        own = np.concatenate([level.weights[level.kept], np.log10(level.shares[kept]) - level.weights[owners]])
        ends = starts + (1 << width)  # from there on, the shorter context holds again
        ends = ends[ends & (1 << _INNER) - 1 > 0]
        again = values[np.searchsorted(keys, ends, "right") - 1] if len(ends) else np.zeros(0)
        keys, first = np.unique(np.concatenate([starts, ends, keys]), return_index=True)
        values = np.concatenate([own, again, values])[first]
    return keys | pair << 9 + _INNER, values


def learn_tree(documents: DataFrame) -> Iterator[SuffixTree]:
    """The suffix tree of all texts, block by block. Together the blocks cover all pairs of bytes."""
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "tree")
    runs = store(count_keys(documents.select(F.col("text").cast("string")), _byte_runs), f"{folder}/runs")
    after = runs.groupBy(F.expr(f"shiftright(key, {8 * DEPTH})").alias("last"), F.expr("key & 255").alias("byte"))
    after = after.agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((256, 256))
    counts[after["last"].to_numpy(), after["byte"].to_numpy()] = after["n"].to_numpy()
    size, kinds = counts.sum(axis=1, keepdims=True), np.count_nonzero(counts, axis=1)[:, None]
    shares = (counts.sum(axis=0) + 1) / (counts.sum() + 256)
    single = np.where(size > 0, (counts + kinds * shares) / np.maximum(size + kinds, 1), shares)

    def build(table: pa.Table) -> pa.Table:
        own = table["key"].to_numpy()
        keys, values = build_subtree(own, table["n"].to_numpy(), single[own[0] >> 8 * DEPTH])
        return pa.table({"key": keys, "value": values.astype(np.float32)})

    pair = F.expr(f"shiftright(key, {8 * (DEPTH - 1)})")
    tree = store(runs.groupBy(pair.alias("pair")).applyInArrow(build, "key long, value float"), f"{folder}/rows")
    pair = F.expr(f"shiftright(key, {9 + _INNER})")
    sizes = tree.groupBy(pair.alias("pair")).count().sort("pair").toArrow()
    edges, rows = [0], 0
    for first, more in zip(sizes["pair"].to_pylist(), sizes["count"].to_pylist()):
        if rows and rows + more > BLOCK_ROWS:
            edges, rows = [*edges, first], 0
        rows += more
    for pairs in zip(edges, [*edges[1:], 1 << 16]):
        block = tree.where((pair >= pairs[0]) & (pair < pairs[1])).toArrow()
        order = np.argsort(block["key"].to_numpy())
        yield SuffixTree(np.log10(single), pairs, block["key"].to_numpy()[order], block["value"].to_numpy()[order])


def _add_blocks(scored: DataFrame, texts: DataFrame, blocks: Iterator[SuffixTree], folder: str) -> DataFrame:
    """Add to ``score`` what the given blocks of the tree say, with one pass over the texts for each."""
    parts: list[DataFrame] = []
    for tree in blocks:
        shared = texts.sparkSession.sparkContext.broadcast(tree)

        def score(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            part = shared.value.score(*byte_stream(*_read(batch)))
            return pa.RecordBatch.from_arrays([column(batch, "row"), pa.array(part)], ["row", "part"])

        parts.append(store(map_batches(texts, score, "row long, part double"), f"{folder}/part-{len(parts)}"))
        shared.unpersist()
    if not parts:
        return scored
    # Equal rows have equal parts, so the mean over all of them is also right for rows that are repeated.
    more = reduce(DataFrame.unionAll, parts).groupBy("row").agg((F.avg("part") * len(parts)).alias("more"))
    return scored.join(more, "row").withColumn("score", F.col("score") + F.col("more"))


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every whole text under a word model and under a suffix tree, both learned from ``training``.

    ``base_score`` adds up log10((c + 1) / (N + V + 1)) over the words and the end of a text: c is the token's count, N
    the number and V the number of different tokens in the training texts. ``n_known`` counts tokens seen there. Counts
    of frequent words go to every task; all others are joined, as there is no limit to their number. Null counts as
    empty text, which has only its end. Rows that repeat an id or are equal each have their own scores.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "lm")
    training = training.select(F.col("text").cast("string"))
    words = store(count_keys(training, _word_keys), f"{folder}/words")
    ends = training.count()
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    least = max(1, tokens * FREQUENT_SHARE)
    frequent = words.where(F.col("n") >= least).sort("key").toArrow()
    blocks = learn_tree(training)
    shared = spark.sparkContext.broadcast((next(blocks), frequent["key"].to_numpy(), np.log10(frequent["n"].to_numpy() + 1.0)))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        tree, keys, logs = shared.value
        raw, found = _read(batch)
        own, counts = hash_words(raw, found).view(np.int64), np.diff(found.first)
        distinct, codes = np.unique(own, return_inverse=True)
        at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
        known = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
        gains = np.where(known, logs[at], 0)[codes] if len(keys) else np.zeros(len(own))
        known = known[codes]
        sums = [np.concatenate([[0], np.cumsum(values)])[found.first] for values in (known, gains)]
        rest = np.concatenate([[0], np.cumsum(~known)])[found.first].astype(np.int32)
        columns = {
            "row": column(batch, "row"),
            "doc_id": column(batch, "doc_id"),
            "n_tokens": pa.array(counts + 1, pa.int64()),
            "n_frequent": pa.array(np.diff(sums[0]), pa.int64()),
            "gain": pa.array(np.diff(sums[1]), pa.float64()),
            "rest": pa.ListArray.from_arrays(pa.array(rest), pa.array(own[~known])),
            "score": pa.array(tree.score(*byte_stream(raw, found)), pa.float64()),
        }
        return pa.RecordBatch.from_pydict(columns)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row", F.xxhash64("doc_id", "text"))
    schema = "row long, doc_id long, n_tokens long, n_frequent long, gain double, rest array<long>, score double"
    scored = store(map_batches(texts, score, schema), f"{folder}/scored")
    scored = scored.withColumn("place", F.xxhash64("_metadata.file_name", "_metadata.row_index"))  # tells equal rows apart
    shared.unpersist()
    scored = _add_blocks(scored, texts.select("row", "text"), blocks, folder)
    rare = scored.select("place", F.explode("rest").alias("key")).join(words.where(F.col("n") < least), "key")
    rare = rare.groupBy("place").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_gain"))
    n_rare, rare_gain = F.coalesce("n_rare", F.lit(0)), F.coalesce("rare_gain", F.lit(0.0))
    end_gain = float(np.log10(ends + 1))
    return scored.join(rare, "place", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + n_rare + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + rare_gain + end_gain - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        "score",
    )


def score_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores for the table ``documents``, learned from six sevenths of it; ``held_out`` marks the rest."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = id_share("doc_id", 7) == 2
    scored = score_documents(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
