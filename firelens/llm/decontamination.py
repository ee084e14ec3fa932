"""Benchmark decontamination by latent semantic retrieval.

Benchmark texts are cut into passages and weighted by TF-IDF, with frequencies counted over all documents. A
randomised singular value decomposition, whose large products Spark computes, turns passages into short vectors.
Documents are read as overlapping windows of words. A window whose vector is close to a passage's becomes a
candidate, also when words were changed, dropped or added. For each candidate the longest common subsequence of words
then decides, together with whether the passage's answer is there too.

Benchmarks of any size are handled in blocks of passages, one pass over the documents for each block, so what every
task gets has a fixed greatest size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm.texts import LOWER, Words, column, count_keys, find_words, hash_words, map_batches, mix, text_bytes
from firelens.session import run_folder, table_path

#: Longest passage of a benchmark text, and words from one window of a document to the next; a window has twice as many.
PASSAGE_WORDS = 64
STEP = 24
#: Passages handled in one pass over the documents, and the dimensions of their vectors.
BLOCK_PASSAGES = 1024
RANK, EXTRA = 256, 16
#: A passage must keep this share of its squared length in the vectors; others wait for the next block.
LEAST_KEPT = 0.5
#: Candidates: least cosine, and least share of the length of the passage's vector that the window's vector covers.
LEAST_COSINE, LEAST_COVER = 0.35, 0.35
#: Shares of a passage's words in the common subsequence that suffice without and with the answer.
ENOUGH, ENOUGH_WITH_ANSWER = 0.6, 0.45
#: Without a column ``answer``, a passage's last words are its answer. So many of its words must be found.
ANSWER_WORDS, ANSWER_SHARE = 6, 0.8
#: Shorter passages count only if all their words stand together.
SHORT = 8

MATCHES = "doc_id long, item_id long, passage int, first_word long, last_word long, cosine double, common double"

_PLAIN = LOWER.copy()  # marks become white space
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def plain_words(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """Hashes of the words of each text, with A-Z in lower case and without ASCII marks."""
    raw, offsets = text_bytes(texts)
    raw = _PLAIN[raw]
    words = find_words(raw, offsets)
    return hash_words(raw, words), words


def cut_passages(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``passage``, ``words`` and ``answer`` (hashes), passages of equal length for each benchmark text.

    Null texts and texts without words give none.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        hashes, words = plain_words(column(batch, "text"))
        answers, answer_words = plain_words(column(batch, "answer"))
        rows = []
        for i, item in enumerate(column(batch, "item_id").to_pylist()):
            own = hashes[words.first[i] : words.first[i + 1]].view(np.int64)
            answer = answers[answer_words.first[i] : answer_words.first[i + 1]].view(np.int64)
            for n, part in enumerate(np.array_split(own, -(-len(own) // PASSAGE_WORDS)) if len(own) else []):
                rows.append((item, n, part, answer if len(answer) else part[-ANSWER_WORDS:]))
        if not rows:
            return None
        types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["item_id", "passage", "words", "answer"])

    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    texts = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"), answer.alias("answer"))
    return map_batches(texts, cut, "item_id long, passage int, words array<long>, answer array<long>")


def _add_up(entries: DataFrame, vectors: DataFrame, over: str, to: str) -> DataFrame:
    """For each ``to``, the sum of weight times vector of ``over``: one product of the sparse matrix with a narrow one."""

    def add(table: pa.Table) -> pa.Table:
        keys, codes = np.unique(table[to].to_numpy(), return_inverse=True)
        parts = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(codes), -1)
        sums = np.zeros((len(keys), parts.shape[1]))
        np.add.at(sums, codes, parts * table["weight"].to_numpy()[:, None])
        return pa.table({to: keys, "vector": pa.array([row.tobytes() for row in sums], pa.binary())})

    tasks = 64  # of at most BLOCK_PASSAGES * PASSAGE_WORDS entries
    rows = entries.join(vectors.withColumnRenamed("key", over), over).withColumn("task", F.expr(f"pmod(xxhash64({to}), {tasks})"))
    sums = rows.select("task", to, "weight", "vector").groupBy("task").applyInArrow(add, f"{to} long, vector binary")
    return sums.withColumnRenamed(to, "key")


def _matrix(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and vectors of a table, at most one per passage or term of a block."""
    rows = vectors.toArrow().to_pandas().sort_values("key")
    return rows["key"].to_numpy(np.int64), np.array([np.frombuffer(v) for v in rows["vector"]]).reshape(len(rows), -1)


def _orthogonal(vectors: np.ndarray) -> np.ndarray:
    """An orthogonal basis of the columns' span."""
    left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    return left[:, sizes > 1e-9 * max(sizes.max(initial=0), 1e-300)]


def decompose(entries: DataFrame, rank: int = RANK) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a sparse matrix (``row``, ``term``, ``weight``) and their vectors in its ``rank`` main directions.

    Randomised SVD: random signs for each term are carried through the matrix, back and forth once, and span nearly
    the same space as the main directions. Spark computes every product with the matrix.
    """
    spark, width = entries.sparkSession, rank + EXTRA

    def table(keys: np.ndarray, vectors: np.ndarray) -> DataFrame:
        rows = pa.table({"key": keys, "vector": pa.array([v.tobytes() for v in np.ascontiguousarray(vectors)], pa.binary())})
        return spark.createDataFrame(rows)

    def signs(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = column(batch, "key").to_numpy().view(np.uint64)
        random = mix(terms[:, None] + np.arange(1, width + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        vectors = [row.tobytes() for row in np.where(random >> np.uint64(63), 1.0, -1.0)]
        return pa.RecordBatch.from_arrays([column(batch, "key"), pa.array(vectors, pa.binary())], ["key", "vector"])

    start = map_batches(entries.select(F.col("term").alias("key")).distinct(), signs, "key long, vector binary")
    rows, found = _matrix(_add_up(entries, start, "term", "row"))
    if not len(rows):
        return rows, found
    back = _add_up(entries, table(rows, _orthogonal(found)), "row", "term")
    rows, found = _matrix(_add_up(entries, back, "term", "row"))
    terms, found = _matrix(_add_up(entries, table(rows, _orthogonal(found)), "row", "term"))
    main, sizes, _ = np.linalg.svd(found, full_matrices=False)
    return terms, main[:, :rank][:, sizes[:rank] > 1e-9 * sizes[0]]


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each place of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        same = row & places.get(word, 0)
        row = (row + same | row - same) & full
    return len(a) - row.bit_count()


class Passages(NamedTuple):
    """Passages with their terms' weights and vectors, ready for search."""

    names: list[tuple[int, int]]
    words: list[list[int]]
    answers: list[list[int]]
    terms: np.ndarray
    vectors: np.ndarray  # of a term, times its weight
    lengths: np.ndarray  # of a passage's vector
    directions: np.ndarray  # of a passage's vector, with length 1
    reach: np.ndarray  # the greatest share of any such length that one occurrence of a term can cover

    def search(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, float, float]]:
        """Text, passage, first and last word, cosine and common share of every match in the words of some texts."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        covered = np.concatenate([[0], np.cumsum(np.where(known, self.reach[at], 0))])
        counts = np.diff(first)
        windows = np.where(counts > 0, np.maximum(1, -(-(counts - STEP) // STEP)), 0)
        texts = np.repeat(np.arange(len(counts)), windows)
        begins = first[texts] + STEP * (np.arange(len(texts)) - np.repeat(np.cumsum(windows) - windows, windows))
        ends = np.minimum(begins + 2 * STEP, first[texts + 1])
        best: dict[tuple[int, int], tuple[int, int, float, float]] = {}
        for i in np.flatnonzero(covered[ends] - covered[begins] >= LEAST_COVER).tolist():  # others cannot come close
            text, begin, end = int(texts[i]), int(begins[i]), int(ends[i])
            vector = self.vectors[at[begin:end][known[begin:end]]].sum(axis=0)
            along, length = self.directions @ vector, np.linalg.norm(vector)
            for n in np.flatnonzero((along >= LEAST_COSINE * length) & (along >= LEAST_COVER * self.lengths)).tolist():
                words = self.words[n]
                near = hashes[max(int(first[text]), begin - len(words)) : min(int(first[text + 1]), end + len(words))].tolist()
                share = common_words(words, near) / len(words)
                if self._matches(n, near, share) and share > best.get((text, n), (0, 0, 0.0, 0.0))[3]:
                    best[text, n] = begin - int(first[text]), end - 1 - int(first[text]), float(along[n] / length), share
        for (text, n), found in best.items():
            yield text, n, *found

    def _matches(self, n: int, near: list[int], share: float) -> bool:
        words, answer = self.words[n], self.answers[n]
        if len(words) < SHORT:
            return any(near[j : j + len(words)] == words for j in range(len(near)))
        return share >= ENOUGH or share >= ENOUGH_WITH_ANSWER and common_words(answer, near) >= ANSWER_SHARE * len(answer)


def prepare_block(passages: DataFrame, documents: DataFrame, n_documents: int) -> list[Passages]:
    """Search data for a block of passages. Those that the main directions hold badly get directions of their own."""
    rows = passages.select("item_id", "passage", "words", "answer").collect()
    terms = np.unique(np.concatenate([np.array(row.words, np.int64) for row in rows]))

    def terms_of(batch: pa.RecordBatch) -> np.ndarray:
        hashes, words = plain_words(column(batch, "text"))
        at = np.minimum(np.searchsorted(terms, hashes.view(np.int64)), len(terms) - 1)
        text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        known = terms[at] == hashes.view(np.int64)
        return terms[np.unique(text[known] * len(terms) + at[known]) % len(terms)].view(np.uint64)

    counts = count_keys(documents.select(F.col("text").cast("string")), terms_of).toArrow().to_pandas()
    frequency = np.zeros(len(terms))
    frequency[np.searchsorted(terms, counts["key"])] = counts["n"]
    weights = np.log((n_documents + 1) / (frequency + 0.5))
    spark, found, groups = passages.sparkSession, [], [[*range(len(rows))]]
    weight_table = spark.createDataFrame(pa.table({"term": terms, "weight": weights}))
    while groups:
        group = groups.pop()
        names = spark.createDataFrame([(rows[i].item_id, rows[i].passage, i) for i in group], "item_id long, passage int, row long")
        entries = passages.join(names, ["item_id", "passage"]).select("row", F.explode("words").alias("term"))
        entries = entries.groupBy("row", "term").count().join(weight_table, "term").selectExpr("row", "term", "count * weight as weight")
        own_terms, vectors = decompose(entries)
        own = weights[np.searchsorted(terms, own_terms)]
        vectors = vectors * own[:, None]
        places = [np.searchsorted(own_terms, rows[i].words) for i in group]
        sums = np.array([vectors[p].sum(axis=0) for p in places])
        lengths = np.array([np.linalg.norm(np.bincount(p, minlength=len(own)) * own) for p in places])
        sizes = np.linalg.norm(sums, axis=1)
        held = (sizes**2 >= LEAST_KEPT * lengths**2) & (sizes > 0) | (len(group) <= RANK)
        rest = [i for i, ok in zip(group, held) if not ok]
        groups += [rest[at : at + RANK] for at in range(0, len(rest), RANK)]
        group, sums, sizes = [i for i, ok in zip(group, held) if ok], sums[held], sizes[held]
        directions = sums / np.maximum(sizes, 1e-300)[:, None]
        if group:
            reach = np.concatenate([(part @ directions.T / np.maximum(sizes, 1e-300)).max(axis=1) for part in np.array_split(vectors, 64)])
            data = [[(rows[i].item_id, rows[i].passage) for i in group], [rows[i].words for i in group], [rows[i].answer for i in group]]
            found.append(Passages(*data, own_terms, vectors.astype(np.float32), sizes, directions.astype(np.float32), np.maximum(reach, 0)))
    return found


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every passage of ``benchmark`` (``item_id``, ``text``, perhaps ``answer``) that a document holds, if only in other words.

    One row per document and passage, with the words between which it was found, the cosine and the share of the
    passage's words that the document has in the same order. Null and empty texts match nothing. Items may share an id or
    have none.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "leaks")
    cut_passages(benchmark).withColumn("key", F.xxhash64("words", "answer")).write.parquet(folder)
    owners = spark.read.parquet(folder)
    # Each different passage is searched once, under a key of its own, whatever the ids of the items that have it.
    passages = owners.dropDuplicates(["key"]).select(F.col("key").alias("item_id"), F.lit(0).alias("passage"), "words", "answer")
    blocks = -(-passages.count() // BLOCK_PASSAGES)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = spark.createDataFrame([], MATCHES)
    n_documents = documents.count() if blocks else 0
    for block in range(blocks):
        mine = passages.where(F.expr(f"pmod(xxhash64(item_id, passage), {blocks}) = {block}"))
        shared = spark.sparkContext.broadcast(prepare_block(mine, texts, n_documents))

        def search(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch | None:
            hashes, words = plain_words(column(batch, "text"))
            ids = column(batch, "doc_id")
            matches = [
                (ids[text].as_py(), *group.names[n], *rest)
                for group in shared.value
                for text, n, *rest in group.search(hashes.view(np.int64), words.first)
            ]
            names = [field.split()[0] for field in MATCHES.split(", ")]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*matches), types)], names) if matches else None

        found = found.unionAll(map_batches(texts, search, MATCHES))
    items = owners.select("key", F.col("item_id").alias("item"), F.col("passage").alias("number")).distinct()
    found = found.join(items, F.col("item_id") == F.col("key")).withColumns({"item_id": F.col("item"), "passage": F.col("number")})
    return found.select(*(field.split()[0] for field in MATCHES.split(", ")))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the table ``benchmark`` in all documents of the table ``documents``."""
    return find_leaks(*(spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark")))
