"""Removes passages that repeat across or within documents, with suffix automata of reference shards.

A window is a run of 20 words. A word goes if a window over it has the same words as one that starts earlier, in a
document with a lower id or further up in the same one. Windows are judged on the texts as they came.

The texts are cut into stretches of windows that share a seed, the run of eight words with the lowest hash in each of
them. Equal windows have equal seeds, so only stretches whose seed occurs more than once can hold repeats. Of these
the distinct ones are the reference. It is dealt out to shards by seed; each shard's suffix automaton finds, while the
shard's stretches stream through it, where the longest match that ends at each word occurred first. One shard's
automaton is only sent where stretches with its seeds are, so the work grows with the texts and not with their square.

A seed with very many different surroundings is split over several shards. Windows that are new to their own shard
then meet once more in shards by their words, where each shard has at most one copy of a window.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm.texts import column, count_keys, find_words, hash_words, map_batches, mix, store, text_bytes
from firelens.session import run_folder, table_path

#: Words in a window, and in the seed that stands for it.
WINDOW = 20
SEED = 8
#: Windows that one seed can stand for at most, as they all have it inside.
_SPAN = WINDOW - SEED + 1
#: Distinct stretches of one seed, and of all seeds, that one shard takes.
SEED_STRETCHES = 2_000
SHARD_STRETCHES = 4_000

_BASE = 0x9E3779B97F4A7C15 | 3


class SuffixAutomaton:
    """All runs of words of some texts, each with the place where it ended first.

    Places count words over all texts in turn, with one place left free behind each text.
    """

    def __init__(self, texts: Iterable[list[int]]):
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [-1]
        place, last = 0, 0
        for number, text in enumerate(texts):
            for word in text:
                last = self._add(last, word, place)
                place += 1
            last = self._add(last, -1 - number, place)  # a mark that no other text has, so no run spans two texts
            place += 1

    def _state(self, steps: dict[int, int], link: int, length: int, first: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.link) - 1

    def _add(self, last: int, word: int, place: int) -> int:
        steps, link, length = self.steps, self.link, self.length
        new = self._state({}, 0, length[last] + 1, place)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            to = steps[at][word]
            if length[to] > length[at] + 1:  # only its shorter runs end here too: they become a state of their own
                whole, to = to, self._state(steps[to].copy(), link[to], length[at] + 1, self.first[to])
                link[whole] = to
                while at >= 0 and steps[at].get(word) == whole:
                    steps[at][word] = to
                    at = link[at]
            link[new] = to
        return new

    def first_ends(self, text: list[int], size: int) -> list[int]:
        """For each word from the ``size``-th on, where the run of ``size`` words up to it ended first (-1: nowhere)."""
        steps, link, length, out = self.steps, self.link, self.length, []
        at = matched = 0
        for word in text:
            while at and word not in steps[at]:
                at = link[at]
                matched = length[at]
            if word in steps[at]:
                at, matched = steps[at][word], matched + 1
                while length[link[at]] >= size:
                    at = link[at]
                    matched = length[at]
            out.append(self.first[at] if matched >= size else -1)
        return out[size - 1 :]


def _sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that give the hash of any run of words at once, and the factors that make it free of its place."""
    powers = [np.full(len(hashes) + 1, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    for values in powers:
        values[0] = 1
    up, down = (np.cumprod(values, dtype=np.uint64) for values in powers)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1], dtype=np.uint64)]), down


def find_stretches(texts: pa.Array) -> dict[str, np.ndarray]:
    """Stretches of windows with one seed: number of the text, first window, windows, seed, and hash of all words."""
    raw, offsets = text_bytes(texts)
    words = find_words(raw, offsets)
    sums, down = _sums(hash_words(raw, words))
    counts = np.maximum(np.diff(words.first) - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    own = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)  # number of the window in its text
    if not len(text):
        return dict.fromkeys(("text", "start", "windows", "seed", "content"), np.zeros(0, np.int64))
    runs = mix((sums[SEED:] - sums[:-SEED]) * down[: len(sums) - SEED])
    lowest, width = runs, 1
    while width < _SPAN:
        step = min(width, _SPAN - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    at = words.first[text] + own
    seed = lowest[at]
    begins = (own == 0) | (runs[at + _SPAN - 1] == seed)  # a run that comes in as the lowest begins a new stretch
    begins[1:] |= seed[1:] != seed[:-1]
    first = np.flatnonzero(begins)
    windows = np.diff(np.append(first, len(text)))
    size = windows + WINDOW - 1
    content = mix((sums[at[first] + size] - sums[at[first]]) * down[at[first]] + windows.astype(np.uint64))
    return {"text": text[first], "start": own[first], "windows": windows, "seed": seed[first].view(np.int64), "content": content.view(np.int64)}


def earlier_windows(table: pa.Table) -> pa.Table:
    """For each stretch of a shard, the windows (as bits) whose words the shard also has at an earlier place."""
    table = table.sort_by([("doc", "ascending"), ("tie", "ascending"), ("start", "ascending")])
    texts = [np.frombuffer(words, np.int64).tolist() for words in table["words"].to_pylist()]
    automaton, place, found = SuffixAutomaton(texts), WINDOW - 1, []
    for text in texts:
        ends = automaton.first_ends(text, WINDOW)
        found.append(sum(1 << i for i, end in enumerate(ends) if end < place + i))
        place += len(text) + 1
    return table.select(["seed", "content", "shift"]).append_column("found", pa.array(found, pa.int64()))


def _judge(stretches: DataFrame) -> DataFrame:
    """``seed``, ``content``, ``shift`` and ``found`` for stretches dealt to shards."""
    columns = "shard", "doc", "tie", "start", "seed", "content", "shift", "words"
    return stretches.select(*columns).groupBy("shard").applyInArrow(earlier_windows, "seed long, content long, shift int, found long")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left of each text with one space between them.

    Null texts count as empty. A null id comes before all others; texts that share an id come in a fixed order that
    depends on their words, and rows that repeat both id and text count as one document. Other columns are not read.
    Steps write their results under the session's checkpoint folder.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "repeated-passages")
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    documents = documents.withColumns({"doc": F.coalesce("doc_id", F.lit(-(1 << 63))), "tie": F.xxhash64("text")})

    def stretches_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = find_stretches(column(batch, "text"))
        ids = [column(batch, name).take(pa.array(found["text"])) for name in ("doc", "tie")]
        rest = [pa.array(found[name]) for name in ("seed", "content", "start", "windows")]
        return pa.RecordBatch.from_arrays(ids + rest, ["doc", "tie", "seed", "content", "start", "windows"])

    seeds = count_keys(documents.select("text"), lambda batch: find_stretches(column(batch, "text"))["seed"].view(np.uint64))
    seeds = store(seeds.where("n > 1").select(F.col("key").alias("seed")), f"{folder}/seeds")
    schema = "doc long, tie long, seed long, content long, start long, windows long"
    stretches = map_batches(documents.select("doc", "tie", "text"), stretches_of, schema)
    stretches = store(stretches.join(seeds.hint("shuffle_hash"), "seed"), f"{folder}/stretches")

    # The reference: every distinct stretch where it occurs first.
    reference = stretches.groupBy("seed", "content").agg(F.min(F.struct("doc", "tie", "start", "windows")).alias("first"))
    reference = store(reference.select("seed", "content", "first.*"), f"{folder}/reference")
    shards = max(1, reference.count() // SHARD_STRETCHES)
    split = reference.groupBy("seed").count().where(F.col("count") > SEED_STRETCHES)
    split = split.select("seed", F.ceil(F.col("count") / SEED_STRETCHES).alias("parts"))
    asked = reference.join(split, "seed", "left").withColumn("part", F.expr("if(parts is null, -1, pmod(content, parts))"))
    asked = asked.groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "windows", "seed", "content", "part")).alias("asked"))

    def words_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw, offsets = text_bytes(column(batch, "text"))
        words = find_words(raw, offsets)
        hashes, lists = hash_words(raw, words) >> np.uint64(1), column(batch, "asked")
        rows, text = lists.flatten(), lists.value_parent_indices()
        start, windows = (rows.field(name).to_numpy() for name in ("start", "windows"))
        begin = words.first[text.to_numpy()] + start
        cut = [hashes[a : a + n + WINDOW - 1].tobytes() for a, n in zip(begin.tolist(), windows.tolist())]
        arrays = [column(batch, "doc").take(text), column(batch, "tie").take(text), *(rows.field(name) for name in ("start", "seed", "content", "part"))]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(cut, pa.binary())], ["doc", "tie", "start", "seed", "content", "part", "words"])

    schema = "doc long, tie long, start long, seed long, content long, part long, words binary"
    reference_words = map_batches(documents.dropDuplicates(["doc", "tie"]).join(asked, ["doc", "tie"]), words_of, schema)
    reference_words = store(reference_words.withColumn("shift", F.lit(0)), f"{folder}/reference-words")
    shard = F.when(F.col("part") < 0, F.expr(f"pmod(xxhash64(seed), {shards})")).otherwise(F.xxhash64("seed", "part"))
    found = store(_judge(reference_words.withColumn("shard", shard)), f"{folder}/found")

    # Windows of split seeds that are new to their own shard meet again by their words.
    alone = reference_words.where("part >= 0").drop("shift").join(found.drop("shift"), ["seed", "content"])
    shifts = F.expr(f"filter(sequence(0, cast(length(words) / 8 as int) - {WINDOW}), i -> (shiftright(found, i) & 1) = 0)")
    alone = alone.withColumn("shift", F.explode(shifts)).withColumn("words", F.expr(f"substring(words, shift * 8 + 1, {WINDOW * 8})"))
    alone = alone.withColumns({"start": F.col("start") + F.col("shift"), "shard": F.expr(f"pmod(xxhash64(words), {shards})")})
    again = _judge(alone).select("seed", "content", F.expr("shiftleft(found, shift)").alias("found"))
    found = found.select("seed", "content", "found").unionAll(again).groupBy("seed", "content").agg(F.expr("bit_or(found)").alias("found"))

    # The first copy of a stretch loses the windows found earlier, every other copy all of them.
    first = reference.join(found, ["seed", "content"]).select(
        "seed", "content", "found", F.col("doc").alias("doc_1"), F.col("tie").alias("tie_1"), F.col("start").alias("start_1")
    )
    lost = stretches.join(store(first, f"{folder}/first"), ["seed", "content"])
    lost = lost.withColumn("found", F.expr("if(doc = doc_1 and tie = tie_1 and start = start_1, found, shiftleft(1L, cast(windows as int)) - 1)"))
    lost = lost.where("found <> 0").groupBy("doc", "tie").agg(F.collect_set(F.struct("start", "found")).alias("lost"))

    def cut_out(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, counts, removed = [], [], []
        for text, lost_here in zip(column(batch, "text").cast(pa.binary()).to_pylist(), column(batch, "lost")):
            words = text.split()
            counts.append(len(words))
            if lost_here.is_valid:
                rows = lost_here.values
                start, bits = rows.field("start").to_numpy(), rows.field("found").to_numpy()
                change = np.zeros(len(words) + 1, np.int64)
                for shift in range(_SPAN):
                    at = start[(bits >> shift) & 1 == 1] + shift
                    change[at] += 1
                    change[at + WINDOW] -= 1
                words = [*compress(words, (np.cumsum(change[:-1]) == 0).tolist())]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words))
        arrays = [column(batch, "doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "kept"])

    judged = documents.join(store(lost, f"{folder}/lost"), ["doc", "tie"], "left").select("doc_id", "text", "lost")
    return map_batches(judged, cut_out, "doc_id long, n_words long, n_removed long, kept string")


def dedup_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left and removed in every document of the table ``documents``, with a digest of the text that stays."""
    kept = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
