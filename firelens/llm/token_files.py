"""Token ids in compact binary files, coded with Simple-8b.

Simple-8b packs ids into 64-bit words. The four highest bits of a word, its selector, say how many ids it holds
and how wide each is, so runs of small ids take little room. An id of more than 60 bits escapes: its word is only
a selector, and the next word is the id. Ids are coded in blocks of ``BLOCK_IDS``; each block starts a new word and
the file holds its offset, so blocks can be coded and decoded side by side, or one without the others.

A token file is a Parquet table, so any storage Spark knows will do. Each row holds the ids of some documents in
ascending order of ``doc_id``. ``shard`` numbers the files and ``start`` counts a file's ids before the row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from firelens.llm.texts import Remembered, column, cut_words, join_parts, map_batches, small_batches, store, text_bytes
from firelens.session import run_folder, ship_package, table_path

#: Ids per word by selector, and the bits each of them has. Selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 0
BLOCK_IDS = 1024
#: Words that a worker remembers at most, besides those of the batch at work.
REMEMBERED = 500_000
#: Words that the tokenizer gets at once; what it returns for each takes far more room than the ids.
WORDS_AT_ONCE = 4096
#: A digit stands between words that are encoded together.
MARK = "0"
#: The id that ends every document.
END_ID = 1

TOKEN_FILE = "shard int, start long, doc_ids array<long>, lengths array<long>, n_ids long, offsets array<long>, words binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code unsigned ids as 64-bit words; also gives the index of each block's first word."""
    ids = np.asarray(ids, np.uint64)
    bits = np.minimum(np.frexp(ids.astype(np.float64))[1], 64).astype(np.int64)  # or one more, where rounded up
    bits = np.where((bits > 1) & (ids >> np.maximum(bits - 1, 0).astype(np.uint64) == 0), bits - 1, bits)
    block_ends = np.minimum(np.arange(BLOCK_IDS, len(ids) + BLOCK_IDS, BLOCK_IDS), len(ids))
    at = np.arange(0, len(ids), BLOCK_IDS)
    blocks = np.arange(len(at))
    found = []
    while len(blocks):  # every block takes its next word
        selector = np.where(bits[at] > 60, ESCAPE, len(COUNTS) - 1)
        widest, reach = bits[at].copy(), 1
        open_ = np.flatnonzero(bits[at] <= 60)
        for s in range(len(COUNTS) - 2, 0, -1):  # ever more and narrower ids, as long as they fit
            for j in range(reach, COUNTS[s]):
                place = at[open_] + j
                inside = place < block_ends[blocks[open_]]
                widest[open_] = np.maximum(widest[open_], np.where(inside, bits[np.minimum(place, len(ids) - 1)], 0))
            reach = COUNTS[s]
            open_ = open_[widest[open_] <= WIDTHS[s]]
            if not len(open_):
                break
            selector[open_] = s
        found.append((blocks, at, selector))
        at = at + COUNTS[selector]
        going = at < block_ends[blocks]
        blocks, at = blocks[going], at[going]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    blocks, at, selector = map(np.concatenate, zip(*found))
    order = np.argsort(at)  # from each block's turns to the order of the ids
    blocks, at, selector = blocks[order], at[order], selector[order]
    places = np.concatenate([[0], np.cumsum(1 + (selector == ESCAPE))])
    words = np.zeros(places[-1], np.uint64)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        if s == ESCAPE:
            words[places[mine] + 1] = ids[at[mine]]
            continue
        word = np.full(len(mine), int(s) << 60, np.uint64)
        for j in range(COUNTS[s]):
            place = at[mine] + j
            inside = place < block_ends[blocks[mine]]
            word[inside] |= ids[place[inside]] << np.uint64(j * WIDTHS[s])
        words[places[mine]] = word
    return words, places[np.searchsorted(at, np.arange(0, len(ids), BLOCK_IDS))]


def unpack(words: np.ndarray, offsets: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that :func:`pack` coded, all blocks at once."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selector == ESCAPE):  # a raw id may look like an escape itself
        if not raw[i]:
            raw[i + 1] = True
    block_sizes = np.minimum(BLOCK_IDS, n_ids - BLOCK_IDS * np.arange(len(offsets)))
    counts = np.where(raw, 0, COUNTS[np.where(selector < len(COUNTS), selector, 0)])
    before = np.cumsum(counts) - counts
    per_block = np.diff(np.append(offsets, len(words)))
    starts = before - np.repeat(before[offsets], per_block) + np.repeat(BLOCK_IDS * np.arange(len(offsets)), per_block)
    ends = np.repeat(BLOCK_IDS * np.arange(len(offsets)) + block_sizes, per_block)
    ids = np.zeros(n_ids, np.uint64)
    for s in np.unique(selector[~raw]):
        mine = np.flatnonzero((selector == s) & ~raw)
        if s == ESCAPE:
            ids[starts[mine]] = words[mine + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for j in range(COUNTS[s]):
            place = starts[mine] + j
            inside = place < ends[mine]
            ids[place[inside]] = words[mine[inside]] >> np.uint64(j * WIDTHS[s]) & mask
    return ids


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins what white space separates, one distinct word at a time.

    Strings that look like special tokens count as ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            self._content = file.read()
        self._build()

    def __getstate__(self) -> str:
        return self._content

    def __setstate__(self, content: str) -> None:
        self._content = content
        self._build()

    def _build(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._content)
        self._tokenizer.encode_special_tokens = True
        marks = self._encode([MARK])[0].ids
        self._mark = marks[0] if len(marks) == 1 else -1
        self._words = Remembered(REMEMBERED)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Words go to the tokenizer together, parted by a mark that none of them holds."""
        found = {}
        together = [word for word in words if MARK not in word]
        for at in range(0, len(together), WORDS_AT_ONCE):
            some = together[at : at + WORDS_AT_ONCE]
            ids = np.array(self._encode([f" {MARK} ".join(some)])[0].ids, "<u4")
            cuts = np.flatnonzero(ids == self._mark)
            if len(cuts) == len(some) - 1:  # else one word's ids have the mark's after all
                data, ends = ids.tobytes(), [*(4 * cuts).tolist(), 4 * len(ids)]
                found.update((word, data[start:end]) for word, start, end in zip(some, [0, *(4 * cuts + 4).tolist()], ends))
        alone = [word for word in words if word not in found]
        for at in range(0, len(alone), WORDS_AT_ONCE):
            some = alone[at : at + WORDS_AT_ONCE]
            found.update((word, np.array(encoded.ids, "<u4").tobytes()) for word, encoded in zip(some, self._encode(some)))
        return [*map(found.__getitem__, words)]

    def _encode(self, texts: list[str]) -> list[Encoding]:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty text."""
        cut = cut_words(texts)
        values = self._words.look_up(cut.distinct.to_pylist(), self._encode_words)
        return join_parts(pa.array(values, pa.binary()), cut.codes, cut.first)


def write_token_file(documents: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every whole text, end each document with ``END_ID``, and write all ids in ascending order of ``doc_id``."""
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(WordTokenizer(tokenizer_file))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in (part for whole in batches for part in small_batches(whole)):
            raw, offsets = text_bytes(shared.value.encode(column(batch, "text")))
            ends = offsets[1:] // 4
            ids = np.insert(np.frombuffer(raw.tobytes(), "<u4"), ends, END_ID)
            words, blocks = pack(ids)
            row = {
                "shard": shard,
                "start": start,
                "doc_ids": column(batch, "doc_id").to_numpy(),
                "lengths": np.diff(offsets) // 4 + 1,
                "n_ids": len(ids),
                "offsets": blocks,
                "words": words.astype("<u8").tobytes(),
            }
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], [*row])
            start += len(ids)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    store(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(code, TOKEN_FILE), path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: ``doc_id``, ``start`` (ids of all documents before it), ``ids`` (four bytes each)."""
    rows = spark.read.schema(TOKEN_FILE).parquet(path)
    shards = rows.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per writing task, so small
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rows = rows.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("before"))

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for row in batch.to_pylist():
            ids = unpack(np.frombuffer(row["words"], "<u8"), np.array(row["offsets"], np.int64), row["n_ids"])
            ends = np.cumsum(row["lengths"])
            data = ids.astype("<u4").tobytes()
            starts = np.concatenate([[0], ends[:-1]])
            texts = [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
            found.append((pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(texts, pa.binary())))
        return pa.RecordBatch.from_arrays([pa.concat_arrays(parts) for parts in zip(*found)], ["doc_id", "start", "ids"])

    return map_batches(rows, decode, "doc_id long, start long, ids binary")


def store_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the table ``documents`` as a token file with ``word_bpe_49k.json`` and describe each document as read back.

    ``ids_crc32`` is the CRC-32 of the document's ids, end included, four little-endian bytes each.
    """
    path = f"{run_folder(spark, 'token-file')}/tokens"
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_file(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_file, path)
    return read_token_file(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
