"""Shared helpers: documents as Arrow batches, and words and shingles of a batch as NumPy arrays.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Words are found and hashed for a whole batch at once on its UTF-8 bytes, so no Python
code runs per word. Null text counts as empty text everywhere.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firelens.session import ship_package

#: Bytes of text that one vectorised step handles at a time, so that temporary arrays stay small.
STEP_BYTES = 1 << 20
#: Words longer than this many bytes are hashed one by one.
LONG_WORD = 128
#: Distinct keys that a task counts in memory before it passes the counts on.
MOST_KEYS = 3_000_000

IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_PRIME = 0x9E3779B97F4A7C15 | 3
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[~IS_WORD] = 0
_PLACE_VALUE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_POWERS: dict[str, np.ndarray] = {}


def release_memory() -> None:
    """Give freed memory back to the system; Spark keeps a worker process for later tasks, which may need little."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType
) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``rows``; a batch for which it returns None gives no rows."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                if (out := function(part)) is not None:
                    yield out
        release_memory()

    return rows.mapInArrow(run, schema)


def small_batches(batch: pa.RecordBatch, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``max_bytes`` each, one row at least."""
    pieces = min(batch.num_rows, -(-batch.nbytes // max_bytes))
    if pieces <= 1:
        if batch.num_rows:
            yield batch
        return
    half = batch.num_rows // 2
    yield from small_batches(batch.slice(0, half), max_bytes)
    yield from small_batches(batch.slice(half), max_bytes)


def id_share(column: str, parts: int) -> Column:
    """A repeatable share number from 0 to ``parts`` - 1 for each id: the CRC-32 of its decimal text, modulo ``parts``."""
    return F.crc32(F.col(column).cast("string")) % parts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each text starts in them (one offset more than texts)."""
    texts = pc.fill_null(texts, "" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"").cast(pa.large_binary())
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


class Words(NamedTuple):
    """Words of a batch: byte range of each, and for each text the index of its first word (one entry more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(raw: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of every text; a word never spans two texts."""
    if not len(raw):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    word = IS_WORD[raw]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] |= word[edges]
    stops[edges - 1] |= word[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def _powers() -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS:
        size = STEP_BYTES + LONG_WORD + 1
        for name, base in (("up", _PRIME), ("down", pow(_PRIME, -1, 1 << 64))):
            values = np.full(size, base, np.uint64)
            values[0] = 1
            _POWERS[name] = np.cumprod(values, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (each step can be undone, so different values stay different)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(raw: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every batch."""
    up, down = _powers()
    out = np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        begin = words.starts[at]
        to = int(np.searchsorted(words.starts, begin + STEP_BYTES))
        end = min(words.ends[to - 1], begin + STEP_BYTES + LONG_WORD)
        places = words.starts[at:to] - begin
        out[at:to] = np.add.reduceat(_BYTE_VALUE[raw[begin:end]] * up[: end - begin], places) * down[places]
        at = to
    for i in np.flatnonzero(words.ends - words.starts > LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(raw[words.starts[i] : words.ends[i]].tobytes())
    return mix(out)


def hash_shingles(hashes: np.ndarray, first: np.ndarray, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and for each text the index of its first run.

    With ``short``, a text of fewer words has its whole word sequence as its only run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0) & short)
    out_first = np.concatenate([[0], np.cumsum(runs)])
    out = np.zeros(out_first[-1], np.uint64)
    long = np.flatnonzero(counts >= size)
    where = np.repeat(first[:-1][long] - out_first[:-1][long], runs[long])
    to = np.repeat(out_first[:-1][long], runs[long]) + _ramp(runs[long])
    for j in range(size):
        out[to] += hashes[to + where + j] * _PLACE_VALUE[j]
    if short:
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            own = hashes[first[i] : first[i + 1]]
            out[out_first[i]] = np.append(own * _PLACE_VALUE[: len(own)], _PLACE_VALUE[size + len(own)]).sum(dtype=np.uint64)
    return mix(out), out_first


def _ramp(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... anew for each of the given lengths."""
    total = int(lengths.sum())
    return np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this block, a query's shuffle files go when it ends instead of staying for another use of its plan.

    For queries that run once. Files that a lost executor held are made again while the query runs, as always.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet and read them again, so that no later step works them out anew."""
    with shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    release_memory()  # what the steps before this one left behind
    return rows.sparkSession.read.parquet(path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to any storage that the session's Hadoop settings reach."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The column called ``name``."""
    return batch.column(batch.schema.get_field_index(name))


def add_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sum of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[begins], np.add.reduceat(counts, begins) if len(keys) else counts


def sum_over_task(batches: Iterable[pa.RecordBatch], keys_of: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct 64-bit keys of a task's batches with their counts, given out whenever ``MOST_KEYS`` have gathered."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in (part for whole in batches for part in small_batches(whole)):
        new = np.unique(keys_of(batch), return_counts=True)
        keys, counts = add_counts(np.concatenate([keys, new[0]]), np.concatenate([counts, new[1]]))
        if len(keys) > MOST_KEYS:
            yield keys, counts
            keys, counts = keys[:0], counts[:0]
    yield keys, counts
    del keys, counts
    release_memory()


def count_keys(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """``key`` and ``n`` for every distinct 64-bit key that ``keys_of`` finds in the batches of ``rows``."""
    ship_package(rows.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in sum_over_task(batches, keys_of):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    return rows.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class CutTexts(NamedTuple):
    """Texts cut into parts: the distinct parts, the number of each part in turn, and each text's first part."""

    distinct: pa.Array
    codes: np.ndarray
    first: np.ndarray


def cut_texts(parts: pa.ListArray) -> CutTexts:
    """Find the distinct strings in lists of strings, one list per text."""
    encoded = parts.flatten().dictionary_encode()
    first = parts.offsets.to_numpy().astype(np.int64)
    return CutTexts(encoded.dictionary, encoded.indices.to_numpy(), first - first[0])


def cut_words(texts: pa.Array) -> CutTexts:
    """Texts cut into their words, without any Python object per word."""
    cut = cut_texts(pc.ascii_split_whitespace(pc.fill_null(texts, "")))
    word = pc.not_equal(cut.distinct, "").to_numpy(zero_copy_only=False)[cut.codes]  # not so where white space is at an end
    return CutTexts(cut.distinct, cut.codes[word], np.concatenate([[0], np.cumsum(word)])[cut.first])


def join_parts(values: pa.Array, codes: np.ndarray, first: np.ndarray) -> pa.BinaryArray:
    """For each text, the values of its parts put together; ``codes`` says which value each part has."""
    joined = values.cast(pa.large_binary()).take(pa.array(codes))
    _, where, data = joined.buffers()
    offsets = np.frombuffer(where, np.int64)[joined.offset : joined.offset + len(joined) + 1][first]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(offsets), data]).cast(pa.binary())


class Remembered:
    """Values worked out for words, kept between batches; when too many, those not used for the longest time go."""

    def __init__(self, limit: int):
        self.limit = limit
        self.recent: dict = {}
        self.older: dict = {}

    def look_up(self, words: list[str], work_out: Callable[[list[str]], Iterable]) -> list:
        """The value of each word; ``work_out`` gives those of words not known."""
        if len(self.recent) > self.limit // 2:
            self.recent, self.older = {}, self.recent
        recent, older = self.recent, self.older
        missing = [word for word in words if word not in recent]
        recent.update((word, older[word]) for word in missing if word in older)
        new = [word for word in missing if word not in older]
        recent.update(zip(new, work_out(new)))
        return [*map(recent.__getitem__, words)]
