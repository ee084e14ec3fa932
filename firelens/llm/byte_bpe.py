"""Byte-level BPE encoding and decoding with a segment tree of pair ranks.

A piece of text starts as single bytes. The pair of neighbours with the lowest rank is merged, the leftmost one
first among equals, until no pair has a rank. A segment tree over the byte positions holds at its root the
leftmost lowest rank; a merge changes at most three leaves, so each costs a logarithmic number of updates.
Words repeat a lot, so a worker remembers their ids.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm.texts import Remembered, column, cut_texts, join_parts, map_batches, text_bytes
from firelens.session import table_path

#: How text is split before merging: contractions, words, numbers, other marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a worker remembers at most, besides those of the batch at work.
REMEMBERED = 500_000
#: Pieces up to this many bytes are merged side by side, so many at a time.
SHORT = 64
SIDE_BY_SIDE = 16_384

_NONE = 1 << 62


class ByteBpe:
    """An encoder and decoder for the ranks in a ``.tiktoken`` file (base64 of a token and its rank on each line)."""

    def __init__(self, ranks_file: str, split: str = SPLIT):
        with open(ranks_file, "rb") as file:
            self._state = file.read(), split
        self._build()

    def __getstate__(self) -> tuple[bytes, str]:
        return self._state

    def __setstate__(self, state: tuple[bytes, str]) -> None:
        self._state = state
        self._build()

    def _build(self) -> None:
        content, split = self._state
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self._ranks = ranks
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())
        self._bytes = [ranks[bytes([b])] for b in range(256)]
        self._pairs = {
            ranks[token[:at]] << 32 | ranks[token[at:]]: rank
            for token, rank in ranks.items()
            for at in range(1, len(token))
            if token[:at] in ranks and token[at:] in ranks
        }
        keys = np.array([*self._pairs, _NONE], np.int64)
        order = np.argsort(keys)
        self._pair_keys, self._merged = keys[order], np.array([*self._pairs.values(), _NONE])[order]
        self._words = Remembered(REMEMBERED)
        self._split = regex.compile(split).findall

    def merge(self, piece: bytes) -> list[int]:
        """The ids of a piece of at least one byte, found by merging."""
        count, ids, rank_of = len(piece), [*map(self._bytes.__getitem__, piece)], self._pairs.get
        size = 1 << (count - 1).bit_length()
        # Leaf i holds rank * size + i of the pair that starts at byte i: the smallest is the leftmost lowest rank.
        tree = [_NONE] * (2 * size)
        for i in range(count - 1):
            if (rank := rank_of(ids[i] << 32 | ids[i + 1])) is not None:
                tree[size + i] = rank * size + i
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])

        def put(at: int, rank: int | None) -> None:
            node = size + at
            tree[node] = _NONE if rank is None else rank * size + at
            while node > 1:
                least = min(tree[node], tree[node ^ 1])
                node >>= 1
                if tree[node] == least:
                    return
                tree[node] = least

        after, before = [*range(1, count + 1)], [*range(-1, count)]
        while tree[1] < _NONE:
            rank, at = divmod(tree[1], size)
            gone, previous = after[at], before[at]
            follower = after[at] = after[gone]
            before[follower] = at
            ids[at], ids[gone] = rank, -1
            put(gone, None)
            put(at, rank_of(rank << 32 | ids[follower]) if follower < count else None)
            if previous >= 0:
                put(previous, rank_of(ids[previous] << 32 | rank))
        return [i for i in ids if i >= 0]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours; no rank where either is missing (-1) or they never merge."""
        keys = np.where((left < 0) | (right < 0), np.int64(-1), left << 32 | right)
        at = np.searchsorted(self._pair_keys, keys)
        return np.where(self._pair_keys[at] == keys, self._merged[at], _NONE)

    def merge_side_by_side(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of many short pieces, four bytes each: :meth:`merge` with a row of arrays for each piece."""
        size = 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
        shape, places = (len(pieces), size + 2), np.arange(size)  # one empty place on either side
        ids = np.full(shape, -1, np.int64)
        inside = places < np.array([*map(len, pieces)])[:, None]
        ids[:, 1:-1][inside] = np.array(self._bytes)[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = (np.broadcast_to(np.arange(size + 2) + step, shape).copy() for step in (1, -1))
        tree = np.full((len(pieces), 2 * size), _NONE, np.int64)

        def leaves(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(ranks < _NONE, ranks * size + at, _NONE)

        tree[:, size:] = leaves(self._pair_ranks(ids[:, 1:-1], ids[:, 2:]), places)
        level = size
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level].reshape(-1, level, 2).min(axis=2)
        rows = np.arange(len(pieces))
        while len(rows := rows[tree[rows, 1] < _NONE]):
            rank, at = np.divmod(tree[rows, 1], size)
            at += 1
            gone, previous = after[rows, at], before[rows, at]
            follower = np.minimum(after[rows, gone], size + 1)
            ids[rows, at], ids[rows, gone] = rank, -1
            after[rows, at], before[rows, follower] = follower, at
            changed = [
                (gone, np.full(len(rows), _NONE)),
                (at, self._pair_ranks(rank, ids[rows, follower])),
                (previous, self._pair_ranks(ids[rows, previous], rank)),
            ]
            for place, ranks in changed:
                node = np.maximum(place - 1, 0) + size
                tree[rows, node] = np.where(place > 0, leaves(ranks, place - 1), tree[rows, node])
                while node[0] > 1:
                    node = node >> 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        left = ids >= 0
        ends = np.cumsum(left.sum(axis=1) * 4).tolist()
        flat = ids[left].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _piece_ids(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece; one that is itself a token needs no merging."""
        found, short = {}, defaultdict(list)
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            if (rank := self._ranks.get(raw)) is not None:
                found[piece] = rank.to_bytes(4, "little")
            elif len(raw) <= SHORT:
                short[(len(raw) - 1).bit_length()].append((piece, raw))
            else:
                found[piece] = np.array(self.merge(raw), "<u4").tobytes()
        for same_size in short.values():
            for at in range(0, len(same_size), SIDE_BY_SIDE):
                texts, raws = zip(*same_size[at : at + SIDE_BY_SIDE])
                found.update(zip(texts, self.merge_side_by_side(raws)))
        return found

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, with the pattern run over all of it."""
        split = [self._split(text) for text in texts]
        ids = self._piece_ids(set().union(*split))
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in split]

    def _encode_after_space(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it."""
        split = [[f" {word}"] if word.isalpha() else self._split(f" {word}") for word in words]
        ids = self._piece_ids(set().union(*split))
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty text.

        With the default pattern a space before anything but white space always starts a piece. So texts are cut
        there first, and the pattern runs once per distinct word instead of over all text. Words that begin or
        end with white space or are empty come from runs of white space; their texts are split as a whole.
        """
        texts = pc.fill_null(texts, "")
        if self._state[1] != SPLIT:
            return pa.array(self._encode_whole(texts.to_pylist()), pa.binary())
        cut = cut_texts(pc.split_pattern(texts, " "))
        words, heads = cut.distinct.to_pylist(), cut.first[:-1]
        odd = np.array([not word or word[0].isspace() or word[-1].isspace() for word in words], bool)[cut.codes]
        odd[heads] = [word[-1:].isspace() for word in cut.distinct.take(pa.array(cut.codes[heads])).to_pylist()]
        whole = np.diff(np.concatenate([[0], np.cumsum(odd)])[cut.first]) > 0
        # Each text's first part gets a value of its own; texts split as a whole have all their ids there.
        first = pc.if_else(pa.array(whole), texts, cut.distinct.take(pa.array(cut.codes[heads]))).to_pylist()
        values = self._words.look_up(words, self._encode_after_space) + self._encode_whole(first) + [b""]
        codes = np.where(np.repeat(whole, np.diff(cut.first)), len(values) - 1, cut.codes)
        codes[heads] = len(words) + np.arange(len(texts))
        return join_parts(pa.array(values, pa.binary()), codes, cut.first)

    def decode(self, ids: pa.Array) -> pa.BinaryArray:
        """The text, as UTF-8 bytes, of ids as :meth:`encode` gives them."""
        raw, offsets = text_bytes(ids)
        return join_parts(self._tokens, np.frombuffer(raw.tobytes(), "<u4"), offsets // 4)


def encode_documents(documents: DataFrame, ranks_file: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, four bytes per id) of every whole text; null and empty texts have no ids.

    With ``decode`` there is also ``decoded``, the UTF-8 bytes that the ids stand for. Doing both in one step
    spares a second Python worker for each task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ByteBpe(ranks_file))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {"doc_id": column(batch, "doc_id"), "ids": shared.value.encode(column(batch, "text"))}
        if decode:
            columns["decoded"] = shared.value.decode(columns["ids"])
        return pa.RecordBatch.from_pydict(columns)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(texts, encode, "doc_id long, ids binary" + ", decoded binary" * decode)


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``decoded``, the UTF-8 bytes that the ``ids`` of each row stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ByteBpe(ranks_file))

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([column(batch, "doc_id"), shared.value.decode(column(batch, "ids"))], ["doc_id", "decoded"])

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id long, decoded binary")


def digest_round_trip(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Encode and decode every document, and give the number of ids and the SHA-256 of the ids and of the decoded bytes."""
    return encode_documents(documents, ranks_file, decode=True).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def round_trip_byte_bpe(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the table ``documents`` with the ranks ``byte_bpe_50k.tiktoken`` in the tokenizer folder."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return digest_round_trip(spark.read.parquet(table_path(tables_dir, "documents")), ranks_file)
