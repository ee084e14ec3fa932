"""Greedy word-piece counts with a longest-match automaton.

The vocabulary is a trie. Where a word leaves the trie, a failure link leads to the place that matching from the
next piece would have reached, and a precomputed number says how many pieces end on the way. So one pass over a
word's characters gives the number of its longest-match-first pieces, and no piece is ever built.
"""

from __future__ import annotations

import os
from collections import deque

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm.texts import Remembered, column, cut_words, map_batches
from firelens.session import table_path

#: The mark that a word's first piece starts with.
WORD_START = "▁"
#: Words that a worker remembers at most, besides those of the batch at work.
REMEMBERED = 500_000


def read_pieces(model_file: str) -> list[str]:
    """The text pieces of a SentencePiece model, without its control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceCounter:
    """Counts the pieces of words. A character that is no piece counts as one piece for each of its UTF-8 bytes."""

    def __init__(self, pieces: list[str]):
        self.pieces = sorted(set(pieces) - {""})
        self._build()

    def __getstate__(self) -> tuple[list[str]]:
        return (self.pieces,)

    def __setstate__(self, state: tuple[list[str]]) -> None:
        self.__init__(*state)

    def _build(self) -> None:
        costs = {c: len(c.encode("utf-8", "replace")) for piece in self.pieces for c in piece} | dict.fromkeys(self.pieces, 1)
        costs.setdefault(WORD_START, 0)
        next_nodes: list[dict[str, int]] = [{}]
        cost = [0]  # of the piece that ends at a node, 0 if none does
        for piece, pops in costs.items():
            node = 0
            for c in piece:
                if c not in next_nodes[node]:
                    next_nodes[node][c] = len(next_nodes)
                    next_nodes.append({})
                    cost.append(-1)
                node = next_nodes[node][c]
            cost[node] = pops
        fail, popped = [-1] * len(cost), [0] * len(cost)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in next_nodes[parent].items():
                queue.append(node)
                if cost[node] >= 0:  # a whole piece: it ends here, and matching starts anew
                    fail[node], popped[node] = 0, cost[node]
                    continue
                at, pops = fail[parent], popped[parent]
                while at >= 0 and c not in next_nodes[at]:
                    at, pops = fail[at], pops + popped[at]
                if at >= 0:
                    fail[node], popped[node] = next_nodes[at][c], pops
        self._next, self._fail, self._popped = next_nodes, fail, popped
        self._words = Remembered(REMEMBERED)

    def count_word(self, word: str) -> int:
        """The number of pieces of one word."""
        next_nodes, fail, popped = self._next, self._fail, self._popped
        node = total = 0
        for c in WORD_START + word:
            while c not in next_nodes[node] and node:
                total += popped[node]
                node = fail[node]
            if c in next_nodes[node]:
                node = next_nodes[node][c]
            else:
                total += len(c.encode("utf-8", "replace"))
        while node:
            total += popped[node]
            node = fail[node]
        return total

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of words and of pieces of each text; null counts as empty text."""
        cut = cut_words(texts)
        pieces = self._words.look_up(cut.distinct.to_pylist(), lambda new: map(self.count_word, new))
        sums = np.concatenate([[0], np.cumsum(np.array(pieces, np.int64)[cut.codes])])
        return np.diff(cut.first), np.diff(sums[cut.first])


def count_pieces(documents: DataFrame, pieces: list[str]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text; null and empty texts have none."""
    shared = documents.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, tokens = shared.value.count(column(batch, "text"))
        return pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(words), pa.array(tokens)], ["doc_id", "n_words", "n_tokens"])

    return map_batches(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), count, "doc_id long, n_words long, n_tokens long"
    )


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Greedy piece counts of the table ``documents`` with the vocabulary ``piece_bpe_32k.model`` in the tokenizer folder."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_pieces(spark.read.parquet(table_path(tables_dir, "documents")), read_pieces(model_file))
