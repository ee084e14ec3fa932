"""Token operators against the libraries and against plain greedy matching."""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from firelens.llm import byte_bpe, piece_counts, token_files


def test_byte_bpe_equals_the_library_and_comes_back(spark, table, odd_texts, tokenizer_dir):
    file = tokenizer_dir / "byte_bpe_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.read_bytes().splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = {r["doc_id"]: r for r in byte_bpe.digest_round_trip(table(odd_texts), str(file)).collect()}
    for i, text in enumerate(odd_texts):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    encoded = byte_bpe.encode_documents(table(["stone bridge"]), str(file))
    assert byte_bpe.decode_documents(encoded, str(file)).first()["decoded"] == b"stone bridge"
    assert byte_bpe.digest_round_trip(table([]), str(file)).count() == 0


def test_packed_ids_come_back():
    rng = np.random.default_rng(1)
    for n in (0, 1, 59, 60, 61, 1023, 1024, 1025, 5000):
        for most in (1, 2, 255, 50_000, 2**31, 2**60 - 1, 2**60, 2**64 - 1):
            ids = rng.integers(0, most, n, dtype=np.uint64, endpoint=True)
            ids[::3] %= 3
            words, blocks = token_files.pack(ids)
            assert len(blocks) == -(-n // token_files.BLOCK_IDS)
            assert (token_files.unpack(words, blocks, n) == ids).all()


def test_token_file_holds_the_library_ids_in_order(spark, table, odd_texts, tokenizer_dir, tmp_path):
    file = tokenizer_dir / "word_bpe_49k.json"
    library = Tokenizer.from_file(str(file))
    library.encode_special_tokens = True
    token_files.write_token_file(table(odd_texts, first=-5).repartition(7), str(file), str(tmp_path / "tokens"))
    rows = token_files.read_token_file(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect()
    start = 0
    for row, (i, text) in zip(rows, enumerate(odd_texts), strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID], "<u4").tobytes()
        assert (row["doc_id"], row["start"], zlib.crc32(row["ids"])) == (i - 5, start, zlib.crc32(ids))
        start += len(ids) // 4


def test_piece_counts_equal_greedy_matching(spark, table, odd_texts, tokenizer_dir):
    pieces = piece_counts.read_pieces(str(tokenizer_dir / "piece_bpe_32k.model"))
    known, longest = set(pieces), max(map(len, pieces))

    def greedy(word: str) -> int:
        word, count, at = piece_counts.WORD_START + word, 0, 0
        while at < len(word):
            end = next((e for e in range(min(len(word), at + longest), at, -1) if word[at:e] in known), None)
            count += 1 if end else len(word[at].encode())
            at = end or at + 1
        return count

    found = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in piece_counts.count_pieces(table(odd_texts), pieces).collect()}
    for i, text in enumerate(odd_texts):
        words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        assert found[i] == (len(words), sum(map(greedy, words)))
    # "abc" leaves the trie where "abcd" would go on: "ab" ends there and "c" begins anew
    counter = piece_counts.PieceCounter(["▁", "a", "b", "c", "d", "ab", "abcd", "bc"])
    assert counter.count(pa.array(["abc abcd d"]))[1].tolist() == [3 + 2 + 2]
