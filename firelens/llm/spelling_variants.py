"""Groups spelling variants: words that differ by one letter, with the commonest of them as the form of the others.

Of two words that differ by one letter, one half of either stands unchanged at the same end of the other. So words meet
in blocks by their halves, and each block's words are indexed as one text with a mark before every word. The index is
a bidirectional FM-index: a run of letters found so far is an interval of ranks in the sorted text and one in the
sorted mirrored text, and either can be narrowed by one more letter on its side. The unchanged half is looked up first,
letter by letter outwards to the mark, and then the other half on the other side, where one letter may differ.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens.llm.texts import store
from firelens.session import run_folder, ship_package

#: Letters that words are made of, besides A to Z, which count as a to z.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that one block takes, and searches that run at once in it.
BLOCK_WORDS = 50_000
SEARCHES = 4_000

LEFT, RIGHT = 0, 1
_STEP = (-1, 1)
_CODE = np.zeros(256, np.int64)  # 0 is the mark between words
_CODE[[*range(97, 123), *range(192, 256)]] = np.arange(1, 91)
_DIGITS = range(6, -1, -1)


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words as one text of letter codes with a mark before and behind each, and the place of each word's first letter."""
    starts = np.cumsum([1, *(len(word) + 1 for word in words)])
    return _CODE[np.frombuffer(("\n" + "\n".join(words) + "\n").encode("latin-1"), np.uint8)], starts[:-1]


class Found(NamedTuple):
    """Runs of letters found in the index: the search each belongs to, its first rank on either side, and its occurrences."""

    search: np.ndarray
    ranks: np.ndarray
    size: np.ndarray

    def pick(self, which: np.ndarray) -> Found:
        return Found(self.search[which], self.ranks[:, which], self.size[which])


def _together(parts: list[Found]) -> Found:
    return Found(*(np.concatenate(values, axis=-1) for values in zip(*parts)))


class _Ranks:
    """The letters before all sorted rotations of a text, kept so that one kind's share of any interval is found at once.

    There is one row of counts for each binary digit of the letter codes (a wavelet matrix).
    """

    def __init__(self, text: np.ndarray):
        rank, width, size = text, 1, len(text)
        while True:  # sort rotations by ever longer beginnings
            keys = rank * size + np.roll(rank, -width)
            self.order = np.argsort(keys)
            keys = keys[self.order]
            new = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
            rank = np.empty(size, np.int64)
            rank[self.order] = new
            if new[-1] == size - 1:
                break
            width *= 2
        before, self.rows = text[self.order - 1], []
        for digit in _DIGITS:
            one = (before >> digit & 1).astype(bool)
            self.rows.append((digit, np.concatenate([[0], np.cumsum(one)]), size - int(one.sum())))
            before = np.concatenate([before[~one], before[one]])
        counts = np.bincount(text, minlength=len(_CODE))
        kinds, places = np.unique(before, return_index=True)
        self.shift = np.cumsum(counts) - counts
        self.shift[kinds] -= places

    def narrow(self, low: np.ndarray, high: np.ndarray, letters: np.ndarray | None) -> tuple[np.ndarray, ...]:
        """Intervals for one more letter, the given one or each that occurs.

        Returns the number of the interval each came from, its letter, its own bounds, and how many occurrences of lower
        letters the old interval has.
        """
        source, letter, lower = np.arange(len(low)), np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
        for digit, ones, zeros in self.rows:
            ones_low, ones_high = ones[low], ones[high]
            zeros_low, zeros_high = low - ones_low, high - ones_high
            if letters is None:
                lower = np.concatenate([lower, lower + zeros_high - zeros_low])
                low, high = np.concatenate([zeros_low, ones_low + zeros]), np.concatenate([zeros_high, ones_high + zeros])
                source, letter = np.concatenate([source, source]), np.concatenate([letter, letter + (1 << digit)])
            else:
                one = (letters[source] >> digit & 1).astype(bool)
                lower = lower + np.where(one, zeros_high - zeros_low, 0)
                low, high = np.where(one, ones_low + zeros, zeros_low), np.where(one, ones_high + zeros, zeros_high)
            some = high > low
            source, letter, lower, low, high = source[some], letter[some], lower[some], low[some], high[some]
        letter = letter if letters is None else letters[source]
        return source, letter, low + self.shift[letter], high + self.shift[letter], lower


class WordIndex:
    """A bidirectional FM-index over distinct words."""

    def __init__(self, words: list[str]):
        text = _codes(words)[0][:-1]  # the last word is followed by the first mark
        self.sides = [_Ranks(text), _Ranks(text[::-1])]
        self.size = len(text)
        #: The word behind each mark, in the order of the sorted text, where marks come first.
        self.word = np.searchsorted(np.flatnonzero(text == 0), self.sides[LEFT].order[: len(words)])

    def extend(self, found: Found, side: int, letters: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, Found]:
        """Runs that are one letter longer on a side, with the number of the shorter run and the letter of each."""
        low = found.ranks[side]
        source, letter, low, high, lower = self.sides[side].narrow(low, low + found.size, letters)
        ranks = found.ranks[:, source]
        ranks[side] = low
        ranks[1 - side] += lower
        return source, letter, Found(found.search[source], ranks, high - low)

    def follow(self, found: Found, text: np.ndarray, at: np.ndarray, side: int) -> Found:
        """Extend each run by the letters of ``text`` from its place ``at`` on, up to the next mark."""
        done = [found.pick(np.zeros(0, np.int64))]
        while len(at):
            source, letter, found = self.extend(found, side, text[at])
            at = at[source] + _STEP[side]
            done.append(found.pick(letter == 0))
            found, at = found.pick(letter > 0), at[letter > 0]
        return _together(done)

    def near(self, words: list[str], same: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a number in ``words`` and an indexed word one letter apart, each once.

        With ``same`` LEFT, pairs whose first half is the same; with RIGHT, those where only the second half is.
        """
        text, starts = _codes(words)
        middle = starts + np.array([len(word) // 2 for word in words])
        whole = Found(np.arange(len(words)), np.zeros((2, len(words)), np.int64), np.full(len(words), self.size))
        begins = (middle - 1, middle)  # the letter next to the middle on either side
        found = halves = self.follow(whole, text, begins[same], same)
        side = 1 - same
        at, step, parts, places = begins[side][found.search], _STEP[side], [], []
        while len(at):
            own = text[at]
            gone = (own > 0) & (text[np.where(own > 0, at + step, at)] != own)  # of equal letters in a row, the last one is left out
            source, letter, longer = self.extend(found, side)
            new = (letter > 0) & (letter != own[source])
            other = new & (own[source] > 0)
            parts += [found.pick(gone), longer.pick(new), longer.pick(other)]
            places += [at[gone] + step, at[source][new], at[source][other] + step]
            on = (letter == own[source]) & (letter > 0)
            found, at = longer.pick(on), at[source][on] + step
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        result = self.follow(_together(parts), text, np.concatenate(places), side)
        search, rank = result.search, result.ranks[LEFT]
        if same == RIGHT:
            halves = self.follow(whole, text, begins[LEFT], LEFT)
            low, size = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
            low[halves.search], size[halves.search] = halves.ranks[LEFT], halves.size
            new = (rank < low[search]) | (rank >= low[search] + size[search])
            search, rank = search[new], rank[new]
        return search, self.word[rank]


def _near_in_block(table: pa.Table) -> pa.Table:
    """For each word searched in a block, how many near words it has there, and the commonest of them."""
    same = table["side"][0].as_py()
    table = table.group_by("word").aggregate([("n", "max"), ("indexed", "max"), ("searched", "max")]).sort_by("word")
    known, asked = table.filter(table["indexed_max"]), table.filter(table["searched_max"])["word"].to_pylist()
    names, counts, out = known["word"], known["n_max"].to_numpy(), []
    index = WordIndex(names.to_pylist()) if len(names) and asked else None
    for begin in range(0, len(asked) if index else 0, SEARCHES):
        words = asked[begin : begin + SEARCHES]
        search, near = index.near(words, same)
        order = np.lexsort((near, -counts[near], search))
        search, first, n_near = np.unique(search[order], return_index=True, return_counts=True)
        best = near[order][first]
        out.append(pa.table([pa.array(words).take(pa.array(search)), pa.array(n_near), pa.array(counts[best]), names.take(pa.array(best))], ["word", "n_near", "near_n", "near"]))
    empty = pa.table([pa.array([], t) for t in (pa.string(), pa.int64(), pa.int64(), pa.string())], ["word", "n_near", "near_n", "near"])
    return pa.concat_tables([empty, *(part.cast(empty.schema) for part in out)]).combine_chunks()


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``near_n`` and ``near``: for words with near ones, their number and the commonest.

    ``words`` has distinct words of two letters at least (``word``) with their counts (``n``). Of equally common near
    words the first in code-point order is taken.
    """
    ship_package(words.sparkSession)
    # A word is searched by its own halves, and found by those that a word one letter longer or shorter has.
    halves = words.selectExpr(
        "word", "n",
        """inline(array(
            struct(0 as side, left(word, (length(word) - 1) div 2) as half, length(word) % 2 = 1 as searched),
            struct(0 as side, left(word, (length(word) + 1) div 2) as half, length(word) % 2 = 0 as searched),
            struct(1 as side, right(word, length(word) div 2) as half, length(word) % 2 = 0 as searched),
            struct(1 as side, right(word, length(word) div 2 + 1) as half, length(word) % 2 = 1 as searched)))""",
    )
    blocks = max(1, words.count() * 2 // BLOCK_WORDS)
    # A half with more words than a block takes is split: each part is indexed once for every part that is searched.
    split = halves.groupBy("side", "half").count().where(F.col("count") > BLOCK_WORDS)
    split = split.select("side", "half", F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("parts"))
    halves = halves.join(split, ["side", "half"], "left").withColumn("part", F.expr("if(parts is null, 0, pmod(xxhash64(word), parts))"))
    dealt = halves.selectExpr(
        "side", "half", "word", "n", "part", "searched", "parts",
        "explode(sequence(0, coalesce(parts, 1) - 1)) as other",
    ).selectExpr(
        "side", "half", "word", "n", "parts",
        """inline(array(
            struct(part as row, other as col, true as indexed, searched and part = other as searched),
            struct(other as row, part as col, false as indexed, searched and part <> other as searched)))""",
    ).where("indexed or searched")
    block = F.expr(f"if(parts is null, pmod(xxhash64(half), {blocks}), xxhash64(half, row, col))")
    near = dealt.select("side", block.alias("block"), "word", "n", "indexed", "searched").groupBy("side", "block")
    near = near.applyInArrow(_near_in_block, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).selectExpr("word", "n_near", "-best.n as near_n", "best.word as near")


def split_words(documents: DataFrame, shortest: int = 5) -> DataFrame:
    """``doc_id`` and ``word`` for each word of ``shortest`` letters or more, in lower case as far as A to Z go.

    Null texts have no words, and those of a repeated row come again.
    """
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    return runs.where(F.length("run") >= shortest).select("doc_id", F.translate("run", UPPER, LOWER).alias("word"))


def count_words(words: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word`` and ``n`` for words (``word``) that are long enough and occur ``fewest`` times or more."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def group_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for distinct words (``word``) with counts (``n``).

    A word's form is its commonest near word, if that is at least twice as common; its root is where the forms lead in the
    end, the word itself if it has none. An empty table gives an empty one. Steps write their results under the session's
    checkpoint folder.
    """
    folder = run_folder(words.sparkSession, "spelling-variants")
    words = store(words.select("word", "n"), f"{folder}/words")
    found = words.join(near_words(words), "word", "left").withColumn("takes", F.expr("coalesce(near_n >= 2 * n, false)"))
    found = found.selectExpr("word", "n", "coalesce(n_near, 0L) as n_near", "if(takes, near, null) as form", "if(takes, near_n, null) as form_n")
    found = store(found, f"{folder}/forms")
    roots, turn, on = found.where("form is not null").selectExpr("word", "form as root"), 0, 1
    while on:  # each turn doubles the steps taken; as counts double with each step, few turns do
        turn += 1
        ahead = roots.selectExpr("word as root", "root as next")
        roots = store(roots.join(ahead, "root", "left").selectExpr("word", "coalesce(next, root) as root", "next is not null as moved"), f"{folder}/roots-{turn}")
        on = roots.where("moved").count()
    found = found.join(roots.select("word", "root"), "word", "left")
    return found.selectExpr("word", "form", "coalesce(root, word) as root", "n", "n_near", "form_n")
