"""Repairs the order of roles in conversations with the cheapest edits.

A sound conversation is empty, or has user and assistant in turns, behind at most one system turn. Rows can be kept (K, at
no cost), given the role that is due (R, 2) or deleted (D, 3), and a turn with no text can be inserted (I, 2). Blank rows
and repeated ones must go; one that is cut off, so without an end mark, costs 1 more if it stays. Of equally cheap lists
of edits, the one whose letters come first in ASCII order counts.

The cheapest way is found backwards from the end (Viterbi), also in conversations of any length: they are cut into chunks,
which all start at once, as if each were the last. Where the costs that the next chunk really hands on differ by more than
a constant, the chunk runs again from those, until no new costs turn up. As costs soon differ by a constant only, such a run
mostly ends after a few rows. With the right costs behind each chunk, a last pass then reads the rows in order and edits them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens.llm.texts import column, map_batches, small_batches, store
from firelens.session import run_folder, ship_package

#: Where a conversation stands: at its start, or behind a turn of one of the roles.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: The role that is due next, and the edits still needed if the rows end here.
DUE = (USER, USER, ASSISTANT, USER)
LAST_EDITS = ("", "II", "I", "")
END = (0, 4, 2, 0)
#: Bits of a row's code, besides the number of its role (0 if unknown).
CUT = 4

WHITE = " \t\n\x0b\x0c\r"
KEY = ["conv_id", "at", "role", "hash"]
_SOUND = {"su", "ua", "au"}


@lru_cache(None)
def edit(after: tuple[int, ...], code: int) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Least costs from before a row on, for each standing, and the edits with the standing behind them.

    ``after`` has the least costs from behind the row on. Costs are given less the lowest of them.
    """
    own, cut = code & 3, code // CUT
    ways = []
    for standing, due in enumerate(DUE):
        options = [(3 + after[standing], "D", standing), (2 + cut + after[due], "R", due)]
        if own == due or (own == SYSTEM and standing == START):
            options.append((cut + after[own], "K", own))
        ways.append(min(options))
    best = ways
    for _ in DUE:  # turns may be inserted before the row
        best = [min(way, (2 + best[due][0], "I" + best[due][1], best[due][2])) for way, due in zip(ways, DUE)]
    low = min(best)[0]
    return tuple(cost - low for cost, _, _ in best), tuple(way[1:] for way in best)


def _chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rows of each conversation in a sorted batch as one chunk; only those at its ends may go on elsewhere."""
    ids = column(batch, "conv_id").fill_null(-(1 << 63)).to_numpy()
    begins = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    ends = [*begins[1:].tolist(), len(ids)]
    codes, keys = (column(batch, name).to_numpy() for name in ("code", "key"))
    parts = [pa.array([values[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()) for values in (codes.astype(np.uint8), keys)]
    open_ended = np.zeros(len(begins), bool)
    open_ended[[0, -1]] = True
    return pa.RecordBatch.from_arrays([*(column(batch, name).take(pa.array(begins)) for name in KEY), *parts, pa.array(open_ended)], [*KEY, "codes", "keys", "open"])


def _run_chunks(vectors: list[tuple[int, ...]]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Run chunks backwards from each of the given costs, and give the costs before them."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        tried = []
        for codes in column(batch, "codes").to_pylist():
            first: list[tuple[int, ...]] = []
            tried.append([])
            for after in vectors:
                costs, path = after, []
                for place, code in enumerate(reversed(codes)):
                    costs = edit(costs, code)[0]
                    if first and costs == first[place]:  # from here on, both runs differ by a constant
                        costs = first[-1]
                        break
                    path.append(costs)
                first = first or path
                tried[-1].append({"after": after, "before": costs})
        kind = pa.list_(pa.struct([("after", pa.list_(pa.int32())), ("before", pa.list_(pa.int32()))]))
        return pa.RecordBatch.from_arrays([*(column(batch, name) for name in KEY), pa.array(tried, kind)], [*KEY, "tried"])

    return run


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in (part for whole in batches for part in small_batches(whole)):
        yield from zip(*(values.to_pylist() for values in batch.columns))


def _stitch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The costs behind each chunk, from the last chunk of a conversation to its first."""
    for _, chunks in groupby(_rows(batches), lambda row: row[0]):
        costs = END
        for *key, tried in chunks:
            yield pa.RecordBatch.from_arrays([*(pa.array([v], t) for v, t in zip(key, (pa.int64(), pa.int64(), pa.string(), pa.string()))), pa.array([costs], pa.list_(pa.int32()))], [*KEY, "after"])
            costs = next(tuple(way["before"]) for way in tried if tuple(way["after"]) == costs)


class Turn(NamedTuple):
    """One edit: its letter, the fault of its row if any, the role and text that result, and the row's former role and turn."""

    edit: str
    fault: str | None
    role: str
    text: str
    old_role: str | None
    turn: int | None


def _edited(rows: Iterable[tuple]) -> Iterator[Turn]:
    """The edits of one conversation, from its rows in order with each chunk's plan before its first row."""
    standing, keys, ways, at = START, np.zeros(0, np.int64), [], 0
    for _, turn, role, text, blank, key, codes, new_keys, after in rows:
        if codes is not None:
            keys, ways, at, costs = np.frombuffer(new_keys, np.int64).tolist(), [], 0, tuple(after or END)
            for code in reversed(codes):
                costs, way = edit(costs, code)
                ways.append((code, way))
            ways.reverse()
        elif at == len(keys) or key != keys[at]:
            yield Turn("D", "blank" if blank else "duplicate", role, text, role, turn)
        else:
            code, way = ways[at]
            letters, after_row = way[standing]
            fault = "truncated" if code >= CUT else None
            for letter in letters:
                if letter == "I":
                    standing = DUE[standing]
                    yield Turn("I", None, ROLES[standing], "", None, None)
                else:
                    yield Turn(letter, fault, ROLES[DUE[standing]] if letter == "R" else role, text, role, turn)
            standing, at = after_row, at + 1
    for letter in LAST_EDITS[standing]:
        standing = DUE[standing]
        yield Turn(letter, None, ROLES[standing], "", None, None)


def _arranged(conversations: DataFrame) -> DataFrame:
    """All rows in order, each conversation in one partition, with the plans of its chunks between them."""
    spark = conversations.sparkSession
    folder = run_folder(spark, "conversation-repair")
    ship_package(spark)
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")))
    rows = rows.withColumns({"at": F.coalesce("turn", F.lit(-(1 << 63))), "hash": F.md5("text"), "end": F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))})

    # Only the first of equal rows may stay, and only if it has a text.
    initial = "instr('sua', left(role, 1)) * if(role = '', 0, 1)"
    stay = rows.where("end <> ''").groupBy("conv_id", "role", "hash").agg(F.min("at").alias("at"), F.max(F.expr("if(end in ('.', '!', '?'), 0, 1)")).alias("cut"))
    stay = stay.select(*KEY, F.expr(f"{initial} + {CUT} * cut").alias("code"), F.xxhash64("at", "role", "hash").alias("key"))
    chunks = map_batches(stay.repartitionByRange(*KEY).sortWithinPartitions(*KEY), _chunks, "conv_id long, at long, role string, hash string, codes binary, keys binary, open boolean")
    chunks = store(chunks, f"{folder}/chunks")

    open_ended, tried, known, new = chunks.where("open"), [], set(), {END}
    while new:
        known |= new
        done = map_batches(open_ended.select(*KEY, "codes"), _run_chunks(sorted(new)), "conv_id long, at long, role string, hash string, tried array<struct<after: array<int>, before: array<int>>>")
        tried.append(store(done, f"{folder}/pass-{len(tried)}"))
        new = {tuple(row.before) for row in tried[-1].selectExpr("inline(tried)").select("before").distinct().collect()} - known
    passes = tried[0]
    for done in tried[1:]:
        passes = passes.unionAll(done)
    passes = passes.groupBy(*KEY).agg(F.flatten(F.collect_list("tried")).alias("tried")).repartition("conv_id")
    behind = passes.sortWithinPartitions(*(F.desc(name) for name in KEY)).mapInArrow(_stitch, "conv_id long, at long, role string, hash string, after array<int>")
    same = [F.col(f"c.{name}").eqNullSafe(F.col(f"b.{name}")) for name in KEY]
    plans = chunks.alias("c").join(store(behind, f"{folder}/costs").alias("b"), same, "left").select("c.*", "b.after")

    everything = rows.selectExpr(*KEY, "turn", "text", "end = '' as blank", "xxhash64(at, role, hash) as key").unionByName(plans.drop("open"), allowMissingColumns=True)
    everything = everything.repartition("conv_id").sortWithinPartitions(*KEY, F.col("codes").isNull())
    return everything.select("conv_id", "turn", "role", "text", "blank", "key", "codes", "keys", "after")


def repair_turns(conversations: DataFrame) -> DataFrame:
    """The edits of each conversation in order: ``conv_id``, ``place``, ``edit``, ``fault``, ``role``, ``text`` and ``turn``.

    Rows without the edit D make up the repaired conversation. See ``summarise_repairs`` for odd rows.
    """
    names = ["conv_id", "place", "edit", "fault", "role", "text", "turn"]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64())

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(_rows(batches), lambda row: row[0]):
            for place, one in enumerate(_edited(rows)):
                yield conv_id, place, one.edit, one.fault, one.role, one.text, one.turn

    return _arranged(conversations).mapInArrow(lambda batches: _batches(edits(batches), names, kinds), "conv_id long, place long, edit string, fault string, role string, text string, turn long")


def _batches(rows: Iterator[tuple], names: list[str], kinds: tuple[pa.DataType, ...], size: int = 2_000) -> Iterator[pa.RecordBatch]:
    """Rows put together to batches."""
    gathered = []
    for row in rows:
        gathered.append(row)
        if len(gathered) == size:
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*gathered), kinds)], names)
            gathered = []
    if gathered:
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*gathered), kinds)], names)


def summarise_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, the cost and the letters of its edits, and a digest of the result.

    ``gaps`` counts the numbers missing between the lowest and the highest turn. ``blank``, ``duplicate`` and ``truncated``
    count rows by their first fault, and ``illegal`` neighbours whose roles may not follow each other. The digest covers
    lines of role, colon and text; it is worked out row by row, as a conversation may be larger than any string.

    Rows are taken by ``turn``, null first; equal turns by role, then in a fixed order that depends on the text. Null roles
    and texts count as one space, and rows with a null ``conv_id`` as one conversation. Repeated rows are duplicates. Steps
    write their results under the session's checkpoint folder.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), lambda row: row[0]):
            n, letters, digest, joint = dict.fromkeys(counts, 0), [], hashlib.sha256(), b""
            last_role = first_turn = last_turn = None
            turns = 0
            for edit_, fault, role, text, old_role, turn in _edited(rows):
                letters.append(edit_)
                n["cost"] += {"K": 0, "D": 3}.get(edit_, 2) + (fault == "truncated" and edit_ != "D")
                if fault:
                    n[fault] += 1
                if edit_ != "D":
                    digest.update(joint + f"{role}:{text}".encode())
                    joint = b"\n"
                if edit_ != "I":
                    n["illegal"] += last_role is not None and last_role[:1] + old_role[:1] not in _SOUND
                    last_role = old_role
                    if turn is not None and turn != last_turn:
                        first_turn, last_turn, turns = turn if first_turn is None else first_turn, turn, turns + 1
            if turns:
                n["gaps"] = last_turn - first_turn + 1 - turns
            yield conv_id, *n.values(), "".join(letters), digest.hexdigest()

    kinds = (pa.int64(),) * 7 + (pa.string(), pa.string())
    names = ["conv_id", *counts, "audit", "repaired_sha256"]
    schema = ", ".join(["conv_id long", *(f"{name} long" for name in counts), "audit string", "repaired_sha256 string"])
    return _arranged(conversations).mapInArrow(lambda batches: _batches(summaries(batches), names, kinds), schema)
