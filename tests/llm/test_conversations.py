"""Repaired conversations, compared with a search through all edits. All turns are made up, with faults on purpose."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from firelens.llm import conversation_repair as cr

INITIALS = {"user": "u", "assistant": "a", "system": "s"}


def _order(row: tuple) -> tuple:
    _, turn, role, text = row
    return turn is not None, turn or 0, role, hashlib.md5(text.encode()).hexdigest()


def _expected(rows: list[tuple]) -> tuple:
    """All edits tried in order of cost, then letters, for one conversation."""
    rows, seen, faults = [(i, turn, *(" " if value is None else value for value in rest)) for i, turn, *rest in rows], set(), []
    rows = [row[1:] for row in sorted(rows, key=_order)]
    for _, role, text in rows:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not marks else "duplicate" if (role, text) in seen else None if marks[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        standing = at, roles[-1:], roles == "s"
        if standing in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(standing)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, letters + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, roles, lines))
            if faults[at] in (None, "truncated"):
                more = faults[at] == "truncated"
                heapq.heappush(heap, (cost + more, letters + "K", at + 1, roles + (own[:1] or "?"), (*lines, f"{own}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, letters + "R", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *(faults.count(name) for name in ("blank", "duplicate", "truncated")), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng, rows = random.Random(8), []
    texts = ["Yes.", "No!", "Why?", "and so", "well. \n", "é.", "", " ", "\t\n", None, "\x1c", "A long answer. " * 50]
    for conv_id in range(150):
        due = ["system", *["user", "assistant"] * 40]
        for turn in range(rng.randint(1, 70 if conv_id < 20 else 9)):
            role = due[turn] if rng.random() < 0.7 else rng.choice(["user", "assistant", "system", "tool", "", None])
            text = f"Turn {turn}." if rng.random() < 0.7 else rng.choice(texts)
            rows += [(conv_id, rng.choice([turn, turn, turn, turn + 3, None]), role, text)] * rng.choice([1, 1, 1, 1, 1, 2, 4])
    for conv_id, role in enumerate(["user", "assistant", "system", "tool"], 1000):  # never agree on the costs behind them
        rows += [(conv_id, turn, role, f"Turn {turn}.") for turn in range(60)] + [(conv_id, 60, "user", "Last.")]
    rng.shuffle(rows)
    return rows


def _table(spark, rows):
    return spark.createDataFrame([(*row, 1, 2) for row in rows], "conv_id long, turn long, role string, text string, at int, key int")


@pytest.mark.parametrize("batch_rows", [10_000, 7])
def test_repairs_equal_a_search_through_all_edits(spark, rows, batch_rows):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = {row[0]: tuple(row)[1:] for row in cr.summarise_repairs(_table(spark, rows).repartition(6)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    groups: dict[int, list] = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    assert found == {conv_id: _expected(group) for conv_id, group in groups.items()}


def test_turns_make_up_the_repaired_conversation(spark, rows):
    few = _table(spark, [row for row in rows if row[0] < 30])
    digests = {row.conv_id: (row.audit, row.repaired_sha256) for row in cr.summarise_repairs(few).collect()}
    turns: dict[int, list] = {}
    for row in cr.repair_turns(few).orderBy("conv_id", "place").collect():
        turns.setdefault(row.conv_id, []).append(row)
    for conv_id, edits in turns.items():
        lines = "\n".join(f"{row.role}:{row.text}" for row in edits if row.edit != "D")
        assert digests[conv_id] == ("".join(row.edit for row in edits), hashlib.sha256(lines.encode()).hexdigest())


def test_null_ids_and_empty_tables(spark):
    table = _table(spark, [(None, 0, "user", "Hello."), (None, 1, "assistant", "Hello."), (-1, 0, "user", "Hello.")])
    assert {(row.conv_id, row.audit) for row in cr.summarise_repairs(table).collect()} == {(None, "KK"), (-1, "KI")}
    assert cr.summarise_repairs(table.limit(0)).collect() == []
