"""Repairs the structure of conversations: an optional system turn, then user and assistant in turns.

Finding the cheapest edits is a walk through a small automaton. All that matters
about the rest of a conversation is what each state of the automaton still costs, less
the cheapest; there are only a few such cost vectors. So the change of the vector
over every block of four turns is worked out once, and a conversation is processed
from its end by one lookup per block. Its blocks are then expanded to find the edits.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
RESTORE, DELETE, TRUNCATED = 3, 4, 3  # costs; inserting a turn or changing its role restores the order
BLOCK = 4

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_NEXT = (2, 2, 3, 2)  # by a user turn, but for an assistant turn after a user's
_KEEP = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_FINAL = (0, 3)
# Symbols: 0 no turn, 1 a turn that must go, then whole and truncated turns by their role's initial.
_INITIALS = ("other", "s", "u", "a")
_SYMBOLS = 2 + 2 * len(_INITIALS)


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    for _ in range(3):
        costs = [min(c, RESTORE + costs[_NEXT[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


def _kept(symbol: int, q: int) -> int | None:
    """The state after a turn that stays as it is, if it may."""
    return _KEEP.get(_INITIALS[(symbol - 2) // 2], {}).get(q) if symbol > 1 else None


def _before(symbol: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """What each state costs before a turn, given the costs after it."""
    if symbol == 0:
        return after
    costs = [DELETE + c for c in after]
    if symbol > 1:
        late = TRUNCATED * (symbol % 2)
        for q in range(4):
            kept = _kept(symbol, q)
            costs[q] = min(costs[q], late + RESTORE + after[_NEXT[q]], *([] if kept is None else [late + after[kept]]))
    return _with_inserts(costs)


@functools.lru_cache(maxsize=1)
def _tables() -> tuple[list[tuple[float, ...]], np.ndarray]:
    """All cost vectors (the first is that of the end), and the vector before each block by the one after it."""
    vectors = [_with_inserts([0.0 if q in _FINAL else np.inf for q in range(4)])]
    steps: list[list[int]] = []
    for vector in vectors:  # grows while new ones turn up
        steps.append([])
        for symbol in range(_SYMBOLS):
            costs = _before(symbol, vector)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in vectors:
                vectors.append(costs)
            steps[-1].append(vectors.index(costs))
    step = np.array(steps)
    blocks = np.arange(len(vectors))[:, None]
    for _ in range(BLOCK):
        blocks = step[blocks].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, blocks


@functools.lru_cache(maxsize=1 << 18)
def _expand(vector: int, block: int, q: int) -> tuple[str, int, int]:
    """Edits of one block from state `q`, the state after it, and their cost; of equally cheap ones the first in ASCII order."""
    symbols = [block // _SYMBOLS**i % _SYMBOLS for i in range(BLOCK)][::-1]
    costs = [_tables()[0][vector]]
    for symbol in reversed(symbols):
        costs.insert(0, _before(symbol, costs[0]))
    edits, paid, i = "", 0, 0
    while i < BLOCK:
        symbol, here, after = symbols[i], costs[i][q], costs[i + 1]
        kept, late = _kept(symbol, q), TRUNCATED * (symbol > 1 and symbol % 2)
        if symbol == 0:
            i += 1
        elif DELETE + after[q] == here:
            edits, paid, i = edits + "D", paid + DELETE, i + 1
        elif RESTORE + costs[i][_NEXT[q]] == here:
            edits, paid, q = edits + "I", paid + RESTORE, _NEXT[q]
        elif kept is not None and late + after[kept] == here:
            edits, paid, q, i = edits + "K", paid + late, kept, i + 1
        else:
            edits, paid, q, i = edits + "R", paid + late + RESTORE, _NEXT[q], i + 1
    return edits, q, paid


def cheapest_edits(symbols: bytes | bytearray) -> tuple[str, int]:
    """The cheapest edits of a conversation's turns, given as symbols, and their cost."""
    padded = np.frombuffer(bytes(symbols) + b"\0" * (-len(symbols) % BLOCK), np.uint8).reshape(-1, BLOCK)
    blocks = (padded @ _SYMBOLS ** np.arange(BLOCK)[::-1]).tolist()
    table, after = _tables()[1], [0]
    for block in reversed(blocks):
        after.append(int(table[after[-1], block]))
    edits, q, cost = [], 0, 0
    for block, vector in zip(blocks, after[-2::-1], strict=True):
        part, q, paid = _expand(vector, block, q)
        edits.append(part)
        cost += paid
    while q not in _FINAL:
        edits.append("I")
        q, cost = _NEXT[q], cost + RESTORE
    return "".join(edits), cost


_ORDER = ["conv_id", "turn", "role", "start", "digest"]


def _turns(rows: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    # A turn number shared by several rows: they stand by role and text.
    return rows.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.left(text, F.lit(32)).alias("start"), F.unhex(F.md5(text)).alias("digest"),
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of rows (conv_id, turn, initial, fault) in order; keeps a byte per turn."""
    out: list[tuple] = []
    for conv, turns in groupby(_rows(batches), key=lambda r: r[0]):
        symbols, faults, before, lowest, last, distinct, illegal = bytearray(), [0] * 4, None, None, None, 0, 0
        for _, turn, initial, fault in turns:
            kind = initial if initial in _INITIALS else "other"
            symbols.append(1 if fault in (1, 2) else 2 + 2 * _INITIALS.index(kind) + (fault == 3))
            faults[fault] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != last:
                lowest, last, distinct = turn if lowest is None else lowest, turn, distinct + 1
        edits, cost = cheapest_edits(symbols)
        gaps = last - lowest + 1 - distinct if distinct else 0
        out.append((conv, gaps, *faults[1:], illegal, cost, edits))
        if len(out) == 1000:
            yield _batch(out)
            out = []
    if out:
        yield _batch(out)


_AUDIT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def _batch(rows: list[tuple], names: list[str] = _AUDIT) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)


def audit_conversations(rows: DataFrame) -> DataFrame:
    """Faults of each conversation's turns, and the cheapest edits that give it a sound structure.

    `rows` has conv_id, turn, role and text; turns stand by number, nulls first. A
    turn's first fault counts: `blank`, `duplicate` (role and text came earlier) or
    `truncated` (no . ! or ? at its end). `gaps` counts missing turn numbers, `illegal`
    neighbours whose roles may not follow each other. `audit` has a letter per edit: K keeps
    a turn, R gives it the role user or assistant, D deletes it (a must for blank and
    duplicate ones), I inserts an empty one. A null role or text is one space; rows without a conv_id are a
    conversation of their own; empty tables give no rows.
    """
    text, initial = F.rtrim("text", F.lit(WHITE_SPACE)), F.left("role", F.lit(1))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = F.when(F.col("blank"), 1).when(F.col("copy") > 1, 2).when(F.col("cut"), 3).otherwise(0)
    turns = _turns(rows).withColumn("blank", text == "").withColumn("cut", ~F.right(text, F.lit(1)).isin(".", "!", "?")).drop("text")
    # Texts stay behind: a task sees a few bytes of each turn, and repeated texts of one conversation meet in it anyway.
    turns = turns.repartition("conv_id").withColumn("copy", F.row_number().over(copies)).sortWithinPartitions(*_ORDER, "copy")
    types = ", ".join(f"{c} bigint" for c in _AUDIT[1:-1])
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {types}, audit string"
    return turns.select("conv_id", "turn", initial, fault).mapInArrow(_audit, schema)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns of rows (conv_id, audit, role, text), a conversation's audit before its turns; keeps one turn at a time."""
    out: list[tuple] = []
    size = 0
    names = ["conv_id", "place", "role", "text", "edit", "sha256"]
    for conv, turns in groupby(_rows(batches), key=lambda r: r[0]):
        edits, at, place, q, running = "", 0, 0, 0, hashlib.sha256()
        for _, audit, role, text in turns:
            if audit is not None:
                edits = audit
            else:
                edit, at = edits[at], at + 1
                if edit == "R":
                    role = "assistant" if q == 2 else "user"
                if edit != "D":
                    q = _KEEP[role[0]][q]
                    running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                    out.append((conv, place, role, text, edit, running.hexdigest()))
                    place, size = place + 1, size + len(text)
            while edits[at : at + 1] == "I":
                role, q, at = "assistant" if q == 2 else "user", _NEXT[q], at + 1
                running.update(f"{chr(10) if place else ''}{role}:".encode())
                out.append((conv, place, role, "", "I", running.hexdigest()))
                place += 1
            if len(out) >= 1000 or size > 1 << 22:
                yield _batch(out, names)
                out, size = [], 0
    if out:
        yield _batch(out, names)


def repair_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits of its audit (see `audit_conversations`).

    `place` numbers them from 0. `sha256` is the digest of the conversation up to the turn, as lines
    `role:text`. Null roles and texts are one space. A conversation whose turns all go gives no rows.
    """
    turns = _turns(rows).withColumn("audit", F.lit(None).cast("string"))
    edits = audits.select("conv_id", "audit").where("audit <> ''")
    both = edits.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), *_ORDER[1:])
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, place bigint, role string, text string, edit string, sha256 string"
    return both.select("conv_id", "audit", "role", "text").mapInArrow(_repair, schema)
