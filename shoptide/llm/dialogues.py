"""Repairing the structure of conversations at the least cost.

A repaired conversation holds an optional system turn and then pairs of a
user and an assistant turn, or nothing at all.  Turns are kept, given another
role, deleted or inserted, each at a whole-number cost.  A place in the
conversation and the role last seen make a node of a lattice, an edit is an
arc, and the cheapest repair is a shortest path.

The path is found by auction (Bertsekas): every node has a price, a path is
extended along an arc whose cost equals the fall in price, and where there is
none the price of the path's last node rises and the path contracts.  Origins
are taken from the last turn backwards and prices are kept, so each path soon
meets a node whose price is final.  In the end every price is the cost of the
rest of the way, and exactly the arcs of cheapest repairs are tight.  The
repair follows tight arcs and prefers the edit that comes first in the
alphabet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, LEFT_TRUNCATED = 0, 1, 2, 5, 5

_GAPS = " \t\n\v\f\r"
#: Role last seen: none, system, user, assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_LEGAL = {"su", "ua", "au"}
_ROWS, _CHARS = 1000, 4_000_000

_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"


def _arcs(code: str, last: int) -> list[tuple[str, int, int, int]]:
    """Edits at a turn: initial, cost, turns passed and the role seen then.

    ``code`` is empty behind the last turn; else it holds the role's initial,
    and ``!`` for a turn that must go or ``~`` for a truncated one.
    """
    turn = _ASSISTANT if last == _USER else _USER
    if not code:
        return [("I", INSERT, 0, turn)]
    arcs = [("D", DELETE, 1, last), ("I", INSERT, 0, turn)]
    if code[-1] != "!":
        more = LEFT_TRUNCATED if code[-1] == "~" else 0
        own = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}.get(code[0])
        if own == turn or own == _SYSTEM and last == _NONE:
            arcs.append(("K", KEEP + more, 1, own))
        arcs.append(("R", REROLE + more, 1, turn))
    return arcs


_ARCS = {(code, last): _arcs(code, last) for last in range(4) for code in ["", *(role + mark for role in "sua-" for mark in ".!~")]}


@lru_cache(4096)
def cheapest_edits(codes: tuple[str, ...]) -> tuple[int, str]:
    """The least cost of a repair and the initials of its edits, the first in the alphabet among equals."""
    end = len(codes)
    price = [[0] * 4 for _ in range(end + 1)]
    final = [[False] * 4 for _ in range(end + 1)]
    final[end][_NONE] = final[end][_ASSISTANT] = True
    at = [*codes, ""]
    for place in range(end, -1, -1):
        if place < end:
            # No arc falls by more than its cost if a place starts at the least price behind it.
            price[place] = [min(price[place + 1])] * 4
        for origin in range(4):
            path = [(place, origin)]
            while not final[path[-1][0]][path[-1][1]]:
                k, last = path[-1]
                cost, step, role = min((c + price[k + s][r], s, r) for _, c, s, r in _ARCS[at[k], last])
                if cost > price[k][last]:
                    price[k][last] = cost
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append((k + step, role))
            for k, last in path:
                final[k][last] = True
    edits, k, last = [], 0, _NONE
    while k < end or last not in (_NONE, _ASSISTANT):
        edit, _, step, last = next(arc for arc in _ARCS[at[k], last] if arc[1] + price[k + arc[2]][arc[3]] == price[k][last])
        edits.append(edit)
        k += step
    return price[0][_NONE], "".join(edits)


def repaired(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The turns that ``edits`` leave."""
    out, rest = [], iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit in "IR":
            role = "assistant" if out and out[-1]["role"][:1] == "u" else "user"
        if edit != "D":
            out.append({"role": role, "text": text})
    return out


def examined(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given in order."""
    seen, codes, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        end = text.rstrip(_GAPS)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "-"
        codes.append(initial + {None: ".", "truncated": "~"}.get(fault, "!"))
    cost, edits = cheapest_edits(tuple(codes))
    numbers = {number for number, _, _ in turns if number is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **faults,
        "illegal": sum(a[1][:1] + b[1][:1] not in _LEGAL for a, b in zip(turns, turns[1:])),
        "cost": cost,
        "audit": edits,
        "repaired": repaired([turn[1:] for turn in turns], edits),
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for low in range(0, batch.num_rows, _ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(low, _ROWS).columns))


def _examine(schema: pa.Schema):
    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, chars = [], 0
        for conv, rows in groupby(_rows(batches), itemgetter(0)):
            turns = [(turn, role, text) for _, turn, role, text, there in rows if there]
            out.append({"conv_id": conv, **examined(turns)})
            chars += sum(len(text) for _, _, text in turns)
            if len(out) >= _ROWS or chars >= _CHARS:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, chars = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    return examine


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Count the faults of every conversation and repair it at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  ``conversations`` may name, in ``conv_id``, conversations to
    report even if they have no turns left.  Returns for each one:

    * ``gaps``, the turn numbers missing between the first and the last;
    * ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated``
      (not ended by ``.``, ``!`` or ``?``) turns, each counted under its first
      fault, and ``illegal``, the neighbours that may not follow each other;
    * ``cost`` and ``audit`` of the repair: the initials of Keep (0), Rerole
      (1), Delete (2) and Insert (5) in order.  Blank and duplicate turns must
      go, truncated ones cost 5 more if they stay;
    * ``repaired``, the roles and texts afterwards.

    Null roles and texts count as empty.  Turns without a number come first;
    turns that share a number are ordered by role and text.  Rows with a null
    ``conv_id`` form one conversation.  A conversation is held in one task.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    text = lambda column: F.coalesce(F.col(column), F.lit("")).alias(column)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"), F.lit(True).alias("there"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.union(ids.select("conv_id", F.lit(None).cast("long"), F.lit(""), F.lit(""), F.lit(False)))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_examine(to_arrow_schema(StructType.fromDDL(_REPORT))), _REPORT)
