"""Asking all other parts of a corpus which strings they hold.

Documents are dealt to *blocks* of a few megabytes of text.  A block names
its strings by 64-bit hashes, keeps each name once and sends them, packed
as sorted arrays, to *parts* that own ranges of the hash space.  A part sees
the names of every block and sends back one small number for each.  So a
string that occurs in a third of all documents travels once per block, no
task holds more than its share of names, and no pairs of documents arise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes in a block; a task needs about forty times as much memory.
BLOCK_BYTES = 6_000_000

#: The largest count that is told apart.
MANY = 65_535

ASKED = "block int, part int, names binary"
REPLY = "block int, part int, answers binary"


def text_size(docs: DataFrame, text: str) -> int:
    """UTF-8 bytes in a text column."""
    return docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0


def block_count(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    return int(text_size(docs, text) // block_bytes) + 1


def hashed_block(column: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def ranged_block(docs: DataFrame, column: str, blocks: int) -> Column:
    """Blocks in ascending order of a whole-number column, nulls in the last.

    The bounds are approximate quantiles.  They are looked up in two steps,
    so that a row costs about the root of the number of blocks.
    """
    if blocks == 1:
        return F.lit(0)
    shares = [k / blocks for k in range(1, blocks)]
    found = docs.agg(F.percentile_approx(column, shares, max(10_000, 20 * blocks))).first()[0] or []
    bounds = sorted({int(x) for x in found})
    if not bounds:
        return F.lit(0)
    width = int(len(bounds) ** 0.5) + 1
    groups = [bounds[k : k + width] for k in range(0, len(bounds), width)]
    value = F.col(column).cast("long")
    below = lambda items: F.size(F.filter(items, lambda x: x <= value))
    tops = F.lit([g[0] for g in groups])
    group = below(tops)
    members = F.array(*[F.lit(g) for g in groups])
    place = F.when(group == 0, 0).otherwise((group - 1) * width + below(F.element_at(members, F.greatest(group, F.lit(1)))))
    return F.when(value.isNull(), len(bounds)).otherwise(place).cast("int")


def asked(block: int, names: np.ndarray, parts: int) -> pa.Table:
    """The rows that carry a block's sorted names to the parts."""
    edges = np.array([(k << 64) // parts for k in range(1, parts)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(names, edges).tolist(), len(names)]
    full = [k for k in range(parts) if cuts[k] < cuts[k + 1]]
    return pa.table(
        {
            "block": pa.array([block] * len(full), pa.int32()),
            "part": pa.array(full, pa.int32()),
            "names": pa.array([names[cuts[k] : cuts[k + 1]].tobytes() for k in full], pa.binary()),
        }
    )


def compare(rows: pa.Table, earlier: bool = False) -> pa.Table:
    """Answer all names that one part was sent; see ``replies``."""
    rows = rows.sort_by("block")
    names = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["names"]]
    every = np.concatenate(names)
    order = np.argsort(every, kind="stable")
    ranked = every[order]
    first = np.ones(len(ranked), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    answers = np.empty(len(every), np.uint16)
    if earlier:
        answers[order] = ~first
    else:
        starts = np.flatnonzero(first)
        counts = np.diff(np.append(starts, len(ranked)))
        answers[order] = np.repeat(np.minimum(counts, MANY).astype(np.uint16), counts)
    cuts = np.cumsum([len(x) for x in names])[:-1]
    return pa.table(
        {
            "block": rows["block"],
            "part": rows["part"],
            "answers": pa.array([x.tobytes() for x in np.split(answers, cuts)], pa.binary()),
        }
    )


def replies(questions: DataFrame, earlier: bool = False) -> DataFrame:
    """For each name 16 bits: how often all blocks together sent it, 65,535 at most.

    With ``earlier`` it is 1 if a block of a smaller number holds the name,
    else 0.
    """
    return questions.groupBy("part").applyInArrow(lambda rows: compare(rows, earlier), REPLY)


def ask(blocks: DataFrame, names_of: Callable[[pa.Table], np.ndarray], parts: int) -> DataFrame:
    """Questions of all blocks; ``names_of`` gives a block's sorted names."""

    def send(rows: pa.Table) -> pa.Table:
        return asked(rows["block"][0].as_py(), names_of(rows), parts)

    return blocks.groupBy("block").applyInArrow(send, ASKED)


def joined(rows: pa.Table) -> np.ndarray:
    """The answers to a block, in the order of the names it sent."""
    if not rows.num_rows:
        return np.zeros(0, np.uint16)
    return np.concatenate([np.frombuffer(x.as_buffer(), np.uint16) for x in rows.sort_by("part")["answers"]])


def carried(docs: DataFrame, skip: Iterable[str]) -> Column:
    """All other columns of a row as one, so that their names cannot clash."""
    rest = [c for c in docs.columns if c not in set(skip)]
    return F.struct(*[F.col(f"`{c}`") for c in rest]) if rest else F.struct(F.lit(0).alias("none"))
