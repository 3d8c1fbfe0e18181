"""Removing byte strings that occur more than once in a corpus.

Every string of ``length`` bytes is assigned an anchor, the place of its
smallest hash of ``_ANCHOR`` bytes.  Equal strings have equal anchors, so the
starts that share an anchor form a cell, and cells are compared first:

1. a cell whose anchor is found once in the corpus holds no repeat;
2. a cell whose whole surroundings are found twice is repeated throughout;
3. the other cells, around the ends of repeated passages, are dealt out by
   their anchors, and the suffixes of those that come together are sorted with
   a difference cover (``suffixes.py``): neighbours in that order show which
   strings are equal.

An anchor with very many different surroundings, such as a line that a third of
all documents hold, would fill one task.  The strings around it are named by
hashes and counted in all parts instead.

Most of a corpus is settled in the first two steps, which move one or two
names for some seventy bytes of text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptide.llm import exchange
from shoptide.llm.suffixes import repeated_starts
from shoptide.llm.textbytes import mixed, span_hashes, text_bytes, window_hashes

#: Bytes in the hash that chooses anchors.
_ANCHOR = 64
#: Surroundings of one anchor that are sorted in one task.
CROWD = 1000
#: Bytes in one suffix array.
_SORTED = 1 << 20
#: Bytes whose anchors are sought at a time, few enough for the processor's cache.
_STEP = 1 << 16
_LOW = np.uint64((1 << 24) - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _cells(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and anchor of every cell, in order."""
    width, found = length - _ANCHOR + 1, []
    ends = offsets[1:][np.diff(offsets) >= length]
    begins = offsets[:-1][np.diff(offsets) >= length]
    usable = np.zeros(len(data) + 1, np.int64)
    np.add.at(usable, begins, 1)
    np.subtract.at(usable, ends - length + 1, 1)
    usable = np.cumsum(usable[:-1]) > 0
    for low in range(0, max(0, len(data) - length + 1), _STEP):
        high = min(len(data), low + _STEP + length - 1)
        ranks = window_hashes(data[low:high], _ANCHOR)
        ranks &= ~_LOW
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        anchors = (_smallest(ranks, width) & _LOW).astype(np.int64) + low
        starts = np.flatnonzero(usable[low : low + len(anchors)])
        found.append((starts + low, anchors[starts]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    starts, anchors = (np.concatenate(x) for x in zip(*found))
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    return starts[first], starts[last], anchors[first]


def _cell_names(data: np.ndarray, cells: tuple[np.ndarray, ...], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of each cell's anchor and of its whole surroundings."""
    low, high, anchor = cells
    order = np.argsort(anchor, kind="stable")
    core = np.empty(len(anchor), np.uint64)
    core[order] = span_hashes(data, anchor[order], anchor[order] + _ANCHOR)
    whole = span_hashes(data, low, high + length)
    return core, mixed(whole + ((high - low) * 1024 + (anchor - low) + 1).astype(np.uint64))


def _sort_cells(rows: pa.Table, length: int, crowd: int, answers: np.ndarray | None) -> dict:
    """A block's cells and, given the answers about them, what is known of each.

    A block asks about each distinct cell by two names: that of its whole
    surroundings and that of its anchor.  If both were sent equally often, the
    anchor has the same surroundings everywhere.  ``repeated`` are cells found
    again as a whole; ``open`` are distinct cells whose strings have to be
    compared, ``crowded`` those of them whose anchor has over ``crowd``
    surroundings.
    """
    data, offsets = text_bytes(rows["text"])
    cells = _cells(data, offsets, length)
    core, whole = _cell_names(data, cells, length)
    whole, at, which, counts = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    names = np.concatenate([whole, core[at]])
    order = np.argsort(names)
    out = {"data": data, "offsets": offsets, "names": names[order]}
    if answers is None:
        return out
    sent = np.empty(len(names), np.int64)
    sent[order] = answers
    places, around = sent[: len(whole)], sent[len(whole) :]
    again = ((places > 1) | (counts > 1))[which]
    left = (around != places) | (around == exchange.MANY)
    out["repeated"] = cells[0][again], cells[1][again]
    for name, some in (("open", left & (around <= crowd)), ("crowded", left & (around > crowd))):
        some = np.flatnonzero(some)[np.argsort(at[some])]
        out[name] = cells[0][at[some]], cells[1][at[some]], core[at[some]], whole[some]
    return out


def _starts(cells: tuple[np.ndarray, ...]) -> np.ndarray:
    """Every start in some cells."""
    size = cells[1] - cells[0] + 1
    return np.repeat(cells[0] - np.cumsum(size) + size, size) + np.arange(size.sum())


def _sent_cells(rows: pa.Table, found: dict, length: int, parts: int) -> pa.Table:
    """Open cells with their text, dealt by their anchors to the parts after the first ``parts``."""
    first, last, core, whole = found["open"]
    raw = found["data"]
    return pa.table(
        {
            "block": pa.array(np.full(len(first), rows["block"][0].as_py() if rows.num_rows else 0), pa.int32()),
            "part": pa.array(parts + (core % np.uint64(parts)).astype(np.int64), pa.int32()),
            "names": pa.array([raw[a:b].tobytes() for a, b in zip(first.tolist(), (last + length).tolist())], pa.binary()),
            "anchor": pa.array(core.view(np.int64)),
            "cell": pa.array(whole.view(np.int64)),
        }
    )


def _repeats_in_cells(rows: pa.Table, length: int) -> pa.Table:
    """Runs of repeated starts in the cells of one part, for the blocks that sent them.

    A run is the name of its cell and its first and last start there.  Places in
    a block would not do, as its rows may come in another order next time.
    Cells of one anchor stay together; a suffix array is built over about a
    megabyte of them at a time.  Cells that several blocks sent enter it once
    and need no answer, as those blocks know that they are repeated.
    """
    rows = rows.sort_by([("anchor", "ascending"), ("cell", "ascending")])
    anchor, cell = rows["anchor"].to_numpy(), rows["cell"].to_numpy()
    new = np.append(True, cell[1:] != cell[:-1])
    single = new & np.append(new[1:], True)
    rows, anchor, single = rows.filter(pa.array(new)), anchor[new], single[new]
    texts = rows["names"].to_pylist()
    ends = np.cumsum([len(x) + 1 for x in texts])
    borders = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(texts))
    found, low = [], 0
    while low < len(texts):
        reach = (ends[low - 1] if low else 0) + _SORTED
        high = int(borders[max(np.searchsorted(borders, low, "right"), np.searchsorted(borders, np.searchsorted(ends, reach), "right") - 1)])
        which, first, last = repeated_starts(texts[low:high], length)
        found.append((which + low, first, last))
        low = high
    which, first, last = (np.concatenate(x) for x in zip(*found))
    which, first, last = which[single[which]], first[single[which]], last[single[which]]
    block, cell = rows["block"].to_numpy()[which], rows["cell"].to_numpy()[which]
    order = np.argsort(block, kind="stable")
    runs = np.stack([cell, first, last], axis=1)[order]
    blocks, cuts = np.unique(block[order], return_index=True)
    return pa.table(
        {
            "block": pa.array(blocks, pa.int32()),
            "part": pa.array([rows["part"][0].as_py()] * len(blocks), pa.int32()),
            "answers": pa.array([x.tobytes() for x in np.split(runs, cuts[1:])][: len(blocks)], pa.binary()),
        }
    )


def _placed(runs: np.ndarray, cells: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """First and last starts in a block of runs that are given by the names of their cells."""
    names = cells[3].view(np.int64)
    order = np.argsort(names)
    at = cells[0][order[np.searchsorted(names, runs[:, 0], sorter=order)]]
    return at + runs[:, 1], at + runs[:, 2]


def _string_names(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return span_hashes(data, starts, starts + length)


def remove_repeated_bytes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 200,
    block_bytes: int = exchange.BLOCK_BYTES,
    crowd: int = CROWD,
) -> DataFrame:
    """Drop every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are UTF-8 bytes; a string never crosses from one document to the
    next, but its other place may be in the same document and may overlap.
    Strings are judged on the input, not on what is left.  Returns a row per
    input row: ``doc_id``, ``kept`` (the bytes left, which may cut through a
    character), ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``carried``, a struct with all other input columns.

    Null text counts as empty; ids are only passed on and may be null or
    repeated.
    """
    if length <= _ANCHOR:
        raise ValueError(f"length must be over {_ANCHOR}")
    count, crowd = exchange.block_count(docs, text_col, block_bytes), min(crowd, _SORTED // (2 * length))
    blocks = docs.select(
        exchange.hashed_block(F.col(id_col), count).alias("block"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        exchange.carried(docs, [id_col, text_col]).alias("carried"),
    )

    def ask_again(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = _sort_cells(rows, length, crowd, exchange.joined(answers))
        names = np.unique(_string_names(found["data"], _starts(found["crowded"]), length))
        strings = exchange.asked(rows["block"][0].as_py() if rows.num_rows else 0, names, count)
        return pa.concat_tables([_sent_cells(rows, found, length, count), strings], promote_options="default")

    def compare(rows: pa.Table) -> pa.Table:
        return _repeats_in_cells(rows, length) if rows["part"][0].as_py() >= count else exchange.compare(rows)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        about = lambda k: answers.filter(pa.compute.equal(pa.compute.divide(answers["part"], count), k))
        found = _sort_cells(rows, length, crowd, exchange.joined(about(0)))
        data, offsets, starts = found["data"], found["offsets"], _starts(found["crowded"])
        names, which, counts = np.unique(_string_names(data, starts, length), return_inverse=True, return_counts=True)
        single = starts[((exchange.joined(about(1)) > 1) | (counts > 1))[which]]
        runs = np.frombuffer(b"".join(about(2)["answers"].to_pylist()), np.int64).reshape(-1, 3)
        first, last = _placed(runs, found["open"]) if len(runs) else (single[:0], single[:0])
        cover = np.zeros(len(data) + 1, np.int64)
        np.add.at(cover, np.concatenate([found["repeated"][0], first, single]), 1)
        np.subtract.at(cover, np.concatenate([found["repeated"][1], last, single]) + length, 1)
        gone = np.cumsum(cover[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[1:-1][offsets[1:-1] < len(data)]
        begins[inner] = gone[inner]
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        lost, edges = total(gone), offsets.tolist()
        kept = [data[a:b][~gone[a:b]].tobytes() if some else data[a:b].tobytes() for a, b, some in zip(edges, edges[1:], lost.tolist())]
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "kept": pa.array(kept, pa.binary()),
                "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                "n_removed": pa.array(lost, pa.int64()),
                "n_spans": pa.array(total(begins), pa.int64()),
                "carried": rows["carried"],
            }
        )

    known = exchange.replies(exchange.ask(blocks, lambda rows: _sort_cells(rows, length, crowd, None)["names"], count))
    asked = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(ask_again, f"{exchange.ASKED}, anchor long, cell long")
    second = asked.groupBy("part").applyInArrow(compare, exchange.REPLY).withColumn("part", F.col("part") + count)
    shape = StructType.fromDDL("doc_id long, kept binary, n_bytes long, n_removed long, n_spans long").add(blocks.schema["carried"])
    return blocks.groupBy("block").cogroup(known.union(second).groupBy("block")).applyInArrow(cut, shape)
