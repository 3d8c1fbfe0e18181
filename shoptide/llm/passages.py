"""Removing word passages that an earlier document already holds.

The corpus is parsed relative to itself.  Blocks of documents, in order of
their ids, are the reference: each is indexed by its runs of ``window``
words.  A document is factored against the indexes of all blocks before its
own and against the smaller ids of its own block: a factor is a longest
stretch in which every run of ``window`` words is in the reference, and the
runs that cross from one factor's source to the next are looked up like all
others.  Every word of a factor goes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptide.llm import exchange
from shoptide.llm.textbytes import row_of, run_hashes, span_hashes, text_bytes, word_spans

_NO_ID = np.iinfo(np.int64).max


def _windows(rows: pa.Table, window: int) -> dict:
    """A block's words and the distinct names of its runs of ``window`` words."""
    data, offsets = text_bytes(rows["text"])
    starts, ends, words = word_spans(data, offsets)
    names = run_hashes(span_hashes(data, starts, ends), window)
    doc = row_of(words)
    at = np.flatnonzero(doc[: len(names)] == doc[len(doc) - len(names) :]) if len(names) else np.zeros(0, np.int64)
    distinct, which = np.unique(names[at], return_inverse=True)
    return {"data": data, "offsets": offsets, "words": words, "doc": doc, "at": at, "names": distinct, "which": which}


def _factored(window: int, tidy: bool, ids_repeat: bool):
    def parse(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return rows.select(["doc_id"]).append_column("kept_text", pa.array([], pa.string())).slice(0, 0)
        ids = rows["doc_id"].combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        if ids_repeat:
            ids = np.argsort(pc.sort_indices(rows, [("doc_id", "ascending"), ("text", "ascending")]).to_numpy())
        w = _windows(rows, window)
        own = ids[w["doc"][w["at"]]]
        smallest = np.full(len(w["names"]), _NO_ID)
        np.minimum.at(smallest, w["which"], own)
        known = exchange.joined(answers).astype(bool)[w["which"]] if len(w["names"]) else np.zeros(0, bool)
        hits = w["at"][known | (smallest[w["which"]] < own)]
        cover = np.zeros(len(w["doc"]) + 1, np.int64)
        np.add.at(cover, hits, 1)
        np.subtract.at(cover, hits + window, 1)
        gone = np.cumsum(cover[:-1]) > 0
        lost = np.concatenate([[0], np.cumsum(gone)])[w["words"]]
        lost = np.diff(lost)
        text, raw, offsets = [], w["data"].tobytes(), w["offsets"].tolist()
        for k, missing in enumerate(lost.tolist()):
            if not missing and not tidy:
                text.append(raw[offsets[k] : offsets[k + 1]])
                continue
            words = raw[offsets[k] : offsets[k + 1]].split()
            if missing:
                words = [x for x, out in zip(words, gone[w["words"][k] : w["words"][k + 1]].tolist()) if not out]
            text.append(b" ".join(words))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "kept_text": pa.array(text, pa.binary()).cast(pa.string()),
                "n_words": pa.array(np.diff(w["words"]), pa.int64()),
                "n_removed": pa.array(lost, pa.int64()),
                "carried": rows["carried"],
            }
        )

    return parse


def remove_known_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 13,
    tidy: bool = True,
    block_bytes: int = exchange.BLOCK_BYTES,
    ids_repeat: bool = False,
) -> DataFrame:
    """Drop every word covered by ``window`` words that a document of smaller id holds.

    Words are runs of characters other than space and 0x09 to 0x0D and are
    compared unchanged; windows are judged on the input, not on what is
    left.  Returns a row per input row: ``doc_id``, ``kept_text`` (the words
    left, joined by one space), ``n_words``, ``n_removed`` and ``carried``, a
    struct with all other input columns.  Without ``tidy``, texts that lose
    nothing keep their own white space.

    Null text counts as empty.  Rows that share an id never remove each
    other's words; a row without an id loses words to all others and none
    lose words to it.  With ``ids_repeat`` such rows are documents of their own,
    in the order of their texts, and the later ones lose words to the earlier.
    """
    count = exchange.block_count(docs, text_col, block_bytes)
    blocks = docs.select(
        exchange.ranged_block(docs, id_col, count).alias("block"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        exchange.carried(docs, [id_col, text_col]).alias("carried"),
    )
    asked = exchange.ask(blocks, lambda rows: _windows(rows, window)["names"], count)
    answers = exchange.replies(asked, earlier=True)
    shape = StructType.fromDDL("doc_id long, kept_text string, n_words long, n_removed long").add(blocks.schema["carried"])
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_factored(window, tidy, ids_repeat), shape)
