"""Language identification with a string kernel.

Two texts are compared by the byte runs of length 1 to 3 that both hold,
however often (a blended-spectrum presence kernel, with the norms divided
out).  A sample of landmark texts spans the space of the kernel (Nystroem's
method) and kernel ridge regression separates each language from the rest.
The kernel is linear in presence vectors, so the landmarks fold into one
weight per byte run and language, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_BATCH = 64


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode(), np.uint8).astype(np.int32)


def _runs(data: np.ndarray, letters: int = 256) -> np.ndarray:
    """Codes of the runs of length 1 to 3 in numbers below ``letters``, with repeats."""
    two = data[:-1] * letters + data[1:]
    return np.concatenate([data, letters + two, letters + letters * letters + two[:-1] * letters + data[2:]])


class _Columns:
    """The columns of byte runs, in a table over the bytes that occur in them."""

    def __init__(self, runs: np.ndarray):
        self.width, self.letter = len(runs), np.zeros(256, np.int32)
        singles = runs[runs < 256]
        self.letter[singles] = np.arange(1, len(singles) + 1)
        self.letters = n = len(singles) + 1
        self.column = np.full(n + n * n + n**3, self.width, np.int32)
        low = 0
        for length, first in ((1, 0), (2, 256), (3, 65_792)):
            high = int(np.searchsorted(runs, first + 256**length))
            code, place, size = runs[low:high] - first, np.zeros(high - low, np.int64), 0
            for k in range(length):
                place = place * n + self.letter[(code >> 8 * (length - 1 - k)) & 255]
                size += n**k if k else 0
            self.column[place + size] = np.arange(low, high)
            low = high

    def of(self, text: str) -> np.ndarray:
        """The column of every run in a text; runs without one get the number of columns."""
        return self.column[_runs(self.letter[_bytes(text)], self.letters)]


def _presence(texts: list[str], columns: _Columns) -> tuple[np.ndarray, np.ndarray]:
    """A row for each text: 1 for the runs it holds, divided by the row's norm; and the share of its runs that have a column."""
    held, known = np.zeros((len(texts), columns.width + 1), np.float32), np.zeros(len(texts))
    for k, text in enumerate(texts):
        at = columns.of(text)
        held[k, at] = 1
        known[k] = np.count_nonzero(at < columns.width) / max(1, len(at))
    held = held[:, :-1]
    return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1)), known


def train(sample: list[tuple[str, str]], landmarks: int = 400, ridge: float = 1e-3) -> dict:
    """Learn languages from texts with their labels.

    Every n-th text is a landmark; runs that only one landmark holds are left
    out.  Without any text the model knows no language.
    """
    texts, labels = [t for t, _ in sample], np.array([l for _, l in sample])
    languages = sorted(set(labels.tolist()))
    chosen = texts[:: max(1, len(texts) // landmarks)]
    runs, held_by = np.unique(np.concatenate([np.unique(_runs(_bytes(t))) for t in chosen] or [np.zeros(0, np.int32)]), return_counts=True)
    runs = runs[held_by >= min(2, len(chosen))]
    columns = _Columns(runs)
    every, marks = (_presence(x, columns)[0] for x in (texts, chosen))
    kernel, among = (every @ marks.T).astype(np.float64), (marks @ marks.T).astype(np.float64)
    wanted = np.where(labels[:, None] == np.array(languages)[None, :], 1.0, -1.0) if languages else np.zeros((0, 0))
    normal = kernel.T @ kernel + ridge * max(1, len(texts)) * among + 1e-8 * np.eye(len(chosen))
    weights = marks.T @ np.linalg.solve(normal, kernel.T @ wanted) if languages else np.zeros((0, 0))
    return {"languages": languages, "runs": runs, "weights": weights.astype(np.float32)}


def _predict(model: dict):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, languages = _Columns(model["runs"]), np.array([*model["languages"], "und"], object)
        for batch in batches:
            texts = batch["text"]
            names, scores, shares = np.full(len(texts), len(languages) - 1), np.zeros(len(texts)), np.zeros(len(texts))
            for low in range(0, len(texts), _BATCH):
                part = texts.slice(low, _BATCH).to_pylist()
                some = [k for k, t in enumerate(part) if t and any(map(str.isalpha, t))]
                if some and model["languages"]:
                    held, known = _presence([part[k] for k in some], columns)
                    values, at = held @ model["weights"], low + np.array(some)
                    names[at], shares[at] = values.argmax(axis=1), known
                    scores[at] = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
            found = pa.array(languages[names], pa.string()), pa.array(scores, pa.float64()), pa.array(shares, pa.float64())
            yield pa.RecordBatch.from_arrays([batch["row"], *found], ["row", "lang_pred", "score", "known"])

    return predict


def identify(docs: DataFrame, model: dict, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Predict the language of every text.

    Returns ``row``, a struct with the columns named in ``keep`` (all of them
    by default), ``lang_pred``, ``score`` from 0 to 1 (over 0.5 the text is
    more like that language than like the others) and ``known``, the share of
    the text's byte runs that the model has seen.  Texts in learned languages
    have a share of 0.65 or more, those in other scripts about a tenth, so it
    tells whether the prediction means anything.  Null texts, texts without a
    letter and all texts of a model without languages are ``und`` with score 0.
    Whole texts are read, whatever their length.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns])
    rows = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    shape = StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double").add("known", "double")
    return rows.mapInArrow(_predict(model), shape)
