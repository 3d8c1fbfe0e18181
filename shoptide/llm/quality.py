"""A byte-level convolutional network that rates the quality of texts.

Every byte value has a learned vector, which starts from the class of the byte;
a mark tells whether a byte repeats the one a word earlier.  Learned filters run over overlapping chunks of the whole text;
the strongest response of each filter in a stretch of text is kept, the
stretches are averaged and a logistic unit makes one probability of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes in a chunk, bytes between chunk starts, chunks pooled together, bytes read at a time.
_CHUNK, _STRIDE, _POOL, _PIECE = 16, 4, 128, 1 << 16
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\x0b\x0c", b"\n", b".,;:'\"?-()", bytes(range(0x80, 0xA0)), bytes(range(0xA0, 0xC0)), bytes(range(0xC0, 0x100))]
#: What the vectors start from: a byte's class, or none of them.
_CODE = np.zeros((256, len(_CLASSES) + 1), np.float32)
_CODE[:, -1] = 1
for _k, _members in enumerate(_CLASSES):
    _CODE[list(_members), _k], _CODE[list(_members), -1] = 1, 0


def _padded(data: np.ndarray) -> np.ndarray:
    """The bytes with spaces behind them, so that each lies in a chunk."""
    missing = max(_CHUNK - len(data), (_CHUNK - len(data)) % _STRIDE)
    return np.concatenate([data, np.full(missing, 32, np.uint8)]) if missing else data


def _chunks(data: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One row of features for each chunk of padded bytes."""
    inside = data > 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    features = np.zeros((len(data), vectors.shape[1] + 1), np.float32)
    features[:, :-1] = vectors[data]
    if len(starts) > 1:
        back = np.repeat(np.concatenate([[0], np.diff(starts)]), np.diff(np.append(starts, len(data))))
        at = np.arange(starts[0], len(data))
        features[starts[0] :, -1] = (data[at] == data[at - back]) & (back > 0)
    view = np.lib.stride_tricks.sliding_window_view(features, _CHUNK, axis=0)[::_STRIDE]
    return view.reshape(len(view), -1)


def _pooled(values: np.ndarray) -> np.ndarray:
    return np.maximum(np.maximum.reduceat(values, np.arange(0, len(values), _POOL)), 0)


def _probability(text: bytes, model: dict) -> float:
    data, parts = np.frombuffer(text, np.uint8), []
    for low in range(0, max(1, len(data)), _PIECE):
        piece = data[low : low + _PIECE + _CHUNK - _STRIDE]
        parts.append(_pooled(_chunks(_padded(piece), model["vectors"]) @ model["filters"] + model["bias"]))
    pooled = np.concatenate(parts).mean(axis=0)
    return float(1 / (1 + np.exp(-np.clip(pooled @ model["out"] + model["shift"], -30, 30))))


def train(sample: list[tuple[str, int]], filters: int = 12, epochs: int = 10, seed: int = 1) -> dict:
    """Fit the network to texts labelled 0 or 1, weighting both labels alike.

    With no texts, or texts of one label only, the score of every text is the
    share of label 1, or a half.
    """
    rng = np.random.default_rng(seed)
    width = _CHUNK * (_CODE.shape[1] + 1)
    values = {"vectors": _CODE + rng.normal(0, 0.05, _CODE.shape).astype(np.float32), "filters": rng.normal(0, 0.15, (width, filters)).astype(np.float32), "bias": np.zeros(filters, np.float32), "out": rng.normal(0, 0.3, filters).astype(np.float32), "shift": np.zeros(1, np.float32)}
    labels = np.array([label for _, label in sample])
    if len(set(labels.tolist())) < 2:
        share = labels.mean() if len(labels) else 0.5
        return values | {"out": np.zeros(filters, np.float32), "shift": np.float32(np.log((share + 1e-6) / (1 - share + 1e-6)))}
    data = [_padded(np.frombuffer(text.encode(), np.uint8)) for text, _ in sample]
    weight = np.where(labels == 1, 0.5 / (labels == 1).mean(), 0.5 / (labels == 0).mean())
    moments, step = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in values.items()}, 0
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(data)), max(1, len(data) // 16)):
            slopes, read, back = {k: np.zeros_like(v) for k, v in values.items()}, [], []
            for k in batch:
                chunks = _chunks(data[k], values["vectors"])
                response = chunks @ values["filters"] + values["bias"]
                cuts = np.arange(0, len(response), _POOL)
                pooled = _pooled(response)
                mean = pooled.mean(axis=0)
                error = weight[k] * (1 / (1 + np.exp(-np.clip(mean @ values["out"] + values["shift"], -30, 30))) - labels[k])
                slopes["out"] += error * mean
                slopes["shift"] += error
                for cut, top in zip(cuts, pooled):
                    slope = (error * values["out"] / len(cuts) * (top > 0)).astype(np.float32)
                    best = cut + response[cut : cut + _POOL].argmax(axis=0)
                    slopes["filters"] += chunks[best].T * slope
                    slopes["bias"] += slope
                    read.append(data[k][best[:, None] * _STRIDE + np.arange(_CHUNK)])
                    back.append((values["filters"] * slope).T.reshape(filters, -1, _CHUNK)[:, :-1].transpose(0, 2, 1))
            read, back = np.concatenate(read).ravel(), np.concatenate(back).reshape(-1, _CODE.shape[1])
            slopes["vectors"] = np.stack([np.bincount(read, column, 256) for column in back.T], axis=1).astype(np.float32)
            step += 1
            for name, slope in slopes.items():
                slope /= len(batch)
                first, second = moments[name]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                values[name] -= 0.01 * (1 - epoch / epochs) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    return values | {"shift": values["shift"][0]}


def _rate(model: dict):
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [_probability((x.as_buffer() or b"") if x.is_valid else b"", model) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores, pa.float64())], ["row", "score"])

    return rate


def rate(docs: DataFrame, model: dict, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Rate every whole text.

    Returns ``row``, a struct with the columns named in ``keep`` (all of them
    by default), and ``score``, the probability of label 1.  Null and empty
    texts are rated like a few spaces.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns])
    rows = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_rate(model), StructType([rows.schema["row"]]).add("score", "double"))
