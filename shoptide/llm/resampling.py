"""Drawing documents that resemble a target collection.

Texts are described by their words and pairs of words, hashed into buckets.
A bucket that is more frequent in the target than in the corpus is a gain; a
document's weight is the mean gain of its features, looked up in one array.
With Gumbel noise added to the weights, the highest scores are a draw without
replacement in proportion to the exponentials of the weights.

The scores are not sorted to find the last one drawn.  A distributed
quickselect counts how many keys lie below, at and above random pivot keys and
narrows the range until a pivot is the key asked for; only the documents drawn
are then sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.ranking import rank_within
from shoptide.llm.textbytes import row_of, text_bytes, word_spans
from shoptide.session import work_dir

#: Bytes that end a word: ASCII other than digits and letters.
_ENDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1)
_START = np.uint32(0xFFFFFFFF)
#: Words hashed at a time, and bytes of a word hashed together with others.
_WORDS, _SHORT = 500_000, 24
#: Pivot keys of one round.
_PIVOTS = 15


def _crc(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Carry on the CRC-32 states (not inverted) over ``data[start:end]``."""
    size = ends - starts
    order = np.argsort(-np.minimum(size, _SHORT + 1).astype(np.int8), kind="stable")
    at, out = starts[order], state[order]
    left = len(order) - np.cumsum(np.bincount(np.minimum(size, _SHORT + 1), minlength=_SHORT + 2))
    for k in range(_SHORT):
        n = left[k]
        out[:n] = _CRC[(out[:n] ^ data[at[:n] + k]) & 255] ^ (out[:n] >> 8)
    for j, i in enumerate(order[: left[_SHORT]]):
        out[j] = zlib.crc32(data[starts[i] + _SHORT : ends[i]], int(out[j] ^ _START)) ^ int(_START)
    state = np.empty_like(out)
    state[order] = out
    return state


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and the row and bucket of every feature, piece by piece.

    A feature is a word or two consecutive words joined by a space, with A-Z
    lower-cased; its bucket is the CRC-32 of its bytes modulo ``buckets``.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    starts, ends, edges = word_spans(data, offsets, _ENDS)

    def pieces() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        row = row_of(edges)
        for low in range(0, len(row), _WORDS):
            own = slice(low, low + _WORDS)
            yield row[own], bucket(_crc(data, starts[own], ends[own], np.full(len(row[own]), _START)))
            second = np.arange(max(1, low), min(low + _WORDS, len(row)))
            second = second[row[second] == row[second - 1]]
            first = _crc(data, starts[second - 1], ends[second - 1], np.full(len(second), _START))
            first = _CRC[(first ^ 32) & 255] ^ (first >> 8)
            yield row[second], bucket(_crc(data, starts[second], ends[second], first))

    def bucket(state: np.ndarray) -> np.ndarray:
        return (state ^ _START) % np.uint32(buckets)

    return np.diff(edges), pieces()


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of a one-column table of texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _slices(batch):
                for _, found in features(part.column(0), buckets)[1]:
                    total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(low, rows) for low in range(0, batch.num_rows, rows))


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of a bucket's smoothed share is higher in the target."""
    buckets, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + buckets) / ((a + 1.0) * (t + buckets)))) for a, b in pairs])


def _weigh(gain: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                words, found = features(part["text"], len(gain))
                count, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
                for row, bucket in found:
                    count += np.bincount(row, minlength=len(words))
                    total += np.bincount(row, gain[bucket], len(words)).astype(np.int64)
                values = [pa.array(x, pa.int64()) for x in (words, count, total // np.maximum(count, 1))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *values], ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def _key(*values: object) -> Column:
    return F.struct(*[F.lit(x).cast("long").alias(f"k{n}") for n, x in enumerate(values)])


def among_smallest(rows: DataFrame, key: list[Column], count: int) -> Column:
    """Condition that holds for the ``count`` rows with the smallest keys.

    Keys are whole numbers and must differ; nulls are smallest.  Each round draws a few random pivots from the rows
    still in question and counts exactly what lies below and at each, so the
    range shrinks about tenfold a round and nothing is sorted.
    """
    if count <= 0:
        return F.lit(False)
    whole = F.struct(*[c.cast("long").alias(f"k{n}") for n, c in enumerate(key)])
    left, wanted, turn = rows.select(whole.alias("key")), count, 0
    while True:
        pivots = sorted({tuple(r.key) for r in left.orderBy(F.rand(turn)).limit(_PIVOTS).collect()}, key=lambda k: [(x is not None, x) for x in k])
        if not pivots:
            return F.lit(True)
        sides = [F.count_if(test(F.col("key"), _key(*p))) for p in pivots for test in (Column.__lt__, Column.__eq__)]
        found = left.agg(*[side.alias(f"n{n}") for n, side in enumerate(sides)]).first()
        below, equal = found[::2], found[1::2]
        for k, pivot in enumerate(pivots):
            if below[k] < wanted <= below[k] + equal[k]:
                return whole <= _key(*pivot)
        low = max((k for k in range(len(pivots)) if below[k] + equal[k] < wanted), default=None)
        high = min((k for k in range(len(pivots)) if below[k] >= wanted), default=None)
        if high is not None:
            left = left.where(F.col("key") < _key(*pivots[high]))
        if low is not None:
            left, wanted = left.where(F.col("key") > _key(*pivots[low])), wanted - below[low] - equal[low]
        turn += 1


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, those that resemble ``target`` more often than others.

    Words are runs of ASCII letters, digits and all characters beyond ASCII.
    Documents of at least ``min_words`` words take part; their number times
    ``percent`` / 100, rounded down, are drawn.  ``target`` has a column named
    ``text_col`` too.

    Returns a row per document: ``doc_id``, ``n_features``, ``weight`` (the
    mean gain in thousandths, rounded down; 0 without features), ``score``
    (with noise that follows from ``seed`` and the id) and ``rank``, which
    numbers the documents drawn from the highest score and is null for others.

    Null texts count as empty.  Equal scores are ordered by id, null ids
    first; rows that repeat an id share its noise and are drawn one by one.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "resampling")
    gain = gains(bucket_counts(docs.select(text_col), buckets), bucket_counts(target.select(text_col), buckets))
    weighed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(_weigh(gain), "doc_id long, n_words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    weighed.withColumn("score", F.col("weight") + noise).withColumn("row_number", F.monotonically_increasing_id()).write.parquet(folder)
    scored = spark.read.schema("doc_id long, n_words long, n_features long, weight long, score long, row_number long").parquet(folder)

    able, columns = F.col("n_words") >= min_words, ["doc_id", "n_features", "weight", "score"]
    places = scored.where(able).count() * percent // 100
    drawn = able & among_smallest(scored.where(able), [-F.col("score"), F.col("doc_id"), F.col("row_number")], places)
    ranked = rank_within(scored.where(drawn), [], [F.col("score").desc(), F.col("doc_id"), F.col("row_number")])
    return ranked.select(*columns, "rank").union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
