"""Packing documents into training sequences with a fixed mixture of sources.

Every source is a queue of tokens.  The queues are served by deficit
round-robin: each sequence gives a source its share of the places, rounded
down, and what a source was owed is carried into the next sequence.  The
tokens served by then follow from the number of sequences alone, so every
task finds the sequences of its documents without waiting for others, and
the deficits carry over from task to task.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptide.session import work_dir

#: How the vocabulary's texts are split before byte pairs are merged.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most rows of queue positions that are sent to every task.
_SMALL = 100_000


def byte_ranks(tokenizer: str) -> dict[bytes, int]:
    """Byte strings and ids of a byte-level BPE vocabulary.

    Reads a ``tokenizers`` JSON file, whose vocabulary writes bytes as
    printable characters, or a file of base64 strings with their ranks.
    """
    content = Path(tokenizer).read_text()
    if not tokenizer.endswith(".json"):
        return {base64.b64decode(a): int(b) for a, b in map(str.split, content.splitlines())}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    model = json.loads(content)
    special = {x["content"] for x in model["added_tokens"]}
    return {bytes(byte[c] for c in word): rank for word, rank in model["model"]["vocab"].items() if word not in special}


def added_tokens(tokenizer: str) -> dict[str, int]:
    """Strings that a vocabulary encodes as one token wherever a text holds them, and their ids.

    Strings that take in white space around them or match whole words only
    are refused, as they would get other ids here.
    """
    if not tokenizer.endswith(".json"):
        return {}
    added = json.loads(Path(tokenizer).read_text())["added_tokens"]
    if any(x.get(flag) for x in added for flag in ("lstrip", "rstrip", "single_word")):
        raise ValueError(f"{tokenizer} has added tokens that depend on the text around them")
    return {x["content"]: x["id"] for x in added}


def _encode(ranks: dict[bytes, int], added: dict[str, int], end: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoder = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        kind = np.uint16 if max([end, *ranks.values(), *added.values()]) < 1 << 16 else np.uint32
        whole = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")

        def ids(text: str) -> list[int]:
            out, at = [], 0
            for found in whole.finditer(text):
                out += [*encoder.encode_ordinary(text[at : found.start()]), added[found[0]]]
                at = found.end()
            return out + encoder.encode_ordinary(text[at:])

        for number, batch in enumerate(batches):
            tokens = [np.array([*ids(text or ""), end], kind) for text in batch["text"].to_pylist()]
            sizes = np.array([len(x) for x in tokens], np.int64)
            sources, ahead = np.array(batch["source"].to_pylist(), object), np.zeros(len(sizes), np.int64)
            for source in set(sources.tolist()):
                own = sources == source
                ahead[own] = np.cumsum(sizes[own]) - sizes[own]
            batch_id = TaskContext.get().partitionId() * (1 << 31) + number
            columns = batch["doc_id"], batch["source"], pa.array([batch_id] * len(sizes), pa.int64()), pa.array(ahead), pa.array(sizes), pa.array([x.astype(f"<u{x.itemsize}").tobytes() for x in tokens], pa.binary())
            yield pa.RecordBatch.from_arrays(list(columns), ["doc_id", "source", "batch", "ahead", "doc_tokens", "tokens"])

    return encode


class Rounds:
    """How many tokens each source has given when ``k`` sequences are full.

    Sources keep their shares until one runs out; then the others share its
    places.  ``given`` works on arrays and never decreases with ``k``.
    """

    def __init__(self, totals: list[int], shares: list[float], length: int):
        left, self.length, self.first, self.before, self.parts = np.array(totals, np.int64), length, [0], [], []
        shares = np.array(shares, float)
        while left.sum():
            weights = np.where(left > 0, shares, 0)
            weights = weights / weights.sum() if weights.sum() else left / left.sum()
            known = weights > 0
            full = int(max(0, ((left[known] - len(left)) / (length * weights[known])).min()))
            if full:
                ahead = np.cumsum(weights[::-1])[::-1]
                part = np.divide(weights, ahead, out=np.ones_like(weights), where=ahead > weights)
                part[weights == 0] = 0
                part[np.flatnonzero(known)[-1]] = 1
                self.parts.append(part)
            else:
                full, places = 1, np.minimum(left, (length * weights).astype(np.int64))
                for k in np.argsort(-left):
                    places[k] += min(left[k] - places[k], length - places.sum())
                self.parts.append(places)
            self.before.append(np.array(totals, np.int64) - left)
            left = left - self._since(len(self.parts) - 1, np.array([full]))[:, 0]
            self.first.append(self.first[-1] + full)
        self.sequences = self.first[-1]

    def _since(self, phase: int, k: np.ndarray) -> np.ndarray:
        part = self.parts[phase]
        if part.dtype == np.int64:
            return part[:, None] * np.minimum(k, 1)
        left, out = k * self.length, np.zeros((len(part), len(k)), np.int64)
        for source, share in enumerate(part):
            out[source] = np.floor(left * share)
            left = left - out[source]
        return out

    def given(self, k: np.ndarray) -> np.ndarray:
        """A row for each source, a column for each entry of ``k``."""
        phase = np.clip(np.searchsorted(self.first, k, side="right") - 1, 0, len(self.parts) - 1)
        out = np.zeros((len(self.before[0]), len(k)), np.int64)
        for p in np.unique(phase):
            own = phase == p
            out[:, own] = self.before[p][:, None] + self._since(p, k[own] - self.first[p])
        return out

    def reached(self, source: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The sequence that holds the token at ``place`` of a source's queue."""
        low, high = np.zeros(len(place), np.int64), np.full(len(place), self.sequences)
        while (high - low > 1).any():
            middle = (low + high) // 2
            past = self.given(middle)[source, np.arange(len(place))] <= place
            low, high = np.where(past, middle, low), np.where(past, high, middle)
        return low


def _cut(rounds: Rounds | None, names: list[str | None]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {name: k for k, name in enumerate(names)}
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                source = np.array([index[x] for x in batch["source"].to_pylist()])
                begin, size = batch["queue_start"].to_numpy(), batch["doc_tokens"].to_numpy()
                first, last = rounds.reached(source, begin), rounds.reached(source, begin + size - 1)
                doc = np.repeat(np.arange(len(size)), last - first + 1)
                sequence = np.arange(len(doc)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[doc]
                before, after = rounds.given(sequence), rounds.given(sequence + 1)
                own, every = source[doc], np.arange(len(doc))
                low = np.maximum(begin[doc], before[own, every])
                high = np.minimum((begin + size)[doc], after[own, every])
                ahead = np.cumsum(after - before, axis=0) - (after - before)
                offset = ahead[own, every] + low - before[own, every]
                filled = high > low
                doc, start, length = doc[filled], (low - begin[doc])[filled], (high - low)[filled]
                raw = [np.frombuffer(x.as_buffer(), np.uint8) for x in batch["tokens"]]
                tokens = [x.view(f"<u{len(x) // n}").astype("<u4") for x, n in zip(raw, size.tolist())]
                sums = [zlib.crc32(tokens[d][a : a + n]) for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
                ids = batch["doc_id"].take(pa.array(doc))
                columns = [pa.array(x, pa.int64()) for x in (start, length, sums, size[doc], sequence[filled], offset[filled])]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return cut


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, shares: dict[str | None, float] | None = None, end: int = 0) -> DataFrame:
    """Cut documents into pieces and place them in sequences of ``length`` tokens.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``tokenizer`` is the path
    of a byte-level BPE vocabulary (see :func:`byte_ranks`), whose added tokens
    are kept whole where a text holds them.  A document is the tokens of its
    text and then ``end``.  ``shares`` are the sources' parts of
    every sequence, by default their parts of all tokens; a source without a
    share follows when the others have run out.  Only the last sequences can
    be short.

    Returns a row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Null text counts as empty, so each row has at least its end token.  Null
    is a source of its own; repeated rows and ids are packed like others.
    """
    spark = docs.sparkSession
    shape = "doc_id long, source string, batch long, ahead long, doc_tokens long, tokens binary"
    folder = work_dir(spark, "tokens")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    rows.mapInArrow(_encode(byte_ranks(tokenizer), added_tokens(tokenizer), end), shape).write.parquet(folder)
    encoded = spark.read.schema(shape).parquet(folder)
    queues = encoded.groupBy("source", "batch").agg(F.sum("doc_tokens").alias("tokens"))
    totals = {r.source: r.tokens for r in queues.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    names = sorted(totals, key=lambda x: (x is None, x or ""))
    rounds = Rounds([totals[x] for x in names], [(shares or totals).get(x, 0) for x in names], length) if names else None
    before = Window.partitionBy("source").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    starts = queues.select(F.col("source").alias("queue"), F.col("batch").alias("part"), F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    starts = F.broadcast(starts) if queues.count() <= _SMALL else starts
    placed = encoded.join(starts, F.col("source").eqNullSafe(F.col("queue")) & (F.col("batch") == F.col("part")))
    placed = placed.select("doc_id", "source", "doc_tokens", "tokens", (F.col("base") + F.col("ahead")).alias("queue_start"))
    return placed.mapInArrow(_cut(rounds, names), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
