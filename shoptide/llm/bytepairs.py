"""Byte-level BPE: texts to tokens and back.

The vocabulary is a list of byte strings with their ranks.  The ``tokenizers``
library merges characters, so every byte is given a printable character of its
own; a merge exists for every way to split a token into two others, and the
lowest rank goes first.  Texts are cut where a visible character is followed by
a space.  No match of the splitting pattern reaches over such a place, so equal
pieces of some megabytes of text are encoded once.

A token is a run of bytes and may begin or end inside a character.  Offsets
count characters and cover those that a token has a part of; decoding joins
the bytes of all tokens before it reads any character.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptide.llm.textbytes import text_bytes

#: How texts are split before bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text bytes worked on together, and those encoded in one call.
_BLOCK, _CALL = 1_000_000, 50_000
#: Rows decoded together.
_ROWS = 200
#: Bytes that end a visible character as its only one, or begin one of two or three bytes.
_ONE, _TWO, _THREE = (np.isin(np.arange(256), list(codes)) for codes in (range(0x21, 0x7F), range(0xC3, 0xE0), [0xE0, *range(0xE4, 0xF0)]))


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks from lines of base64 and a number."""
    return {base64.b64decode(word): int(rank) for word, rank in map(str.split, Path(path).read_text().splitlines())}


def byte_characters() -> list[str]:
    """A printable character for every byte: its own where that is visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def tokenizer_json(ranks: dict[bytes, int], split: str = SPLIT) -> str:
    """A ``tokenizers`` model that merges as the ranks say."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    character = byte_characters()
    word = {w: "".join(character[b] for b in w) for w in ranks}
    ordered = sorted(ranks, key=ranks.get)
    merges = [(word[w[:k]], word[w[k:]]) for w in ordered for k in range(1, len(w)) if w[:k] in ranks and w[k:] in ranks]
    model = Tokenizer(models.BPE(vocab={word[w]: ranks[w] for w in ordered}, merges=merges))
    model.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex(split), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return model.to_str()


def _visible_before(data: np.ndarray, at: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Whether the character that ends at a place, and begins at ``low`` or later, is surely no white space."""
    back = [data.take(at - k, mode="clip") for k in (1, 2, 3)]
    return (at > low) & _ONE[back[0]] | (at > low + 1) & _TWO[back[1]] | (at > low + 2) & _THREE[back[2]]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin or are cut before a space."""
    spaces, begins = np.flatnonzero(data == 32), np.zeros(len(data), bool)
    begins[spaces[_visible_before(data, spaces, np.zeros(1, np.int64))]] = True
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def _ids(encoder, texts: list[str]) -> list[np.ndarray]:
    return [np.array(found.ids, np.int64) for found in encoder.encode_batch_fast(texts, add_special_tokens=False)]


def _piece_tokens(encoder, length: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of distinct pieces, and the first token and number of tokens of each.

    Pieces that begin with a space and end visibly are encoded in a row.
    """
    data, edges = text_bytes(words)
    plain = (data[edges[:-1]] == 32) & _visible_before(data, edges[1:], edges[:-1])
    row, ends = text_bytes(words.filter(pa.array(plain)))
    found, low = [np.zeros(0, np.int64)], 0
    while low < len(ends) - 1:
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + _CALL)) - 1)
        found.append(_ids(encoder, [row[ends[low] : ends[high]].tobytes().decode()])[0])
        low = high
    tokens = np.concatenate(found)
    first = np.searchsorted(np.cumsum(length[tokens]), ends, side="right")
    start, count = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    start[plain], count[plain] = first[:-1], np.diff(first)
    others = _ids(encoder, words.filter(pa.array(~plain)).cast(pa.large_string()).to_pylist())
    count[~plain] = [len(ids) for ids in others]
    start[~plain] = len(tokens) + np.cumsum(count[~plain]) - count[~plain]
    return np.concatenate([tokens, *others]), start, count


def encoded_texts(encoder, length: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts, their first characters and ends, and the n + 1 token offsets of the texts."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    starts = piece_starts(data, offsets)
    edges = np.append(starts, len(data))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    known, first, count = _piece_tokens(encoder, length, pieces.dictionary)
    piece = pieces.indices.to_numpy()
    taken = np.concatenate([[0], np.cumsum(count[piece])])
    tokens = known[np.repeat(first[piece] - taken[:-1], count[piece]) + np.arange(taken[-1])]
    cuts = taken[np.searchsorted(edges, offsets)]

    number = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
    before = np.repeat(np.concatenate([[0], number])[offsets[:-1]], np.diff(cuts)).astype(np.int32)
    ends = np.cumsum(length[tokens])
    return tokens, number[ends - length[tokens]] - 1 - before, number[ends - 1] - before, cuts


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of some megabytes of text; a longer text is alone in its slice."""
    ends, low = text_bytes(batch["text"])[1], 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + _BLOCK)) - 1)
        yield batch.slice(low, high - low)
        low = high


def _encode(model: str, length: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs the tasks side by side; more threads in each would only need more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(model)
        for whole in batches:
            for batch in _blocks(whole):
                tokens, starts, ends, cuts = encoded_texts(encoder, length, batch["text"])
                raw = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(cuts * 4), pa.py_buffer(tokens.astype("<u4"))])
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, pa.int32())) for x in (starts, ends)]
                columns = [batch["row"], pa.array(np.diff(cuts), pa.int64()), raw.cast(pa.binary()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["row", "n_tokens", "ids", "starts", "ends"])

    return encode


def _row(df: DataFrame, keep: list[str] | None) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in keep or df.columns]).alias("row")


def encode(docs: DataFrame, ranks: str, keep: list[str] | None = None, text_col: str = "text", split: str = SPLIT) -> DataFrame:
    """Encode every text by a file of ranks (see :func:`read_ranks`), without special tokens.

    Returns ``row``, a struct of the columns named in ``keep`` (all of them by
    default), ``n_tokens``, ``ids`` (as little-endian 32-bit numbers) and the
    tokens' character offsets ``starts`` and ``ends``.  Null texts count as empty and have no tokens.  A text is held
    in one task and takes some twenty times its size there.
    """
    words = read_ranks(ranks)
    length = np.zeros(max(words.values(), default=0) + 1, np.int64)
    length[list(words.values())] = [len(w) for w in words]
    rows = docs.select(_row(docs, keep), F.col(text_col).alias("text"))
    shape = StructType([rows.schema["row"], *StructType.fromDDL("n_tokens long, ids binary, starts array<int>, ends array<int>")])
    return rows.mapInArrow(_encode(tokenizer_json(words, split), length), shape)


def _decode(words: dict[int, bytes]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(low, _ROWS)
                data = [b"".join(map(words.__getitem__, np.frombuffer(x.as_buffer(), "<u4").tolist())) if x.is_valid else b"" for x in batch["ids"]]
                yield pa.RecordBatch.from_arrays([batch["row"], pa.array(data, pa.binary())], ["row", "bytes"])

    return decode


def decode(encoded: DataFrame, ranks: str, keep: list[str] | None = None, ids_col: str = "ids") -> DataFrame:
    """Decode token ids, given as little-endian 32-bit numbers.

    Returns ``row`` as :func:`encode` does, ``bytes`` and ``text``.
    Where the ids begin or end inside a character, ``bytes`` holds its part and
    ``text`` a replacement character.  Null ids count as none; an id without a
    rank is an error.
    """
    rows = encoded.select(_row(encoded, keep), F.col(ids_col).alias("ids"))
    shape = StructType([rows.schema["row"]]).add("bytes", "binary")
    read = rows.mapInArrow(_decode({rank: word for word, rank in read_ranks(ranks).items()}), shape)
    return read.withColumn("text", F.make_valid_utf8(F.col("bytes").cast("string")))
