"""Formatting conversations for training, with a loss mask over tokens.

A conversation is rendered whole and encoded once.  The mask comes from the
encoder's offsets: the spans of the assistant's texts and of the tokens are
both sorted, so the tokens of a text are found by binary search.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm import exchange

START, BODY, END = "<|im_start|>", "<|im_body|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_body\|>(.*?)<\|im_end\|>", re.DOTALL)


def escaped(text: str) -> str:
    """``text`` without the opening of any control string; ``unescaped`` gives it back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def rendered(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The whole conversation, and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escaped(role) + BODY, escaped(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def parsed(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(unescaped(role), unescaped(body)) for role, body in _TURN.findall(text)]


def masked_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted spans."""
    change = np.zeros(len(offsets) + 1, np.int64)
    filled = spans[spans[:, 0] < spans[:, 1]]
    np.add.at(change, np.searchsorted(offsets[:, 1], filled[:, 0], side="right"), 1)
    np.subtract.at(change, np.searchsorted(offsets[:, 0], filled[:, 1]), 1)
    return np.cumsum(change[:-1]) > 0


def masked_text(text: str, offsets: np.ndarray, mask: np.ndarray) -> str:
    """The unescaped text under a token mask."""
    cover = np.zeros(len(text) + 1, np.int64)
    np.add.at(cover, offsets[mask, 0], 1)
    np.subtract.at(cover, offsets[mask, 1], 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (np.cumsum(cover) > 0).astype(np.int8)])))
    return "".join(unescaped(text[a:b]) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()))


def _format(vocabulary: str):
    ready = []

    def encoder():
        if not ready:
            from tokenizers import Tokenizer

            ready.append(Tokenizer.from_str(vocabulary))
            ready[0].add_special_tokens([START, BODY, END])
        return ready[0]

    def render(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("conv_id", "turn", "role", "text")])
        ids, roles, texts = (rows[c].to_pylist() for c in ("conv_id", "role", "text"))
        cuts = [0, *(k for k in range(1, len(ids)) if ids[k] != ids[k - 1]), len(ids)]
        out = {name: [] for name in ("conv_id", "n_turns", "formatted", "tokens", "starts", "ends", "loss_mask")}
        for a, b in zip(cuts, cuts[1:]):
            text, spans = rendered([(role or "", body or "") for role, body in zip(roles[a:b], texts[a:b])])
            encoded = encoder().encode(text, add_special_tokens=False)
            offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
            values = ids[a], b - a, text, encoded.ids, offsets[:, 0], offsets[:, 1], masked_tokens(offsets, spans)
            for name, value in zip(out, values):
                out[name].append(value)
        whole = pa.list_(pa.int32())
        kinds = pa.int64(), pa.int64(), pa.string(), whole, whole, whole, pa.list_(pa.bool_())
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)})

    return render


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Render, encode and mask every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``tokenizer``
    is the path of a ``tokenizers`` JSON file.  Returns ``conv_id``,
    ``n_turns``, ``formatted``, ``tokens``, the character offsets ``starts``
    and ``ends`` of the tokens, and ``loss_mask``, true for the tokens of the
    assistant's texts.  Three control strings are added to the vocabulary and
    enclose every role and text, so no token crosses an edge of a text.

    Null roles and texts count as empty.  Turns that share a number are
    ordered by role and text, and repeated rows are kept; rows with a null
    ``conv_id`` form one conversation.
    """
    bins = exchange.block_count(turns, "text", 2_000_000)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text", exchange.hashed_block(F.col("conv_id").cast("long"), bins).alias("bin"))
    shape = "conv_id long, n_turns long, formatted string, tokens array<int>, starts array<int>, ends array<int>, loss_mask array<boolean>"
    return rows.groupBy("bin").applyInArrow(_format(Path(tokenizer).read_text()), shape)


def _digest(batches):
    from hashlib import sha256

    for batch in batches:
        rows = []
        for conv, text, starts, ends, mask in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "starts", "ends", "loss_mask"))):
            turns = parsed(text)
            loss = masked_text(text, np.array([starts, ends], np.int64).T.reshape(-1, 2), np.array(mask, bool))
            rows.append((conv, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)))
        kinds = pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: digests of the turns and of the text under the mask."""
    shape = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "starts", "ends", "loss_mask").mapInArrow(_digest, shape)
