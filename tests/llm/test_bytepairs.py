"""Byte-level BPE against another library over the same ranks."""

import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from shoptide.llm.bytepairs import SPLIT, byte_characters, decode, encode, piece_starts, read_ranks
from shoptide.llm.textbytes import text_bytes

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# Made-up texts: white space of all kinds, split characters, control strings, long words.
ODD = [
    None, "", " ", "   \n\t  x  ", "a  b  c　 d\x1c e\x85 f", "It's we'll 'S 12 345 x1y2", "é è́ \U0001f600\U0001f600 人人生而自由",
    "<|endoftext|> a<|endoftext|>", "x" * 5000, "é" * 3000, "\x00\x01 \x7f", "one two " * 2000 + "\n", " " * 4000 + "a", "\r\n\r\n end ",
]


def test_same_ids_and_offsets_as_another_library(spark, data_dir):
    other = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    rows = [(-1 - k, text) for k, text in enumerate(ODD)] + [(-1, None)]
    every = docs.union(spark.createDataFrame(rows, docs.schema)).withColumn("ids", F.lit("clash")).withColumn("row", F.lit(1))
    encoded = encode(every, RANKS)
    assert encoded.count() == every.count()
    for r in encoded.collect():
        text = r.row.text or ""
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == other.encode_ordinary(text) and len(ids) == r.n_tokens == len(r.starts) == len(r.ends)
        for token, a, b in zip(ids, r.starts, r.ends):
            assert other.decode_single_token_bytes(token) in text[a:b].encode()
    back = decode(encoded.select("row.doc_id", F.coalesce("row.text", F.lit("")).alias("was"), "ids"), RANKS)
    assert back.where("text <> row.was or bytes <> cast(row.was as binary)").count() == 0
    assert encode(every.limit(0), RANKS).count() == 0


def test_tokens_that_split_a_character(spark):
    ids = encode(spark.createDataFrame([("\U0001fae8",)], "text string"), RANKS).first().ids
    assert len(ids) > 4
    halves = spark.createDataFrame([(1, ids[:4]), (2, ids[4:]), (3, None)], "part int, ids binary")
    first, second, none = decode(halves, RANKS).orderBy("row.part").collect()
    assert bytes(first.bytes + second.bytes).decode() == "\U0001fae8"
    assert "�" in first.text and none.text == ""


def test_cuts_before_spaces():
    texts = ["ab cd  é f\n g", "", " x", "人 a", "\xa0 b"]
    data, offsets = text_bytes(pa.array(texts))
    cuts = [*piece_starts(data, offsets).tolist(), len(data)]
    assert [data[a:b].tobytes().decode() for a, b in zip(cuts, cuts[1:])] == ["ab", " cd", "  é", " f\n g", " x", "人", " a", "\xa0 b"]
    assert len(set(byte_characters())) == 256
