"""The corpus operators applied to a folder of tables.

Each job takes a session and a folder with ``documents``, ``embeddings``,
``labels`` or ``conversations`` as Parquet, works on the whole table and
returns one small row per document, vector or piece, with digests in place
of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm import language, quality
from shoptide.llm.bytepairs import decode, encode
from shoptide.llm.mixing import mix
from shoptide.llm.packing import pack
from shoptide.llm.passages import remove_known_passages
from shoptide.llm.resampling import resample
from shoptide.llm.samples import labelled_sample
from shoptide.llm.shingles import near_duplicates
from shoptide.llm.substrings import remove_repeated_bytes
from shoptide.llm.vectors import finite, similar_vectors, top_matches


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """Per document, what is left without passages of 13 words that earlier documents hold."""
    left = remove_known_passages(_table(spark, base, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_byte_removal(spark: SparkSession, base: str) -> DataFrame:
    """Per document, what is left without strings of 200 bytes that occur twice in the corpus."""
    left = remove_repeated_bytes(_table(spark, base, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the group of texts that share four fifths of their five-word shingles."""
    return near_duplicates(_table(spark, base, "documents").select("doc_id", "text"))


def vector_search(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by whole-number inner product."""
    rows = _table(spark, base, "embeddings").where(finite("embedding"))
    rows = rows.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_matches(rows, rows.where("id % 20 = 0"), 20)


def vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per vector, its links of cosine 0.93 or more within its label, and the group they form."""
    return similar_vectors(_table(spark, base, "embeddings"), 0.93)


def language_identification(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled two thirds of the ids."""
    docs = _table(spark, base, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    labels = docs.where("not held_out").select("doc_id", F.col("lang").alias("label"))
    model = language.train(labelled_sample(docs.select("doc_id", "text"), labels, each=400))
    return language.identify(docs, model, ["doc_id", "held_out"]).select("row.*", "lang_pred", "score")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of the ids."""
    docs = _table(spark, base, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    labels = _table(spark, base, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    model = quality.train(labelled_sample(docs.select("doc_id", "text"), labels.select("doc_id", F.col("quality").alias("label")), each=500))
    rated = quality.rate(docs, model, ["doc_id", "held_out"]).select("row.*", "score")
    return rated.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def source_tree() -> list:
    """Domain (a source's name without its number), language and source."""
    return [F.regexp_extract("source", "^[^0-9]*", 0), F.col("lang"), F.col("source")]


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Four fifths of the corpus's tokens, with small languages and sources favoured and repeated once at most."""
    chosen = mix(_table(spark, base, "documents"), source_tree(), amount=0.8, epochs=2, power=0.5)
    return chosen.select("row.*", "epoch")


def packed_sequences(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in training sequences of 1,024 tokens."""
    return pack(_table(spark, base, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 1024)


def benchmark_resampling(spark: SparkSession, base: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn for their likeness to the benchmark texts."""
    return resample(_table(spark, base, "documents"), _table(spark, base, "benchmark"), percent=25)


def byte_pair_round_trip(spark: SparkSession, base: str, ranks: str | None = None) -> DataFrame:
    """Per document, digests of its tokens and of the bytes they decode to."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode(_table(spark, base, "documents"), path, ["doc_id"])
    digests = encoded.select("row.doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode(digests, path, ["doc_id", "n_tokens", "ids_sha256"]).select("row.*", F.sha2("bytes", 256).alias("decoded_sha256"))
