"""Prepares a text corpus for training, stage by stage.

``STAGES`` lists the stages; each takes a session, the documents that the
stage before it kept and the folder of tables, and returns documents with the
columns they came with.  The first one also numbers its rows, so that the
second can tell rows without an id or with the same id apart.  The last one
returns packed sequences.  ``run`` applies them to the folder's ``documents`` and stores each result, so a
failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm import language
from shoptide.llm.jobs import source_tree
from shoptide.llm.mixing import mix
from shoptide.llm.packing import pack
from shoptide.llm.passages import remove_known_passages
from shoptide.llm.samples import labelled_sample
from shoptide.llm.shingles import near_duplicates
from shoptide.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the labelled languages.

    Texts without letters, in other scripts, or more unlike than like every
    labelled language go.  Of held-out labelled documents one in a thousand
    goes, all of them under 200 characters.  ``row_number`` is added, which is
    unique.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    model = language.train(labelled_sample(docs.select("doc_id", "text"), labels, each=400))
    return language.identify(docs, model).where("lang_pred <> 'und' and score > 0.5 and known >= 0.5").select("row.*", F.monotonically_increasing_id().alias("row_number"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates, that of the smallest id; rows without an id come last."""
    ids = docs.select("row_number", "doc_id")
    groups = near_duplicates(docs.select("row_number", "text"), "row_number").select(F.col("doc_id").alias("row_number"), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number")
    first = groups.join(ids, "row_number").groupBy("component_id").agg(F.min(place).alias("first")).select("first.row_number")
    others = ids.join(first, "row_number", "left_anti").select("row_number")
    return docs.join(others, "row_number", "left_anti").drop("row_number")


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words that earlier documents hold; documents left empty go."""
    cut = remove_known_passages(docs, window=13, tidy=False, ids_repeat=True).where("kept_text <> ''")
    values = {c: F.col(f"carried.`{c}`") for c in docs.columns if c not in ("doc_id", "text")}
    values |= {"doc_id": F.col("doc_id"), "text": F.col("kept_text")}
    if "n_chars" in values:
        values["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return cut.select([values[c].alias(c) for c in docs.columns])


def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select nine tenths of the tokens, with small languages and sources favoured."""
    return mix(docs, source_tree(), amount=0.9, epochs=1, power=0.7).select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 1024)


STAGES = [
    ("language identification", known_languages),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", new_passages),
    ("mixing to target weights", target_mixture),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs, folder = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
