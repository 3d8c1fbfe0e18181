"""Held-out accuracy of the models; budgets; packing as an exact round trip."""

import os
import random
import sys
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

sys.path.insert(0, str(Path(__file__).parent))

import corpus_pipeline
from rows import DDL, documents
from shoptide.llm import language, quality
from shoptide.llm.mixing import budgets, divided, mix
from shoptide.llm.packing import Rounds, pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{name}.parquet"))


def test_languages_held_out(spark, data_dir):
    docs = _table(spark, data_dir, "documents")
    model = language.train(sorted((r.text, r.lang) for r in docs.where("doc_id % 3 <> 0").collect()))
    seen = language.identify(docs.where("doc_id % 3 = 0"), model).select("row.lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in seen]) > 0.97
    assert all(0 <= r.score <= 1 for r in seen)
    odd = spark.createDataFrame([(None, 1), ("", 2), ("12 !?", 3)], "text string, score int")
    assert [(r.lang_pred, r.row.score) for r in language.identify(odd, model).collect()] == [("und", 1), ("und", 2), ("und", 3)]
    assert language.identify(docs.limit(3), language.train([])).where("lang_pred = 'und'").count() == 3


def test_only_learned_languages_pass(spark, data_dir):
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    others = [
        "Все люди рождаются свободными и равными в своём достоинстве и правах.",
        "人人生而自由,在尊严和权利上一律平等。",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
    ]
    more = spark.createDataFrame([(-1 - k, text, None) for k, text in enumerate(others)], docs.schema)
    model = language.train(sorted((r.text, r.lang) for r in docs.where("doc_id % 3 = 0").collect()))
    named = language.identify(more.select("text"), model).collect()
    assert all(r.lang_pred != "und" for r in named) and named[0].known < 0.5
    kept = corpus_pipeline.known_languages(spark, docs.union(more), "").select("doc_id").collect()
    assert min(r.doc_id for r in kept) >= 0
    assert len(kept) >= 0.99 * docs.count()


def test_quality_held_out(spark, data_dir):
    docs = _table(spark, data_dir, "documents").join(_table(spark, data_dir, "labels"), "doc_id")
    model = quality.train(sorted((r.text, r.quality) for r in docs.where("doc_id % 3 <> 0").collect()))
    seen = quality.rate(docs.where("doc_id % 3 = 0"), model).select("row.quality", "score").collect()
    for label in (0, 1):
        assert np.mean([(r.score >= 0.3) == label for r in seen if r.quality == label]) > 0.9
    odd = quality.rate(spark.createDataFrame([(None,), ("",), ("a" * 200_000,)], "text string"), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert quality.rate(docs.limit(1), quality.train([])).first().score == pytest.approx(0.5)


def test_ratings_equal_a_plain_network():
    model = quality.train([("Plain words in a row. " * 9, 1), ("||||| %%%% |||| " * 9, 0)] * 20, epochs=3)
    filters = model["filters"].reshape(-1, 16, model["filters"].shape[1])
    for text in (b"", b"a", b"one one two\n two", b"x y " * 700 + b"end"):
        data = text + b" " * max(16 - len(text), (16 - len(text)) % 4)
        begun = [k for k in range(len(data)) if data[k] > 32 and (k == 0 or data[k - 1] <= 32)]
        columns = []
        for k, byte in enumerate(data):
            words = [w for w in begun if w <= k]
            repeats = len(words) > 1 and byte == data[k - (words[-1] - words[-2])]
            columns.append([*model["vectors"][byte], float(repeats)])
        chunks = np.array([columns[k : k + 16] for k in range(0, len(data) - 15, 4)])
        response = np.einsum("nkd,dkf->nf", chunks, filters) + model["bias"]
        pooled = np.mean([np.maximum(response[k : k + 128].max(axis=0), 0) for k in range(0, len(response), 128)], axis=0)
        assert quality._probability(text, model) == pytest.approx(1 / (1 + np.exp(-(pooled @ model["out"] + model["shift"]))), abs=1e-4)


def test_shortages_go_to_siblings_before_ancestors():
    assert divided(90, [1, 1, 1], [10, 100, 100]) == [10, 40, 40]
    supply = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    even = {path[:k]: 1.0 for path in supply for k in (1, 2)}
    assert budgets(supply, 400, even) == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    assert budgets({("a", "x"): 10, ("b", "z"): 1000}, 400, {("a",): 1, ("b",): 1}) == {("a", "x"): 10, ("b", "z"): 390}


def test_mixture_takes_whole_epochs_and_a_prefix(spark):
    docs = spark.createDataFrame(documents(), DDL)
    size = F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4))
    total = docs.agg(F.sum(size)).first()[0]
    chosen = mix(docs, [F.col("source"), F.col("lang")], 1.2, epochs=2)
    rows = chosen.select("row.*", "epoch")
    longest = docs.agg(F.max(size)).first()[0]
    assert 1.2 * total - 12 * longest <= rows.agg(F.sum(size)).first()[0] <= 1.2 * total
    assert rows.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    every = mix(docs, [F.col("source")], 1.0)
    assert every.count() == docs.count() and mix(docs.limit(0), [F.col("source")], 1.0).count() == 0


def test_unspent_tokens_go_to_other_leaves(spark):
    single = [(k, "x" * 400, f"s{k}") for k in range(50)]
    assert mix(spark.createDataFrame(single, "doc_id long, text string, source string"), [F.col("source")], 0.8).count() == 40
    uneven = spark.createDataFrame([(0, "x" * 20_000, "s"), *((k, "x" * 40, "s") for k in range(1, 501))], "doc_id long, text string, source string")
    for seed in range(3):
        assert mix(uneven, [F.col("source")], 0.3, seed=seed).count() == 300


def test_rounds_fill_every_sequence():
    rng = random.Random(5)
    for _ in range(20):
        totals = [rng.choice([0, 3, 900, 20_000, 90_000]) for _ in range(6)]
        shares = [rng.choice([0, 1, 5]) for _ in totals]
        if not sum(totals):
            continue
        rounds = Rounds(totals, shares, 128)
        given = rounds.given(np.arange(rounds.sequences + 1))
        filled = np.diff(given, axis=1)
        assert (filled >= 0).all() and given[:, -1].tolist() == totals
        assert (filled.sum(axis=0)[:-1] == 128).all() and 0 < filled[:, -1].sum() <= 128


def test_packing_round_trip(spark):
    rows = documents()
    # Invented texts that quote a control string of the vocabulary.
    quoted = ["a<|endoftext|>b", "<|endoftext|>", "one  <|endoftext|><|endoftext|>  two\n", "<|endoftext|"]
    rows += [(1000 + k, text, "en", "s0", 1, 2, "r") for k, text in enumerate(quoted)]
    encoder = Tokenizer.from_file(VOCABULARY)
    tokens = {r[0]: [*encoder.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(spark.createDataFrame(rows, DDL), VOCABULARY, 256).collect():
        ids = np.array(tokens[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (zlib.crc32(ids.tobytes()), r.doc_tokens) == (r.ids_crc32, len(tokens[r.doc_id]))
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    whole = lambda parts: all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:])) and min(parts)[0] == 0
    assert all(whole(p) for p in [*pieces.values(), *sequences.values()])
    assert {d: sum(n for _, n in p) for d, p in pieces.items()} == {d: len(t) for d, t in tokens.items()}
    assert len(sequences) == -(-sum(map(len, tokens.values())) // 256)
    assert pack(spark.createDataFrame([], DDL), VOCABULARY).count() == 0
