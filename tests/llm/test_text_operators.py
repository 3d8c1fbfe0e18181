"""Text operators against brute force over small documents."""

import random
import re
import sys
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))

import corpus_pipeline
from rows import DDL, documents
from shoptide.llm.passages import remove_known_passages
from shoptide.llm.shingles import near_duplicates
from shoptide.llm.substrings import remove_repeated_bytes

WORD = re.compile("[^\x20\x09-\x0D]+")
BLOCK = 6000


def repeated_bytes_removed(rows):
    """What is left of each text, by looking at every string of 200 bytes."""
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    wanted = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(t, gone) if not g)
        wanted.append((-1 if i is None else i, len(t), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept).digest()))
    return sorted(wanted)


@pytest.fixture(params=[0, 1], ids=["distinct", "repeated"])
def rows(request):
    made = documents()
    return made + request.param * (made[:9] + [(None, made[3][1], None, None, 0, 0, "")])


def test_known_passages(spark, rows):
    key = lambda i: 1 << 60 if i is None else i
    texts, first = [(i, WORD.findall(t or "")) for i, t, *_ in rows], {}
    for i, w in texts:
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(key(i), first.get(tuple(w[k : k + 13]), 1 << 61))
    wanted = []
    for i, w in texts:
        gone = set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < key(i):
                gone.update(range(k, k + 13))
        wanted.append((key(i), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = remove_known_passages(spark.createDataFrame(rows, DDL), block_bytes=BLOCK)
    assert got.select("carried.*").columns == ["lang", "source", "block", "part", "row"]
    assert sorted((key(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in got.collect()) == sorted(wanted)
    assert any(w[2] for w in wanted)


def test_untidy_texts_stay_as_they_are(spark):
    got = remove_known_passages(spark.createDataFrame([(1, "a\n b")], "doc_id long, text string"), tidy=False)
    assert got.first().kept_text == "a\n b"


def test_one_row_of_each_group_whatever_the_ids(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(30)) for x in "abcd")
    rows = [(7, a), (3, a), (7, b), (8, c), (8, c), (None, a), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row_number", F.monotonically_increasing_id())
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, a), (7, b), (8, c), (None, d)], key=str)


def test_passages_between_rows_of_equal_id(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    rows = [(4, f"{passage} y"), (4, f"{passage} x"), (None, f"{passage} z"), (None, "own"), (5, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.new_passages(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(4, f"{passage} x"), (4, "y"), (None, "z"), (None, "own")], key=str)


@pytest.mark.parametrize("crowd", [1000, 2])
def test_repeated_bytes(spark, rows, crowd):
    wanted = repeated_bytes_removed(rows)
    got = remove_repeated_bytes(spark.createDataFrame(rows, DDL), block_bytes=BLOCK, crowd=crowd).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, sha256(r.kept).digest()) for r in got) == wanted
    assert any(w[2] for w in wanted)


def test_repeated_bytes_in_rows_that_arrive_in_another_order(spark):
    rows = documents()

    def shuffled(batches):
        for batch in batches:
            yield batch.take(pa.array(random.SystemRandom().sample(range(batch.num_rows), batch.num_rows)))

    docs = spark.createDataFrame(rows, DDL).coalesce(1).mapInArrow(shuffled, DDL)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = remove_repeated_bytes(docs, block_bytes=BLOCK).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, sha256(r.kept).digest()) for r in got) == repeated_bytes_removed(rows)


@pytest.mark.parametrize("cell", [2048, 2])
def test_near_duplicates(spark, cell):
    rows, lower = documents(), {k: k + 32 for k in range(65, 91)}
    sets = {}
    for i, t, *_ in rows:
        w = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(spark.createDataFrame(rows, DDL), block_bytes=BLOCK, cell=cell).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(s), group[i]) for i, s in sets.items())
    assert pairs


def test_empty_tables(spark):
    none = spark.createDataFrame([], DDL)
    for operator in (remove_known_passages, remove_repeated_bytes, near_duplicates):
        assert operator(none).collect() == []
