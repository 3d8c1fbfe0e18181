"""Importance resampling against a plain version over small documents."""

import math
import re
import sys
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))

from rows import DDL, documents
from shoptide.llm.resampling import among_smallest, resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text):
    words = WORD.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain(docs, target, percent, min_words, buckets):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text)[1]) for texts in ([d[1] for d in docs], target))
    n, m = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (n + buckets) / ((s[b] + 1) * (m + buckets)))) for b in range(buckets)]
    out, able = [], []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(gain[bucket(f)] for f in found) // max(1, len(found))
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None])
        if len(words) >= min_words:
            able.append(out[-1])
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0]))[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out))


def test_equals_a_plain_version(spark):
    docs = documents() + [(900, "A1 b-c " * 40 + "é" * 99 + " end", None, None, 0, 0, ""), (901, "w" * 70_000, None, None, 0, 0, "")]
    target = [None, "", docs[3][1], "abc cab bca", "w" * 70_000]
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, least in ((25, 20), (100, 1), (0, 1)):
        got = resample(spark.createDataFrame(docs, DDL), texts, percent, least, buckets=997).collect()
        assert sorted(map(tuple, got)) == plain([d[:2] for d in docs], target, percent, least, 997)


def test_empty_and_repeated_rows(spark):
    shape = "doc_id long, text string"
    none = spark.createDataFrame([], shape)
    same = spark.createDataFrame([(1, "a b c")] * 6 + [(None, "a b c"), (None, None)], shape)
    assert resample(none, same).collect() == []
    got = resample(same, none, percent=50, min_words=3).collect()
    assert len(got) == 8 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]


def test_smallest_keys(spark):
    rows = spark.range(5000).select((F.xxhash64("id") % 50).alias("a"), F.when(F.col("id") % 7 > 0, F.col("id")).alias("b"), "id")
    key = [F.col("a"), F.col("b"), F.col("id")]
    ordered = [r.id for r in rows.orderBy("a", "b", "id").collect()]
    for count in (0, 1, 17, 2500, 5000, 6000):
        assert {r.id for r in rows.where(among_smallest(rows, key, count)).collect()} == set(ordered[:count])
