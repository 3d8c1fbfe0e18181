"""Finding near-duplicate texts by the overlap of their word shingles.

A pair of similar texts shares most of its shingles, so most texts can be
ruled out alone: if over a fifth of a text's shingles occur nowhere else, it
has no partner.  The rest is tied into families by rare shared shingles and
joined within families:

* tokens (shingle hashes) are hashed into groups, and a text becomes the
  point of its group counts;
* an R-tree over the points keeps the largest count of each group in every
  node; the sum over groups of the smaller of two counts bounds an overlap,
  so whole nodes drop out;
* pairs that pass are verified on the shingles themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm import exchange
from shoptide.llm.components import components
from shoptide.llm.textbytes import mixed, row_of, run_hashes, span_hashes, text_bytes, word_spans
from shoptide.session import work_dir

#: Texts compared in one cell of a family.
CELL = 2048
_LEAF = 16


def _shingles(rows: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all rows, sorted within each, and their n + 1 offsets."""
    data, offsets = text_bytes(rows["text"])
    starts, ends, edges = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends, fold_case=True)
    doc = row_of(edges)
    names = run_hashes(hashes, words)
    whole = doc[: len(names)] == doc[len(doc) - len(names) :]
    short = np.flatnonzero((np.diff(edges) > 0) & (np.diff(edges) < words))
    few = np.array([run_hashes(hashes[edges[k] : edges[k + 1]], edges[k + 1] - edges[k])[0] for k in short], np.uint64)
    names = np.concatenate([names[whole], few])
    doc = np.concatenate([doc[: len(whole)][whole], short])
    order = np.lexsort((names, doc))
    names, doc = names[order], doc[order]
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
    return names[new], np.searchsorted(doc[new], np.arange(rows.num_rows + 1))


def _profile(words: int, percent: int):
    def profile(rows: pa.Table, answers: pa.Table) -> pa.Table:
        names, edges = _shingles(rows, words)
        distinct, which, counts = np.unique(names, return_inverse=True, return_counts=True)
        blocks = exchange.joined(answers)
        spread = blocks[which] if len(names) else np.zeros(0, np.uint16)
        shared = (spread > 1) | (counts[which] > 1) if len(names) else np.zeros(0, bool)
        sizes = np.diff(edges)
        total = np.concatenate([[0], np.cumsum(shared)])
        met = 100 * (total[edges[1:]] - total[edges[:-1]]) >= percent * sizes
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(names + np.uint64(1)))])
        sets = mixed(sums[edges[1:]] - sums[edges[:-1]] + sizes.astype(np.uint64)).view(np.int64)
        kept, keys = [], []
        for k in range(rows.num_rows):
            if not sizes[k] or not met[k]:
                kept.append(None)
                keys.append(None)
                continue
            own = slice(edges[k], edges[k + 1])
            lead = int(sizes[k]) - -(-percent * int(sizes[k]) // 100) + 1
            order = np.lexsort((names[own], spread[own]))[:lead]
            kept.append(names[own].tobytes())
            keys.append(names[own][order][shared[own][order]].view(np.int64))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_name": pa.array(sets, pa.int64()),
                "shingles": pa.array(kept, pa.binary()),
                "keys": pa.array(keys, pa.list_(pa.int64())),
            }
        )

    return profile


class CountTree:
    """An R-tree over points of group counts, packed bottom-up.

    Every node keeps, for each group, the largest count below it, and the
    smallest set size.  ``reach`` finds the points whose overlap with a given
    one can be large enough.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]
        while len(self.levels[-1][1]) > _LEAF:
            tops, least = self.levels[-1]
            cuts = np.arange(0, len(least), _LEAF)
            self.levels.append((np.maximum.reduceat(tops, cuts), np.minimum.reduceat(least, cuts)))

    def reach(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        at = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            tops, least = self.levels[depth]
            bound = np.minimum(tops[at], point).sum(axis=1, dtype=np.int64)
            at = at[(100 + percent) * bound >= percent * (size + least[at])]
            if depth:
                at = (at[:, None] * _LEAF + np.arange(_LEAF)).ravel()
                at = at[at < len(self.levels[depth - 1][1])]
        return at


def _links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect.

    With two different values in ``side`` only pairs across them are
    compared.  Pairs that earlier links connect already are skipped.
    """
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    groups = 1 << int(np.clip(np.log2(np.median(sizes) / 2 + 1), 4, 9))
    owner = np.repeat(np.arange(len(sets)), sizes)
    points = np.bincount(owner * groups + (every % np.uint64(groups)).astype(np.int64), minlength=len(sets) * groups)
    points = points.reshape(len(sets), groups).astype(np.int32)
    ids = np.unique(every, return_inverse=True)[1]
    edges = np.concatenate([[0], np.cumsum(sizes)])
    own = [ids[a:b] for a, b in zip(edges, edges[1:])]
    tree, marked, label, found = CountTree(points, sizes), np.zeros(len(every), bool), np.arange(len(sets)), []
    across = side.min() != side.max()
    for k in range(len(sets)):
        near = tree.reach(points[k], int(sizes[k]), percent)
        near = near[(near < k) & (label[near] != label[k])]
        if across:
            near = near[side[near] != side[k]]
        if not len(near):
            continue
        marked[own[k]] = True
        shared = np.add.reduceat(marked[np.concatenate([own[j] for j in near])].astype(np.int64), np.concatenate([[0], np.cumsum(sizes[near])[:-1]]))
        marked[own[k]] = False
        for j in near[100 * shared >= percent * (sizes[near] + sizes[k] - shared)]:
            if label[j] != label[k]:
                found.append((k, int(j)))
                label[label == label[j]] = label[k]
    return found


def _join_cell(percent: int):
    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("family", "ascending"), ("first_key", "ascending"), ("doc_id", "ascending")])
        family, docs = rows["family"].to_numpy(), rows["doc_id"].to_numpy()
        side, sets = rows["slice"].to_numpy(), [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]]
        cuts = [0, *(np.flatnonzero(family[1:] != family[:-1]) + 1).tolist(), len(family)]
        pairs = [(a + i, a + j) for a, b in zip(cuts, cuts[1:]) if b - a > 1 for i, j in _links(sets[a:b], side[a:b], percent)]
        left, right = ([docs[p[k]] for p in pairs] for k in (0, 1))
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return join


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    block_bytes: int = exchange.BLOCK_BYTES,
    cell: int = CELL,
) -> DataFrame:
    """Group texts whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than space and 0x09 to 0x0D, with A-Z
    lower-cased.  A text's set holds its distinct runs of ``words`` words, or
    the whole text as one run if it is shorter; a text without words has an
    empty set and no partner.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable over similar pairs.

    Null text counts as empty.  Rows without an id are left out; rows that
    share an id are told apart by their text only, and a row that repeats
    another in full gives the same result again.
    """
    spark = docs.sparkSession
    count = exchange.block_count(docs, text_col, block_bytes)
    blocks = docs.where(F.col(id_col).isNotNull()).select(
        exchange.hashed_block(F.col(id_col), count).alias("block"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    answers = exchange.replies(exchange.ask(blocks, lambda rows: np.unique(_shingles(rows, words)[0]), count))
    shape = "doc_id long, n_shingles long, set_name long, shingles binary, keys array<long>"
    folder = work_dir(spark, "shingles")
    blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_profile(words, percent), shape).write.parquet(folder)
    profiles = spark.read.schema(shape).parquet(folder)

    filled = profiles.where("n_shingles > 0")
    equal = filled.groupBy("set_name").agg(F.min("doc_id").alias("doc_id"))
    one_each = filled.where("keys is not null").join(equal, ["set_name", "doc_id"], "left_semi").dropDuplicates(["doc_id", "set_name"])
    entries = one_each.select("doc_id", F.explode("keys").alias("key"))
    hubs = entries.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    ties = components(entries.join(hubs, "key").select("doc_id", "hub"))
    family = ties.union(ties.select("component", "component").distinct()).toDF("doc_id", "family")
    slices = family.groupBy("family").agg(F.ceil(F.count("*") / cell).cast("int").alias("slices"))
    bins = int(family.count() // cell) + 1
    members = (
        one_each.select("doc_id", "shingles", F.array_min("keys").alias("first_key"))
        .join(family.join(slices, "family"), "doc_id")
        .withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("bin", F.when(F.col("slices") > 1, F.col("family")).otherwise(-1 - F.pmod(F.xxhash64("family"), F.lit(bins))))
        .withColumn("low", F.least("slice", "other"))
        .withColumn("high", F.greatest("slice", "other"))
    )
    similar = members.groupBy("bin", "low", "high").applyInArrow(_join_cell(percent), "a long, b long")
    copies = filled.join(equal.withColumnRenamed("doc_id", "first"), "set_name").select("doc_id", "first").where("doc_id > first")
    groups = components(similar.union(copies))
    return (
        profiles.select("doc_id", "n_shingles")
        .join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
