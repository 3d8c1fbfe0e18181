"""Exact search and near-duplicate detection over vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType
from pyspark.sql.window import Window

from shoptide.llm.components import components
from shoptide.session import work_dir

#: Vectors in a packed block, and queries in one.
BLOCK, QUERIES = 8192, 512

#: Groups of vectors as they travel between tasks.
_PACKED = {"label": pa.int64(), "group": pa.int32(), "groups": pa.int32()} | dict.fromkeys(("ids", "rows", "copies", "nearest", "cells"), pa.binary())


def finite(vector: str) -> Column:
    """True for vectors without null or non-finite components."""
    ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, ok), F.lit(False))


def _matrix(column: pa.ChunkedArray, kind) -> np.ndarray:
    """List rows as a matrix; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), int(sizes.max(initial=0))), kind)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _pack(kind):
    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        matrix = _matrix(rows["vector"], kind)
        return pa.table({"block": rows["block"][:1], "ids": [rows["id"].to_numpy().astype(np.int64).tobytes()], "width": pa.array([matrix.shape[1]], pa.int32()), "rows": [matrix.tobytes()]})

    return pack


def _blocks(rows: DataFrame, size: int, count: int) -> DataFrame:
    blocks = count // size + 1
    return rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("block").applyInArrow(_pack(np.int64), "block int, ids binary, width int, rows binary")


def _accumulated(queries: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Scores of all table rows for each query, one term after the other."""
    width = min(queries.shape[1], table.shape[1])
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(table).max(initial=0)) * max(width, 1)
    kind = np.int32 if most < 2**31 else np.int64
    queries, terms = queries.astype(kind), np.ascontiguousarray(table[:, :width].T.astype(kind))
    scores = np.zeros((len(queries), len(table)), kind)
    for low in range(0, len(queries), 16):
        part, weights = scores[low : low + 16], queries[low : low + 16]
        for term, postings in enumerate(terms):
            rows = np.flatnonzero(postings)
            if 2 * len(rows) > len(postings):
                part += weights[:, term, None] * postings
            elif len(rows):
                part[:, rows] += weights[:, term, None] * postings[rows]
    return scores.astype(np.int64)


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                table = np.frombuffer(row["rows"], np.int64).reshape(len(ids), -1)
                queries = np.frombuffer(row["query_rows"], np.int64).reshape(len(asked), -1)
                out = []
                for low in range(0, len(asked), 128):
                    scores = _accumulated(queries[low : low + 128], table)
                    for query, score in zip(asked[low : low + 128], scores):
                        order = np.flatnonzero(ids != query)
                        if len(order) > k:
                            rank = score[order]
                            least = np.partition(rank, len(rank) - k)[len(rank) - k]
                            sure = order[rank > least]
                            order = np.concatenate([sure, order[rank == least][: k - len(sure)]])
                        out.append((np.full(len(order), query), ids[order], score[order]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)], ["query_id", "vec_id", "score"])

    return search


def top_matches(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of largest inner product for each query, by exhaustive search.

    Both tables have ``id`` and ``vector``, an array of whole numbers; missing
    components count as 0.  A query never matches the row of its own id.  Ties
    go to the smaller id, and with fewer rows than ``k`` all are returned.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Rows with a null id or vector take no part; of rows that share an id the
    one with the smallest vector counts.

    Blocks of queries meet blocks of rows.  In each meeting the terms of the
    queries add their weighted postings to dense score arrays, and only the
    best ``k`` of a block leave it.
    """
    single = lambda df: df.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    rows, queries = single(rows), single(queries)
    asked = _blocks(queries, QUERIES, queries.count()).toDF("query_block", "query_ids", "query_width", "query_rows")
    spread = queries.count() // QUERIES + 1
    table = _blocks(rows, BLOCK, rows.count()).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    cells = table.join(asked, "query_block").select("block", "query_block", "ids", "rows", "query_ids", "query_rows")
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    found = cells.repartition(tasks, "block", "query_block").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _deal(reach: float, kind):
    """Name for each vector of a group its nearest pivot and the pivots whose cells it may have links in."""

    def deal(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({name: pa.array([], form) for name, form in _PACKED.items()})
        vectors = _matrix(rows["vector"], kind)
        centres = _unit(_matrix(pivots.sort_by("id")["vector"], kind))
        width = min(vectors.shape[1], centres.shape[1])
        nearest, cells = np.empty(len(vectors), np.uint8), np.empty(len(vectors), np.uint16)
        for low in range(0, len(vectors), BLOCK):
            far = np.sqrt(np.maximum(0, 2 - 2 * (_unit(vectors[low : low + BLOCK])[:, :width] @ centres[:, :width].T)))
            nearest[low : low + BLOCK] = far.argmin(axis=1)
            cells[low : low + BLOCK] = (far <= far.min(axis=1)[:, None] + 2 * reach + 1e-7) @ (1 << np.arange(far.shape[1]))
        values = [rows[name][0].as_py() for name in ("label", "group", "groups")]
        values += [column.tobytes() for column in (rows["id"].to_numpy(), vectors, rows["copies"].to_numpy(), nearest, cells)]
        return pa.table({name: pa.array([value], form) for (name, form), value in zip(_PACKED.items(), values)})

    return deal


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return vectors


def _spanning(near: np.ndarray, ids: np.ndarray, others: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the true entries of a matrix connect, one for each node at most."""
    nodes, place = np.unique(np.concatenate([ids, others]), return_inverse=True)
    label, found = np.arange(len(nodes)), []
    for k in np.flatnonzero(near.any(axis=1)):
        own = place[k]
        rest = place[len(ids) :][near[k]]
        while len(rest := rest[label[rest] != label[own]]):
            found.append((int(ids[k]), int(nodes[rest[0]])))
            label[label == label[rest[0]]] = label[own]
    return found


def _compare(least: float, kind):
    """Compare the vectors of a group with those of another one, or with each other."""

    def unpacked(packed: dict) -> list[np.ndarray]:
        ids = np.frombuffer(packed["ids"], np.int64)
        return [ids, np.frombuffer(packed["rows"], kind).reshape(len(ids), -1), *(np.frombuffer(packed[name], form) for name, form in (("copies", np.int64), ("nearest", np.uint8), ("cells", np.uint16)))]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                one, two = (batch[name][at].as_py() for name in ("one", "two"))
                ids, rows, copies, nearest, _ = unpacked(one)
                other_ids, other_rows, other_copies, _, cells = unpacked(two or one)
                width = min(rows.shape[1], other_rows.shape[1])
                links, counts, other_counts = [], np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)
                for cell in np.unique(nearest):
                    home, near = np.flatnonzero(nearest == cell), np.flatnonzero(cells >> cell & 1)
                    for right in (near[low : low + BLOCK] for low in range(0, len(near), BLOCK)):
                        table = _unit(other_rows[right])[:, :width].T
                        for left in (home[low : low + QUERIES] for low in range(0, len(home), QUERIES)):
                            close = _unit(rows[left])[:, :width] @ table >= least
                            if close.any():
                                a, b = np.nonzero(close)
                                np.add.at(counts, left[a], other_copies[right[b]])
                                if two:
                                    np.add.at(other_counts, right[b], copies[left[a]])
                                links += _spanning(close, ids[left], other_ids[right])
                first, second = (np.array([x[k] for x in links], np.int64) for k in (0, 1))
                some, others = np.flatnonzero(counts), np.flatnonzero(other_counts)
                found = np.concatenate([ids[some], other_ids[others]])
                columns = np.concatenate([found, first]), np.concatenate([counts[some], other_counts[others], np.zeros(len(first), np.int64)]), np.concatenate([found, second])
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["id", "links", "other"])

    return compare


def similar_vectors(rows: DataFrame, least: float = 0.93, cell: int = 4096, group: int = 65_536) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    ``rows`` has ``vec_id``, ``label`` (a whole number) and ``embedding``.
    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether that is the vector itself).

    Vectors that are null, empty, zero or hold null or non-finite components,
    and vectors without a label, link with nothing.  Rows without an id are
    left out; of rows that share an id the smallest by label and vector
    counts.

    Equal vectors are compared once.  The unit vectors of a label are divided
    among pivots by distance, one for each ``cell`` vectors and 16 at most.  By
    the triangle inequality, a vector can be within the linking distance of one
    in another cell only if that cell's pivot is at most twice that distance
    farther than its own; only those cells are compared with it.

    Vectors travel in groups of about ``group``, and each two groups of a label
    meet in one task, which reports counts and connecting links, not pairs.  So
    a label's vectors are sent once for each group that it has.
    """
    rows = rows.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.label", "row.embedding")
    usable = rows.where(F.col("label").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0))
    usable = usable.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    equal = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    sizes = equal.groupBy("label").agg(F.least(F.ceil(F.count("*") / cell), F.lit(16)).cast("int").alias("pivots"), F.ceil(F.count("*") / group).cast("int").alias("groups"))
    dealt = equal.join(sizes, "label").select("label", F.col("embedding").alias("vector"), "id", "copies", "pivots", "groups", F.pmod(F.xxhash64("id"), "groups").cast("int").alias("group"))
    drawn = Window.partitionBy("label").orderBy(F.xxhash64("id", F.lit(1)), "id")
    pivots = dealt.withColumn("place", F.row_number().over(drawn)).where("place <= 16").where("place <= pivots")
    pivots = pivots.select("label", "vector", "id", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).toDF("label", "vector", "id", "group")
    kind = np.float32 if rows.schema["embedding"].dataType.elementType == FloatType() else np.float64
    shape = "label long, group int, groups int, ids binary, rows binary, copies binary, nearest binary, cells binary"
    packed = dealt.drop("pivots").groupBy("label", "group").cogroup(pivots.groupBy("label", "group")).applyInArrow(_deal((2 - 2 * least) ** 0.5, kind), shape)
    folder, spark = work_dir(rows.sparkSession, "vectors"), rows.sparkSession
    packed.write.parquet(f"{folder}/groups")
    packed = spark.read.schema(shape).parquet(f"{folder}/groups")
    content = F.struct("ids", "rows", "copies", "nearest", "cells")
    one = packed.select("label", "group", F.explode(F.sequence("group", F.col("groups") - 1)).alias("other"), content.alias("one"))
    two = packed.where("group > 0").select("label", F.explode(F.sequence(F.lit(0), F.col("group") - 1)).alias("group"), F.col("group").alias("other"), content.alias("two"))
    compared = one.join(two, ["label", "group", "other"], "left").select("one", "two").mapInArrow(_compare(least, kind), "id long, links long, other long")
    compared.write.parquet(f"{folder}/links")
    compared = spark.read.schema("id long, links long, other long").parquet(f"{folder}/links")
    counts = compared.groupBy("id").agg((F.sum("links") - 1).alias("links"))
    usable.join(equal, ["label", "embedding"]).select("vec_id", "id").write.parquet(f"{folder}/equal")
    same = spark.read.schema("vec_id long, id long").parquet(f"{folder}/equal")
    groups = components(compared.select("id", "other").union(same)).toDF("vec_id", "component")
    return (
        rows.select("vec_id")
        .join(same.join(counts, "id").select("vec_id", "links"), "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
