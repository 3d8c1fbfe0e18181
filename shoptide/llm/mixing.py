"""Choosing documents so that a tree of sources meets target weights.

The tree's levels are columns, such as domain, language and source.  A budget
of tokens flows from the root to the leaves by weight.  A node gets at most
what its leaves can supply; what it cannot take goes to its siblings first
and reaches the nodes above only when all siblings are full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_BINS = 4096


def divided(amount: int, weights: list[float], room: list[int]) -> list[int]:
    """Split ``amount`` by weight without exceeding any room; what is over goes to the rest."""
    given, open_ = [0] * len(room), [k for k in range(len(room)) if room[k] > 0 and weights[k] > 0]
    while open_:
        total, left = sum(weights[k] for k in open_), amount - sum(given)
        full = [k for k in open_ if room[k] <= left * weights[k] / total]
        for k in full or open_:
            given[k] = room[k] if full else int(left * weights[k] / total)
        if not full:
            break
        open_ = [k for k in open_ if k not in full]
    return given


def budgets(supply: dict[tuple, int], amount: int, weights: dict[tuple, float] | None = None, epochs: int = 1, power: float = 0.7) -> dict[tuple, int]:
    """Tokens for every leaf of the tree whose paths are the keys of ``supply``.

    ``weights`` gives a node's weight among its siblings by its path; other
    nodes weigh their supply to the ``power``, which favours small ones.  A
    leaf supplies its tokens ``epochs`` times at most.
    """
    out: dict[tuple, int] = {}

    def share(path: tuple, leaves: dict[tuple, int], given: int) -> None:
        if len(leaves) == 1 and path in leaves:
            out[path] = given
            return
        children: dict[tuple, dict[tuple, int]] = {}
        for leaf, tokens in leaves.items():
            children.setdefault(leaf[: len(path) + 1], {})[leaf] = tokens
        names = sorted(children)
        held = [sum(children[c].values()) for c in names]
        parts = divided(given, [(weights or {}).get(c, h**power) for c, h in zip(names, held)], [h * epochs for h in held])
        for name, part in zip(names, parts):
            share(name, children[name], part)

    if supply:
        share((), supply, min(amount, epochs * sum(supply.values())))
    return out


def affordable(gaps: list[tuple[list[str], int, int, int]]) -> list[tuple[list[str], int]]:
    """Which leaves take one more document from what they and the leaves before them left over.

    ``gaps`` has a leaf, an epoch, its unspent tokens and the size of its next
    document.  Leaves are visited in the order of their paths, so siblings
    come first.  Less than the largest of these documents is left at the end.
    """
    left, taken = 0, []
    for leaf, epoch, unspent, size in sorted(gaps):
        left += unspent
        if size <= left:
            left -= size
            taken.append((leaf, epoch))
    return taken


def mix(docs: DataFrame, levels: list[Column], amount: float, weights: dict[tuple, float] | None = None, epochs: int = 1, power: float = 0.7, seed: int = 0) -> DataFrame:
    """Select documents so that the leaves of a tree of sources meet their budgets.

    ``docs`` has ``doc_id`` and ``text``; ``levels`` are the tree's levels from
    the top.  ``amount`` is the share of all tokens to select, over 1 if texts
    may repeat.  A text counts a token for every four bytes, at least one.

    A leaf's documents are ordered anew by a seeded hash in each epoch, those
    larger than its budget last; whole epochs are taken, then the longest run of
    first documents within the budget.  What a leaf leaves over goes to its
    siblings and then to other leaves (see :func:`affordable`), so the selection
    misses ``amount`` by less than a document.  Returns ``row``, a struct with all input columns, and ``epoch``
    from 0.

    Null levels and texts count as empty strings.  Rows that share an id are
    ordered by text, and rows that are equal in both count one after the other.
    """
    spark = docs.sparkSession
    path = F.array(*[F.coalesce(x.cast("string"), F.lit("")) for x in levels])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), path.alias("leaf"))
    rows = rows.withColumn("tokens", F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length("row.text"), F.lit(0)) / 4)).cast("long"))
    supply = {tuple(r.leaf): r.tokens for r in rows.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).collect()}
    budget = budgets(supply, int(amount * sum(supply.values())), weights, epochs, power)
    plan = [(list(leaf), epoch, min(supply[leaf], given - epoch * supply[leaf])) for leaf, given in budget.items() for epoch in range(-(-given // supply[leaf]))]
    planned = F.broadcast(spark.createDataFrame(plan, "leaf array<string>, epoch int, budget long"))

    order = F.xxhash64(F.lit(seed), "epoch", "row.doc_id")
    drawn = rows.join(planned, "leaf").withColumn("order", order)
    drawn = drawn.withColumn("bin", F.shiftrightunsigned("order", 52) + F.when(F.col("tokens") > F.col("budget"), _BINS).otherwise(0))
    sums = drawn.groupBy("leaf", "epoch", "budget", "bin").agg(F.sum("tokens").alias("held"))
    so_far = Window.partitionBy("leaf", "epoch").orderBy("bin")
    ends = sums.withColumn("upto", F.sum("held").over(so_far)).where("upto > budget").groupBy("leaf", "epoch").agg(F.min_by(F.struct("bin", (F.col("upto") - F.col("held")).alias("before")), "bin").alias("end"))
    marked = drawn.join(F.broadcast(ends), ["leaf", "epoch"], "left")
    sure = marked.where("end is null or bin < end.bin").select("row", "epoch")
    one_by_one = Window.partitionBy("leaf", "epoch").orderBy("order", "row.doc_id", "row.text").rowsBetween(Window.unboundedPreceding, 0)
    last = marked.where("bin = end.bin").withColumn("upto", F.col("end.before") + F.sum("tokens").over(one_by_one))
    last = last.withColumn("unspent", F.col("budget") - F.col("upto") + F.col("tokens"))
    following = (F.col("unspent") >= 0) & (F.col("unspent") < F.col("tokens"))
    gaps = last.where(following).select("leaf", "epoch", "unspent", "tokens").collect()
    more = spark.createDataFrame(affordable([tuple(r) for r in gaps]), "leaf array<string>, epoch int").withColumn("more", F.lit(True))
    last = last.join(F.broadcast(more), ["leaf", "epoch"], "left")
    return sure.union(last.where((F.col("upto") <= F.col("budget")) | (following & F.col("more"))).select("row", "epoch"))
