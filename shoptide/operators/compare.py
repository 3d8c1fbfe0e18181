"""Finding the rows in which two large tables differ, by checksums.

Two copies of a table are mostly equal.  Both are summed up by the first
characters of their keys; only where the sums differ are longer beginnings
compared, and only the rows that are left are joined.  The conditions are
ranges of the key, which a scan of sorted files or an indexed database table
can use to skip the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters by which key ranges get narrower, and the most ranges that are followed up.
STEP, RANGES = 2, 200
#: Rows of a side that are joined without narrowing further.
FEW = 100_000


def _sums(rows: DataFrame, length: int) -> DataFrame:
    """Rows and checksum of every key range; the sum does not depend on the rows' order."""
    total = F.sum(F.xxhash64("key", "content").cast("decimal(20,0)")).cast("decimal(38,0)")
    return rows.groupBy(F.substring("key", 1, length).alias("start")).agg(F.count(F.lit(1)).alias("n"), total.alias("checksum"))


def _within(starts: list[str | None]) -> Column:
    """Condition on ``key`` that holds for keys with one of these beginnings."""
    found = F.lit(False)
    for start in starts:
        found = found | (F.col("key").isNull() if start is None else F.col("key") == "" if start == "" else F.col("key").startswith(start))
    return found


def _prepared(table: DataFrame, key: str, values: list[str]) -> DataFrame:
    return table.select(F.col(key).cast("string").alias("key"), F.struct(*[F.col(v) for v in values]).alias("content"))


def differing_ranges(left: DataFrame, right: DataFrame, step: int = STEP, few: int = FEW) -> list[str | None] | None:
    """Beginnings of the keys under which two prepared tables differ; None stands for all keys.

    At most :data:`RANGES` beginnings reach the driver; if more differ at some
    level, the ranges of the level before are returned.
    """
    starts, length = None, step
    while True:
        sides = [side if starts is None else side.where(_within(starts)) for side in (left, right)]
        a, b = (_sums(side, length) for side in sides)
        joined = a.alias("a").join(b.alias("b"), F.col("a.start").eqNullSafe(F.col("b.start")), "full_outer")
        equal = F.col("a.n").eqNullSafe(F.col("b.n")) & F.col("a.checksum").eqNullSafe(F.col("b.checksum"))
        found = joined.where(~equal).select(F.coalesce("a.start", "b.start").alias("start"), F.greatest("a.n", "b.n").alias("n")).limit(RANGES + 1).collect()
        if len(found) > RANGES:
            return starts
        starts = [r.start for r in found]
        if sum(r.n for r in found) <= few or all(s is None or len(s) < length for s in starts):
            return starts
        length += step


def differences(left: DataFrame, right: DataFrame, key: str, values: list[str], step: int = STEP, few: int = FEW) -> DataFrame:
    """Keys whose rows differ between two tables, with the values of both sides.

    ``key`` is compared as text, and should be unique on each side; a repeated
    key is reported if its rows are not the same on both sides.  Returns
    ``key``, ``problem`` (``missing on the right``, ``missing on the left`` or
    ``different``) and the structs ``left`` and ``right`` of ``values``.  Rows
    that are equal on both sides, null values included, are left out.
    """
    sides = [_prepared(left, key, values), _prepared(right, key, values)]
    starts = differing_ranges(*sides, step, few)
    kept = sides if starts is None else [side.where(_within(starts)) for side in sides]
    counted = [side.groupBy("key", "content").agg(F.count(F.lit(1)).alias("n")) for side in kept]
    a, b = counted[0].alias("a"), counted[1].alias("b")
    same = F.col("a.key").eqNullSafe(F.col("b.key")) & F.col("a.content").eqNullSafe(F.col("b.content")) & (F.col("a.n") == F.col("b.n"))
    only_left = a.join(b, same, "left_anti").select("key", F.col("content").alias("left"), F.lit(None).cast(sides[1].schema["content"].dataType).alias("right"))
    only_right = b.join(a, same, "left_anti").select("key", F.lit(None).cast(sides[0].schema["content"].dataType).alias("left"), F.col("content").alias("right"))
    rows = only_left.union(only_right).groupBy("key").agg(F.min("left").alias("left"), F.min("right").alias("right"))
    problem = F.when(F.col("right").isNull(), "missing on the right").when(F.col("left").isNull(), "missing on the left").otherwise("different")
    return rows.select("key", problem.alias("problem"), "left", "right")
