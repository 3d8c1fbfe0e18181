"""Positions of rows in a sort order, computed without one big task.

``row_number()`` over a window sends each group (or, without groups, the
whole table) through one task.  When one user owns a third of all orders,
that task holds a third of the data.  The helpers here range-partition the
rows on the group *and* sort columns, so a hot group is spread over many
partitions, number rows inside each partition, and then add the count of
the group's rows in earlier partitions.  The only extra data moved is one
count per (partition, group) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.session import checkpoint_root


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row inside its group.

    ``order`` must make the order total (end it with a unique key) so the
    result is deterministic.  With no ``group_cols`` the position is global.
    """
    numbered = _dealt(df, group_cols, order, num_partitions)
    numbered = numbered.withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    # Range bounds are sampled, so the numbering is fixed once on reliable
    # storage before it is counted and joined back.
    numbered = numbered.checkpoint(eager=True)
    joined = _with_earlier(numbered, group_cols, F.count(F.lit(1)), F.min("_pos").alias("_first"))
    return joined.withColumn(
        name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    ).drop("_pid", "_pos", "_first", "_before")


def total_before(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    value: str,
    name: str = "before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows of the group that come earlier.

    ``order`` must make the order total, as in :func:`rank_within`.
    """
    placed = _dealt(df, group_cols, order, num_partitions)
    placed = placed.checkpoint(eager=True)
    within = Window.partitionBy("_pid", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = _with_earlier(placed, group_cols, F.sum(value)).withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return joined.withColumn(name, (F.col("_before") + F.col("_within")).cast("bigint")).drop("_pid", "_before", "_within")


def _dealt(df: DataFrame, group_cols: list[str], order: list[Column], num_partitions: int | None) -> DataFrame:
    """Rows in order over range partitions, with the number of their partition."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("_pid", F.spark_partition_id())


def _with_earlier(placed: DataFrame, group_cols: list[str], total: Column, *more: Column) -> DataFrame:
    """Join to each row what its group adds up to in the partitions before."""
    per_part = placed.groupBy("_pid", *group_cols).agg(total.alias("_n"), *more)
    w = Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    before = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = per_part.withColumn("_before", before).drop("_n")
    cond = [placed["_pid"] == offsets["_pid"]] + [placed[c].eqNullSafe(offsets[c]) for c in group_cols]
    added = [offsets[c] for c in offsets.columns if c not in ("_pid", *group_cols)]
    return placed.join(offsets, on=cond, how="inner").select(placed["*"], *added)
