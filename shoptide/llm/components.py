"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.session import work_dir


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of each node to its smallest one."""
    both = links.union(links.select(F.col("b"), F.col("a"))) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = both.join(least, "a")
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return tied.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two whole-number columns, in any order and with any
    repeats.  Returns ``node`` and ``component`` for every node that has a
    link to another one and is not itself the smallest of its component.

    Neighbours are tied to the smallest node that each knows, until nothing
    changes; the number of steps grows with the logarithm of the longest
    path.  Each step is written to the shared working folder, so a lost
    executor costs one step at most.
    """
    spark = links.sparkSession
    first, second = links.columns
    now = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b").distinct()
    folder, seen, step = work_dir(spark, "components"), None, 0
    while True:
        path = f"{folder}/step={step}"
        now.write.parquet(path)
        now = spark.read.schema("a long, b long").parquet(path)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen, step = state, step + 1
        now = _stars(_stars(now, larger=True), larger=False)
