"""Tables that grow by labelled batches and are tidied up while they grow.

A batch lies in ``batch=<label>``; labels ascend in the order in which loads end.
A tidy-up writes, for each part of the table (an order month, or all of it),
what the batches up to a label come to, under ``_merged/part=<part>``.  An empty
marker, written last, makes readers take these rows and leave out the part's
batches up to that label; later batches count as before.  So a part is seen
either as it was or as it is now, and the number of parts, not of batches, sets
how much a reader has to look up.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The only part of a table that is not divided.
WHOLE = "all"


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Spark's own storage layer sees them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def found(spark: SparkSession, pattern: str) -> list:
    """Paths that match a pattern; none if its folder does not exist."""
    p, fs = hadoop_path(spark, pattern)
    return [s.getPath() for s in fs.globStatus(p) or []]


def last_finished(spark: SparkSession, root: str) -> str | None:
    """The greatest label up to which every batch under ``root`` has been written."""
    value = lambda p: p.getName().split("=", 1)[1]
    begun = sorted(value(p) for p in found(spark, f"{root.rstrip('/')}/batch=*"))
    ended = {value(p.getParent()) for p in found(spark, f"{root.rstrip('/')}/batch=*/_SUCCESS")}
    stop = next((k for k, label in enumerate(begun) if label not in ended), len(begun))
    return begun[stop - 1] if stop else None


def merged_parts(spark: SparkSession, root: str, upto: str | None = None) -> dict[str, tuple[str, str]]:
    """For each tidied part, the last label that it covers and the folder with its rows."""
    newest: dict[str, tuple[str, str, str]] = {}
    for marker in found(spark, f"{root.rstrip('/')}/_merged/part=*/upto=*/run=*/_SUCCESS"):
        folder = marker.getParent()
        part, label, run = (p.getName().split("=", 1)[1] for p in (folder.getParent().getParent(), folder.getParent(), folder))
        if upto is None or label <= upto:
            newest[part] = max(newest.get(part, ("", "", "")), (label, run, folder.toString()))
    return {part: (label, folder) for part, (label, _, folder) in newest.items()}


def store_merged(rows: DataFrame, root: str, upto: str, parts: list[str], options: dict[str, str] | None = None) -> None:
    """Let ``rows`` stand for what ``parts`` hold in the batches up to ``upto``.

    ``rows`` has a column ``part``; a part without rows is left empty.  Replaced
    files stay where they are and are no longer opened.  ``options`` are
    settings of the Parquet writer.
    """
    spark, run, folder = rows.sparkSession, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", f"{root.rstrip('/')}/_merged"
    written = rows.withColumn("upto", F.lit(upto)).withColumn("run", F.lit(run))
    written.write.mode("append").options(**(options or {})).partitionBy("part", "upto", "run").parquet(folder)
    for part in parts:
        marker, fs = hadoop_path(spark, f"{folder}/part={part}/upto={upto}/run={run}/_SUCCESS")
        fs.create(marker, True).close()


def read_batches(spark: SparkSession, root: str, ddl: str, part_column: str | None = None, upto: str | None = None) -> DataFrame:
    """All rows that count: tidied parts, and the batches that they do not cover.

    ``part_column`` is the partition column that divides the table; filters on
    it skip whole folders.  ``upto`` leaves out batches after this label.
    """
    root = root.rstrip("/")
    merged = merged_parts(spark, root, upto)
    rows = spark.read.schema(f"{ddl}, batch string").option("basePath", root).parquet(root)
    part = F.lit(WHOLE) if part_column is None else F.coalesce(F.col(part_column).cast("string"), F.lit(""))
    for name, (label, _) in merged.items():
        rows = rows.where((part != name) | (F.col("batch") > label))
    if upto is not None:
        rows = rows.where(F.col("batch") <= upto)
    rows = rows.drop("batch")
    if not merged:
        return rows
    return rows.unionByName(spark.read.schema(rows.schema).parquet(*[folder for _, folder in merged.values()]))
