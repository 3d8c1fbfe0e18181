"""Bounded samples of labelled texts for training small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: How many times the rows wanted of a label are let through to be ranked.
_SPARE = 4


def labelled_sample(docs: DataFrame, labels: DataFrame, each: int, most: int = 20_000, longest: int = 20_000) -> list[tuple[str, object]]:
    """Texts and labels of up to ``each`` documents of every label.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``.  Documents are drawn by a hash of their id, ``most`` at most, among
    those whose text is not null and has ``longest`` bytes or fewer.  These bounds
    keep what reaches the driver small at any size of the tables.  Rows of large
    labels are thinned out before they are ranked, so no label fills a task.
    """
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    short = docs.where(F.octet_length("text") <= longest)
    able = labels.where("doc_id is not null and label is not null").join(short.select("doc_id"), "doc_id", "left_semi")
    sizes = able.groupBy("label").agg(F.count(F.lit(1)).alias("held")).orderBy(F.col("held").desc(), "label").limit(most)
    drawn = able.join(F.broadcast(sizes), "label").where(share * F.col("held") < _SPARE * each).withColumn("share", share)
    ranked = drawn.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("share", "doc_id"))).where(F.col("place") <= each)
    chosen = ranked.orderBy("place", "label").limit(most).select("doc_id", "label")
    return sorted((r.text, r.label) for r in short.join(F.broadcast(chosen), "doc_id").select("text", "label").collect())
