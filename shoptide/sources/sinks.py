"""Writers: the month-partitioned fact log, replaceable tables, exports.

Plain Parquet has no transactions, so two conventions make writes safe:

* **Appends are keyed by a batch label.**  Each load writes its own
  ``batch=<label>`` folder (partitioned inside by ``order_month``) in
  overwrite mode; a retried batch replaces its own output and never adds
  rows twice.  Readers see the union of all batch folders.
* **Replacements are new snapshots.**  A job that rewrites a table
  (rollup rebuild, compaction, retention) writes a new ``snap-*`` folder
  next to the old ones; Spark's commit protocol writes ``_SUCCESS`` last,
  and readers take the newest snapshot that has it.  The input is never
  overwritten while it is read, and readers never see a half-written table.

A stored log is kept small while loads go on; see ``shoptide.sources.batches``.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.timefn import order_month
from shoptide.sources import batches as stored
from shoptide.sources.schemas import FACT_COLUMNS, TABLE_DDL

LOG_DDL = TABLE_DDL["orders_analytics"] + ", order_month int"

#: Parquet settings that store a Bloom filter of the order ids in every row group, no larger than it has to be.
_ID_FILTERS = {
    "parquet.bloom.filter.enabled#order_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

#: Batch folders of logs that this process wrote.
_WRITTEN: set[str] = set()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = stored.hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = stored.hadoop_path(spark, path)
    return bool(fs.exists(p))


# ------------------------------------------------------------ fact log


def append_log(facts: DataFrame, log_path: str, batch: str) -> str:
    """Write one batch of fact rows into the log, partitioned by order month.

    Rows are range-partitioned on (month, order time, order id): a busy
    month is spread over many tasks instead of one, each task writes one
    file per month it covers, and rows are sorted inside files so Parquet
    min/max statistics let time filters skip row groups.  Bloom filters do
    the same for lookups by order id.
    """
    target = f"{log_path.rstrip('/')}/batch={batch}"
    (
        clustered_by_month(facts.select(*FACT_COLUMNS).withColumn("order_month", order_month(F.col("order_date"))), "order_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .options(**_ID_FILTERS)
        .partitionBy("order_month")
        .parquet(target)
    )
    _WRITTEN.add(target)
    return target


def clustered_by_month(df: DataFrame, time_col: str, key_col: str | None = "order_id") -> DataFrame:
    """Range-partition rows on (order_month, time[, key]) and sort each partition.

    The range bounds are sampled from the data, so a month holding most of
    the rows is split across tasks; adaptive execution coalesces the
    partitions when the data is small.
    """
    cols = ["order_month", time_col] + ([key_col] if key_col else [])
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)


def stored_months(spark: SparkSession, log_path: str) -> list[int]:
    """The order months (``yyyyMM``) that a stored log has folders for."""
    names = {p.getName().split("=", 1)[1] for p in stored.found(spark, f"{log_path.rstrip('/')}/batch=*/order_month=*")}
    return sorted(int(n) for n in names if n.isdigit())


def read_log(
    spark: SparkSession,
    log_path: str,
    months: list[int] | None = None,
    since: _dt.datetime | None = None,
    upto: str | None = None,
) -> DataFrame:
    """The fact log as written by :func:`append_log`, 14 columns.

    A ``months`` list, or a ``since`` instant (orders placed at or after
    it), becomes a filter on the partition column, which prunes whole
    month folders before any file is opened.  All versions of an order
    share its ``order_date``, so merging versions after this filter is
    exact for the orders it keeps.  ``upto`` leaves out batches after this label.
    """
    df = stored.read_batches(spark, log_path, LOG_DDL, "order_month", upto)
    if months is not None:
        df = df.where(F.col("order_month").isin(*months))
    if since is not None:
        moment = since.astimezone(_dt.timezone.utc) if since.tzinfo else since
        df = df.where(F.col("order_month") >= moment.year * 100 + moment.month)
    return df.select(*FACT_COLUMNS)


def read_log_batch(spark: SparkSession, log_path: str, batch: str) -> DataFrame:
    """The rows of one load."""
    return spark.read.schema(LOG_DDL).parquet(f"{log_path.rstrip('/')}/batch={batch}").select(*FACT_COLUMNS)


def replace_months(rows: DataFrame, log_path: str, upto: str, months: list[int]) -> None:
    """Let ``rows`` stand for all rows of ``months`` in the batches up to ``upto``."""
    placed = rows.select(*FACT_COLUMNS).withColumn("order_month", order_month(F.col("order_date")))
    stored.store_merged(clustered_by_month(placed, "order_date").withColumn("part", F.col("order_month")), log_path, upto, [str(m) for m in months], _ID_FILTERS)


def drop_months(spark: SparkSession, log_path: str, months: list[int]) -> None:
    """Drop whole order months from a stored log; no rows are read.

    Readers skip the months from then on.  The folders that this process wrote
    are removed; those of other runs are left to the storage's own clean-up.
    """
    upto = stored.last_finished(spark, log_path)
    if upto is None:
        return
    replace_months(spark.createDataFrame([], TABLE_DDL["orders_analytics"]), log_path, upto, months)
    for target in [t for t in _WRITTEN if t.startswith(f"{log_path.rstrip('/')}/batch=") and t.rsplit("=", 1)[1] <= upto]:
        for month in months:
            folder, fs = stored.hadoop_path(spark, f"{target}/order_month={month}")
            fs.delete(folder, True)


class BucketedLog:
    """A fact log whose files are dealt to buckets by order id.

    All versions of an order lie in the same bucket, so merging them, or joining
    the log with another table in as many buckets, moves no rows.  Choose the
    number of buckets so that one bucket's rows fit a task, and keep it: it
    holds for the files that are there.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark, self.buckets = spark, buckets
        self.table = f"fact_log_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        place = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({TABLE_DDL['orders_analytics']}) USING parquet "
            f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {buckets} BUCKETS LOCATION '{place}'"
        )

    def append(self, facts: DataFrame) -> None:
        """Add rows; each bucket gets one file from one task."""
        facts.select(*FACT_COLUMNS).repartition(self.buckets, "order_id").write.insertInto(self.table)

    def read(self) -> DataFrame:
        return self.spark.table(self.table)


def write_rows(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write a result folder, replacing it whole (used for per-batch outputs)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


# ------------------------------------------------------- replaceable tables


def publish_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current snapshot of the table at ``root``."""
    name = f"snap-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}"
    write_rows(df, path, partition_by)
    return path


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed snapshot of a table, or None."""
    for name in reversed(list_dirs(spark, root)):
        if name.startswith("snap-") and exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            return f"{root.rstrip('/')}/{name}"
    return None


def read_snapshot(spark: SparkSession, root: str, ddl: str | None = None) -> DataFrame:
    path = current_snapshot(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    reader = spark.read if ddl is None else spark.read.schema(ddl)
    return reader.parquet(path)


# ------------------------------------------------------------------ export


def export_jsonl(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write one JSON object per row; nulls are written as JSON null."""
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


# ------------------------------------------------------ committed batches


def commit_batch(spark: SparkSession, root: str, batch: str) -> None:
    """Publish a batch written under ``root``: its marker is written last.

    Readers of :func:`read_committed` ignore batch folders without a
    marker, so the tables a batch touches become visible together.
    """
    p, fs = stored.hadoop_path(spark, f"{root.rstrip('/')}/_commits/batch={batch}")
    fs.create(p, True).close()


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    p, fs = stored.hadoop_path(spark, f"{root.rstrip('/')}/_commits")
    if not fs.exists(p):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(p))
    return [n.split("=", 1)[1] for n in names if n.startswith("batch=")]


def read_committed(spark: SparkSession, root: str, table: str, ddl: str) -> DataFrame:
    """Rows of ``table`` from every committed batch under ``root``."""
    written = set(list_dirs(spark, f"{root.rstrip('/')}/{table}"))
    names = [f"batch={b}" for b in committed_batches(spark, root)]
    paths = [f"{root.rstrip('/')}/{table}/{n}" for n in names if n in written]
    if not paths:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(*paths)


def run_concurrently(*writes) -> list:
    """Run independent write actions as concurrent Spark jobs.

    Each argument is a callable that performs one action.  Spark schedules
    jobs submitted from several driver threads side by side, so a job that
    writes four tables keeps the cluster busy instead of running the
    writes one after another.  Errors are raised after all have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
    return [f.result() for f in futures]


# ---------------------------------------------------------------- messages


def write_messages(messages: DataFrame, target: str | None = None, kafka: dict | None = None, topic: str | None = None) -> None:
    """Publish keyed JSON messages (columns key, value, optional headers/topic).

    With ``kafka`` options the rows go to the broker through Spark's Kafka
    sink (``topic`` overrides a ``topic`` column); otherwise they are
    written as Parquet under ``target``.
    """
    cols = [c for c in ("topic", "key", "value", "headers") if c in messages.columns]
    out = messages.select(*cols)
    if kafka is not None:
        writer = out.write.format("kafka").options(**kafka)
        if topic is not None:
            writer = writer.option("topic", topic)
        writer.save()
        return
    if target is None:
        raise ValueError("give a target folder or Kafka options")
    out.write.mode("append").parquet(target)


def export_log_jsonl(log: DataFrame, path: str, month: int | None = None) -> str:
    """Back up the fact log (or one ``yyyyMM`` month of it) as JSON lines by month."""
    df = log.withColumn("order_month", order_month(F.col("order_date")))
    if month is not None:
        df = df.where(F.col("order_month") == month)
    return export_jsonl(clustered_by_month(df, "order_date"), path, ["order_month"])
