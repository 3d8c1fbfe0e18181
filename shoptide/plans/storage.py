"""Jobs that rewrite stored data: rollup rebuild, retention, compaction, export.

Every rewrite goes to a new folder (see ``shoptide.sources.sinks``); inputs are
never overwritten while they are read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.config import AS_OF
from shoptide.operators import customers, rollups, versions
from shoptide.session import prepare, work_dir
from shoptide.sources import batches as stored
from shoptide.sources import sinks
from shoptide.sources.tables import read_table

DAILY_DDL = "order_date date, order_count bigint, total_revenue decimal(20,2), avg_order_value double, unique_customers bigint"
HOURLY_DDL = "order_hour timestamp, order_count bigint, total_revenue decimal(20,2), avg_order_value double"
USER_DDL = "user_id string, user_email string, order_date date, order_count bigint, total_spent decimal(20,2), avg_order_value double"
STATUS_DDL = "order_date date, status string, order_count bigint, total_amount decimal(20,2)"


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(prepare(spark), base, "orders_analytics")


def rebuild(spark: SparkSession, log: DataFrame, root: str) -> dict[str, str]:
    """Recompute the four rollups from current orders and publish each.

    The merged current orders are computed once, kept in executor memory
    (spilling to disk) and shared by the four aggregations, instead of
    merging the log four times.  The four writes run as concurrent jobs;
    each rollup is published as a new snapshot, replacing the previous one
    whole.
    """
    active = versions.active_orders(log).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        active.count()
        tables = {
            "daily": rollups.daily_sales(active, "net"),
            "hourly": rollups.hourly_sales(active, "net"),
            "user": rollups.user_daily(active),
            "status": rollups.status_daily(active),
        }
        names = list(tables)
        paths = sinks.run_concurrently(
            *[lambda n=n: sinks.publish_snapshot(tables[n], f"{root.rstrip('/')}/{n}") for n in names]
        )
        return dict(zip(names, paths))
    finally:
        active.unpersist()


ROLLUP_DDL = {"daily": DAILY_DDL, "hourly": HOURLY_DDL, "user": USER_DDL, "status": STATUS_DDL}


def read_rollup(spark: SparkSession, root: str, name: str) -> DataFrame:
    return sinks.read_snapshot(spark, f"{root.rstrip('/')}/{name}", ROLLUP_DDL[name])


def read_rollups(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_rollup(spark, root, name) for name in ROLLUP_DDL}


def rollup_root(spark: SparkSession) -> str | None:
    """Folder of the published rollups that reports read, from ``spark.shoptide.rollups``."""
    return spark.conf.get("spark.shoptide.rollups", None)


def tagged_rollups(r: dict[str, DataFrame]) -> DataFrame:
    """The four rollups in one frame, tagged by rollup name."""
    null_s, null_d, null_l = (F.lit(None).cast(t) for t in ("string", "double", "bigint"))

    def day(c: str):
        return F.col(c).cast("timestamp")

    daily = r["daily"].select(
        F.lit("daily").alias("rollup"), day("order_date").alias("bucket"), null_s.alias("user_id"),
        null_s.alias("user_email"), null_s.alias("status"), "order_count",
        F.col("total_revenue").alias("revenue"), "avg_order_value", "unique_customers",
    )
    hourly = r["hourly"].select(
        F.lit("hourly").alias("rollup"), F.col("order_hour").alias("bucket"), null_s.alias("user_id"),
        null_s.alias("user_email"), null_s.alias("status"), "order_count",
        F.col("total_revenue").alias("revenue"), "avg_order_value", null_l.alias("unique_customers"),
    )
    user = r["user"].select(
        F.lit("user").alias("rollup"), day("order_date").alias("bucket"), "user_id", "user_email",
        null_s.alias("status"), "order_count", F.col("total_spent").alias("revenue"), "avg_order_value",
        null_l.alias("unique_customers"),
    )
    status = r["status"].select(
        F.lit("status").alias("rollup"), day("order_date").alias("bucket"), null_s.alias("user_id"),
        null_s.alias("user_email"), "status", "order_count", F.col("total_amount").alias("revenue"),
        null_d.alias("avg_order_value"), null_l.alias("unique_customers"),
    )
    return daily.unionByName(hourly).unionByName(user).unionByName(status)


def publish_customers(spark: SparkSession, log: DataFrame, root: str) -> None:
    """Store the customers of every day as bitmaps, and the numbers behind them.

    Customers keep the number that an earlier run gave them.
    """
    counted = versions.active_orders(log).where(rollups.status_counted("net")).select("user_id", "order_date").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        earlier = sinks.current_snapshot(spark, f"{root}/customer_numbers")
        known = spark.read.schema(customers.NUMBERS_DDL).parquet(earlier) if earlier else None
        path = sinks.publish_snapshot(customers.number_customers(counted, known), f"{root}/customer_numbers")
        numbers = spark.read.schema(customers.NUMBERS_DDL).parquet(path)
        sinks.publish_snapshot(customers.daily_customers(counted, numbers), f"{root}/customers")
    finally:
        counted.unpersist()


def read_customers(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily customer bitmaps."""
    return sinks.read_snapshot(spark, f"{root.rstrip('/')}/customers", customers.BITMAPS_DDL)


def rebuild_rollups(spark: SparkSession, base: str) -> DataFrame:
    """Recompute the four rollups and publish them where reports look for them, if that is set."""
    published = rollup_root(prepare(spark))
    root = published or work_dir(spark, "rollups")
    rebuild(spark, _log(spark, base), root)
    if published:
        publish_customers(spark, _log(spark, base), root)
    return tagged_rollups(read_rollups(spark, root))


def maintain_months(spark: SparkSession, log_path: str, months: list[int], as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Compact months of a stored log while other jobs keep appending to it.

    Every order keeps its latest row and expired deletions go.  All versions of
    an order lie in one month, so months are rewritten by themselves, and each
    is seen either as it was or compacted.  Batches that arrive meanwhile count
    as before.  Returns what each month lost; see ``versions.maintenance_report``.
    """
    upto = stored.last_finished(spark, log_path)
    rows = sinks.read_log(spark, log_path, months, upto=upto)
    counted = versions.counted_versions(rows, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = versions.maintenance_report(counted).checkpoint(eager=True)
        if upto is not None:
            sinks.replace_months(counted.where(~F.col("expired")), log_path, upto, months)
    finally:
        counted.unpersist()
    return report


def _store(spark: SparkSession, log: DataFrame, label: str) -> str:
    """Load rows into a new stored log and return its folder."""
    path = f"{work_dir(spark, label)}/log"
    sinks.append_log(log, path, "0")
    return path


def maintain_fact_log(spark: SparkSession, base: str) -> DataFrame:
    """Compact every month of a stored log that grew by two loads, and report what each lost.

    The first load holds the creates, the second the deletes.
    """
    log = _log(spark, base)
    created = F.coalesce(F.col("is_deleted") == 0, F.lit(True))
    path = _store(spark, log.where(created), "maintained")
    sinks.append_log(log.where(~created), path, "1")
    return maintain_months(spark, path, sinks.stored_months(spark, path))


def expire_tombstones(spark: SparkSession, base: str) -> DataFrame:
    """Retention: a new stored log without expired orders; see ``maintain_months`` for one in use."""
    log = _log(spark, base)
    return sinks.read_log(spark, _store(spark, versions.expire_tombstones(log, AS_OF), "retention"))


def compact_fact_log(spark: SparkSession, base: str) -> DataFrame:
    """Compaction: a new stored log with one row per live key; see ``maintain_months`` for one in use."""
    log = _log(spark, base)
    return sinks.read_log(spark, _store(spark, versions.compact_log(log, AS_OF), "compaction"))


def drop_log_months(spark: SparkSession, base: str) -> DataFrame:
    """Drop October and November 2023 from the stored log without rewriting the other months."""
    path = _store(spark, _log(spark, base), "months")
    sinks.drop_months(spark, path, [202310, 202311])
    return sinks.read_log(spark, path)


def merge_bucketed_log(spark: SparkSession, base: str) -> DataFrame:
    """Store the log in buckets by order id and merge its versions without moving a row."""
    log = sinks.BucketedLog(spark, f"{work_dir(prepare(spark), 'bucketed')}/log")
    log.append(_log(spark, base))
    return versions.latest_versions(log.read())


def export_fact_log_jsonl(spark: SparkSession, base: str) -> DataFrame:
    """Back up the whole log as JSON lines, one folder per order month."""
    out = work_dir(prepare(spark), "export")
    sinks.export_log_jsonl(_log(spark, base), out)
    return spark.read.text(out).select(F.col("value").alias("line"))



def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder whose files were written before and after a schema change.

    Schema merging gives columns added later to the older files as nulls;
    operators such as ``rollups.discounted_daily_sales`` treat those as
    defaults.
    """
    return spark.read.option("mergeSchema", "true").parquet(path)
