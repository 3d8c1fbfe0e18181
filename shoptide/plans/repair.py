"""Jobs that repair the fact log and undo deletes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.config import AS_OF
from shoptide.operators import repair
from shoptide.session import prepare, work_dir
from shoptide.sources import sinks
from shoptide.sources.tables import read_table


def _tables(spark: SparkSession, base: str) -> list[DataFrame]:
    return [read_table(prepare(spark), base, t) for t in ("shop_orders", "order_items", "users")]


def _stored_log(spark: SparkSession, base: str, folder: str) -> str:
    """A stored log with the rows of ``orders_analytics`` as its first batch."""
    path = f"{folder}/log"
    sinks.append_log(read_table(spark, base, "orders_analytics"), path, "0")
    return path


def repair_log(
    spark: SparkSession, log_path: str, orders: DataFrame, items: DataFrame, users: DataFrame, aside: str, batch: str, as_of: _dt.datetime = AS_OF
) -> DataFrame:
    """Append to a stored log what it lacks, as one batch, and return those rows.

    Orders without a creation time are written to ``aside``.  ``batch`` must be
    new for each run; a run that stopped can be repeated under any label, as it
    appends only what is still missing.
    """
    sinks.write_rows(orders.where(F.col("created_at").isNull()), f"{aside}/batch={batch}")
    sinks.append_log(repair.missing_facts(sinks.read_log(spark, log_path), orders, items, users, as_of), log_path, batch)
    return sinks.read_log_batch(spark, log_path, batch)


def repair_fact_log(spark: SparkSession, base: str) -> DataFrame:
    """Find where the log disagrees with the orders and append the rows that mend it."""
    tables, out = _tables(spark, base), work_dir(spark, "repair")
    return repair_log(spark, _stored_log(spark, base, out), *tables, f"{out}/without_time", "repair")


def restore(
    spark: SparkSession, log_path: str, store: str, asked: DataFrame, orders: DataFrame, items: DataFrame, users: DataFrame, batch: str, as_of: _dt.datetime = AS_OF
) -> DataFrame:
    """Undo the soft deletes of the orders in ``asked`` (``id``) that are recent enough.

    The log gets its rows before the new orders table is published, so a run
    that stops in between can simply be repeated.  Returns the report.
    """
    report = repair.restoration_report(orders.join(asked, "id", "left_semi"), as_of)
    sinks.write_rows(report, f"{store}/restorations/batch={batch}")
    report = spark.read.schema(report.schema).parquet(f"{store}/restorations/batch={batch}")
    sinks.append_log(repair.restored_facts(report, sinks.read_log(spark, log_path), orders, items, users, as_of), log_path, batch)
    sinks.publish_snapshot(repair.restored_orders(orders, report, as_of), f"{store}/shop_orders")
    return report


def restore_deleted_orders(spark: SparkSession, base: str) -> DataFrame:
    """Undo every soft delete of the last seven days, in the orders table and in the log."""
    (orders, items, users), out = _tables(spark, base), work_dir(spark, "restore")
    asked = orders.where(F.col("deleted_at").isNotNull()).select("id")
    return restore(spark, _stored_log(spark, base, out), out, asked, orders, items, users, "restore")
