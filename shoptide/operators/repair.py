"""Bringing the fact log back in line with the operational orders.

Both jobs append fact rows that are newer than anything the log holds for
their orders; no stored row is changed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.timefn import as_utc, floor_second, ts_lit
from shoptide.operators.events import enrich_email
from shoptide.operators.versions import latest_versions
from shoptide.sources.schemas import FACT_COLUMNS, FACT_KEY

#: Days in which a soft delete can be undone.
RECOVERY_DAYS = 7


def _newer(last: Column, as_of: _dt.datetime | None) -> Column:
    """The run time as a version, or the next one after ``last`` if that is greater."""
    return F.greatest(F.unix_millis(ts_lit(as_utc(as_of))), last + 1)


def _keyed(orders: DataFrame) -> DataFrame:
    """Orders under the key and column names of the log; those without a creation time have no key."""
    return orders.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"),
        "user_id",
        floor_second(F.col("created_at")).alias("order_date"),
        "total_amount",
        F.coalesce("status", F.lit("")).alias("status"),
        "deleted_at",
    )


def _live_facts(keyed: DataFrame, items: DataFrame, users: DataFrame, as_of: _dt.datetime | None) -> DataFrame:
    """Undeleted fact rows of orders that carry the ``last`` version of their log key."""
    counts = items.join(keyed.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(F.count("*").alias("items_count"))
    return enrich_email(keyed.join(counts, "order_id", "left"), users).select(
        *FACT_KEY,
        "user_email",
        "total_amount",
        F.coalesce("items_count", F.lit(0)).cast("bigint").alias("items_count"),
        "status",
        F.lit("UNKNOWN").alias("payment_method"),
        F.lit("PENDING").alias("payment_status"),
        ts_lit(as_utc(as_of)).alias("created_at"),
        _newer(F.col("last"), as_of).alias("version"),
        F.lit("CREATED").alias("event_type"),
        F.lit(None).cast("timestamp").alias("deleted_at"),
        F.lit(0).alias("is_deleted"),
    ).select(*FACT_COLUMNS)


def missing_facts(log: DataFrame, orders: DataFrame, items: DataFrame, users: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """The fact rows that make the log's current orders equal the operational ones.

    An undeleted order that the log lacks, or holds with another amount or
    status, gives a new create; a current log row without an undeleted order
    gives its tombstone.  Orders without a creation time have no log key and
    are left alone, in the log too.
    """
    current = latest_versions(log)
    live = _keyed(orders.where(F.col("deleted_at").isNull()))
    seen = current.select(
        *FACT_KEY,
        F.col("version").alias("last"),
        (F.col("is_deleted") == 0).alias("_there"),
        F.col("total_amount").alias("_amount"),
        F.col("status").alias("_status"),
    )
    agrees = F.col("_there") & F.col("_amount").eqNullSafe(F.col("total_amount")) & F.col("_status").eqNullSafe(F.col("status"))
    absent = live.join(seen, FACT_KEY, "left").where(~F.coalesce(agrees, F.lit(False)))

    known = orders.select(F.col("id").alias("order_id"), F.col("deleted_at").alias("_deleted"), F.col("created_at").isNull().alias("_aside"))
    stale = (
        current.where(F.col("is_deleted") == 0)
        .join(live.select(*FACT_KEY), FACT_KEY, "left_anti")
        .join(known, "order_id", "left")
        .where(~F.coalesce("_aside", F.lit(False)))
    )
    now = ts_lit(as_utc(as_of))
    changed = {
        "payment_method": F.lit("UNKNOWN"),
        "payment_status": F.lit("UNKNOWN"),
        "created_at": now,
        "version": _newer(F.col("version"), as_of),
        "event_type": F.lit("DELETED"),
        "deleted_at": F.coalesce(floor_second(F.col("_deleted")), now),
        "is_deleted": F.lit(1),
    }
    return _live_facts(absent, items, users, as_of).unionByName(stale.withColumns(changed).select(*FACT_COLUMNS))


def _recoverable(as_of: _dt.datetime | None) -> Column:
    return F.col("deleted_at") > ts_lit(as_utc(as_of) - _dt.timedelta(days=RECOVERY_DAYS))


def restoration_report(orders: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Each soft-deleted order, and whether it can still be restored."""
    return orders.where(F.col("deleted_at").isNotNull()).select(
        F.col("id").alias("order_id"), "user_id", "deleted_at", _recoverable(as_of).alias("restored")
    )


def restored_orders(orders: DataFrame, report: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """The orders table after the restorations in ``report``."""
    back = report.where("restored").select(F.col("order_id").alias("id"), F.lit(True).alias("_back"))
    undone = F.col("_back").isNotNull()
    changed = {
        "deleted_at": F.when(~undone, F.col("deleted_at")),
        "updated_at": F.when(undone, ts_lit(as_utc(as_of))).otherwise(F.col("updated_at")),
    }
    return orders.join(back, "id", "left").withColumns(changed).select(*orders.columns)


def restored_facts(
    report: DataFrame, log: DataFrame, orders: DataFrame, items: DataFrame, users: DataFrame, as_of: _dt.datetime | None = None
) -> DataFrame:
    """An undeleted fact row per restored order, newer than its tombstone."""
    back = orders.join(report.where("restored").select(F.col("order_id").alias("id")), "id", "left_semi")
    last = log.groupBy(*FACT_KEY).agg(F.max("version").alias("last"))
    return _live_facts(_keyed(back).join(last, FACT_KEY, "left"), items, users, as_of)
