"""Read-API lookups and operational audits over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.config import AS_OF
from shoptide.operators import audit, compare, events, lookups, rollups, versions
from shoptide.session import prepare
from shoptide.sources.tables import read_table, scan_shop_orders as _scan


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(prepare(spark), base, name)


def scan_shop_orders(spark: SparkSession, base: str) -> DataFrame:
    return _scan(prepare(spark), base)


def get_orders(spark: SparkSession, base: str) -> DataFrame:
    asked = _t(spark, base, "delete_requests").select("order_id").distinct()
    return lookups.get_orders(_t(spark, base, "shop_orders"), asked)


def user_orders(spark: SparkSession, base: str) -> DataFrame:
    return lookups.user_orders(_t(spark, base, "shop_orders"))


def list_products(spark: SparkSession, base: str) -> DataFrame:
    return lookups.list_products(_t(spark, base, "products"))


def get_products(spark: SparkSession, base: str) -> DataFrame:
    asked = _t(spark, base, "order_items").select("product_id").distinct()
    return lookups.get_products(_t(spark, base, "products"), asked)


def products_by_category(spark: SparkSession, base: str) -> DataFrame:
    return lookups.products_by_category(_t(spark, base, "products"), "home & kitchen")


def list_users(spark: SparkSession, base: str) -> DataFrame:
    return lookups.list_users(_t(spark, base, "users"))


def get_users(spark: SparkSession, base: str) -> DataFrame:
    asked = _t(spark, base, "shop_orders").select("user_id").distinct()
    return lookups.get_users(_t(spark, base, "users"), asked)


def users_by_email(spark: SparkSession, base: str) -> DataFrame:
    asked = _t(spark, base, "orders_analytics").select("user_email").distinct()
    return lookups.users_by_email(_t(spark, base, "users"), asked)


def cascade_order_items(spark: SparkSession, base: str) -> DataFrame:
    return lookups.cascade_items(_t(spark, base, "order_items"), _t(spark, base, "shop_orders"))


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    names = ["users", "products", "inventory", "shop_orders", "order_items", "payments", "outbox"]
    return audit.constraint_violations({n: _t(spark, base, n) for n in names})


def _rollups(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    active = versions.active_orders(_t(spark, base, "orders_analytics"))
    return {
        "daily": rollups.daily_sales(active, "net"),
        "hourly": rollups.hourly_sales(active, "net"),
        "user": rollups.user_daily(active),
        "status": rollups.status_daily(active),
    }


def rollup_totals(spark: SparkSession, base: str) -> DataFrame:
    r = _rollups(spark, base)
    active = versions.active_orders(_t(spark, base, "orders_analytics"))
    return audit.rollup_totals(r["daily"], r["hourly"], r["user"], r["status"], active)


def rollup_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return audit.rollup_row_counts(_rollups(spark, base))


def log_census(spark: SparkSession, base: str) -> DataFrame:
    return audit.log_census(_t(spark, base, "orders_analytics"))


def reconcile_counts(spark: SparkSession, base: str) -> DataFrame:
    log = _t(spark, base, "orders_analytics")
    return audit.reconcile_counts(_t(spark, base, "shop_orders"), log, versions.active_orders(log))


def differing_orders(spark: SparkSession, base: str) -> DataFrame:
    """Every order whose operational row and current log row disagree on user, amount or status.

    Both sides are compared by checksums over ranges of the id first, and only
    orders in ranges that differ are read and joined.
    """
    orders = _t(spark, base, "shop_orders").where("deleted_at is null")
    active = versions.active_orders(_t(spark, base, "orders_analytics")).withColumnRenamed("order_id", "id")
    found = compare.differences(orders, active, "id", ["user_id", "total_amount", "status"])
    named = {"missing on the right": "missing in the log", "missing on the left": "missing in the orders"}
    return found.select(
        F.col("key").alias("order_id"),
        F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in named.items() for x in pair]), F.col("problem")), "problem").alias("problem"),
        F.col("left").alias("source"),
        F.col("right").alias("log"),
    )


def deletion_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit.deletion_audit(_t(spark, base, "shop_orders"))


def version_census(spark: SparkSession, base: str) -> DataFrame:
    return audit.version_census(_t(spark, base, "orders_analytics"))


def load_freshness(spark: SparkSession, base: str) -> DataFrame:
    return audit.load_freshness(_t(spark, base, "orders_analytics"), AS_OF)


def reconcile_payments(spark: SparkSession, base: str) -> DataFrame:
    return audit.reconcile_payments(_t(spark, base, "shop_orders"), _t(spark, base, "payments"))


def audit_event_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Trace every outbox event through the broker into the fact log."""
    parsed = events.parse_events(_t(spark, base, "order_messages"))
    return audit.event_delivery(_t(spark, base, "outbox"), parsed, _t(spark, base, "orders_analytics"))
