"""Rollups, dashboards and reports computed from the stored fact log.

Each function takes a session and the folder holding the tables, reads
the fact log (and whatever else it needs) under declared schemas, and
returns a lazy DataFrame.  All of them read current orders through
``active_orders``, except the panels that deliberately show raw log rows.

Reports over daily, hourly, user or status figures read the rollups published
in the folder that ``spark.shoptide.rollups`` names; without that setting they
compute them from the log.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.config import AS_OF
from shoptide.functions.timefn import hours_before
from shoptide.operators import customers, reports, rollups, versions
from shoptide.plans import storage
from shoptide.session import prepare, work_dir
from shoptide.sources.tables import read_table


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(prepare(spark), base, "orders_analytics")


def _active(spark: SparkSession, base: str) -> DataFrame:
    return versions.active_orders(_log(spark, base))


def _rollup(spark: SparkSession, base: str, name: str, compute) -> DataFrame:
    """A published rollup, or the same figures computed from the current orders."""
    root = storage.rollup_root(prepare(spark))
    return storage.read_rollup(spark, root, name) if root else compute(_active(spark, base))


def _daily(spark: SparkSession, base: str) -> DataFrame:
    return _rollup(spark, base, "daily", rollups.daily_sales)


def _hourly(spark: SparkSession, base: str) -> DataFrame:
    return _rollup(spark, base, "hourly", rollups.hourly_sales)


def _user_daily(spark: SparkSession, base: str) -> DataFrame:
    return _rollup(spark, base, "user", rollups.user_daily)


def _status_daily(spark: SparkSession, base: str) -> DataFrame:
    return _rollup(spark, base, "status", rollups.status_daily)


def _last_day_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hours that start within the last 24 hours.

    The bound on the order time lets the scan skip older rows; all versions
    of an order share that time, so the merge stays exact.
    """
    if storage.rollup_root(prepare(spark)):
        return _hourly(spark, base)
    recent = _log(spark, base).where(F.col("order_date") >= hours_before(AS_OF, 24))
    return rollups.hourly_sales(versions.active_orders(recent))


# --------------------------------------------------------------- log reads


def latest_versions(spark: SparkSession, base: str) -> DataFrame:
    return versions.latest_versions(_log(spark, base))


def active_orders(spark: SparkSession, base: str) -> DataFrame:
    return _active(spark, base)


def order_state(spark: SparkSession, base: str) -> DataFrame:
    asked = read_table(spark, base, "delete_requests").select("order_id").distinct()
    return versions.order_state(_log(spark, base), asked)


def latest_rows(spark: SparkSession, base: str) -> DataFrame:
    return reports.newest_log_rows(_log(spark, base), 10)


# ----------------------------------------------------------------- rollups


def daily_sales_net(spark: SparkSession, base: str) -> DataFrame:
    return rollups.daily_sales(_active(spark, base), "net")


def daily_sales_literal(spark: SparkSession, base: str) -> DataFrame:
    return rollups.daily_sales(_active(spark, base), "literal")


def daily_sales_confirmed(spark: SparkSession, base: str) -> DataFrame:
    return rollups.daily_sales(_active(spark, base), "confirmed")


def daily_customers_approx(spark: SparkSession, base: str) -> DataFrame:
    return rollups.daily_sales_sketch(_active(spark, base), "net").select(
        "order_date", "order_count", "unique_customers_est"
    )


def hourly_sales(spark: SparkSession, base: str) -> DataFrame:
    return rollups.hourly_sales(_active(spark, base))


def user_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    return rollups.user_daily(_active(spark, base))


def status_daily(spark: SparkSession, base: str) -> DataFrame:
    return rollups.status_daily(_active(spark, base))


def overall_stats(spark: SparkSession, base: str) -> DataFrame:
    return rollups.overall_stats(_active(spark, base))


def merge_partial_rollups(spark: SparkSession, base: str) -> DataFrame:
    """Partials per load day (one batch per UTC date of ``created_at``), merged."""
    parts = rollups.batch_partials(_log(spark, base), F.to_date("created_at"), "literal")
    return rollups.merge_partials(parts, ["order_date"]).select(
        "order_date", "order_count", "total_revenue", "avg_order_value"
    )


def product_sales(spark: SparkSession, base: str) -> DataFrame:
    return rollups.product_sales(
        _active(spark, base), read_table(spark, base, "order_items"), read_table(spark, base, "products")
    )


# ------------------------------------------------------------------ API


def daily_sales_range(spark: SparkSession, base: str) -> DataFrame:
    return reports.get_daily_sales(_daily(spark, base), _dt.date(2024, 3, 1), _dt.date(2024, 3, 31))


def hourly_sales_latest(spark: SparkSession, base: str) -> DataFrame:
    return reports.get_hourly_sales(_hourly(spark, base), None, None, 24)


def status_distribution(spark: SparkSession, base: str) -> DataFrame:
    return reports.get_status_distribution(
        _status_daily(spark, base), _dt.date(2024, 3, 25), _dt.date(2024, 3, 31)
    )


# ------------------------------------------------------------ sales panels


def period_revenue(spark: SparkSession, base: str) -> DataFrame:
    return reports.period_revenue(_daily(spark, base), AS_OF)


def period_orders(spark: SparkSession, base: str) -> DataFrame:
    return reports.period_orders(_daily(spark, base), AS_OF)


def period_aov(spark: SparkSession, base: str) -> DataFrame:
    return reports.period_aov(_daily(spark, base), AS_OF)


def period_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers of the last 30 days, from stored bitmaps if rollups are published."""
    root = storage.rollup_root(prepare(spark))
    if root:
        return customers.period_customers(storage.read_customers(spark, root), AS_OF)
    active = _active(spark, base)
    counted = active.where(rollups.status_counted("net"))
    return reports.period_customers(rollups.daily_sales(active, "net"), counted, AS_OF)


def active_customers_trend(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct customers of each day and of the 7 and 30 days up to it.

    The daily bitmaps are stored first; all windows are filled from them alone.
    """
    root = storage.rollup_root(prepare(spark)) or work_dir(spark, "rollups")
    storage.publish_customers(spark, _log(spark, base), root)
    return customers.active_customers(storage.read_customers(spark, root), {"day_customers": 1, "week_customers": 7, "month_customers": 30})


def revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_trend(_daily(spark, base), AS_OF)


def order_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.order_trend(_daily(spark, base), AS_OF)


def status_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.status_totals(_status_daily(spark, base), AS_OF)


def hourly_revenue_24h(spark: SparkSession, base: str) -> DataFrame:
    return reports.hourly_revenue(_last_day_hourly(spark, base), AS_OF)


def top_customers(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_customers(_user_daily(spark, base), AS_OF)


# ------------------------------------------------------------- live panels


def recent_order_count(spark: SparkSession, base: str) -> DataFrame:
    return reports.recent_order_count(_active(spark, base), AS_OF)


def recent_order_count_raw(spark: SparkSession, base: str) -> DataFrame:
    return reports.recent_order_count(_log(spark, base), AS_OF)


def recent_revenue(spark: SparkSession, base: str) -> DataFrame:
    return reports.recent_revenue(_active(spark, base), AS_OF)


def pending_orders_24h(spark: SparkSession, base: str) -> DataFrame:
    return reports.pending_orders(_active(spark, base), AS_OF)


def successful_orders_1h(spark: SparkSession, base: str) -> DataFrame:
    return reports.successful_orders(_active(spark, base), AS_OF)


def orders_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return reports.orders_per_minute(_active(spark, base), AS_OF)


def revenue_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_per_minute(_active(spark, base), AS_OF)


def status_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return reports.status_by_hour(_active(spark, base), AS_OF)


def payment_method_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.payment_methods(_active(spark, base), AS_OF)


def payment_status_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.payment_statuses(_active(spark, base), AS_OF)


def recent_orders(spark: SparkSession, base: str) -> DataFrame:
    return reports.recent_orders(_active(spark, base), AS_OF)


def series_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.series_summary(reports.orders_per_minute(_active(spark, base), AS_OF), "orders", "time")


# --------------------------------------------------------- documented reports


def today_sales(spark: SparkSession, base: str) -> DataFrame:
    return reports.today_sales(_daily(spark, base), AS_OF)


def hour_of_day_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.hour_of_day_trend(_last_day_hourly(spark, base), AS_OF)


def top_products(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_products(product_sales(spark, base), AS_OF)


def top_products_by_quantity(spark: SparkSession, base: str) -> DataFrame:
    """Top ten product names of the last seven days ranked by units sold."""
    return reports.top_products(product_sales(spark, base), AS_OF, by="quantity")


def monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_sales(_daily(spark, base), AS_OF)


def customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Retention by month of first purchase, over the orders that daily sales count."""
    return reports.customer_cohorts(_active(spark, base).where(rollups.status_counted("net")))


def restate_closed_months(spark: SparkSession, base: str) -> DataFrame:
    """How far each month's orders and revenue have moved since the next month began."""
    loaded_by_close = F.col("created_at") < F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp")
    return reports.month_restatement(versions.closed_and_current(_log(spark, base), loaded_by_close, rollups.status_counted("net")))


def customer_segments(spark: SparkSession, base: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought."""
    return reports.customer_segments(_active(spark, base).where(rollups.status_counted("net")))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Basket analysis over the product lines of all current orders."""
    return reports.bought_together(product_sales(spark, base))


def refresh_sales_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the stored rollups and fill every panel of the sales dashboard from them."""
    root = storage.rollup_root(prepare(spark)) or work_dir(spark, "rollups")
    storage.rebuild(spark, _log(spark, base), root)
    panels = reports.sales_dashboard(storage.read_rollups(spark, root), AS_OF)
    return reduce(DataFrame.unionByName, [reports.panel_figures(n, p) for n, p in panels.items()])
