"""Reports return their rows in the promised order."""

import os

import pytest

from shoptide.plans import analytics, lookups

ORDERS = [
    (analytics.daily_sales_range, [("order_date", True)]),
    (analytics.hourly_sales_latest, [("order_hour", True)]),
    (analytics.status_distribution, [("order_date", True), ("status", False)]),
    (analytics.revenue_trend, [("time", False)]),
    (analytics.order_trend, [("time", False)]),
    (analytics.orders_per_minute, [("time", False)]),
    (analytics.revenue_per_minute, [("time", False)]),
    (analytics.recent_orders, [("order_date", True), ("order_id", False)]),
    (lookups.list_products, [("created_at", True), ("id", False)]),
    (lookups.list_users, [("created_at", True), ("id", False)]),
]


@pytest.mark.parametrize("job, keys", ORDERS, ids=[job.__name__ for job, _ in ORDERS])
def test_rows_come_sorted(spark, data_dir, job, keys):
    rows = job(spark, os.path.join(data_dir, "sf0.01")).collect()
    wanted = list(rows)
    for name, newest_first in reversed(keys):
        wanted.sort(key=lambda r: r[name], reverse=newest_first)
    assert rows == wanted
    assert len({r[keys[0][0]] for r in rows}) > 1
