"""Merge-on-read, retention and rollups on a small hand-built fact log.

Order ids, user ids and emails are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from shoptide.operators import reports, rollups, versions
from shoptide.sources.schemas import TABLE_DDL

AS_OF = dt.datetime(2024, 3, 31, 12, 30, tzinfo=dt.timezone.utc)


def _ms(t):
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _row(order_id, user, when, amount, status, deleted=None):
    t = dt.datetime.fromisoformat(when)
    d = dt.datetime.fromisoformat(deleted) if deleted else None
    return (
        order_id, user, f"{user}@example.com", t, Decimal(amount), 1, status, "UNKNOWN",
        "UNKNOWN" if d else "PENDING", dt.datetime(2024, 3, 31, 12, 0), _ms(d) if d else _ms(t),
        "DELETED" if d else "CREATED", d, 1 if d else 0,
    )


# Arrival order as loaded; includes a re-delivered create, a fresh tombstone,
# an expired tombstone that arrives before its create, and an order exactly
# one hour old.
GOLDEN = [
    _row("o1", "user-1", "2024-03-30 10:05:00", "100.00", "DELIVERED"),
    _row("o2", "user-1", "2024-03-30 10:40:00", "50.00", "PENDING"),
    _row("o2", "user-1", "2024-03-30 10:40:00", "50.00", "PENDING"),
    _row("o3", "user-2", "2024-03-30 23:59:59", "30.00", "CANCELLED"),
    _row("o4", "user-2", "2024-03-31 00:00:00", "199.99", "PENDING"),
    _row("o4", "user-2", "2024-03-31 00:00:00", "199.99", "PENDING", "2024-03-31 09:00:00"),
    _row("o5", "user-3", "2024-03-20 08:00:00", "70.00", "SHIPPED", "2024-03-21 08:00:00"),
    _row("o5", "user-3", "2024-03-20 08:00:00", "70.00", "SHIPPED"),
    _row("o6", "user-1", "2024-03-31 11:30:00", "20.00", "PREPARING"),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(GOLDEN, TABLE_DDL["orders_analytics"])


def _ids(df):
    return sorted(r.order_id for r in df.select("order_id").collect())


def test_latest_and_active(log):
    assert versions.latest_versions(log).count() == 6
    assert _ids(versions.active_orders(log)) == ["o1", "o2", "o3", "o6"]


def test_expiry_removes_every_version_of_expired_orders(log):
    kept = versions.expire_tombstones(log, AS_OF)
    assert kept.count() == 7
    assert "o5" not in _ids(kept)


def test_laws_shuffle_duplicate_expire_compact(spark, log):
    rows = GOLDEN + GOLDEN[:4]
    random.Random(7).shuffle(rows)
    shuffled = spark.createDataFrame(rows, TABLE_DDL["orders_analytics"])
    base = versions.active_orders(log).collect()
    assert_same_rows(versions.active_orders(shuffled).collect(), base)
    assert_same_rows(versions.active_orders(versions.expire_tombstones(log, AS_OF)).collect(), base)
    assert_same_rows(versions.active_orders(versions.compact_log(log, AS_OF)).collect(), base)


def test_tie_break_on_equal_versions(spark):
    a = _row("o9", "u", "2024-03-01 00:00:00", "10.00", "PENDING")
    b = a[:6] + ("SHIPPED",) + a[7:]
    df = spark.createDataFrame([a, b, a], TABLE_DDL["orders_analytics"])
    assert versions.latest_versions(df).collect()[0].status == "SHIPPED"


def test_overall_stats(log):
    r = rollups.overall_stats(versions.active_orders(log)).collect()[0]
    assert (r.total_orders, r.total_revenue, r.avg_order_value, r.unique_customers) == (4, Decimal("200.00"), 50.0, 2)


@pytest.mark.parametrize(
    "policy, expected",
    [
        ("net", {dt.date(2024, 3, 30): (2, Decimal("150.00"), 75.0, 1)}),
        ("literal", {dt.date(2024, 3, 30): (3, Decimal("180.00"), 60.0, 2)}),
        ("confirmed", {dt.date(2024, 3, 30): (1, Decimal("100.00"), 100.0, 1)}),
    ],
)
def test_daily_sales_policies(log, policy, expected):
    rows = {r.order_date: tuple(r)[1:] for r in rollups.daily_sales(versions.active_orders(log), policy).collect()}
    expected = dict(expected)
    expected[dt.date(2024, 3, 31)] = (1, Decimal("20.00"), 20.0, 1)
    assert rows == expected


def test_insert_time_counts_on_raw_log(log):
    parts = rollups.batch_partials(log, log["created_at"].cast("date"), "literal")
    merged = {r.order_date: (r.order_count, r.total_revenue) for r in rollups.merge_partials(parts, ["order_date"]).collect()}
    assert merged == {
        dt.date(2024, 3, 20): (1, Decimal("70.00")),
        dt.date(2024, 3, 30): (4, Decimal("230.00")),
        dt.date(2024, 3, 31): (2, Decimal("219.99")),
    }


def test_panel_averages_and_customers(log):
    active = versions.active_orders(log)
    daily = rollups.daily_sales(active, "net")
    aov = reports.period_aov(daily, AS_OF).collect()[0]
    assert aov.aov == pytest.approx(47.5) and aov.weighted_aov == pytest.approx(170 / 3)
    counted = active.where(rollups.status_counted("net"))
    c = reports.period_customers(daily, counted, AS_OF).collect()[0]
    assert (c.customers, c.distinct_customers) == (2, 1)


def test_last_hour_is_inclusive(log):
    assert reports.recent_order_count(versions.active_orders(log), AS_OF).collect()[0]["count"] == 1


def test_empty_input_gives_zero_sum_and_null_average(spark):
    empty = spark.createDataFrame([], TABLE_DDL["orders_analytics"])
    r = rollups.overall_stats(empty).collect()[0]
    assert (r.total_orders, r.total_revenue, r.avg_order_value) == (0, Decimal("0.00"), None)
    s = reports.series_summary(reports.orders_per_minute(empty, AS_OF), "orders", "time").collect()[0]
    assert (s["last"], s["mean"], s["max"], s["total"]) == (None, None, None, 0)


def test_sketch_estimate_is_close(spark):
    rows = [_row(f"o{i}", f"user-{i % 700}", "2024-03-01 10:00:00", "1.00", "PENDING") for i in range(2000)]
    df = spark.createDataFrame(rows, TABLE_DDL["orders_analytics"])
    est = rollups.daily_sales_sketch(df).collect()[0].unique_customers_est
    assert abs(est - 700) / 700 < 0.05


def test_discounts_across_a_schema_change(spark, tmp_path):
    from shoptide.plans.storage import read_evolved

    old = spark.createDataFrame(GOLDEN[:2], TABLE_DDL["orders_analytics"])
    new = spark.createDataFrame(GOLDEN[8:], TABLE_DDL["orders_analytics"]).withColumn(
        "discount_amount", F.lit(Decimal("1.00")).cast("decimal(10,2)")
    )
    old.write.parquet(str(tmp_path / "sales" / "part=old"))
    new.write.parquet(str(tmp_path / "sales" / "part=new"))
    rows = {r.order_date: (r.order_count, r.total_revenue) for r in rollups.discounted_daily_sales(read_evolved(spark, str(tmp_path / "sales"))).collect()}
    assert rows == {dt.date(2024, 3, 30): (2, Decimal("150.00")), dt.date(2024, 3, 31): (1, Decimal("19.00"))}
