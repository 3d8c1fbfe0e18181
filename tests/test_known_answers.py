"""Reports and audits on small tables with expected rows worked out by hand.

All people, products and orders here are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest

from shoptide.config import AS_OF
from shoptide.operators import audit, events, lookups, reports, rollups
from shoptide.plans import analytics
from shoptide.sources.schemas import TABLE_DDL, schema

DAY = dt.datetime(2024, 3, 30, 9)


def _table(spark, name, *rows):
    """A table from rows given as dicts; columns left out are null."""
    columns = schema(name).fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], TABLE_DDL[name])


def _user(uid, email, **more):
    return {"id": uid, "email": email, "password_hash": "x", "name": uid, "created_at": DAY, **more}


def _product(pid, name, **more):
    return {"id": pid, "name": name, "price": Decimal("1.00"), "created_at": DAY, **more}


def _order(oid, uid, **more):
    row = {"id": oid, "user_id": uid, "total_amount": Decimal("5.00"), "status": "PENDING", "shipping_address": "a"}
    return row | {"created_at": DAY} | more


@pytest.fixture(scope="module")
def shop(spark):
    return {
        "users": _table(spark, "users", _user("u1", "Ann@x.org"), _user("u2", "ann@X.org"), _user("u3", None)),
        "products": _table(spark, "products", _product("p1", "Cup"), _product("p2", None)),
        "inventory": _table(
            spark, "inventory",
            {"id": "i1", "product_id": "p1", "quantity": 1, "reserved": 0},
            {"id": "i2", "product_id": "p1", "quantity": 1, "reserved": None},
        ),
        "shop_orders": _table(
            spark, "shop_orders",
            _order("o1", "u1"), _order("o1", "u1"), _order("o1", "u1", status="LOST"), _order("o2", "nobody"), _order(None, "u1"), _order(None, "u1"),
        ),
        "order_items": _table(
            spark, "order_items",
            {"id": 1, "order_id": "o1", "product_id": "p9", "quantity": 0, "price": Decimal("1.00")},
        ),
        "payments": _table(spark, "payments"),
        "outbox": _table(spark, "outbox"),
    }


def test_constraint_violations(spark, shop, monkeypatch):
    wanted = sorted(
        [
            ("users", "not_null", "email", "u3"),
            ("users", "unique", "email", "u1"),
            ("users", "unique", "email", "u2"),
            ("products", "not_null", "name", "p2"),
            ("inventory", "not_null", "reserved", "i2"),
            ("inventory", "unique", "product_id", "i1"),
            ("inventory", "unique", "product_id", "i2"),
            ("shop_orders", "enum", "status", "o1"),
            ("shop_orders", "foreign_key", "user_id", "o2"),
            ("order_items", "positive", "quantity", "1"),
            ("order_items", "foreign_key", "product_id", "1"),
        ]
        + 3 * [("shop_orders", "primary_key", "id", "o1")]
    )
    for step in (100_000, 2, 1):
        monkeypatch.setattr(audit, "_REPEATS", step)
        assert sorted(map(tuple, audit.constraint_violations(shop).collect())) == wanted


def test_creates_are_judged_without_the_orders(spark):
    values = [
        '{"eventType":"OrderCreated","orderId":"o1","userId":"u1","totalAmount":5,"itemsCount":1,"createdAt":"2024-03-30T09:00:00.000Z"}',
        '{"eventType":"OrderDeleted","orderId":"o1","deletedAt":"2024-03-30T10:00:00.000Z","version":1}',
        '{"eventType":"OrderDeleted","orderId":"o9","deletedAt":"2024-03-30T10:00:00.000Z","version":1}',
        '{"eventType":"OrderDeleted","orderId":"o9"}',
        "[]",
    ]
    rows = [("order.events", 0, k, "k", v, None, DAY) for k, v in enumerate(values)]
    parsed = events.parse_events(spark.createDataFrame(rows, TABLE_DDL["order_messages"]))
    orders = _table(spark, "shop_orders", _order("o1", "u1"), _order("o1", "u1"))
    got = {r.offset: r.problem for r in events.check_events(parsed, orders).collect()}
    assert got == {0: None, 1: None, 2: "unknown_order", 3: "missing_field", 4: "malformed"}
    assert [r.order_id for r in events.created_facts(events.check_fields(parsed), _table(spark, "users"), AS_OF).collect()] == ["o1"]


def test_users_by_email(spark):
    users = _table(
        spark, "users",
        _user("u1", "Ann@x.org"), _user("u2", "ánn@x.org "), _user("u3", "ann@x.org", deleted_at=DAY), _user("u4", "bob@x.org"), _user("u5", None),
    )
    asked = spark.createDataFrame([("ANN@X.ORG",), ("ann@x.org",), (None,), ("eve@x.org",)], "email string")
    got = lookups.users_by_email(users, asked)
    assert sorted(r.id for r in got.collect()) == ["u1", "u2"]
    assert "password_hash" not in got.columns


def test_products_by_category(spark):
    live = {"is_active": True, "category": "Home"}
    products = _table(
        spark, "products",
        _product("p1", "cup", **live), _product("p2", "Bowl", **live), _product("p3", "Élan", **live | {"category": "HOME "}), _product("p4", "Fan", **live),
        _product("p0", "CUP", **live), _product("p5", "Ash", **live | {"is_active": False}), _product("p6", "Ash", **live, deleted_at=DAY),
        _product("p7", "Ash", is_active=True, category="Garden"), _product("p8", "Ash", is_active=True),
    )
    assert [r.id for r in lookups.products_by_category(products, "home").collect()] == ["p2", "p0", "p1", "p3", "p4"]


def test_top_customers(spark):
    day, old = dt.date(2024, 3, 30), dt.date(2024, 1, 1)
    rows = [
        ("u1", "a@x", day, 2, Decimal("10.00"), 5.0),
        ("u1", "a@x", dt.date(2024, 3, 29), 1, Decimal("20.00"), 20.0),
        ("u2", "UNKNOWN", day, 1, Decimal("15.00"), 15.0),
        ("u3", "UNKNOWN", day, 1, Decimal("15.00"), 15.0),
        ("u4", "b@x", old, 9, Decimal("999.00"), 111.0),
        ("u5", "c@x", day, 1, Decimal("1.00"), 1.0),
    ]
    daily = spark.createDataFrame(
        rows, "user_id string, user_email string, order_date date, order_count bigint, total_spent decimal(20,2), avg_order_value double"
    )
    got = [tuple(r) for r in reports.top_customers(daily, AS_OF, n=2).collect()]
    assert got == [("UNKNOWN", 2, Decimal("30.00"), 15.0), ("a@x", 3, Decimal("30.00"), 12.5)]


def test_product_sales(spark):
    facts = _table(
        spark, "orders_analytics",
        {"order_id": "o1", "user_id": "u1", "order_date": DAY, "is_deleted": 0, "version": 1},
    )
    line = {"order_id": "o1", "product_id": "p1", "quantity": 3, "price": Decimal("2.50")}
    items = _table(spark, "order_items", {"id": 1} | line, {"id": 2} | line, {"id": 3} | line | {"order_id": "gone"}, {"id": 4} | line | {"product_id": "gone"})
    got = rollups.product_sales(facts, items, _table(spark, "products", _product("p1", "Cup")))
    wanted = [(k, DAY.date(), "o1", "p1", "Cup", 3, Decimal("2.50"), Decimal("7.50")) for k in (1, 2)]
    assert sorted(map(tuple, got.collect())) == wanted


def test_dashboard_from_stored_rollups_shows_what_the_single_reports_show(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    shown = {}
    for r in analytics.refresh_sales_dashboard(spark, base).collect():
        shown.setdefault(r.panel, {})[(r.time and r.time.date(), r.label, r.figure)] = r.value
    assert len(shown) == 9
    assert shown["period_revenue"] == {(None, None, "revenue"): float(analytics.period_revenue(spark, base).first().revenue)}
    assert shown["period_customers"] == {(None, None, "customers"): analytics.period_customers(spark, base).first().customers}
    assert shown["order_trend"] == {(r.time, None, "orders"): r.orders for r in analytics.order_trend(spark, base).collect()}
    assert shown["status_totals"] == {(None, r.status, "count"): r["count"] for r in analytics.status_totals(spark, base).collect()}
    best = {(None, r.user_email, "total_spent"): float(r.total_spent) for r in analytics.top_customers(spark, base).collect()}
    assert best.items() <= shown["top_customers"].items()


def test_cohorts_of_three_customers(spark):
    """Made-up orders: a returns after two months, b never, c starts a month later."""
    at = lambda m: dt.datetime(2024, m, 15, tzinfo=dt.timezone.utc)
    orders = spark.createDataFrame([("a", at(1), 5), ("a", at(1), 5), ("b", at(1), 1), ("a", at(3), 7), ("c", at(2), 2)], "user_id string, order_date timestamp, total_amount int")
    got = {(r.cohort_month.month, r.order_month.month): tuple(r)[2:] for r in reports.customer_cohorts(orders).collect()}
    assert got == {(1, 1): (0, 2, 2, 1.0, 3, 11), (1, 3): (2, 2, 1, 0.5, 1, 7), (2, 2): (0, 1, 1, 1.0, 1, 2)}
