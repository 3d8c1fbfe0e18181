"""Event parsing, order intake, deletes and the outbox on hand-built rows.

All ids, emails and payloads below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import assert_same_rows
from shoptide.operators import events, outbox
from shoptide.sources.schemas import FACT_COLUMNS, TABLE_DDL

AS_OF = dt.datetime(2024, 3, 31, 12, 30, tzinfo=dt.timezone.utc)
T = dt.datetime(2024, 3, 1, 10, 0)


def users(spark):
    rows = [
        ("u1", "A@x.test", "h", "Ann", None, T, T, None),
        ("u2", "b@x.test", "h", "Bo", None, T, T, T),
    ]
    return spark.createDataFrame(rows, TABLE_DDL["users"])


def orders(spark):
    rows = [
        ("o1", "u1", Decimal("10.00"), "PENDING", "addr", T, T, None),
        ("o2", "u2", Decimal("20.00"), None, "", T, T, T),
        ("o3", "u9", Decimal("30.00"), "SHIPPED", "x", T, T, None),
    ]
    return spark.createDataFrame(rows, TABLE_DDL["shop_orders"])


def items(spark):
    rows = [(1, "o1", "p1", 2, Decimal("5.00"), T), (2, "o1", "p2", 1, Decimal("1.00"), T), (3, "gone", "p1", 1, Decimal("1.00"), T)]
    return spark.createDataFrame(rows, TABLE_DDL["order_items"])


def products(spark):
    rows = [
        ("p1", "Mug", None, Decimal("49999.99"), "Home & Kitchen ", None, True, T, T, None),
        ("p2", "Cup", "", Decimal("0.01"), "HOME & KITCHEN", None, False, T, T, None),
    ]
    return spark.createDataFrame(rows, TABLE_DDL["products"])


def messages(spark):
    def m(offset, value, topic="order.events"):
        return (topic, 0, offset, "k", value, [], T)

    rows = [
        m(0, '{"eventType":"OrderCreated","orderId":"o1","userId":"u1","totalAmount":10,"itemsCount":2,'
             '"status":"PENDING","createdAt":"2024-03-01T10:00:00.789Z"}'),
        m(1, '{"eventType":"OrderCreated","orderId":"o1","userId":"u1","totalAmount":"10.00","itemsCount":"2",'
             '"status":"PENDING","createdAt":"2024-03-01T10:00:00.789Z"}'),
        m(2, '{"eventType":"OrderDeleted","orderId":"o2","deletedAt":"2024-03-02T00:00:00.500Z","deletedBy":"a","version":1709337600500}'),
        m(3, '{"eventType":"OrderDeleted","orderId":"nope","deletedAt":"2024-03-02T00:00:00Z","version":1}'),
        m(4, '{"eventType":"OrderCreated","orderId":"o3","userId":"","totalAmount":1,"itemsCount":0,"createdAt":"2024-03-01T00:00:00Z"}'),
        m(5, '{"eventType":"OrderShipped","orderId":"o1"}'),
        m(6, '{truncated'),
        m(7, None),
        m(8, '[1,2]'),
        m(9, '{"eventType":"OrderCreated","orderId":"o3","userId":"u9","totalAmount":1,"status":"x"}'),
        m(10, '{"order_id":"o1"}', topic="orders_analytics"),
    ]
    return spark.createDataFrame(rows, TABLE_DDL["order_messages"])


def test_event_problems(spark):
    checked = events.check_events(events.parse_events(messages(spark)), orders(spark))
    got = {r.offset: r.problem for r in checked.collect()}
    assert got == {
        0: None, 1: None, 2: None, 3: "unknown_order", 4: "missing_field", 5: "unknown_type",
        6: "malformed", 7: "unknown_type", 8: "malformed", 9: "missing_field",
    }


def test_facts_and_dead_letters_account_for_every_message(spark):
    checked = events.check_events(events.parse_events(messages(spark)), orders(spark))
    facts = events.events_to_facts(checked, orders(spark), items(spark), users(spark), AS_OF)
    dead = events.dead_letters(checked)
    assert facts.count() + dead.count() == 10
    rows = {(r.event_type, r.order_id): r for r in facts.collect()}
    created = rows[("CREATED", "o1")]
    assert created.order_date == dt.datetime(2024, 3, 1, 10, 0, 0)
    assert created.version == 1709287200789
    assert created.user_email == "A@x.test" and created.payment_status == "PENDING"
    tomb = rows[("DELETED", "o2")]
    assert (tomb.status, tomb.items_count, tomb.version, tomb.is_deleted) == ("", 0, 1709337600500, 1)
    assert tomb.user_email == "b@x.test" and tomb.payment_status == "UNKNOWN"
    assert tomb.deleted_at == dt.datetime(2024, 3, 2, 0, 0, 0)


def test_publish_then_load_round_trip(spark):
    checked = events.check_events(events.parse_events(messages(spark)), orders(spark))
    facts = events.events_to_facts(checked, orders(spark), items(spark), users(spark), AS_OF)
    msgs = events.fact_messages(facts).select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "key", "value",
        F.array().cast("array<struct<key:string,value:binary>>").alias("headers"), F.lit(T).alias("timestamp"),
    )
    loaded = events.loadable_facts(events.type_fact_messages(msgs, AS_OF))
    assert_same_rows(loaded.select(*FACT_COLUMNS).collect(), facts.select(*FACT_COLUMNS).collect())


def requests(spark):
    # Request bodies made up for the test, several deliberately broken.
    bodies = {
        "ok": '{"userId":"u1","totalAmount":"12.345","status":"Processing","items":[{"productId":"p1","quantity":2,"price":5}]}',
        "retry": '{"userId":"u2","totalAmount":5,"shippingAddress":""}',
        "zero": '{"userId":"u1","totalAmount":0}',
        "huge": '{"userId":"u1","totalAmount":100000000}',
        "field": '{"userId":"u1","totalAmount":5,"coupon":"x"}',
        "itemfield": '{"userId":"u1","totalAmount":5,"items":[{"productId":"p1","quantity":1,"price":1,"colour":"red"}]}',
        "frac": '{"userId":"u1","totalAmount":5,"items":[{"productId":"p1","quantity":1.5,"price":1}]}',
        "blank": '{"userId":"  ","totalAmount":5,"status":" delivered"}',
        "empty": '{"userId":"","totalAmount":5}',
        "bad": '{"userId":"u1",',
        "user": '{"userId":"u404","totalAmount":5}',
        "product": '{"userId":"u1","totalAmount":5,"items":[{"productId":"p404","quantity":1,"price":1}]}',
    }
    rows = [(k, T, v) for k, v in bodies.items()] + [("retry", T, bodies["retry"])]
    return spark.createDataFrame(rows, TABLE_DDL["order_requests"])


def _outbox(spark):
    rows = [
        (1, "o1", "Order", "OrderCreated", '{"orderId":"o1"}', False, None, 0, T),
        (2, "o2", "order", "OrderDeleted", '{"eventType":"Custom","orderId":"o2"}', False, None, None, T),
        (3, "o3", "Order", "OrderCreated", "not json", True, T, 0, T),
        (4, "o4", "Order", "OrderCreated", "{}", None, None, 5, T),
    ]
    return spark.createDataFrame(rows, TABLE_DDL["outbox"])


def test_route_keeps_own_event_type(spark):
    import json

    got = {r.id: r for r in outbox.route(_outbox(spark)).collect()}
    assert json.loads(got[1].value) == {"orderId": "o1", "eventType": "OrderCreated"}
    assert json.loads(got[2].value)["eventType"] == "Custom" and got[2].topic == "order.events"
    assert got[3].value is None
    assert json.loads(got[4].value) == {"eventType": "OrderCreated"}


def test_mark_processed(spark):
    box = _outbox(spark)
    results = spark.createDataFrame([(1, True), (2, False)], "id bigint, success boolean")
    got = {r.id: (r.processed, r.retry_count) for r in outbox.mark_processed(box, results, AS_OF).collect()}
    assert got == {1: (True, 0), 2: (False, 1), 3: (True, 0), 4: (None, 5)}


def test_relay_cycles_match_brute_force(spark):
    rows = [(i, f"o{i}", "Order", "OrderCreated", "{}", i % 3 != 0, None, 0, T + dt.timedelta(seconds=i % 17)) for i in range(450)]
    box = spark.createDataFrame(rows, TABLE_DDL["outbox"])
    got = {r.id: (r.cycle, r.cycles_total) for r in outbox.relay_cycles(box, 100).collect()}
    pending = sorted((r for r in rows if r[5] is False), key=lambda r: (r[8], r[0]))
    expected = {r[0]: (i // 100 + 1, (len(pending) + 99) // 100) for i, r in enumerate(pending)}
    assert got == expected
