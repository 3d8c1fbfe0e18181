"""Event parsing and checks on generated messages, Spark against the DuckDB statement.

The messages are made up for the test: random mixes of fields, wrong
types, numeric strings, timestamps in several forms and broken values.
"""

import datetime as dt
import json

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import assert_same_rows
from shoptide.operators import events
from shoptide.plans import events_sql
from shoptide.sources.schemas import TABLE_DDL

text = st.sampled_from(["", "o1", "o2", "u1", "OrderCreated", "OrderDeleted", "orderCreated", "PENDING"])
number = st.one_of(st.integers(-3, 2_000_000_000_000), st.sampled_from([1.5, 2.0, 12.345, 1e3, 99999999.99, 123456789012.5]))
instant = st.sampled_from([
    "2024-03-01T10:00:00.123Z", "2024-03-01T10:00:00Z", "2024-03-01T10:00:00.5+02:00", "2024-03-01 10:00:00",
    "2024-03-01", "1000", "not a time", "",
])
value = st.one_of(st.none(), st.booleans(), text, number, instant, number.map(str))
payload = st.dictionaries(
    st.sampled_from(["eventType", "orderId", "userId", "totalAmount", "itemsCount", "status", "createdAt",
                     "deletedAt", "deletedBy", "version"]),
    value,
    max_size=10,
)
raw = st.one_of(payload.map(json.dumps), st.sampled_from(["", "{", "[1]", "null", "7"]), st.none())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(raw, min_size=20, max_size=40))
def test_parse_and_check_agree_with_sql(spark, values):
    t = dt.datetime(2024, 3, 30, 10, 0, tzinfo=dt.timezone.utc)
    rows = [("order.events", 0, i, "k", v, [], t) for i, v in enumerate(values)]
    orders = [("o1", "u1", None, None, "x", None, None, None)]
    msgs = spark.createDataFrame(rows, TABLE_DDL["order_messages"])
    shop = spark.createDataFrame(orders, TABLE_DDL["shop_orders"])
    parsed = events.parse_events(msgs)
    checked = events.check_events(parsed, shop)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("order_messages", pa.table({
        "topic": [r[0] for r in rows], "partition": pa.array([0] * len(rows), pa.int32()),
        "offset": pa.array([r[2] for r in rows], pa.int64()), "key": [r[3] for r in rows],
        "value": [r[4] for r in rows],
        "headers": pa.array([[] for _ in rows], pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())]))),
        "timestamp": pa.array([t] * len(rows), pa.timestamp("us", tz="UTC")),
    }))
    con.register("shop_orders", pa.table({"id": ["o1"], "user_id": ["u1"]}))
    assert_same_rows(
        parsed.select(*events.PARSED_COLUMNS).collect(), con.execute(events_sql.PARSE_ORDER_EVENTS).fetchall()
    )
    assert_same_rows(
        checked.select("partition", "offset", "event_type", "problem").collect(),
        con.execute(events_sql.CHECK_ORDER_EVENTS).fetchall(),
    )
