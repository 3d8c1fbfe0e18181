"""Sink typing on generated fact messages, Spark against the DuckDB statement.

The messages are made up for the test: random mixes of fields, numbers as
strings, fractional and missing values.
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
from shoptide.sources.schemas import FACT_COLUMNS, TABLE_DDL

number = st.one_of(st.integers(0, 1_800_000_000_000), st.sampled_from([1.0, 2.5, 1711881007, 1711881007.0, 44.82]))
value = st.one_of(st.none(), st.sampled_from(["", "o1", "u1", "x@y", "CREATED", "DELETED"]), number, number.map(str))
message = st.fixed_dictionaries(
    {},
    optional={
        k: value
        for k in ["order_id", "user_id", "user_email", "order_date", "total_amount", "items_count", "status",
                  "payment_method", "payment_status", "version", "event_type", "deleted_at", "is_deleted"]
    },
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(message.map(json.dumps), st.sampled_from(["{", "null", "[]"])), min_size=20, max_size=40))
def test_sink_typing_agrees_with_sql(spark, values):
    t = dt.datetime(2024, 3, 30, 10, 0, tzinfo=dt.timezone.utc)
    rows = [("orders_analytics", 0, i, "k", v, [], t) for i, v in enumerate(values)]
    typed = events.loadable_facts(events.type_fact_messages(spark.createDataFrame(rows, TABLE_DDL["order_messages"])))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("order_messages", pa.table({"topic": [r[0] for r in rows], "value": [r[4] for r in rows]}))
    assert_same_rows(typed.select(*FACT_COLUMNS).collect(), con.execute(events_sql.LOAD_ANALYTICS_TOPIC).fetchall())
