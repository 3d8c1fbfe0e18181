"""Properties of merge-on-read and the rollups, checked against brute force.

The generated orders, users and emails are made up for the tests.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import assert_same_rows
from shoptide.operators import rollups, versions
from shoptide.plans import lookups
from shoptide.sources.schemas import TABLE_DDL
from shoptide.streaming import jobs
from shoptide.streaming.sources import table_stream

BASE = dt.datetime(2024, 3, 1)

row = st.tuples(
    st.sampled_from(["o1", "o2", "o3"]),
    st.sampled_from(["u1", "u2"]),
    st.integers(0, 2),
    st.sampled_from([Decimal("1.00"), Decimal("2.50")]),
    st.sampled_from(["PENDING", "cancelled", "SHIPPED", None]),
    st.integers(0, 3),
    st.integers(0, 1),
    st.sampled_from(["a@x", "b@x", None]),
)


def _fact(r):
    order_id, user, day, amount, status, version, deleted, email = r
    when = BASE + dt.timedelta(days=day)
    return (
        order_id, user, email, when, amount, 1, status, "UNKNOWN", "PENDING", BASE, version,
        "DELETED" if deleted else "CREATED", when if deleted else None, deleted,
    )


def _brute_latest(rows):
    """Highest (version, is_deleted, created_at, other columns with nulls lowest) per key."""
    def rank(r):
        others = [r[2], r[4], r[5], r[6], r[7], r[8], r[11], r[12]]
        return (r[10], r[13], r[9], *[(v is not None, v) for v in others])

    best = {}
    for r in rows:
        key = (r[0], r[1], r[3])
        if key not in best or rank(r) > rank(best[key]):
            best[key] = r
    return list(best.values())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=12), st.randoms(use_true_random=False))
def test_latest_versions_match_brute_force_under_shuffle_and_copies(spark, rows, rnd):
    facts = [_fact(r) for r in rows]
    noisy = facts + facts[: len(facts) // 2]
    rnd.shuffle(noisy)
    df = spark.createDataFrame(noisy, TABLE_DDL["orders_analytics"])
    assert_same_rows(versions.latest_versions(df).collect(), _brute_latest(facts))


def test_rollup_totals_agree(spark, data_dir):
    got = {r.source: (r.orders, r.revenue) for r in lookups.rollup_totals(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert got["user"] == got["status"] == got["active"]
    assert got["daily"] == got["hourly"]


def test_delete_in_an_earlier_batch_than_its_create(spark):
    out = tempfile.mkdtemp(prefix="late-create-")
    create = _fact(("o7", "u1", 1, Decimal("5.00"), "PENDING", 1, 0, "a@x"))
    tomb = _fact(("o7", "u1", 1, Decimal("5.00"), "PENDING", 2, 1, "a@x"))
    other = _fact(("o8", "u2", 1, Decimal("7.00"), "SHIPPED", 1, 0, "b@x"))
    for i, batch in enumerate([[tomb], [create, other]]):
        spark.createDataFrame(batch, TABLE_DDL["orders_analytics"]).coalesce(1).write.mode("append").parquet(f"{out}/in")
        q = jobs.start_refresh_rollups(
            table_stream(spark, f"{out}/in", "orders_analytics", 1), f"{out}/log", f"{out}/rollups", f"{out}/cp"
        )
        q.awaitTermination()
    daily = jobs.read_refreshed(spark, f"{out}/rollups", "daily").collect()
    assert [(r.order_count, r.total_revenue) for r in daily] == [(1, Decimal("7.00"))]
    expected = rollups.daily_sales(versions.active_orders(spark.read.parquet(f"{out}/in")), "net").collect()
    assert [(r.order_count, r.total_revenue) for r in expected] == [(1, Decimal("7.00"))]
