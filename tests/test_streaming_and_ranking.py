"""Streams equal batch results for any split and across restarts; ranking."""

import os
import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows
from shoptide.config import AS_OF
from shoptide.functions.ranking import rank_within
from shoptide.functions.timefn import hours_before
from shoptide.operators import events, outbox, reports, rollups, versions
from shoptide.plans import analytics, streams
from shoptide.sources import sinks
from shoptide.sources.tables import read_table
from shoptide.streaming import jobs
from shoptide.streaming.minutes import read_minute_counts, start_minute_counts
from shoptide.streaming.sources import message_stream, table_stream


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, one after another, into ``folder``."""
    shuffled = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns[:3]), F.lit(parts)))
    for p in range(parts):
        shuffled.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def test_consumer_stream_equals_batch_across_restart(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="stream-consumer-")
    src = f"{out}/in"
    msgs = read_table(spark, base, "order_messages")
    _split(msgs, src, 3)

    def dims(s):
        return read_table(s, base, "users"), read_table(s, base, "shop_orders"), read_table(s, base, "order_items")

    for _ in range(2):
        q = jobs.start_consumer(
            message_stream(spark, path=src, max_per_trigger=1), dims, f"{out}/log", f"{out}/dead", f"{out}/cp"
        )
        q.awaitTermination()
    streamed = sinks.read_log(spark, f"{out}/log").collect()
    checked = events.check_events(events.parse_events(msgs), read_table(spark, base, "shop_orders"))
    batch = events.events_to_facts(
        checked, read_table(spark, base, "shop_orders"), read_table(spark, base, "order_items"),
        read_table(spark, base, "users"),
    )
    assert_same_rows(streamed, batch.collect())
    dead = spark.read.parquet(f"{out}/dead").count()
    assert dead + len(streamed) == msgs.where("topic = 'order.events'").count()


def test_refresh_rollups_equal_rebuild_for_any_split(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="stream-refresh-")
    log = read_table(spark, base, "orders_analytics")
    _split(log, f"{out}/in", 4)
    q = jobs.start_refresh_rollups(
        table_stream(spark, f"{out}/in", "orders_analytics", 1), f"{out}/log", f"{out}/rollups", f"{out}/cp"
    )
    q.awaitTermination()
    active = versions.active_orders(log)
    assert_same_rows(
        jobs.read_refreshed(spark, f"{out}/rollups", "daily").select(
            "order_date", "order_count", "total_revenue", "avg_order_value", "unique_customers"
        ).collect(),
        rollups.daily_sales(active, "net").collect(),
    )
    assert_same_rows(
        jobs.read_refreshed(spark, f"{out}/rollups", "user").select(
            "user_id", "user_email", "order_date", "order_count", "total_spent", "avg_order_value"
        ).collect(),
        rollups.user_daily(active).collect(),
    )


def test_live_panels_equal_the_batch_reports(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="stream-live-")
    _split(read_table(spark, base, "orders_analytics"), f"{out}/in", 3)
    for _ in range(2):
        jobs.start_live_dashboard(
            table_stream(spark, f"{out}/in", "orders_analytics", 1), f"{out}/log", f"{out}/panels", f"{out}/cp", lambda: AS_OF
        ).awaitTermination()
    stored = sinks.read_snapshot(spark, f"{out}/panels")
    names = [
        "recent_order_count", "recent_revenue", "pending_orders_24h", "successful_orders_1h", "orders_per_minute",
        "revenue_per_minute", "status_by_hour", "payment_method_counts", "payment_status_counts", "recent_orders",
    ]
    assert {r.panel for r in stored.select("panel").distinct().collect()} == set(names)
    for name in names:
        panel = getattr(analytics, name)(spark, base)
        assert_same_rows(stored.where(F.col("panel") == name).collect(), reports.live_figures(name, panel).collect())
    order = analytics.recent_orders(spark, base).first()
    shown = {r.figure: r.content or r.value for r in stored.where((F.col("label") == order.order_id) & (F.col("time") == order.order_date)).collect()}
    assert shown == {c: float(v) if c in ("total_amount", "items_count") else v for c, v in order.asDict().items() if c not in ("order_id", "order_date")}


def test_minutes_in_state_equal_the_batch_reports(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="stream-minutes-")
    log = read_table(spark, base, "orders_analytics").where(F.col("order_date") >= hours_before(AS_OF, 24))
    for part in range(3):
        split = log.where(F.pmod(F.xxhash64("order_id", "version", "created_at"), F.lit(3)) == part)
        split.coalesce(1).write.mode("append").parquet(f"{out}/in")
        start_minute_counts(table_stream(spark, f"{out}/in", "orders_analytics", 1), f"{out}/minutes", f"{out}/cp").awaitTermination()
    got = read_minute_counts(spark, f"{out}/minutes")
    active = versions.active_orders(log)
    assert_same_rows(got.select("time", "orders").collect(), reports.orders_per_minute(active, AS_OF, 24).collect())
    assert_same_rows(got.select("time", "revenue").collect(), reports.revenue_per_minute(active, AS_OF, 24).collect())


def test_outbox_events_reach_the_rollups(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="stream-outbox-")
    box = read_table(spark, base, "outbox")
    tables = [read_table(spark, base, name) for name in ("users", "shop_orders", "order_items")]
    _split(box, f"{out}/in", 3)
    for _ in range(2):
        jobs.start_outbox_to_rollups(table_stream(spark, f"{out}/in", "outbox", 1), lambda s: tables, out, f"{out}/cp").awaitTermination()
    judged = events.check_fields(events.parse_events(outbox.messages(box, AS_OF)))
    users, orders, items = tables
    active = versions.active_orders(events.events_to_facts(judged, orders, items, users, AS_OF))
    columns = ["order_date", "order_count", "total_revenue", "avg_order_value", "unique_customers"]
    got = jobs.read_refreshed(spark, f"{out}/rollups", "daily").select(*columns).collect()
    assert_same_rows(got, rollups.daily_sales(active).collect())
    assert got and spark.read.parquet(f"{out}/topic").count() == box.count()


def test_insert_time_stream_equals_merged_partials(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="stream-insert-")
    log = read_table(spark, base, "orders_analytics")
    _split(log, f"{out}/in", 3)
    for _ in range(2):
        jobs.start_insert_time_rollups(
            table_stream(spark, f"{out}/in", "orders_analytics", 1), f"{out}/parts", f"{out}/cp"
        ).awaitTermination()
    streamed = jobs.read_insert_time_daily(spark, f"{out}/parts").select(
        "order_date", "order_count", "total_revenue", "avg_order_value"
    )
    parts = rollups.batch_partials(log, F.to_date("created_at"), "literal")
    expected = rollups.merge_partials(parts, ["order_date"]).select(
        "order_date", "order_count", "total_revenue", "avg_order_value"
    )
    assert_same_rows(streamed.collect(), expected.collect())


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_live_dashboard", "orders_analytics"),
        ("stream_refresh_rollups", "orders_analytics"),
        ("stream_orders_per_minute", "orders_analytics"),
        ("stream_outbox_to_rollups", "outbox"),
        ("stream_order_events", "order_messages"),
    ],
)
def test_small_files_share_a_batch(spark, data_dir, monkeypatch, name, table):
    base, out = tempfile.mkdtemp(prefix="stream-files-"), tempfile.mkdtemp(prefix="stream-batches-")
    for other in {table, "users", "shop_orders", "order_items"}:
        rows = read_table(spark, os.path.join(data_dir, "odd"), other).limit(300)
        rows.repartition(3).write.parquet(f"{base}/{other}.parquet")
    monkeypatch.setattr(streams, "work_dir", lambda *_: out)
    getattr(streams, name)(spark, base).collect()
    first = Path(f"{out}/checkpoint/sources/0/0").read_text()
    assert first.count(".parquet/part-") == 3


def test_rank_within_hot_group_matches_window(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.4 else f"u{rng.randint(0, 30)}", rng.randint(0, 50), i) for i in range(3000)]
    rows += [(None, 1, 3000), (None, 2, 3001)]
    df = spark.createDataFrame(rows, "user string, t int, id int")
    order = [F.col("t").desc_nulls_last(), F.col("id").asc()]
    got = rank_within(df, ["user"], order, "rank", num_partitions=8)
    w = Window.partitionBy("user").orderBy(*order)
    expected = df.withColumn("rank", F.row_number().over(w))
    assert_same_rows(got.select("user", "t", "id", "rank").collect(), expected.collect())
    glob = rank_within(df, [], [F.col("id").asc()], "rank", num_partitions=5)
    assert sorted(r["rank"] - r["id"] for r in glob.collect()) == [1] * len(rows)
