"""Write jobs: reruns write nothing twice, snapshots switch readers, batches replace themselves."""

import os
import tempfile

from pyspark.sql import functions as F

from helpers import assert_same_rows
from shoptide.plans import events as event_jobs
from shoptide.plans import storage
from shoptide.sources import sinks
from shoptide.sources.tables import read_table


def test_consumer_batch_retry_replaces_its_own_output(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="consume-")
    args = [read_table(spark, base, n) for n in ("order_messages", "users", "shop_orders", "order_items")]
    for _ in range(2):
        event_jobs.consume(spark, *args, f"{out}/log", f"{out}/dead", "7")
    assert_same_rows(sinks.read_log(spark, f"{out}/log").collect(), event_jobs.events_to_facts(spark, base).collect())


def test_a_stopped_consumer_goes_on_where_it_left_off(spark, data_dir):
    source, base = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="consume-")
    for name in ("users", "shop_orders", "order_items"):
        os.symlink(os.path.join(source, f"{name}.parquet"), f"{base}/{name}.parquet")
    messages = read_table(spark, source, "order_messages")
    for part in range(2):
        messages.where(F.col("offset") % 2 == part).coalesce(1).write.mode("append").parquet(f"{base}/order_messages.parquet")
        event_jobs.drain(spark, base, f"{base}/store")
        event_jobs.drain(spark, base, f"{base}/store")
    assert_same_rows(sinks.read_log(spark, f"{base}/store/log").collect(), event_jobs.events_to_facts(spark, source).collect())
    letters = spark.read.parquet(f"{base}/store/dead_letters").count()
    assert letters == event_jobs.dead_letter_events(spark, source).count() > 0


def test_rebuild_publishes_new_snapshots(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="rollups-")
    log = read_table(spark, base, "orders_analytics")
    first = storage.rebuild(spark, log, root)
    second = storage.rebuild(spark, log.where(F.col("is_deleted") == 1), root)
    assert first["daily"] != second["daily"]
    assert sinks.current_snapshot(spark, f"{root}/daily") == second["daily"]
    assert storage.read_rollups(spark, root)["daily"].count() == 0


def test_retried_batch_replaces_every_month_it_wrote(spark, data_dir):
    out = tempfile.mkdtemp(prefix="retry-")
    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "orders_analytics")
    sinks.append_log(log, f"{out}/log", "1")
    march = log.where(F.month("order_date") == 3)
    sinks.append_log(march, f"{out}/log", "1")
    assert_same_rows(sinks.read_log(spark, f"{out}/log").collect(), march.collect())


def test_backfill_reconciles_against_direct_counts(spark, data_dir):
    import pyarrow.parquet as pq

    from shoptide.plans import streams

    base = os.path.join(data_dir, "sf0.01")
    shop = pq.read_table(os.path.join(base, "shop_orders.parquet")).to_pylist()
    log = pq.read_table(os.path.join(base, "orders_analytics.parquet")).to_pylist()
    row = streams.backfill_existing_orders(spark, base).collect()[0]
    assert row.source_orders == len({r["id"] for r in shop})
    assert row.source_active == len({r["id"] for r in shop if r["deleted_at"] is None})
    assert row.log_orders >= len({r["order_id"] for r in log})
    replayed = {r["aggregate_id"] for r in pq.read_table(os.path.join(base, "outbox.parquet")).to_pylist()}
    assert row.missing_in_log == len({r["id"] for r in shop} - {r["order_id"] for r in log} - replayed)
