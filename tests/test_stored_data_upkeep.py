"""Stored logs, rollups and queues stay right while jobs maintain and extend them."""

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from shoptide.operators import rollups, versions
from shoptide.plans import analytics, storage
from shoptide.sources import batches, sinks
from shoptide.sources.schemas import TABLE_DDL, schema
from shoptide.sources.tables import read_table
from shoptide.streaming import jobs
from shoptide.streaming.sources import table_stream

JAN, FEB = dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 2, 5, 10)


def _facts(spark, *rows):
    """Made-up fact rows from (order, time, version, deleted)."""
    names = schema("orders_analytics").fieldNames()
    full = [
        {"order_id": o, "user_id": "u", "order_date": at, "version": v, "is_deleted": gone, "total_amount": Decimal(5),
         "status": "PENDING", "created_at": at, "deleted_at": at if gone else None, "event_type": "DELETED" if gone else "CREATED"}
        for o, at, v, gone in rows
    ]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], TABLE_DDL["orders_analytics"])


def test_a_log_is_compacted_between_appends(spark):
    path = f"{tempfile.mkdtemp(prefix='upkeep-')}/log"
    active = lambda: sorted(r.order_id for r in versions.active_orders(sinks.read_log(spark, path)).collect())
    rows = lambda: sinks.read_log(spark, path).count()
    maintain = lambda days: [tuple(r) for r in storage.maintain_months(spark, path, [202401], JAN + dt.timedelta(days=days)).collect()]
    first = dt.date(2024, 1, 1)
    sinks.append_log(_facts(spark, ("a", JAN, 1, 0), ("a", JAN, 1, 0), ("b", JAN, 1, 0), ("f", FEB, 1, 0), ("f", FEB, 1, 0)), path, "000000000000")
    sinks.append_log(_facts(spark, ("b", JAN, 2, 1), ("c", JAN, 1, 0)), path, "000000000001")
    assert (active(), rows()) == (["a", "c", "f"], 7)
    assert maintain(1) == [(first, 5, 0, 2, 3, 2)]
    assert (active(), rows()) == (["a", "c", "f"], 5)
    assert maintain(1) == [(first, 3, 0, 0, 3, 2)] and rows() == 5
    sinks.append_log(_facts(spark, ("a", JAN, 3, 1), ("d", JAN, 1, 0)), path, "000000000002")
    assert (active(), rows()) == (["c", "d", "f"], 7)
    assert maintain(30) == [(first, 5, 3, 0, 2, 2)]
    assert (active(), rows()) == (["c", "d", "f"], 4)
    february = lambda: {f: os.path.getmtime(f) for f in glob.glob(f"{path}/batch=*/order_month=202402/*.parquet")}
    before = february()
    sinks.drop_months(spark, path, [202401])
    assert (active(), rows()) == (["f"], 2)
    assert not glob.glob(f"{path}/batch=*/order_month=202401") and february() == before
    sinks.append_log(_facts(spark, ("g", JAN, 1, 0)), path, "000000000003")
    assert active() == ["f", "g"]


def test_an_unfinished_rewrite_does_not_count(spark, monkeypatch):
    path = f"{tempfile.mkdtemp(prefix='upkeep-')}/log"
    sinks.append_log(_facts(spark, ("a", JAN, 1, 0), ("a", JAN, 1, 0), ("b", FEB, 1, 0)), path, "0")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(batches, "hadoop_path", stop)
        with pytest.raises(RuntimeError):
            batches.store_merged(sinks.read_log(spark, path).withColumn("part", F.lit("202401")), path, "0", ["202401"])
    assert sinks.read_log(spark, path).count() == 3
    storage.maintain_months(spark, path, [202401, 202402])
    assert sinks.read_log(spark, path).count() == 2


def test_batches_behind_an_unfinished_one_are_not_merged(spark):
    path = f"{tempfile.mkdtemp(prefix='upkeep-')}/log"
    for label in "013":
        sinks.append_log(_facts(spark, (label, JAN, 1, 0), (label, JAN, 1, 0)), path, label)
    os.makedirs(f"{path}/batch=2")
    assert batches.last_finished(spark, path) == "1"
    storage.maintain_months(spark, path, [202401])
    sinks.append_log(_facts(spark, ("2", JAN, 1, 0)), path, "2")
    assert sorted(r.order_id for r in sinks.read_log(spark, path).collect()) == ["0", "1", "2", "3", "3"]


def test_insert_time_rollups_stay_the_same_when_merged(spark, data_dir):
    out = tempfile.mkdtemp(prefix="upkeep-")
    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "orders_analytics")

    def load(part):
        log.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(f"{out}/in")
        jobs.start_insert_time_rollups(table_stream(spark, f"{out}/in", "orders_analytics", 1), f"{out}/parts", f"{out}/cp").awaitTermination()

    load(0)
    jobs.merge_stored_partials(spark, f"{out}/parts")
    load(1)
    before = jobs.read_insert_time_daily(spark, f"{out}/parts").collect()
    jobs.merge_stored_partials(spark, f"{out}/parts")
    assert_same_rows(jobs.read_insert_time_daily(spark, f"{out}/parts").collect(), before)
    assert sum(r.order_count for r in before) == log.where("is_deleted = 0").count()


def test_a_day_that_loses_its_orders_leaves_the_rollups(spark):
    out = tempfile.mkdtemp(prefix="upkeep-")
    days = lambda: sorted(str(r.order_date) for r in jobs.read_refreshed(spark, f"{out}/rollups", "daily").collect())
    later = JAN + dt.timedelta(days=1)
    for rows, wanted in (
        ([("a", JAN, 1, 0), ("b", later, 1, 0), ("c", FEB, 1, 0)], ["2024-01-05", "2024-01-06", "2024-02-05"]),
        ([("a", JAN, 2, 1)], ["2024-01-06", "2024-02-05"]),
        ([("d", JAN, 1, 0)], ["2024-01-05", "2024-01-06", "2024-02-05"]),
    ):
        _facts(spark, *rows).coalesce(1).write.mode("append").parquet(f"{out}/in")
        stream = table_stream(spark, f"{out}/in", "orders_analytics", 1)
        jobs.start_refresh_rollups(stream, f"{out}/log", f"{out}/rollups", f"{out}/cp").awaitTermination()
        assert days() == wanted


def test_late_rows_change_only_their_own_orders(spark):
    out = tempfile.mkdtemp(prefix="upkeep-")
    days = [JAN + dt.timedelta(days=k) for k in range(180)]

    def load(*rows):
        _facts(spark, *rows).coalesce(1).write.mode("append").parquet(f"{out}/in")
        jobs.start_refresh_rollups(table_stream(spark, f"{out}/in", "orders_analytics", 1), f"{out}/log", f"{out}/rollups", f"{out}/cp").awaitTermination()

    load(*[(f"{k}-{n}", day, 1, 0) for k, day in enumerate(days) for n in range(5)])
    load(*[(f"{k}-0", day, 2, 1) for k, day in enumerate(days)], *[(f"{k}-1", day, 1, 0) for k, day in enumerate(days)])
    second = spark.read.parquet(f"{out}/rollups/daily/batch=000000000001").collect()
    assert len(second) == 180 and {r.order_count for r in second} == {-1}
    wanted = rollups.daily_sales(versions.active_orders(spark.read.parquet(f"{out}/in"))).collect()
    columns = ["order_date", "order_count", "total_revenue", "avg_order_value", "unique_customers"]
    for _ in range(2):
        assert_same_rows(jobs.read_refreshed(spark, f"{out}/rollups", "daily").select(*columns).collect(), wanted)
        jobs.merge_refreshed(spark, f"{out}/rollups")
    load(("0-0", days[0], 3, 0))
    assert jobs.read_refreshed(spark, f"{out}/rollups", "daily").where("order_count = 5").count() == 1


def test_the_relay_sends_the_backlog_at_once_and_in_order(spark):
    out = tempfile.mkdtemp(prefix="upkeep-")
    names = schema("outbox").fieldNames()
    event = {"aggregate_type": "Order", "payload": "{}", "created_at": JAN}
    # Made-up events: 125 orders, each created and then deleted.
    rows = [event | {"id": k, "aggregate_id": f"o{k % 125}", "event_type": ("OrderCreated", "OrderDeleted")[k // 125], "processed": k % 10 == 0} for k in range(250)]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TABLE_DDL["outbox"]).repartition(3).write.parquet(f"{out}/queue")
    stream = table_stream(spark, f"{out}/queue", "outbox")
    jobs.start_relay(stream, f"{out}/topic", f"{out}/marks", f"{out}/cp", trigger={"availableNow": True}).awaitTermination()
    files = [[(r.key, r.id) for r in spark.read.parquet(f).collect()] for f in glob.glob(f"{out}/topic/batch=*/*.parquet")]
    assert sorted(i for f in files for _, i in f) == [k for k in range(250) if k % 10]
    assert len(glob.glob(f"{out}/topic/batch=*")) == 1
    for key in {k for f in files for k, _ in f}:
        holding = [[i for k, i in f if k == key] for f in files]
        assert sum(map(bool, holding)) == 1 and all(ids == sorted(ids) for ids in holding)


STORED = [
    analytics.daily_sales_range, analytics.hourly_sales_latest, analytics.status_distribution, analytics.period_revenue,
    analytics.revenue_trend, analytics.status_totals, analytics.hourly_revenue_24h, analytics.top_customers,
    analytics.hour_of_day_trend, analytics.monthly_sales,
]


def test_reports_from_published_rollups_equal_direct_ones(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    direct = [report(spark, base).collect() for report in STORED]
    spark.conf.set("spark.shoptide.rollups", tempfile.mkdtemp(prefix="upkeep-"))
    try:
        storage.rebuild_rollups(spark, base)
        for report, wanted in zip(STORED, direct):
            stored = report(spark, base)
            assert_same_rows(stored.collect(), wanted)
            assert not any("orders_analytics" in f for f in stored.inputFiles())
    finally:
        spark.conf.unset("spark.shoptide.rollups")
