"""Write jobs keep every event and order, and bad numbers stop nothing."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from shoptide.operators import events
from shoptide.sources.schemas import TABLE_DDL
from shoptide.sources.tables import read_table
from shoptide.streaming import jobs
from shoptide.streaming.sources import table_stream

AT = dt.datetime(2024, 3, 31, 12)


def _orders(spark):
    rows = [(f"o{k}", "u1", None, "PENDING", "x", AT, AT, None) for k in range(3)]
    return spark.createDataFrame(rows, TABLE_DDL["shop_orders"])


def _requests(spark, *orders):
    return spark.createDataFrame([(f"r-{o}", AT, o, "admin") for o in orders], TABLE_DDL["delete_requests"])


def test_out_of_range_numbers_become_dead_letters(spark):
    good = {"order_id": "o", "user_id": "u", "order_date": 1_700_000_000, "total_amount": 5, "version": 1_700_000_000_000}
    bad = [{"is_deleted": 5_000_000_000}, {"order_date": 10_000_000_000_000}, {"deleted_at": -(10**15)}, {"created_at": 10**17}, {"total_amount": 10**12}, {"version": 10**30}, {"items_count": 1.5}, {"is_deleted": "no"}, {"created_at": "2024-01-01T00:00:00Z"}]
    values = [json.dumps(good | change) for change in [{}, *bad]]
    rows = spark.createDataFrame([("orders_analytics", 0, k, "o", v, None, AT) for k, v in enumerate(values)], TABLE_DDL["order_messages"])
    typed = events.type_fact_messages(rows, AT)
    assert events.loadable_facts(typed).count() == 1
    assert sorted(r.offset for r in events.sink_dead_letters(typed).collect()) == list(range(1, len(values)))


def test_refresh_survives_an_empty_file(spark, data_dir):
    out = tempfile.mkdtemp(prefix="refresh-")
    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "orders_analytics")
    log.limit(0).coalesce(1).write.mode("append").parquet(f"{out}/in")
    log.coalesce(1).write.mode("append").parquet(f"{out}/in")
    stream = table_stream(spark, f"{out}/in", "orders_analytics", 1)
    jobs.start_refresh_rollups(stream, f"{out}/log", f"{out}/rollups", f"{out}/cp").awaitTermination()
    assert jobs.read_refreshed(spark, f"{out}/rollups", "daily").agg(F.sum("order_count")).first()[0] > 0
