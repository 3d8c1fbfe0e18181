"""The repaired log agrees with the orders; restored orders come back once."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoptide.config import AS_OF
from shoptide.operators import repair, versions
from shoptide.plans import repair as jobs
from shoptide.sources import sinks
from shoptide.sources.tables import read_table


def _read(spark, data_dir, folder):
    return [read_table(spark, os.path.join(data_dir, folder), t) for t in ("orders_analytics", "shop_orders", "order_items", "users")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_log_holds_exactly_the_undeleted_orders(spark, data_dir, folder):
    log, orders, items, users = _read(spark, data_dir, folder)
    # Orders missing from the table, so that some log rows have none.
    orders = orders.where("crc32(id) % 10 <> 0")
    out = tempfile.mkdtemp(prefix="repair-")
    sinks.append_log(log, f"{out}/log", "0")
    added = jobs.repair_log(spark, f"{out}/log", orders, items, users, f"{out}/aside", "1").collect()
    assert {r.event_type for r in added} == {"CREATED", "DELETED"}
    assert spark.read.parquet(f"{out}/aside").count() == orders.where("created_at is null").count()
    assert jobs.repair_log(spark, f"{out}/log", orders, items, users, f"{out}/aside", "2").count() == 0

    aside = {r.id for r in orders.where("created_at is null").collect()}
    now = {(r.order_id, r.user_id, r.order_date, r.total_amount, r.status) for r in versions.active_orders(sinks.read_log(spark, f"{out}/log")).collect()}
    wanted = {
        (r.id, r.user_id, r.created_at.replace(microsecond=0), r.total_amount, r.status or "")
        for r in orders.where("deleted_at is null and created_at is not null").collect()
    }
    assert {x for x in now if x[0] not in aside} == wanted


def test_recent_deletes_are_undone_once(spark, data_dir):
    log, orders, items, users = _read(spark, data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="restore-")
    sinks.append_log(log, f"{out}/log", "0")
    asked = orders.select("id")
    report = jobs.restore(spark, f"{out}/log", out, asked, orders, items, users, "1").collect()
    back = {r.order_id for r in report if r.restored}
    assert back == {r.id for r in orders.where(F.col("deleted_at") > F.lit(AS_OF) - F.expr("interval 7 days")).collect()}
    assert 0 < len(back) < len(report)
    active = {r.order_id for r in versions.active_orders(sinks.read_log(spark, f"{out}/log")).collect()}
    assert {r.id for r in orders.where("created_at is not null").collect() if r.id in back} <= active
    after = sinks.read_snapshot(spark, f"{out}/shop_orders")
    assert after.count() == orders.count()
    assert after.where("deleted_at is not null").count() == len(report) - len(back)
    assert repair.restoration_report(after, AS_OF).where("restored").count() == 0
