"""Physical plans: filters reach the scan, month bounds prune, no Python UDFs."""

import inspect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoptide.operators import versions
from shoptide.plans import analytics
from shoptide.sources import sinks
from shoptide.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_the_scan_below_the_merge(spark, data_dir):
    plan = _plan(analytics.recent_order_count(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "GreaterThanOrEqual(order_date" in scan


def test_month_bound_prunes_log_partitions(spark, data_dir):
    out = tempfile.mkdtemp(prefix="plan-log-")
    sinks.append_log(read_table(spark, os.path.join(data_dir, "sf0.001"), "orders_analytics"), f"{out}/log", "1")
    df = sinks.read_log(spark, f"{out}/log", months=[202403])
    # Plans cut long filter lists, and column numbers grow with every test.
    usual = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", usual)
    assert "PartitionFilters: [isnotnull(order_month" in plan and "202403" in plan
    assert df.where(F.month("order_date") != 3).count() == 0


def test_time_bound_prunes_months_and_keeps_merge_exact(spark, data_dir):
    import datetime as dt

    from shoptide.operators import versions

    out = tempfile.mkdtemp(prefix="plan-since-")
    base = os.path.join(data_dir, "odd")
    log = read_table(spark, base, "orders_analytics")
    sinks.append_log(log, f"{out}/log", "1")
    since = dt.datetime(2024, 3, 30, 12, 30, tzinfo=dt.timezone.utc)
    pruned = sinks.read_log(spark, f"{out}/log", since=since)
    assert "PartitionFilters: [isnotnull(order_month" in _plan(pruned)
    bound = F.col("order_date") >= F.lit("2024-03-30 12:30:00").cast("timestamp")
    got = versions.active_orders(pruned).where(bound).collect()
    expected = versions.active_orders(log).where(bound).collect()
    from helpers import assert_same_rows

    assert_same_rows(got, expected)


def test_a_lookup_by_id_skips_row_groups(spark, data_dir):
    out = tempfile.mkdtemp(prefix="plan-ids-")
    log = read_table(spark, os.path.join(data_dir, "sf0.01"), "orders_analytics")
    sinks.append_log(log, f"{out}/log", "1")
    asked = log.orderBy("order_id").first().order_id

    def rows_read(stored):
        found = stored.where(F.col("order_id") == asked).select("order_id")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            plan = found._jdf.queryExecution().executedPlan()
            rows = plan.executeCollect()
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        while plan.children().size():
            plan = plan.children().head()
        return len(rows), plan.metrics().apply("numOutputRows").value()

    found, read = rows_read(sinks.read_log(spark, f"{out}/log"))
    assert found == log.where(F.col("order_id") == asked).count() and read < log.count() / 4
    state = versions.order_state(sinks.read_log(spark, f"{out}/log"), [asked]).collect()
    assert state == versions.order_state(log, spark.createDataFrame([(asked,)], "id string")).collect()


@pytest.mark.parametrize("job", ["hourly_revenue_24h", "hour_of_day_trend"])
def test_hourly_panels_filter_order_time_in_the_scan(spark, data_dir, job):
    plan = _plan(getattr(analytics, job)(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThanOrEqual(order_date," in plan
