"""Streaming jobs run over a folder of tables.

Each runner starts its query over the table read as a stream, drains what
is available, then starts the query again from the same checkpoint (a
restart), and returns what the sinks hold afterwards.  The restart must
neither lose nor repeat anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.config import AS_OF, ORDER_CREATED, ORDER_DELETED
from shoptide.functions.timefn import hours_before
from shoptide.operators import audit, outbox as ob, versions
from shoptide.plans.events import consume
from shoptide.plans.storage import ROLLUP_DDL, tagged_rollups
from shoptide.session import prepare, work_dir
from shoptide.sources import sinks
from shoptide.sources.tables import read_table, table_path
from shoptide.streaming import jobs
from shoptide.streaming.minutes import read_minute_counts, start_minute_counts
from shoptide.streaming.sources import message_stream, run, subscribe, table_stream

SUBSCRIBED_DDL = "partition int, offset bigint, key string, value string, timestamp timestamp, event_time string"

#: Bytes of stored files in a micro-batch, so that the number of batches follows the data and not its files.
BATCH_BYTES = 256 << 20


def _twice(start) -> None:
    """Run a query to the end of its input, then restart it from its checkpoint."""
    for _ in range(2):
        q = start()
        q.awaitTermination()


def subscribe_order_events(spark: SparkSession, base: str) -> DataFrame:
    out = work_dir(prepare(spark), "subscribe")

    def start():
        stream = subscribe(message_stream(spark, path=table_path(base, "order_messages")))
        writer = stream.writeStream.format("parquet").option("path", f"{out}/rows").option(
            "checkpointLocation", f"{out}/checkpoint"
        )
        return run(writer, None)

    _twice(start)
    return spark.read.schema(SUBSCRIBED_DDL).parquet(f"{out}/rows")


def stream_order_events(spark: SparkSession, base: str) -> DataFrame:
    out = work_dir(prepare(spark), "consumer")

    def dims(s: SparkSession):
        return (read_table(s, base, "users"), read_table(s, base, "shop_orders"), read_table(s, base, "order_items"))

    _twice(
        lambda: jobs.start_consumer(
            message_stream(spark, path=table_path(base, "order_messages"), max_bytes=BATCH_BYTES),
            dims,
            f"{out}/log",
            f"{out}/dead_letters",
            f"{out}/checkpoint",
        )
    )
    return sinks.read_log(spark, f"{out}/log")


def stream_relay_outbox(spark: SparkSession, base: str) -> DataFrame:
    """Relay the pending events as a stream and flag them in the outbox."""
    out = work_dir(prepare(spark), "stream-relay")
    _twice(
        lambda: jobs.start_relay(
            table_stream(spark, table_path(base, "outbox"), "outbox"),
            f"{out}/topic",
            f"{out}/marks",
            f"{out}/checkpoint",
            trigger={"availableNow": True},
            sent_at=AS_OF,
        )
    )
    marked = jobs.apply_marks(spark, read_table(spark, base, "outbox"), f"{out}/marks")
    sinks.publish_snapshot(marked, f"{out}/outbox")
    sent = spark.read.parquet(f"{out}/topic")
    return sent.select("id", "topic", "key", "value").dropDuplicates(["id"])


def stream_insert_time_rollups(spark: SparkSession, base: str) -> DataFrame:
    out = work_dir(prepare(spark), "insert-rollups")
    _twice(
        lambda: jobs.start_insert_time_rollups(
            table_stream(spark, table_path(base, "orders_analytics"), "orders_analytics", max_bytes=BATCH_BYTES),
            f"{out}/partials",
            f"{out}/checkpoint",
        )
    )
    return jobs.read_insert_time_daily(spark, f"{out}/partials").select(
        "order_date", "order_count", "total_revenue", "avg_order_value"
    )


def stream_refresh_rollups(spark: SparkSession, base: str) -> DataFrame:
    out = work_dir(prepare(spark), "refresh-rollups")
    _twice(
        lambda: jobs.start_refresh_rollups(
            table_stream(spark, table_path(base, "orders_analytics"), "orders_analytics", max_bytes=BATCH_BYTES),
            f"{out}/log",
            f"{out}/rollups",
            f"{out}/checkpoint",
        )
    )
    return jobs.read_refreshed(spark, f"{out}/rollups", "daily").select(
        "order_date", "order_count", "total_revenue", "avg_order_value", "unique_customers"
    )


def stream_outbox_to_rollups(spark: SparkSession, base: str) -> DataFrame:
    """Carry every outbox event through broker, consumer and log into the four rollups."""
    out = work_dir(prepare(spark), "outbox-to-rollups")
    names = ("users", "shop_orders", "order_items")
    _twice(
        lambda: jobs.start_outbox_to_rollups(
            table_stream(spark, table_path(base, "outbox"), "outbox", max_bytes=BATCH_BYTES),
            lambda session: tuple(read_table(session, base, name) for name in names),
            out,
            f"{out}/checkpoint",
        )
    )
    return tagged_rollups({name: jobs.read_refreshed(spark, f"{out}/rollups", name) for name in ROLLUP_DDL})


def stream_live_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Stream the fact log into the ten panels of the order-monitoring dashboard."""
    out = work_dir(prepare(spark), "live-dashboard")
    _twice(
        lambda: jobs.start_live_dashboard(
            table_stream(spark, table_path(base, "orders_analytics"), "orders_analytics", max_bytes=BATCH_BYTES),
            f"{out}/log",
            f"{out}/panels",
            f"{out}/checkpoint",
            lambda: AS_OF,
        )
    )
    return sinks.read_snapshot(spark, f"{out}/panels")


def stream_orders_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Orders per minute of the last hour, counted in the state of a stream."""
    out = work_dir(prepare(spark), "minutes")
    _twice(
        lambda: start_minute_counts(
            table_stream(spark, table_path(base, "orders_analytics"), "orders_analytics", max_bytes=BATCH_BYTES), f"{out}/minutes", f"{out}/checkpoint"
        )
    )
    return read_minute_counts(spark, f"{out}/minutes").where(F.col("time") >= hours_before(AS_OF, 1)).select("time", "orders").orderBy("time")


def backfill_existing_orders(spark: SparkSession, base: str) -> DataFrame:
    """Replay every stored order event through relay and consumer, then reconcile.

    The outbox's order events are flagged pending again, relayed as broker
    messages, consumed into new fact rows appended to a copy of the log,
    and the operational orders are reconciled against the result.
    """
    prepare(spark)
    out = work_dir(spark, "backfill")
    box = ob.replay(read_table(spark, base, "outbox"), [ORDER_CREATED, ORDER_DELETED])
    messages = ob.messages(ob.pending(box), AS_OF)
    log = read_table(spark, base, "orders_analytics")
    sinks.append_log(log, f"{out}/log", "existing")
    consume(
        spark,
        messages,
        read_table(spark, base, "users"),
        read_table(spark, base, "shop_orders"),
        read_table(spark, base, "order_items"),
        f"{out}/log",
        f"{out}/dead_letters",
        "backfill",
    )
    full = sinks.read_log(spark, f"{out}/log")
    return audit.reconcile_counts(read_table(spark, base, "shop_orders"), full, versions.active_orders(full))
