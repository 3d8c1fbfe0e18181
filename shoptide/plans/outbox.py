"""Outbox relay and housekeeping over a folder of tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.config import AS_OF, ORDER_CREATED, ORDER_DELETED
from shoptide.operators import outbox as ob
from shoptide.session import prepare, work_dir
from shoptide.sources import sinks
from shoptide.sources.tables import read_table

MESSAGE_DDL = "id bigint, topic string, key string, value string, headers array<struct<key:string,value:binary>>, event_time string"


def _outbox(spark: SparkSession, base: str) -> DataFrame:
    return read_table(prepare(spark), base, "outbox")


def pending_outbox(spark: SparkSession, base: str) -> DataFrame:
    return ob.pending_outbox(_outbox(spark, base))


def route_outbox(spark: SparkSession, base: str) -> DataFrame:
    return ob.route(_outbox(spark, base)).select("id", "topic", "key", "value")



def replay_outbox(spark: SparkSession, base: str) -> DataFrame:
    return ob.replay(_outbox(spark, base), [ORDER_CREATED, ORDER_DELETED]).select(
        "id", "event_type", "processed", "processed_at", "retry_count"
    )


def outbox_backlog(spark: SparkSession, base: str) -> DataFrame:
    return ob.backlog(_outbox(spark, base))


def stuck_outbox_events(spark: SparkSession, base: str) -> DataFrame:
    return ob.stuck_events(_outbox(spark, base))


def purge_outbox(spark: SparkSession, base: str) -> DataFrame:
    """Remove old processed events; the trimmed outbox is a new snapshot."""
    box = _outbox(spark, base)
    removed = ob.purge_candidates(box, AS_OF).checkpoint(eager=True)
    sinks.publish_snapshot(ob.purge(box, removed), f"{work_dir(spark, 'outbox')}/outbox")
    return removed


def outbox_relay_cycles(spark: SparkSession, base: str) -> DataFrame:
    return ob.relay_cycles(_outbox(spark, base))


def relay_batch(
    spark: SparkSession,
    outbox: DataFrame,
    topic_path: str,
    store: str,
    batch: str,
    sent_at: _dt.datetime = AS_OF,
) -> DataFrame:
    """Publish every pending event once, then mark the sent ids processed.

    Messages are written to the topic sink under the batch label first and
    the outbox is marked afterwards (as a new snapshot), so a crash between
    the two resends the batch: delivery is at least once.
    """
    messages = ob.with_event_time(ob.route(ob.pending(outbox)), sent_at).select(
        "id", "topic", "key", "value", "headers", "event_time"
    )
    sinks.write_rows(messages, f"{topic_path.rstrip('/')}/batch={batch}")
    sent = spark.read.schema(MESSAGE_DDL).parquet(f"{topic_path.rstrip('/')}/batch={batch}")
    results = sent.select("id", F.lit(True).alias("success"))
    sinks.publish_snapshot(ob.mark_processed(outbox, results, sent_at), f"{store.rstrip('/')}/outbox")
    return sent


def relay_outbox_batch(spark: SparkSession, base: str) -> DataFrame:
    out = work_dir(prepare(spark), "relay")
    sent = relay_batch(spark, _outbox(spark, base), f"{out}/topic", out, "0")
    return sent.select("id", "topic", "key", "value", "event_time")
