"""The transactional outbox: what to send next, how to route it, bookkeeping.

Events are written to the outbox in the same transaction as the order; a
relay publishes them to the broker and flags them processed.  Delivery is
at least once: a failure between publishing and flagging resends.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.config import RELAY_BATCH
from shoptide.functions.ranking import rank_within
from shoptide.functions.timefn import as_utc, iso_millis_text, ts_lit


def pending(outbox: DataFrame) -> DataFrame:
    """Unprocessed events (a null flag is not 'false')."""
    return outbox.where(F.col("processed") == F.lit(False))


def pending_outbox(outbox: DataFrame, limit: int = RELAY_BATCH) -> DataFrame:
    """The ``limit`` oldest unprocessed events with their send order ``rank``.

    Events without a creation time are not the oldest: they sort last.

    Planned as a per-partition top-k and a merge; only ``limit`` rows per
    task reach the final sort, and the rank is numbered over those ``limit``
    rows alone.
    """
    order = [F.col("created_at").asc_nulls_last(), F.col("id").asc()]
    head = pending(outbox).orderBy(*order).limit(limit)
    return head.select(
        "id",
        "aggregate_id",
        "event_type",
        "created_at",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def relay_cycles(outbox: DataFrame, batch: int = RELAY_BATCH) -> DataFrame:
    """The relay cycle in which each pending event is sent.

    Each cycle sends the ``batch`` oldest still-pending events, so an
    event's cycle is ``ceil(rank / batch)`` for its rank in (created_at, id)
    order.  The rank is computed by :func:`rank_within`, which numbers rows
    across range partitions instead of sorting the backlog in one task.
    """
    ranked = rank_within(
        pending(outbox).select("id", "created_at"), [], [F.col("created_at").asc_nulls_last(), F.col("id").asc()], "rank"
    )
    with_cycle = ranked.select("id", F.ceil(F.col("rank") / F.lit(batch)).cast("bigint").alias("cycle"))
    total = with_cycle.agg(F.max("cycle").alias("cycles_total")).first()["cycles_total"] or 0
    return with_cycle.withColumn("cycles_total", F.lit(total).cast("bigint"))


def route(outbox: DataFrame) -> DataFrame:
    """Broker message of each outbox row: topic, key and JSON value.

    Topic is the lower-cased aggregate type plus ``.events``; the value is
    the payload object with ``eventType`` added when the payload has no
    such member (the payload's own value wins).  A payload that is not a
    JSON object gives a null value.
    """
    staged = outbox.select(
        "*",
        F.try_parse_json("payload").alias("_v"),
        F.json_object_keys("payload").alias("_keys"),
    )
    # The payload is re-serialized from its parsed form, so its text starts
    # with '{' and an empty object is exactly '{}'.  The event type is
    # JSON-quoted by serializing a one-element array and removing brackets.
    normalized = F.to_json("_v")
    quoted = F.expr("substring(to_json(array(event_type)), 2, length(to_json(array(event_type))) - 2)")
    inserted = F.when(normalized == "{}", F.concat(F.lit('{"eventType":'), quoted, F.lit("}"))).otherwise(
        F.concat(F.lit('{"eventType":'), quoted, F.lit(","), F.expr("substring(to_json(_v), 2)"))
    )
    value = (
        F.when(~F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)), F.lit(None))
        .when(F.array_contains("_keys", "eventType"), normalized)
        .otherwise(inserted)
    )
    return staged.select(
        "id",
        F.concat(F.lower("aggregate_type"), F.lit(".events")).alias("topic"),
        F.col("aggregate_id").alias("key"),
        value.alias("value"),
        "created_at",
        "event_type",
    )


def with_event_time(messages: DataFrame, sent_at: _dt.datetime | None = None) -> DataFrame:
    """Add the ``event-time`` header (send time as ISO text) to messages.

    ``headers`` holds one (key, value) entry with the UTF-8 bytes of the
    time, as the broker's header list does; ``event_time`` keeps the text.
    """
    header = F.array(
        F.struct(F.lit("event-time").alias("key"), F.lit(iso_millis_text(sent_at)).cast("binary").alias("value"))
    )
    return messages.withColumn("headers", header).withColumn("event_time", F.lit(iso_millis_text(sent_at)))


def mark_processed(outbox: DataFrame, results: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Record a relay attempt: ``results`` holds (id, success).

    Successes become processed at ``as_of``; failures stay pending with one
    more retry (a null count counts as 0); other rows are unchanged.
    """
    r = results.select("id", F.col("success").alias("_ok"))
    joined = outbox.join(r, on="id", how="left")
    tried = F.col("_ok").isNotNull()
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    return joined.select(
        *[c for c in outbox.columns if c not in ("processed", "processed_at", "retry_count")],
        F.when(tried & ok, F.lit(True)).otherwise(F.col("processed")).alias("processed"),
        F.when(tried & ok, ts_lit(as_utc(as_of))).otherwise(F.col("processed_at")).alias("processed_at"),
        F.when(tried & ~ok, F.coalesce(F.col("retry_count"), F.lit(0)) + 1)
        .otherwise(F.col("retry_count"))
        .cast("int")
        .alias("retry_count"),
    )


def replay(outbox: DataFrame, event_types: list[str]) -> DataFrame:
    """Reset the processed flag of the given event types so they are sent again."""
    return outbox.withColumn(
        "processed", F.when(F.col("event_type").isin(*event_types), F.lit(False)).otherwise(F.col("processed"))
    )


def backlog(outbox: DataFrame) -> DataFrame:
    """Event counts by processed flag and exact event type."""
    return outbox.groupBy("processed", "event_type").agg(F.count(F.lit(1)).alias("event_count"))


def stuck_events(outbox: DataFrame, retries: int = 3, n: int = 10) -> DataFrame:
    """The most-retried pending events (retry count above ``retries``)."""
    return (
        pending(outbox)
        .where(F.col("retry_count") > retries)
        .orderBy(F.col("retry_count").desc(), F.col("created_at").asc_nulls_last(), F.col("id").asc())
        .limit(n)
        .select("id", "event_type", "retry_count", "created_at")
    )


def purge_candidates(outbox: DataFrame, as_of: _dt.datetime | None = None, days: int = 7, limit: int = 1000) -> DataFrame:
    """The oldest ``limit`` events processed more than ``days`` ago."""
    bound = ts_lit(as_utc(as_of) - _dt.timedelta(days=days))
    return (
        outbox.where((F.col("processed") == F.lit(True)) & (F.col("processed_at") < bound))
        .orderBy(F.col("processed_at").asc(), F.col("id").asc())
        .limit(limit)
        .select("id", "processed_at")
    )


def purge(outbox: DataFrame, removed: DataFrame) -> DataFrame:
    """The outbox without the removed ids."""
    return outbox.join(removed.select("id"), on="id", how="left_anti")


def messages(outbox: DataFrame, sent_at: _dt.datetime) -> DataFrame:
    """The broker messages of all given outbox rows, in the columns of the message table."""
    return with_event_time(route(outbox), sent_at).select(
        "topic",
        F.pmod(F.xxhash64("key"), F.lit(3)).cast("int").alias("partition"),
        F.col("id").alias("offset"),
        "key",
        "value",
        "headers",
        F.lit(sent_at).cast("timestamp").alias("timestamp"),
    )
