"""Order events to enriched fact rows.

Messages on ``order.events`` carry JSON payloads written by the outbox
relay.  Each message is parsed once into typed fields, judged (the first
failing rule names the problem), and then either becomes a fact row or a
dead letter, so every message is accounted for exactly once.

Lookups that the consumer does per message against the operational
database (user email, the deleted order, its line count) are joins here.
The dimension side is pre-aggregated or projected to its key first; the
join strategy is left to adaptive execution, which broadcasts a side only
after measuring it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.config import ANALYTICS_TOPIC, ORDER_CREATED, ORDER_DELETED, ORDER_EVENTS_TOPIC
from shoptide.functions import jsonv
from shoptide.functions.timefn import as_utc, floor_second, ts_lit
from shoptide.sources.schemas import FACT_COLUMNS

PARSED_COLUMNS = [
    "partition",
    "offset",
    "is_object",
    "event_type",
    "order_id",
    "user_id",
    "total_amount",
    "items_count",
    "status",
    "created_at",
    "deleted_at",
    "deleted_by",
    "version",
]


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def parse_events(messages: DataFrame, topic: str = ORDER_EVENTS_TOPIC) -> DataFrame:
    """Typed event fields of every message on ``topic``; raw columns are kept.

    A null or empty value counts as ``{}``.  Members are taken only when
    they have the expected JSON type (numbers may also be numeric strings);
    anything else is null, so bad payloads stay visible instead of failing
    the job.
    """
    v = jsonv.parse(F.coalesce(F.nullif(F.col("value"), F.lit("")), F.lit("{}")))
    staged = messages.where(F.col("topic") == topic).withColumn("_v", v)
    staged = staged.withColumn("is_object", jsonv.is_object(F.col("_v")))
    typed = jsonv.extract(
        staged,
        "_v",
        [
            ("event_type", "eventType", "string"),
            ("order_id", "orderId", "string"),
            ("user_id", "userId", "string"),
            ("total_amount", "totalAmount", "decimal"),
            ("items_count", "itemsCount", "whole"),
            ("status", "status", "string"),
            ("created_at", "createdAt", "instant"),
            ("deleted_at", "deletedAt", "instant"),
            ("deleted_by", "deletedBy", "string"),
            ("version", "version", "whole"),
        ],
    )
    return typed.select(
        *messages.columns,
        *[
            F.col(c).try_cast("decimal(10,2)").alias(c) if c == "total_amount" else F.col(c)
            for c in PARSED_COLUMNS[2:]
        ],
    )


def check_fields(parsed: DataFrame) -> DataFrame:
    """Add ``problem``: the first rule the event itself breaks, else null.

    Rules: not a JSON object (``malformed``); event type other than the two
    known ones (``unknown_type``); a required field missing or empty
    (``missing_field``).
    """
    created = F.col("event_type") == ORDER_CREATED
    deleted = F.col("event_type") == ORDER_DELETED
    create_missing = (
        _blank(F.col("order_id"))
        | _blank(F.col("user_id"))
        | F.col("total_amount").isNull()
        | F.col("items_count").isNull()
        | F.col("created_at").isNull()
    )
    delete_missing = _blank(F.col("order_id")) | F.col("deleted_at").isNull() | F.col("version").isNull()
    problem = (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(F.col("event_type").isNull() | ~(created | deleted), F.lit("unknown_type"))
        .when(created & create_missing, F.lit("missing_field"))
        .when(deleted & delete_missing, F.lit("missing_field"))
    )
    return parsed.withColumn("problem", problem)


def check_orders(judged: DataFrame, orders: DataFrame) -> DataFrame:
    """Set the problem of deletes that name no stored order to ``unknown_order``.

    Soft-deleted orders are known.  Only deletes are looked up, and the orders
    are narrowed to the ids they name first, so creates never meet the orders
    table.
    """
    is_delete = F.col("event_type") == ORDER_DELETED
    named = judged.where(is_delete).select("order_id").distinct()
    known = orders.select(F.col("id").alias("order_id")).join(named, "order_id", "left_semi").distinct()
    asks = is_delete & F.col("problem").isNull()
    found = judged.where(asks).join(known.withColumn("_known", F.lit(True)), "order_id", "left")
    answered = found.withColumn("problem", F.when(F.col("_known").isNull(), F.lit("unknown_order")))
    return judged.where(~asks).unionByName(answered.select(*judged.columns))


def check_events(parsed: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``problem``: the first rule a parsed event breaks, else null.

    The rules of :func:`check_fields`, then that of :func:`check_orders`.
    """
    return check_orders(check_fields(parsed), orders)


def dead_letters(checked: DataFrame) -> DataFrame:
    """Messages that cannot become facts, exactly as received, with a reason."""
    return checked.where(F.col("problem").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", F.col("problem").alias("reason")
    )


def enrich_email(rows: DataFrame, users: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Add ``user_email`` from the users table, or ``UNKNOWN``.

    Ids match exactly; soft-deleted users still match.
    """
    emails = users.select(F.col("id").alias("_uid"), F.col("email").alias("_email"))
    return (
        rows.join(emails, rows[user_col] == emails["_uid"], "left")
        .withColumn("user_email", F.coalesce(F.col("_email"), F.lit("UNKNOWN")))
        .drop("_uid", "_email")
    )


def count_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Line rows per order, 0 when none; lines are counted before the join."""
    counts = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        orders.select(F.col("id").alias("order_id"))
        .join(counts, on="order_id", how="left")
        .select("order_id", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("items_count"))
    )


def lookup_deleted_orders(parsed: DataFrame, orders: DataFrame) -> DataFrame:
    """User, amount, status and creation time of each order a delete names."""
    named = (
        parsed.where((F.col("event_type") == ORDER_DELETED) & ~_blank(F.col("order_id")))
        .select("order_id")
        .distinct()
    )
    found = orders.select(
        F.col("id").alias("order_id"),
        "user_id",
        "total_amount",
        "status",
        F.col("created_at").alias("order_created_at"),
    )
    return named.join(found, on="order_id", how="inner")


def created_facts(checked: DataFrame, users: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Fact rows of valid ``OrderCreated`` events; repeats give repeated rows.

    Creates need no look at the orders, so events judged by
    :func:`check_fields` alone give the same rows.
    """
    good = checked.where((F.col("event_type") == ORDER_CREATED) & F.col("problem").isNull()).select(
        "order_id",
        "user_id",
        "total_amount",
        "items_count",
        F.coalesce(F.col("status"), F.lit("")).alias("status"),
        floor_second(F.col("created_at")).alias("order_date"),
        F.unix_millis(F.col("created_at")).alias("version"),
    )
    return enrich_email(good, users).select(
        "order_id",
        "user_id",
        "user_email",
        "order_date",
        "total_amount",
        "items_count",
        "status",
        F.lit("UNKNOWN").alias("payment_method"),
        F.lit("PENDING").alias("payment_status"),
        ts_lit(as_utc(as_of)).alias("created_at"),
        "version",
        F.lit("CREATED").alias("event_type"),
        F.lit(None).cast("timestamp").alias("deleted_at"),
        F.lit(0).alias("is_deleted"),
    )


def tombstone_facts(
    checked: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    users: DataFrame,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Full tombstone rows of valid ``OrderDeleted`` events.

    The order's user, amount, status and creation second come from the
    orders table, so the tombstone carries the same version key as the
    order's create.  Line counts are computed only for the deleted orders.
    Deletes of unknown orders find no row there, so events judged by
    :func:`check_fields` alone give the same rows.
    """
    good = checked.where((F.col("event_type") == ORDER_DELETED) & F.col("problem").isNull()).select(
        "order_id", "version", floor_second(F.col("deleted_at")).alias("deleted_at")
    )
    order_cols = orders.select(
        F.col("id").alias("order_id"),
        "user_id",
        "total_amount",
        F.coalesce(F.col("status"), F.lit("")).alias("status"),
        floor_second(F.col("created_at")).alias("order_date"),
    )
    counts = (
        items.join(good.select("order_id").distinct(), on="order_id", how="left_semi")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    rows = good.join(order_cols, on="order_id", how="inner").join(counts, on="order_id", how="left")
    return enrich_email(rows, users).select(
        "order_id",
        "user_id",
        "user_email",
        "order_date",
        "total_amount",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("items_count"),
        "status",
        F.lit("UNKNOWN").alias("payment_method"),
        F.lit("UNKNOWN").alias("payment_status"),
        ts_lit(as_utc(as_of)).alias("created_at"),
        "version",
        F.lit("DELETED").alias("event_type"),
        "deleted_at",
        F.lit(1).alias("is_deleted"),
    )


def events_to_facts(
    checked: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    users: DataFrame,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Both branches in one fact stream, duplicates kept."""
    return created_facts(checked, users, as_of).unionByName(tombstone_facts(checked, orders, items, users, as_of))


def fact_messages(facts: DataFrame, topic: str = ANALYTICS_TOPIC) -> DataFrame:
    """Flat JSON messages of fact rows for the analytics topic.

    Times are epoch seconds, ``version`` epoch milliseconds, the amount a
    JSON number; nulls are written as JSON null, and ``created_at`` (the
    load time) is left to the sink.  An ``event-time`` header holds the time
    of the version as ISO text.
    """
    body = F.struct(
        "order_id",
        "user_id",
        "user_email",
        F.unix_seconds("order_date").alias("order_date"),
        "total_amount",
        "items_count",
        "status",
        "payment_method",
        "payment_status",
        "version",
        "event_type",
        F.unix_seconds("deleted_at").alias("deleted_at"),
        "is_deleted",
    )
    event_time = F.date_format(F.timestamp_millis("version"), "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
    return facts.select(
        F.lit(topic).alias("topic"),
        F.col("order_id").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
        F.array(F.struct(F.lit("event-time").alias("key"), event_time.cast("binary").alias("value"))).alias("headers"),
    )


def type_fact_messages(messages: DataFrame, as_of: _dt.datetime | None = None, topic: str = ANALYTICS_TOPIC) -> DataFrame:
    """Type the flat fact messages of the analytics topic as the sink does.

    Adds ``reject_reason`` (null for loadable rows).  Defaults: missing
    texts become '', ``items_count`` 0, ``created_at`` the load time
    ``as_of``, ``event_type`` CREATED and ``is_deleted`` 0.  A number that is
    there but does not fit its column rejects the message.
    """
    v = jsonv.parse(F.col("value"))
    staged = messages.where(F.col("topic") == topic).withColumn("_v", v)
    staged = staged.withColumn("_obj", jsonv.is_object(F.col("_v")))
    raw = jsonv.extract(
        staged,
        "_v",
        [
            ("_order_id", "order_id", "string"),
            ("_user_id", "user_id", "string"),
            ("_user_email", "user_email", "string"),
            ("_order_date", "order_date", "decimal"),
            ("_total_amount", "total_amount", "decimal"),
            ("_items_count", "items_count", "whole"),
            ("_status", "status", "string"),
            ("_payment_method", "payment_method", "string"),
            ("_payment_status", "payment_status", "string"),
            ("_created_s", "created_at", "decimal"),
            ("_version", "version", "whole"),
            ("_event_type", "event_type", "string"),
            ("_deleted_at", "deleted_at", "decimal"),
            ("_is_deleted", "is_deleted", "whole"),
        ],
        keep_kinds=True,
    )

    def unfit(name: str) -> Column:
        """Whether a member is there but is not a number of its column's kind."""
        return F.col(f"{name}_kind").isNotNull() & (F.col(f"{name}_kind") != "VOID") & F.col(name).isNull()

    def text(name: str) -> Column:
        return F.coalesce(F.col(f"_{name}"), F.lit(""))

    def in_range(name: str) -> Column:
        """Whether epoch seconds lie in the years 1 to 9999."""
        return F.col(name).between(-62_135_596_800, 253_402_300_799)

    def seconds(name: str) -> Column:
        return F.timestamp_seconds(F.when(in_range(name), F.col(name)).try_cast("decimal(20,6)"))

    typed = raw.select(
        *messages.columns,
        "_obj",
        F.col("_order_id").alias("order_id"),
        F.col("_user_id").alias("user_id"),
        text("user_email").alias("user_email"),
        seconds("_order_date").alias("order_date"),
        F.col("_total_amount").try_cast("decimal(10,2)").alias("total_amount"),
        F.coalesce(F.col("_items_count"), F.lit(0)).alias("items_count"),
        text("status").alias("status"),
        text("payment_method").alias("payment_method"),
        text("payment_status").alias("payment_status"),
        F.coalesce(seconds("_created_s"), ts_lit(as_utc(as_of))).alias("created_at"),
        F.col("_version").alias("version"),
        F.coalesce(F.col("_event_type"), F.lit("CREATED")).alias("event_type"),
        seconds("_deleted_at").alias("deleted_at"),
        F.coalesce(F.col("_is_deleted"), F.lit(0)).try_cast("int").alias("is_deleted"),
        F.greatest(
            *[F.coalesce(~in_range(c), F.lit(False)) for c in ("_order_date", "_created_s", "_deleted_at")],
            *[unfit(c) for c in ("_order_date", "_created_s", "_deleted_at", "_version", "_items_count", "_is_deleted")],
        ).alias("_misfit"),
    )
    reason = (
        F.when(~F.col("_obj"), F.lit("malformed"))
        .when(_blank(F.col("order_id")) | _blank(F.col("user_id")), F.lit("missing_field"))
        .when(F.col("_misfit") | F.col("is_deleted").isNull(), F.lit("bad_number"))
        .when(F.col("order_date").isNull() | F.col("version").isNull(), F.lit("missing_field"))
        .when(F.col("total_amount").isNull(), F.lit("bad_amount"))
    )
    return typed.withColumn("reject_reason", reason).drop("_obj", "_misfit")


def loadable_facts(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reject_reason").isNull()).select(*FACT_COLUMNS)


def sink_dead_letters(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", F.col("reject_reason").alias("reason")
    )
