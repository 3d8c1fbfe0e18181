"""Audits and reconciliation: constraint checks, census and freshness reports.

Each audit is one or a few aggregations over whole tables.  Reports that
combine several figures into one row do so with a union of tagged rows and
a final aggregate, never a join of one-row frames.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.config import DB_COLLATION, ORDER_CREATED, ORDER_DELETED, ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES
from shoptide.functions.timefn import as_utc, ts_lit
from shoptide.operators.rollups import REVENUE

NOT_NULL = {
    "users": ["email", "password_hash", "name"],
    "products": ["name", "price"],
    "inventory": ["product_id", "quantity", "reserved"],
    "shop_orders": ["user_id", "total_amount", "shipping_address"],
    "order_items": ["order_id", "product_id", "quantity", "price"],
    "payments": ["order_id", "amount", "method"],
    "outbox": ["aggregate_id", "aggregate_type", "event_type", "payload"],
}

ENUMS = [
    ("shop_orders", "status", ORDER_STATUSES),
    ("payments", "status", PAYMENT_STATUSES),
    ("payments", "method", PAYMENT_METHODS),
]

FOREIGN_KEYS = [
    ("shop_orders", "user_id", "users"),
    ("order_items", "order_id", "shop_orders"),
    ("payments", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("inventory", "product_id", "products"),
]


def _breach(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.col(df.columns[0]).cast("string").alias("row_id"),
    )


def _shared(df: DataFrame, key: Column) -> DataFrame:
    """Rows whose ``key`` value occurs in more than one row."""
    k = df.withColumn("_k", key)
    dup = k.where(F.col("_k").isNotNull()).groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return k.join(dup.select("_k"), on="_k", how="left_semi").drop("_k")


#: Most rows that one array of repeated keys stands for.
_REPEATS = 100_000


def _repeated_keys(df: DataFrame) -> DataFrame:
    """The ``id`` of every row whose id occurs more than once, once for each such row.

    The id is all that a breach reports, so the rows are counted and the id is
    repeated that often, without going back to the table.  A key of very many
    rows is repeated in steps, never as one long array.
    """
    counts = df.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    steps = counts.select("id", "_n", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(_REPEATS))).alias("_from"))
    left = F.least(F.col("_n") - F.col("_from"), F.lit(_REPEATS)).cast("int")
    return steps.select(F.explode(F.array_repeat("id", left)).alias("id"))


def _row_rules(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """All single-row rules of one table in one scan: one output row per breach."""
    labels = F.array(
        *[
            F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
            for rule, col, cond in rules
        ]
    )
    return df.select(
        F.col(df.columns[0]).cast("string").alias("row_id"),
        F.explode(F.filter(labels, lambda x: x.isNotNull())).alias("_b"),
    ).select(F.lit(table).alias("table_name"), "_b.rule", "_b.column_name", "row_id")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per breach of a key, not-null, unique, enum, foreign-key or quantity rule.

    Rules that look at one row at a time (not-null, enum, positive quantity)
    are evaluated together in one scan per table; repeated keys are counted,
    and unique and foreign-key rules are semi and anti joins.
    """
    parts: list[DataFrame] = []
    for table, cols in NOT_NULL.items():
        rules = [("not_null", c, F.col(c).isNull()) for c in cols]
        rules += [
            ("enum", col, F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
            for t, col, allowed in ENUMS
            if t == table
        ]
        if table == "order_items":
            rules.append(("positive", "quantity", F.coalesce(F.col("quantity") <= 0, F.lit(False))))
        parts.append(_row_rules(tables[table], table, rules))
    for table in NOT_NULL:
        parts.append(_breach(_repeated_keys(tables[table]), table, "primary_key", "id"))
    users = tables["users"]
    parts.append(_breach(_shared(users, F.collate(F.col("email"), DB_COLLATION)), "users", "unique", "email"))
    inv = tables["inventory"]
    parts.append(_breach(_shared(inv, F.col("product_id")), "inventory", "unique", "product_id"))
    for table, col, parent in FOREIGN_KEYS:
        df = tables[table]
        keys = tables[parent].select(F.col("id").alias("_pk"))
        orphans = df.where(F.col(col).isNotNull()).join(keys, df[col] == keys["_pk"], "left_anti")
        parts.append(_breach(orphans, table, "foreign_key", col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rollup_totals(daily: DataFrame, hourly: DataFrame, user: DataFrame, status: DataFrame, active: DataFrame) -> DataFrame:
    """Orders and revenue of each rollup beside those of the active orders."""

    def total(df: DataFrame, source: str, count_col: Column, sum_col: str) -> DataFrame:
        return df.agg(
            F.lit(source).alias("source"),
            F.coalesce(count_col, F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(F.sum(sum_col), F.lit(0)).cast(REVENUE).alias("revenue"),
        )

    return (
        total(daily, "daily", F.sum("order_count"), "total_revenue")
        .unionByName(total(hourly, "hourly", F.sum("order_count"), "total_revenue"))
        .unionByName(total(user, "user", F.sum("order_count"), "total_spent"))
        .unionByName(total(status, "status", F.sum("order_count"), "total_amount"))
        .unionByName(total(active, "active", F.count(F.lit(1)), "total_amount"))
    )


def rollup_row_counts(rollups: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("rollup"), F.count(F.lit(1)).alias("row_count")) for name, df in rollups.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_census(log: DataFrame) -> DataFrame:
    """Raw row counts in one pass: all, by deletion flag, by event type."""
    return log.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_deleted") == 0).alias("flag0_rows"),
        F.count_if(F.col("is_deleted") == 1).alias("flag1_rows"),
        F.count_if(F.col("event_type") == "CREATED").alias("created_rows"),
        F.count_if(F.col("event_type") == "DELETED").alias("deleted_rows"),
    )


def reconcile_counts(orders: DataFrame, log: DataFrame, active: DataFrame) -> DataFrame:
    """Operational orders against orders in the log, both ways and for active orders.

    Ids from the three sources are tagged, shuffled once by id and reduced
    to one flag set per id; a global count of the flags gives every figure.
    """
    src = orders.select(
        F.col("id").alias("_id"),
        F.lit(True).alias("in_src"),
        F.col("deleted_at").isNull().alias("src_active"),
        F.lit(False).alias("in_log"),
        F.lit(False).alias("log_active"),
    )
    logged = log.select(
        F.col("order_id").alias("_id"), F.lit(False), F.lit(False), F.lit(True), F.lit(False)
    ).toDF("_id", "in_src", "src_active", "in_log", "log_active")
    act = active.select(
        F.col("order_id").alias("_id"), F.lit(False), F.lit(False), F.lit(False), F.lit(True)
    ).toDF("_id", "in_src", "src_active", "in_log", "log_active")
    per_id = (
        src.unionByName(logged)
        .unionByName(act)
        .where(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(*[F.bool_or(c).alias(c) for c in ("in_src", "src_active", "in_log", "log_active")])
    )
    return per_id.agg(
        F.count_if("in_src").alias("source_orders"),
        F.count_if("in_log").alias("log_orders"),
        F.count_if(F.col("in_src") & ~F.col("in_log")).alias("missing_in_log"),
        F.count_if(F.col("in_log") & ~F.col("in_src")).alias("missing_in_source"),
        F.count_if("src_active").alias("source_active"),
        F.count_if("log_active").alias("log_active"),
    )


def deletion_audit(orders: DataFrame) -> DataFrame:
    """Total, active and soft-deleted orders per user, plus a grand total row."""
    return orders.rollup("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("deleted_at").isNull()).alias("active_orders"),
        F.count_if(F.col("deleted_at").isNotNull()).alias("deleted_orders"),
    )


def version_census(log: DataFrame) -> DataFrame:
    """Orders that were only created, only deleted, or both."""
    per_order = log.groupBy("order_id").agg(
        F.bool_or(F.col("event_type") == "CREATED").alias("_c"),
        F.bool_or(F.col("event_type") == "DELETED").alias("_d"),
    )
    category = (
        F.when(F.col("_c") & F.col("_d"), F.lit("both"))
        .when(F.col("_c"), F.lit("created_only"))
        .when(F.col("_d"), F.lit("deleted_only"))
    )
    return (
        per_order.select(category.alias("category"))
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def load_freshness(log: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Row count, latest load time and its lag behind ``as_of`` in seconds."""
    now = ts_lit(as_utc(as_of))
    return log.agg(F.count(F.lit(1)).alias("row_count"), F.max("created_at").alias("latest_load")).select(
        "row_count",
        "latest_load",
        (F.unix_seconds(now) - F.unix_seconds(F.col("latest_load"))).alias("lag_seconds"),
    )


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order cost, what was paid and refunded, and what is open.

    Orders without payments and payments of unknown orders are kept.  Only
    completed payments count as paid.  Payments are summed per order before
    they meet the orders.
    """

    def moved(status: str) -> Column:
        return F.sum(F.when(F.col("status") == status, F.col("amount"))).cast(REVENUE)

    settled = payments.groupBy("order_id").agg(
        F.count("*").alias("attempts"), moved("COMPLETED").alias("paid"), moved("REFUNDED").alias("refunded")
    )
    owed = orders.select(F.col("id").alias("order_id"), F.col("status").alias("order_status"), F.col("total_amount").alias("order_total"))
    nothing = F.lit(0).cast(REVENUE)
    return (
        owed.join(settled, "order_id", "full")
        .select(
            "order_id",
            "order_status",
            "order_total",
            F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
            F.coalesce("paid", nothing).alias("paid"),
            F.coalesce("refunded", nothing).alias("refunded"),
        )
        .withColumn("balance", (F.col("order_total") - F.col("paid")).cast(REVENUE))
    )


def event_delivery(outbox: DataFrame, parsed: DataFrame, log: DataFrame) -> DataFrame:
    """How far each outbox event got, how often it was delivered and when.

    ``parsed`` holds the broker's messages with their event type, order id and
    ``timestamp``.  An event is ``loaded`` once the log has a row for it,
    ``sent`` once a message was seen, ``lost`` if it is marked processed but
    left no trace, else ``pending``.  Deliveries are counted per event before
    the join, so repeats do not multiply rows.
    """
    sent = parsed.groupBy(F.col("order_id").alias("aggregate_id"), "event_type").agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_sent")
    )
    kind = F.when(F.col("event_type") == "CREATED", ORDER_CREATED).when(F.col("event_type") == "DELETED", ORDER_DELETED)
    loaded = (
        log.select(F.col("order_id").alias("aggregate_id"), kind.alias("event_type"), "created_at")
        .groupBy("aggregate_id", "event_type")
        .agg(F.count("*").alias("log_rows"), F.min("created_at").alias("first_loaded"))
    )
    state = (
        F.when(F.col("log_rows") > 0, "loaded").when(F.col("messages") > 0, "sent").when(F.col("processed"), "lost").otherwise("pending")
    )
    micros = F.unix_micros("first_loaded") - F.unix_micros("created_at")
    return outbox.join(sent, ["aggregate_id", "event_type"], "left").join(loaded, ["aggregate_id", "event_type"], "left").select(
        "id",
        F.col("aggregate_id").alias("order_id"),
        "event_type",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        "first_sent",
        F.coalesce("log_rows", F.lit(0)).cast("bigint").alias("log_rows"),
        "first_loaded",
        state.alias("state"),
        F.floor(micros / 1_000_000).cast("bigint").alias("delay_seconds"),
    )
