"""The four sales rollups and the headline figures.

Given ``active_orders(log)`` they are the rebuilt, correct numbers; given
the raw log they are the insert-time numbers the shop's views produce,
where replays count twice and deleted orders stay.

Every average is ``double(sum) / count``; an empty input gives a zero sum
and a null average.  Exact distinct counts are planned as a two-level
aggregation by Spark, which pre-aggregates on the map side, so a user
holding a large share of the orders does not create a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptide.config import CONFIRMED_STATUSES

REVENUE = "decimal(20,2)"


def status_counted(policy: str = "net") -> Column:
    """Which orders count as sales.

    ``net``: neither cancelled nor refunded, in any case (the intended rule).
    ``literal``: the shipped rule, which compares lower-case names and so,
    with upper-case statuses, excludes nothing.
    ``confirmed``: payment confirmed or later, in any case.
    A null status counts under ``net`` and ``literal``.
    """
    status = F.col("status")
    if policy == "net":
        return status.isNull() | ~F.upper(status).isin("CANCELLED", "REFUNDED")
    if policy == "literal":
        return status.isNull() | ~status.isin("cancelled", "refunded")
    if policy == "confirmed":
        return F.coalesce(F.upper(status).isin(*CONFIRMED_STATUSES), F.lit(False))
    raise ValueError(f"unknown status policy {policy!r}")


def average(total: Column, count: Column) -> Column:
    return F.try_divide(total.cast("double"), count)


def _sales(df: DataFrame, keys: list[Column], sum_name: str = "total_revenue") -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast(REVENUE).alias(sum_name))
        .withColumn("avg_order_value", average(F.col(sum_name), F.col("order_count")))
    )


def daily_sales(facts: DataFrame, policy: str = "net") -> DataFrame:
    """Per UTC day: orders, revenue, average order value, distinct customers."""
    return (
        facts.where(status_counted(policy))
        .groupBy(F.to_date("order_date").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").cast(REVENUE).alias("total_revenue"),
            F.count_distinct("user_id").alias("unique_customers"),
        )
        .select(
            "order_date",
            "order_count",
            "total_revenue",
            average(F.col("total_revenue"), F.col("order_count")).alias("avg_order_value"),
            "unique_customers",
        )
    )


def daily_sales_sketch(facts: DataFrame, policy: str = "net", lg_k: int = 14) -> DataFrame:
    """Daily order count with a mergeable HyperLogLog sketch of customers.

    ``unique_customers_sketch`` can be unioned across days or batches with
    ``hll_union_agg``; ``unique_customers_est`` is its estimate.  With
    ``lg_k = 14`` the relative standard error is under 1%.
    """
    return (
        facts.where(status_counted(policy))
        .groupBy(F.to_date("order_date").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.hll_sketch_agg("user_id", lg_k).alias("unique_customers_sketch"),
        )
        .withColumn("unique_customers_est", F.hll_sketch_estimate("unique_customers_sketch").cast("double"))
    )


def hourly_sales(facts: DataFrame, policy: str = "net") -> DataFrame:
    """Per UTC hour start: orders, revenue, average order value."""
    return _sales(facts.where(status_counted(policy)), [F.date_trunc("hour", "order_date").alias("order_hour")])


def user_daily(facts: DataFrame) -> DataFrame:
    """Per user id, email as stored and UTC day: orders, spend, average; all statuses."""
    return _sales(
        facts,
        [F.col("user_id"), F.col("user_email"), F.to_date("order_date").alias("order_date")],
        sum_name="total_spent",
    ).select("user_id", "user_email", "order_date", "order_count", "total_spent", "avg_order_value")


def status_daily(facts: DataFrame) -> DataFrame:
    """Per UTC day and exact status: orders and amount; all statuses."""
    return (
        facts.groupBy(F.to_date("order_date").alias("order_date"), F.col("status"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast(REVENUE).alias("total_amount"))
    )


def overall_stats(facts: DataFrame) -> DataFrame:
    """One row: order count, revenue, average order value, distinct customers."""
    return facts.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(REVENUE).alias("total_revenue"),
        F.count_distinct("user_id").alias("unique_customers"),
    ).select(
        "total_orders",
        "total_revenue",
        average(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        "unique_customers",
    )


def merge_partials(parts: DataFrame, keys: list[str], sum_col: str = "total_revenue") -> DataFrame:
    """Add up per-batch partial aggregates by key, as summing tables do.

    Partials carry ``order_count`` and a revenue sum; the average is derived
    after merging, never summed.  A ``unique_customers_sketch`` column, when
    present, is merged with ``hll_union_agg``.
    """
    aggs = [F.sum("order_count").cast("bigint").alias("order_count"), F.sum(sum_col).cast(REVENUE).alias(sum_col)]
    if "unique_customers_sketch" in parts.columns:
        aggs.append(F.hll_union_agg("unique_customers_sketch", True).alias("unique_customers_sketch"))
    merged = parts.groupBy(*keys).agg(*aggs)
    return merged.withColumn("avg_order_value", average(F.col(sum_col), F.col("order_count")))


#: Key columns and sum column of the tables that keep the rollups up to date.
KEPT_SUMS = {
    "daily": ("order_date date", "total_revenue"),
    "customers": ("order_date date, user_id string", "total_revenue"),
    "hourly": ("order_hour timestamp", "total_revenue"),
    "user": ("user_id string, user_email string, order_date date", "total_spent"),
    "status": ("order_date date, status string", "total_amount"),
}


def changed_sums(changes: DataFrame) -> dict[str, DataFrame]:
    """What ``versions.version_changes`` adds to, or takes from, each rollup's counts and sums.

    ``customers`` counts the orders of each customer and day, from which exact
    distinct counts follow after orders have gone.
    """
    timed = changes.withColumn("order_hour", F.date_trunc("hour", "order_date")).withColumn("order_date", F.to_date("order_date"))
    out = {}
    for name, (keys, total) in KEPT_SUMS.items():
        rows = timed if name in ("user", "status") else timed.where(status_counted("net"))
        amount = F.sum(F.col("total_amount") * F.col("change")).cast(REVENUE).alias(total)
        out[name] = rows.groupBy(*StructType.fromDDL(keys).names).agg(F.sum("change").alias("order_count"), amount)
    return out


def batch_partials(facts: DataFrame, batch_col: Column, policy: str = "literal") -> DataFrame:
    """Partial daily aggregates of each load batch, as inserted blocks produce them."""
    return (
        facts.where((F.col("is_deleted") == 0) & status_counted(policy))
        .groupBy(batch_col.alias("batch"), F.to_date("order_date").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast(REVENUE).alias("total_revenue"))
    )


def product_sales(facts: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each line of a current order with product name, quantity, price, revenue.

    ``facts`` should be ``active_orders(log)``.  Lines are pre-projected and
    joined on ``order_id``; the product side is small and is broadcast by
    adaptive execution once its size is known, which also keeps a very
    popular product from concentrating in one join task.
    """
    orders = facts.select("order_id", F.to_date("order_date").alias("order_date"))
    lines = items.select(
        F.col("id").alias("item_id"), "order_id", "product_id", "quantity", "price"
    )
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (
        lines.join(orders, on="order_id", how="inner")
        .join(names, on="product_id", how="inner")
        .select(
            "item_id",
            "order_date",
            "order_id",
            "product_id",
            "product_name",
            "quantity",
            "price",
            (F.col("price") * F.col("quantity")).cast(REVENUE).alias("revenue"),
        )
    )


def discounted_daily_sales(*parts: DataFrame) -> DataFrame:
    """Daily sales across a schema change that added ``discount_amount``.

    Parts written before the change lack the column; read together, a
    missing discount is 0 and revenue is ``total_amount - discount_amount``.
    """
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p, allowMissingColumns=True)
    if "discount_amount" not in both.columns:
        both = both.withColumn("discount_amount", F.lit(None).cast("decimal(10,2)"))
    net = F.col("total_amount") - F.coalesce(F.col("discount_amount"), F.lit(0))
    return (
        both.groupBy(F.to_date("order_date").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum(net).cast(REVENUE).alias("total_revenue"))
        .withColumn("avg_order_value", average(F.col("total_revenue"), F.col("order_count")))
    )
