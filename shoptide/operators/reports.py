"""Reports over the rollups and the log: API reads, dashboard panels, top-k.

Windows follow the dashboards: ``today() - 30`` is an inclusive lower bound
on dates (31 dates), ``now() - 1 hour`` an inclusive lower bound on times,
and there is never an upper bound.  ``as_of`` replaces the wall clock.
Every ordered limit ends with a key so ties are settled the same way on
every run; Spark plans them as a per-partition top-k followed by a merge.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.config import CONFIRMED_STATUSES
from shoptide.functions.ranking import rank_within
from shoptide.functions.timefn import date_lit, days_before, hours_before, ts_lit, today
from shoptide.operators.rollups import REVENUE, average

# ---------------------------------------------------------------- API reads


def _date_range(df: DataFrame, column: str, start: _dt.date | None, end: _dt.date | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col(column) >= date_lit(start))
    if end is not None:
        df = df.where(F.col(column) <= date_lit(end))
    return df


def get_daily_sales(daily: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Daily rollup rows between two optional inclusive dates, newest first."""
    return _date_range(daily, "order_date", start, end).orderBy(F.col("order_date").desc())


def get_hourly_sales(
    hourly: DataFrame,
    start: _dt.datetime | None = None,
    end: _dt.datetime | None = None,
    limit: int | None = 24,
) -> DataFrame:
    """The latest ``limit`` non-empty hours in range, newest first (0 or None means 24)."""
    df = hourly
    if start is not None:
        df = df.where(F.col("order_hour") >= ts_lit(start))
    if end is not None:
        df = df.where(F.col("order_hour") <= ts_lit(end))
    return df.orderBy(F.col("order_hour").desc()).limit(limit or 24)


def get_status_distribution(status: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Status rollup rows in range; day descending, status ascending."""
    return _date_range(status, "order_date", start, end).orderBy(
        F.col("order_date").desc(), F.col("status").asc_nulls_first()
    )


# ------------------------------------------------------------ sales dashboard


def _window(daily: DataFrame, as_of, days: int) -> DataFrame:
    return daily.where(F.col("order_date") >= days_before(as_of, days))


def period_revenue(daily: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    return _window(daily, as_of, days).agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(REVENUE).alias("revenue")
    )


def period_orders(daily: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    return _window(daily, as_of, days).agg(
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("orders")
    )


def period_aov(daily: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Mean of daily averages (as the panel shows it) beside the weighted figure."""
    return _window(daily, as_of, days).agg(
        F.avg("avg_order_value").alias("aov"),
        average(F.sum("total_revenue"), F.sum("order_count")).alias("weighted_aov"),
    )


def period_customers(daily: DataFrame, counted: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Sum of daily distinct customers beside the truly distinct count.

    ``counted`` holds the orders the daily rollup counts (same policy).
    The two one-row aggregates are combined through a union, not a join.
    """
    bound = days_before(as_of, days)
    summed = daily.where(F.col("order_date") >= bound).agg(
        F.sum("unique_customers").alias("customers"), F.lit(None).cast("bigint").alias("distinct_customers")
    )
    distinct = counted.where(F.to_date("order_date") >= bound).agg(
        F.lit(None).cast("bigint").alias("customers"), F.count_distinct("user_id").alias("distinct_customers")
    )
    return summed.unionByName(distinct).agg(
        F.coalesce(F.max("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.max("distinct_customers"), F.lit(0)).cast("bigint").alias("distinct_customers"),
    )


def revenue_trend(daily: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    return (
        _window(daily, as_of, days)
        .select(F.col("order_date").alias("time"), F.col("total_revenue").alias("revenue"))
        .orderBy("time")
    )


def order_trend(daily: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    return (
        _window(daily, as_of, days)
        .select(F.col("order_date").alias("time"), F.col("order_count").alias("orders"))
        .orderBy("time")
    )


def status_totals(status: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    return (
        _window(status, as_of, days)
        .groupBy("status")
        .agg(F.sum("order_count").cast("bigint").alias("count"))
    )


def hourly_revenue(hourly: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    return (
        hourly.where(F.col("order_hour") >= hours_before(as_of, hours))
        .select(F.col("order_hour").alias("time"), F.col("total_revenue").alias("revenue"))
        .orderBy("time")
    )


def top_customers(user_daily: DataFrame, as_of=None, days: int = 30, n: int = 20) -> DataFrame:
    """Top spenders per email as stored; all UNKNOWN users form one row."""
    return (
        _window(user_daily, as_of, days)
        .groupBy("user_email")
        .agg(
            F.sum("order_count").cast("bigint").alias("total_orders"),
            F.sum("total_spent").cast(REVENUE).alias("total_spent"),
            F.avg("avg_order_value").alias("avg_order_value"),
        )
        .orderBy(F.col("total_spent").desc(), F.col("user_email").asc())
        .limit(n)
    )


# ------------------------------------------------------- live monitoring


def _recent(facts: DataFrame, as_of, hours: int) -> DataFrame:
    return facts.where(F.col("order_date") >= hours_before(as_of, hours))


def recent_order_count(facts: DataFrame, as_of=None, hours: int = 1) -> DataFrame:
    return _recent(facts, as_of, hours).agg(F.count(F.lit(1)).alias("count"))


def recent_revenue(facts: DataFrame, as_of=None, hours: int = 1) -> DataFrame:
    return _recent(facts, as_of, hours).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(REVENUE).alias("revenue")
    )


def pending_orders(facts: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    return _recent(facts, as_of, hours).where(F.col("status") == "PENDING").agg(F.count(F.lit(1)).alias("count"))


def successful_orders(facts: DataFrame, as_of=None, hours: int = 1) -> DataFrame:
    return (
        _recent(facts, as_of, hours)
        .where(F.col("status").isin(*CONFIRMED_STATUSES))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def orders_per_minute(facts: DataFrame, as_of=None, hours: int = 1) -> DataFrame:
    return (
        _recent(facts, as_of, hours)
        .groupBy(F.date_trunc("minute", "order_date").alias("time"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("time")
    )


def revenue_per_minute(facts: DataFrame, as_of=None, hours: int = 1) -> DataFrame:
    return (
        _recent(facts, as_of, hours)
        .groupBy(F.date_trunc("minute", "order_date").alias("time"))
        .agg(F.sum("total_amount").cast(REVENUE).alias("revenue"))
        .orderBy("time")
    )


def status_by_hour(facts: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    return (
        _recent(facts, as_of, hours)
        .groupBy(F.date_trunc("hour", "order_date").alias("time"), F.col("status"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("time", "status")
    )


def payment_methods(facts: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    return _recent(facts, as_of, hours).groupBy("payment_method").agg(F.count(F.lit(1)).alias("count"))


def payment_statuses(facts: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    return _recent(facts, as_of, hours).groupBy("payment_status").agg(F.count(F.lit(1)).alias("count"))


def recent_orders(facts: DataFrame, as_of=None, hours: int = 1, n: int = 50) -> DataFrame:
    return (
        _recent(facts, as_of, hours)
        .orderBy(F.col("order_date").desc(), F.col("order_id").asc(), F.col("user_id").asc())
        .limit(n)
        .select(
            "order_id",
            "user_email",
            "order_date",
            "total_amount",
            "items_count",
            "status",
            "payment_method",
            "payment_status",
        )
    )


def series_summary(series: DataFrame, value: str, time: str) -> DataFrame:
    """Legend figures of a time series: last, mean, max and total."""
    return series.agg(
        F.max_by(F.col(value), F.col(time)).alias("last"),
        F.avg(F.col(value).cast("double")).alias("mean"),
        F.max(value).alias("max"),
        F.coalesce(F.sum(value), F.lit(0)).alias("total"),
    )


# ------------------------------------------------------- documented reports


def today_sales(daily: DataFrame, as_of=None) -> DataFrame:
    return daily.where(F.col("order_date") == date_lit(today(as_of))).select(
        "order_count", "total_revenue", "avg_order_value", "unique_customers"
    )


def hour_of_day_trend(hourly: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    return (
        hourly.where(F.col("order_hour") >= hours_before(as_of, hours))
        .groupBy(F.hour("order_hour").alias("hour"))
        .agg(
            F.sum("order_count").cast("bigint").alias("orders"),
            F.sum("total_revenue").cast(REVENUE).alias("revenue"),
        )
        .orderBy("hour")
    )


def top_products(sales: DataFrame, as_of=None, days: int = 7, n: int = 10, by: str = "revenue") -> DataFrame:
    """Units and revenue per product name; top ``n`` by revenue (or quantity)."""
    grouped = (
        sales.where(F.col("order_date") >= days_before(as_of, days))
        .groupBy("product_name")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_sold"),
            F.sum("revenue").cast(REVENUE).alias("total_revenue"),
        )
    )
    if by == "revenue":
        order = [F.col("total_revenue").desc(), F.col("product_name").asc()]
    else:
        order = [F.col("total_sold").desc(), F.col("total_revenue").desc(), F.col("product_name").asc()]
    return grouped.orderBy(*order).limit(n)


def monthly_sales(daily: DataFrame, as_of=None, months: int = 2) -> DataFrame:
    bound = F.add_months(date_lit(today(as_of)), -months)
    return (
        daily.where(F.col("order_date") >= bound)
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.sum("total_revenue").cast(REVENUE).alias("revenue"),
            F.sum("order_count").cast("bigint").alias("orders"),
        )
        .orderBy("month")
    )


def latest_rows(df: DataFrame, order, n: int = 10) -> DataFrame:
    """The first ``n`` rows of ``df`` in the given order (newest rows first)."""
    return df.orderBy(*order).limit(n)


def newest_log_rows(log: DataFrame, n: int = 10) -> DataFrame:
    """The newest rows loaded into the fact log."""
    return latest_rows(
        log,
        [
            F.col("created_at").desc(),
            F.col("version").desc(),
            F.col("order_id").asc(),
            F.col("is_deleted").desc(),
        ],
        n,
    )


def customer_cohorts(counted: DataFrame) -> DataFrame:
    """Per month of first purchase, who bought again in each later month, and for how much.

    Orders are summed per customer and month first, so a customer's first
    month is found among a few rows however many orders there are.
    """
    monthly = counted.groupBy("user_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("spent")
    )
    first = F.min("order_month").over(Window.partitionBy("user_id"))
    cells = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", "order_month")
        .agg(F.count("*").alias("customers"), F.sum("orders").alias("order_count"), F.sum("spent").cast(REVENUE).alias("revenue"))
    )
    size = F.max(F.when(F.col("cohort_month") == F.col("order_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month",
        "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "order_count",
        "revenue",
    )


def sales_dashboard(rollups: dict[str, DataFrame], as_of=None) -> dict[str, DataFrame]:
    """The nine panels of the sales dashboard, filled from the stored rollups alone."""
    daily = rollups["daily"]
    return {
        "period_revenue": period_revenue(daily, as_of),
        "period_orders": period_orders(daily, as_of),
        "period_aov": period_aov(daily, as_of).select("aov"),
        "period_customers": _window(daily, as_of, 30).agg(F.coalesce(F.sum("unique_customers"), F.lit(0)).alias("customers")),
        "revenue_trend": revenue_trend(daily, as_of),
        "order_trend": order_trend(daily, as_of),
        "status_totals": status_totals(rollups["status"], as_of),
        "hourly_revenue_24h": hourly_revenue(rollups["hourly"], as_of),
        "top_customers": top_customers(rollups["user"], as_of),
    }


def panel_figures(name: str, panel: DataFrame) -> DataFrame:
    """One row per figure of a panel: its name and value, with the row's time or label."""
    time = F.col("time") if "time" in panel.columns else F.lit(None)
    label = next((F.col(c) for c in ("status", "user_email") if c in panel.columns), F.lit(None))
    figures = [c for c in panel.columns if c not in ("time", "status", "user_email")]
    pairs = F.array(*[F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value")) for c in figures])
    return panel.select(
        F.lit(name).alias("panel"), time.cast("timestamp").alias("time"), label.cast("string").alias("label"), F.inline(pairs)
    )


def live_dashboard(active: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """The ten panels of the order-monitoring dashboard, from current orders of the last day."""
    return {
        "recent_order_count": recent_order_count(active, as_of),
        "recent_revenue": recent_revenue(active, as_of),
        "pending_orders_24h": pending_orders(active, as_of),
        "successful_orders_1h": successful_orders(active, as_of),
        "orders_per_minute": orders_per_minute(active, as_of),
        "revenue_per_minute": revenue_per_minute(active, as_of),
        "status_by_hour": status_by_hour(active, as_of),
        "payment_method_counts": payment_methods(active, as_of),
        "payment_status_counts": payment_statuses(active, as_of),
        "recent_orders": recent_orders(active, as_of),
    }


def live_figures(name: str, panel: DataFrame) -> DataFrame:
    """One row per figure of a live panel; numbers are in ``value``, texts in ``content``.

    A row of the order list is labelled by its order, other rows by their status
    or payment method.
    """
    time = next((c for c in ("time", "order_date") if c in panel.columns), None)
    label = next((c for c in ("order_id", "status", "payment_method", "payment_status") if c in panel.columns), None)
    kinds = dict(panel.dtypes)
    null = F.lit(None)
    pairs = [
        F.struct(
            F.lit(c).alias("figure"),
            (null if kinds[c] == "string" else F.col(c)).cast("double").alias("value"),
            (F.col(c) if kinds[c] == "string" else null).cast("string").alias("content"),
        )
        for c in panel.columns
        if c not in (time, label)
    ]
    return panel.select(
        F.lit(name).alias("panel"),
        (F.col(time) if time else null).cast("timestamp").alias("time"),
        (F.col(label) if label else null).cast("string").alias("label"),
        F.inline(F.array(*pairs)),
    )


def month_restatement(orders: DataFrame) -> DataFrame:
    """How far each month has moved since its close, from ``versions.closed_and_current``."""
    then, now = F.col("then").isNotNull(), F.col("now").isNotNull()
    total = lambda side: F.coalesce(F.sum(f"{side}.total_amount"), F.lit(0)).cast(REVENUE)
    return orders.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count_if(then).alias("closed_orders"),
        total("then").alias("closed_revenue"),
        F.count_if(now & ~then).alias("late_orders"),
        F.count_if(then & ~now).alias("dropped_orders"),
        F.count_if(now).alias("current_orders"),
        total("now").alias("current_revenue"),
    )


def customer_segments(counted: DataFrame) -> DataFrame:
    """Score every customer from 1 to 5 on recency, number and value of orders.

    A score tells in which fifth of all customers a value lies.  Only the values
    at the four borders of each measure are looked up in its order; customers
    are then scored against these, so equal values score alike.
    """
    customers = counted.groupBy("user_id").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast(REVENUE).alias("revenue")
    )
    customers = customers.checkpoint(eager=True)
    count, scores = customers.count(), []
    for column, name in (("last_order", "recency_score"), ("order_count", "frequency_score"), ("revenue", "revenue_score")):
        places = {-(-k * count // 5) for k in range(1, 5)} - {0}
        ranked = rank_within(customers.select(column, "user_id"), [], [F.col(column).asc_nulls_first(), F.col("user_id")], "place")
        borders = {r.place: r[column] for r in ranked.where(F.col("place").isin(sorted(places))).collect()}
        above = [F.coalesce(F.col(column) > F.lit(borders[-(-k * count // 5)]), F.lit(False)).cast("int") for k in range(1, 5) if count]
        scores.append(sum(above, F.lit(1)).cast("int").alias(name))
    return customers.select("*", *scores)


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products bought in the same order, and how much more often than by chance.

    ``sales`` has ``order_id`` and ``product_id``.  Pairs arise within one order
    and are counted in place before they are moved.
    """
    baskets = sales.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")).checkpoint(eager=True)
    singles = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    firsts = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    later = F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b")
    pairs = firsts.select("product_a", later).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    for side in ("a", "b"):
        pairs = pairs.join(singles.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), f"product_{side}")
    lift = F.col("baskets").cast("double") * baskets.count() / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
