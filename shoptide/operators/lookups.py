"""The shop's read API as bulk lookups: orders, products and users.

A lookup takes a DataFrame of keys and returns the matching rows (a key
with no match gives no row).  Key filters are semi joins, so each stored
row appears at most once however often its key is asked for.  Text that
the operational database compares by collation (category, email) is
matched case-, accent- and trailing-space-insensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.config import DB_COLLATION
from shoptide.functions.ranking import rank_within

PRODUCT_COLUMNS = ["id", "name", "description", "price", "category", "image_url", "is_active", "created_at", "updated_at"]
USER_COLUMNS = ["id", "email", "name", "phone", "created_at", "updated_at"]


def _keys(ids: DataFrame, name: str) -> DataFrame:
    return ids.select(F.col(ids.columns[0]).alias(name))


def get_orders(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """Orders by id, soft-deleted ones included; empty addresses become null."""
    return orders.join(_keys(ids, "id"), on="id", how="left_semi").select(
        "id",
        F.col("id").alias("order_id"),
        "user_id",
        "total_amount",
        "status",
        F.nullif(F.col("shipping_address"), F.lit("")).alias("shipping_address"),
        "created_at",
        "updated_at",
        "deleted_at",
    )


def user_orders(orders: DataFrame) -> DataFrame:
    """Every order with its position in its user's history, newest first.

    Positions come from :func:`rank_within`, which spreads a user with a
    very long history over several tasks instead of one window partition.
    """
    rows = orders.select(
        "user_id", F.col("id").alias("order_id"), "created_at", "status", "total_amount", "deleted_at"
    )
    ranked = rank_within(rows, ["user_id"], [F.col("created_at").desc_nulls_last(), F.col("order_id").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def _live(products: DataFrame) -> DataFrame:
    return products.where(F.col("deleted_at").isNull())


def list_products(products: DataFrame) -> DataFrame:
    """Active, undeleted products, newest first."""
    return (
        _live(products)
        .where(F.col("is_active") == F.lit(True))
        .select(*PRODUCT_COLUMNS)
        .orderBy(F.col("created_at").desc(), F.col("id").asc())
    )


def get_products(products: DataFrame, ids: DataFrame) -> DataFrame:
    """Undeleted products by id, inactive ones included."""
    return _live(products).join(_keys(ids, "id"), on="id", how="left_semi").select(*PRODUCT_COLUMNS)


def products_by_category(products: DataFrame, category: str) -> DataFrame:
    """Active, undeleted products of a category, sorted by name as the database sorts."""
    wanted = F.collate(F.lit(category), DB_COLLATION)
    return (
        _live(products)
        .where((F.col("is_active") == F.lit(True)) & (F.collate(F.col("category"), DB_COLLATION) == wanted))
        .orderBy(F.collate(F.col("name"), DB_COLLATION).asc(), F.col("id").asc())
        .select("id", "name", "price", "category", "is_active", "created_at")
    )


def _live_users(users: DataFrame) -> DataFrame:
    return users.where(F.col("deleted_at").isNull())


def list_users(users: DataFrame) -> DataFrame:
    """Undeleted users, newest first; the password hash is never selected."""
    return _live_users(users).select(*USER_COLUMNS).orderBy(F.col("created_at").desc(), F.col("id").asc())


def get_users(users: DataFrame, ids: DataFrame) -> DataFrame:
    return _live_users(users).join(_keys(ids, "id"), on="id", how="left_semi").select(*USER_COLUMNS)


def users_by_email(users: DataFrame, emails: DataFrame) -> DataFrame:
    """Undeleted users whose email matches an asked email by collation."""
    asked = _keys(emails, "_asked").distinct()
    cond = F.collate(users["email"], DB_COLLATION) == F.collate(asked["_asked"], DB_COLLATION)
    return _live_users(users).join(asked, cond, "left_semi").select(*USER_COLUMNS)


def cascade_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order still exists (soft-deleted orders keep their lines)."""
    return items.join(orders.select(F.col("id").alias("order_id")), on="order_id", how="left_semi").select(
        *items.columns
    )
