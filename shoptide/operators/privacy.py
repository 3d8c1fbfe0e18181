"""Erasing the personal data of users while their sales stay.

Ids, amounts, statuses and times are kept in every row, so all reports give the
same figures afterwards.  Erasing twice changes nothing more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: For each table with rows of users: the row's user, and what replaces which column.
_OWNED = {
    "shop_orders": ("user_id", "shipping_address", "Not provided"),
    "orders_analytics": ("user_id", "user_email", "UNKNOWN"),
}
#: For each table with JSON texts: the text, the member with the user, and the member to replace.
_TEXTS = {
    "order_messages": ("value", "user_id", "user_email", "UNKNOWN"),
    "order_requests": ("body", "userId", "shippingAddress", "Not provided"),
}
COUNTS = {"shop_orders": "orders", "orders_analytics": "log_rows", "order_messages": "messages", "order_requests": "requests"}


def _members(text: str) -> Column:
    """The members of a JSON object, null for anything else."""
    parsed = F.try_parse_json(text)
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed).cast("map<string,variant>")


def _user(table: str) -> Column:
    if table in _OWNED:
        return F.col(_OWNED[table][0])
    text, member, _, _ = _TEXTS[table]
    return F.try_variant_get(F.try_parse_json(text), f"$.{member}", "string")


def erased_users(users: DataFrame, erased: DataFrame) -> DataFrame:
    """The users table with texts that identify nobody in the rows of ``erased`` (``id``)."""
    own = F.col("_erased").isNotNull()
    texts = {"email": F.concat(F.lit("erased-"), "id", F.lit("@invalid")), "name": F.lit("Erased user"), "password_hash": F.lit("erased"), "phone": F.lit(None)}
    marked = users.join(erased.select(F.col("id").alias("_erased")), F.col("id") == F.col("_erased"), "left")
    return marked.select(*[F.when(own, texts[c]).otherwise(F.col(c)).alias(c) if c in texts else F.col(c) for c in users.columns])


def erased_rows(name: str, table: DataFrame, erased: DataFrame) -> DataFrame:
    """A table without personal data in the rows that belong to ``erased`` users."""
    marked = table.withColumn("_user", _user(name)).join(erased.select(F.col("id").alias("_erased")), F.col("_user") == F.col("_erased"), "left")
    if name in _OWNED:
        _, column, new = _OWNED[name]
        value = F.lit(new)
    else:
        column, _, member, new = _TEXTS[name]
        members = _members(column)
        kept = F.map_filter(members, lambda key, _: key != member)
        changed = F.to_json(F.map_concat(kept, F.create_map(F.lit(member), F.parse_json(F.lit(f'"{new}"')))))
        value = F.when(F.map_contains_key(members, member), changed).otherwise(F.col(column))
    return marked.withColumn(column, F.when(F.col("_erased").isNotNull(), value).otherwise(F.col(column))).select(*table.columns)


def not_objects(name: str, table: DataFrame) -> DataFrame:
    """Rows whose text is no JSON object, so that nobody can say whom they belong to."""
    return table.where(_members(_TEXTS[name][0]).isNull())


def erasure_report(tables: dict[str, DataFrame], erased: DataFrame) -> DataFrame:
    """Per erased user, the number of rows in each table that belong to them."""
    report = erased.select(F.col("id").alias("user_id"))
    for name, count in COUNTS.items():
        owned = tables[name].select(_user(name).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias(count))
        report = report.join(owned, "user_id", "left")
    return report.fillna(0, list(COUNTS.values()))
