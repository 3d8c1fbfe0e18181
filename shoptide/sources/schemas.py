"""Declared schemas of every table and message.

Nothing is inferred from data: each scan applies one of these DDL strings.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL = {
    "users": (
        "id string, email string, password_hash string, name string, phone string, "
        "created_at timestamp, updated_at timestamp, deleted_at timestamp"
    ),
    "products": (
        "id string, name string, description string, price decimal(10,2), category string, "
        "image_url string, is_active boolean, created_at timestamp, updated_at timestamp, "
        "deleted_at timestamp"
    ),
    "inventory": "id string, product_id string, quantity int, reserved int, updated_at timestamp",
    "shop_orders": (
        "id string, user_id string, total_amount decimal(10,2), status string, "
        "shipping_address string, created_at timestamp, updated_at timestamp, deleted_at timestamp"
    ),
    "order_items": (
        "id bigint, order_id string, product_id string, quantity int, price decimal(10,2), "
        "created_at timestamp"
    ),
    "payments": (
        "id string, order_id string, amount decimal(10,2), status string, method string, "
        "transaction_id string, created_at timestamp, updated_at timestamp"
    ),
    "outbox": (
        "id bigint, aggregate_id string, aggregate_type string, event_type string, payload string, "
        "processed boolean, processed_at timestamp, retry_count int, created_at timestamp"
    ),
    "order_requests": "request_id string, received_at timestamp, body string",
    "delete_requests": "request_id string, received_at timestamp, order_id string, admin_id string",
    "order_messages": (
        "topic string, partition int, offset bigint, key string, value string, "
        "headers array<struct<key:string,value:binary>>, timestamp timestamp"
    ),
    "orders_analytics": (
        "order_id string, user_id string, user_email string, order_date timestamp, "
        "total_amount decimal(10,2), items_count bigint, status string, payment_method string, "
        "payment_status string, created_at timestamp, version bigint, event_type string, "
        "deleted_at timestamp, is_deleted int"
    ),
}

# The fourteen columns of the versioned fact log, in table order.
FACT_COLUMNS = [
    "order_id",
    "user_id",
    "user_email",
    "order_date",
    "total_amount",
    "items_count",
    "status",
    "payment_method",
    "payment_status",
    "created_at",
    "version",
    "event_type",
    "deleted_at",
    "is_deleted",
]

# Key of the versioned log; the highest version per key is current.
FACT_KEY = ["order_id", "user_id", "order_date"]

def schema(name: str) -> StructType:
    """The declared StructType of a table."""
    return StructType.fromDDL(TABLE_DDL[name])
