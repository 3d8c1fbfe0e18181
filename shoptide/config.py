"""Constants shared by every job: the reference clock and the enum lists."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

# Reference clock of the shipped data set: every "now", "today" and
# "last N hours" is measured from here (UTC).
AS_OF = _dt.datetime(2024, 3, 31, 12, 30, 0, tzinfo=_dt.timezone.utc)

# The eight order statuses of the orders table, in declaration order.
ORDER_STATUSES = (
    "PENDING",
    "PAYMENT_PROCESSING",
    "PAYMENT_CONFIRMED",
    "PREPARING",
    "SHIPPED",
    "DELIVERED",
    "CANCELLED",
    "REFUNDED",
)

# Payment statuses and methods of the payments table.
PAYMENT_STATUSES = ("PENDING", "PROCESSING", "COMPLETED", "FAILED", "REFUNDED")
PAYMENT_METHODS = ("CREDIT_CARD", "DEBIT_CARD", "BANK_TRANSFER", "PAYPAL", "CASH")

# Statuses that count as "payment confirmed or later".
CONFIRMED_STATUSES = ("PAYMENT_CONFIRMED", "PREPARING", "SHIPPED", "DELIVERED")

# Free-text request status (lower-cased, untrimmed) -> order status.
# Anything else, including null and the empty string, becomes PENDING.
REQUEST_STATUS_MAP = {
    "pending": "PENDING",
    "processing": "PREPARING",
    "completed": "DELIVERED",
    "cancelled": "CANCELLED",
    "payment_processing": "PAYMENT_PROCESSING",
    "payment_confirmed": "PAYMENT_CONFIRMED",
    "preparing": "PREPARING",
    "shipped": "SHIPPED",
    "delivered": "DELIVERED",
    "refunded": "REFUNDED",
}

# Event types carried on the order.events topic.
ORDER_CREATED = "OrderCreated"
ORDER_DELETED = "OrderDeleted"

# Topics.
ORDER_EVENTS_TOPIC = "order.events"
ANALYTICS_TOPIC = "orders_analytics"

# Cart pricing: carts at or above this subtotal ship free, others pay the fee.
FREE_SHIPPING_FROM = "50000.00"
SHIPPING_FEE = "3000.00"

# Request bodies: amounts must stay below this bound.
AMOUNT_UPPER_BOUND = Decimal("99999999.995")
# The largest quantity that an order line can hold.
MAX_QUANTITY = 2_147_483_647

# Relay cycle settings: events per cycle and seconds between cycles.
RELAY_BATCH = 100
RELAY_INTERVAL = "5 seconds"

# Retention of tombstoned orders, in days.
TOMBSTONE_TTL_DAYS = 7

# Collation used wherever text is matched as the operational database does:
# case-insensitive, accent-insensitive, trailing spaces ignored.
DB_COLLATION = "UNICODE_CI_AI_RTRIM"
