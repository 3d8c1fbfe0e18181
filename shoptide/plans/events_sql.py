"""Reference SQL (DuckDB dialect) for the event consumer queries.

DuckDB's JSON functions read the message values independently of Spark's
VARIANT-based parsing; tests compare the two.  Times are UTC wall-clock
values.
"""

# Shape of an ISO-8601 instant: a calendar date and a time of day.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"

# Typed members of every order.events message; a null or empty value is {}.
_PARSED = """
raw AS (
  SELECT topic, "partition", "offset", key, value,
    CASE WHEN value IS NULL OR value = '' THEN '{}' ELSE value END AS v
  FROM order_messages WHERE topic = 'order.events'
),
valid AS (
  SELECT topic, "partition", "offset", key, value, CASE WHEN json_valid(v) THEN v END AS v FROM raw
),
typed AS (
  SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS is_object FROM valid
),
parsed AS (
  SELECT topic, "partition", "offset", key, value, is_object,
    CASE WHEN is_object AND json_type(v, '$.eventType') = 'VARCHAR' THEN json_extract_string(v, '$.eventType') END AS event_type,
    CASE WHEN is_object AND json_type(v, '$.orderId') = 'VARCHAR' THEN json_extract_string(v, '$.orderId') END AS order_id,
    CASE WHEN is_object AND json_type(v, '$.userId') = 'VARCHAR' THEN json_extract_string(v, '$.userId') END AS user_id,
    CASE WHEN is_object AND json_type(v, '$.totalAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
      THEN TRY_CAST(TRY_CAST(json_extract_string(v, '$.totalAmount') AS DECIMAL(38,10)) AS DECIMAL(10,2)) END AS total_amount,
    CASE WHEN is_object AND json_type(v, '$.itemsCount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
      THEN TRY_CAST(json_extract_string(v, '$.itemsCount') AS DECIMAL(38,9)) END AS items_dec,
    CASE WHEN is_object AND json_type(v, '$.status') = 'VARCHAR' THEN json_extract_string(v, '$.status') END AS status,
    CASE WHEN is_object AND json_type(v, '$.createdAt') = 'VARCHAR'
        AND regexp_matches(json_extract_string(v, '$.createdAt'), '__ISO__')
      THEN timezone('UTC', TRY_CAST(json_extract_string(v, '$.createdAt') AS TIMESTAMPTZ)) END AS created_at,
    CASE WHEN is_object AND json_type(v, '$.deletedAt') = 'VARCHAR'
        AND regexp_matches(json_extract_string(v, '$.deletedAt'), '__ISO__')
      THEN timezone('UTC', TRY_CAST(json_extract_string(v, '$.deletedAt') AS TIMESTAMPTZ)) END AS deleted_at,
    CASE WHEN is_object AND json_type(v, '$.deletedBy') = 'VARCHAR' THEN json_extract_string(v, '$.deletedBy') END AS deleted_by,
    CASE WHEN is_object AND json_type(v, '$.version') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
      THEN TRY_CAST(json_extract_string(v, '$.version') AS DECIMAL(38,9)) END AS version_dec
  FROM typed
),
events AS (
  SELECT * EXCLUDE (items_dec, version_dec),
    CASE WHEN items_dec = floor(items_dec) THEN TRY_CAST(items_dec AS BIGINT) END AS items_count,
    CASE WHEN version_dec = floor(version_dec) THEN TRY_CAST(version_dec AS BIGINT) END AS version
  FROM parsed
),
checked AS (
  SELECT e.*,
    CASE
      WHEN NOT is_object THEN 'malformed'
      WHEN event_type IS NULL OR event_type NOT IN ('OrderCreated', 'OrderDeleted') THEN 'unknown_type'
      WHEN event_type = 'OrderCreated' AND (coalesce(order_id, '') = '' OR coalesce(user_id, '') = ''
        OR total_amount IS NULL OR items_count IS NULL OR created_at IS NULL) THEN 'missing_field'
      WHEN event_type = 'OrderDeleted' AND (coalesce(order_id, '') = '' OR deleted_at IS NULL OR version IS NULL)
        THEN 'missing_field'
      WHEN event_type = 'OrderDeleted' AND order_id NOT IN (SELECT id FROM shop_orders) THEN 'unknown_order'
    END AS problem
  FROM events e
)
"""

_PARSED = _PARSED.replace("__ISO__", _ISO)

PARSE_ORDER_EVENTS = f"""WITH {_PARSED}
SELECT "partition", "offset", is_object, event_type, order_id, user_id, total_amount, items_count, status,
  created_at, deleted_at, deleted_by, version
FROM events"""

CHECK_ORDER_EVENTS = f"""WITH {_PARSED} SELECT "partition", "offset", event_type, problem FROM checked"""

DEAD_LETTER_EVENTS = f"""WITH {_PARSED}
SELECT topic, "partition", "offset", key, value, problem AS reason FROM checked WHERE problem IS NOT NULL"""

_FACTS = """
created AS (
  SELECT c.order_id, c.user_id, coalesce(u.email, 'UNKNOWN') AS user_email,
    date_trunc('second', c.created_at) AS order_date, c.total_amount, c.items_count, coalesce(c.status, '') AS status,
    'UNKNOWN' AS payment_method, 'PENDING' AS payment_status, TIMESTAMP '2024-03-31 12:30:00' AS created_at,
    CAST(epoch_ms(c.created_at) AS BIGINT) AS version, 'CREATED' AS event_type,
    CAST(NULL AS TIMESTAMP) AS deleted_at, 0 AS is_deleted
  FROM checked c LEFT JOIN users u ON u.id = c.user_id
  WHERE c.event_type = 'OrderCreated' AND c.problem IS NULL
),
tombstones AS (
  SELECT c.order_id, o.user_id, coalesce(u.email, 'UNKNOWN') AS user_email,
    date_trunc('second', timezone('UTC', o.created_at)) AS order_date, o.total_amount,
    (SELECT count(*) FROM order_items i WHERE i.order_id = c.order_id) AS items_count,
    coalesce(o.status, '') AS status, 'UNKNOWN' AS payment_method, 'UNKNOWN' AS payment_status,
    TIMESTAMP '2024-03-31 12:30:00' AS created_at, c.version, 'DELETED' AS event_type,
    date_trunc('second', c.deleted_at) AS deleted_at, 1 AS is_deleted
  FROM checked c JOIN shop_orders o ON o.id = c.order_id LEFT JOIN users u ON u.id = o.user_id
  WHERE c.event_type = 'OrderDeleted' AND c.problem IS NULL
)
"""

CREATED_FACTS = f"WITH {_PARSED}, {_FACTS} SELECT * FROM created"

TOMBSTONE_FACTS = f"WITH {_PARSED}, {_FACTS} SELECT * FROM tombstones"

EVENTS_TO_FACTS = f"WITH {_PARSED}, {_FACTS} SELECT * FROM created UNION ALL SELECT * FROM tombstones"

LOOKUP_DELETED_ORDERS = f"""WITH {_PARSED}
SELECT o.id AS order_id, o.user_id, o.total_amount, o.status, timezone('UTC', o.created_at) AS order_created_at
FROM shop_orders o
WHERE o.id IN (SELECT order_id FROM events WHERE event_type = 'OrderDeleted' AND coalesce(order_id, '') <> '')"""

SUBSCRIBE_ORDER_EVENTS = """
SELECT "partition", "offset", key, value, timezone('UTC', "timestamp") AS "timestamp",
  decode(list_filter(headers, lambda h: h.key = 'event-time')[1].value) AS event_time
FROM order_messages WHERE topic = 'order.events'"""

# Members that are there but are not numbers of their column's kind and range.
_MISFIT = " OR ".join(
    f"(coalesce(json_type(v, '$.{c}'), 'NULL') <> 'NULL' AND NOT coalesce(json_type(v, '$.{c}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')"
    f" AND {rule.format(n=f"TRY_CAST(json_extract_string(v, '$.{c}') AS DECIMAL(38,10))")}, false))"
    for rule, columns in {
        "{n} BETWEEN -62135596800 AND 253402300799": ("order_date", "deleted_at", "created_at"),
        "{n} = floor({n}) AND TRY_CAST({n} AS BIGINT) IS NOT NULL": ("version", "items_count"),
        "{n} = floor({n}) AND TRY_CAST({n} AS INTEGER) IS NOT NULL": ("is_deleted",),
    }.items()
    for c in columns
)

LOAD_ANALYTICS_TOPIC = f"""
WITH raw AS (
  SELECT CASE WHEN json_valid(value) THEN value END AS v FROM order_messages WHERE topic = 'orders_analytics'
),
typed AS (
  SELECT
    coalesce(json_type(v) = 'OBJECT', false) AS obj,
    CASE WHEN json_type(v, '$.order_id') = 'VARCHAR' THEN json_extract_string(v, '$.order_id') END AS order_id,
    CASE WHEN json_type(v, '$.user_id') = 'VARCHAR' THEN json_extract_string(v, '$.user_id') END AS user_id,
    coalesce(CASE WHEN json_type(v, '$.user_email') = 'VARCHAR' THEN json_extract_string(v, '$.user_email') END, '') AS user_email,
    CASE WHEN json_type(v, '$.order_date') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
      THEN TRY_CAST(json_extract_string(v, '$.order_date') AS DECIMAL(20,6)) END AS order_s,
    CASE WHEN json_type(v, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
      THEN TRY_CAST(TRY_CAST(json_extract_string(v, '$.total_amount') AS DECIMAL(38,10)) AS DECIMAL(10,2)) END AS total_amount,
    coalesce(CASE WHEN json_type(v, '$.items_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND TRY_CAST(json_extract_string(v, '$.items_count') AS DECIMAL(38,10)) = floor(TRY_CAST(json_extract_string(v, '$.items_count') AS DECIMAL(38,10)))
      THEN TRY_CAST(TRY_CAST(json_extract_string(v, '$.items_count') AS DECIMAL(38,10)) AS BIGINT) END, 0) AS items_count,
    coalesce(CASE WHEN json_type(v, '$.status') = 'VARCHAR' THEN json_extract_string(v, '$.status') END, '') AS status,
    coalesce(CASE WHEN json_type(v, '$.payment_method') = 'VARCHAR' THEN json_extract_string(v, '$.payment_method') END, '')
      AS payment_method,
    coalesce(CASE WHEN json_type(v, '$.payment_status') = 'VARCHAR' THEN json_extract_string(v, '$.payment_status') END, '')
      AS payment_status,
    CASE WHEN json_type(v, '$.version') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND TRY_CAST(json_extract_string(v, '$.version') AS DECIMAL(38,10)) = floor(TRY_CAST(json_extract_string(v, '$.version') AS DECIMAL(38,10)))
      THEN TRY_CAST(TRY_CAST(json_extract_string(v, '$.version') AS DECIMAL(38,10)) AS BIGINT) END AS version,
    coalesce(CASE WHEN json_type(v, '$.event_type') = 'VARCHAR' THEN json_extract_string(v, '$.event_type') END, 'CREATED')
      AS event_type,
    CASE WHEN json_type(v, '$.deleted_at') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
      THEN TRY_CAST(json_extract_string(v, '$.deleted_at') AS DECIMAL(20,6)) END AS deleted_s,
    TRY_CAST(coalesce(CASE WHEN json_type(v, '$.is_deleted') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND TRY_CAST(json_extract_string(v, '$.is_deleted') AS DECIMAL(38,10)) = floor(TRY_CAST(json_extract_string(v, '$.is_deleted') AS DECIMAL(38,10)))
      THEN TRY_CAST(TRY_CAST(json_extract_string(v, '$.is_deleted') AS DECIMAL(38,10)) AS BIGINT) END, 0) AS INTEGER) AS is_deleted,
    {_MISFIT} AS misfit
  FROM raw
)
SELECT order_id, user_id, user_email, timezone('UTC', to_timestamp(order_s)) AS order_date, total_amount, items_count,
  status, payment_method, payment_status, TIMESTAMP '2024-03-31 12:30:00' AS created_at, version, event_type,
  timezone('UTC', to_timestamp(deleted_s)) AS deleted_at, is_deleted
FROM typed
WHERE obj AND NOT misfit AND coalesce(order_id, '') <> '' AND coalesce(user_id, '') <> '' AND order_s IS NOT NULL
  AND version IS NOT NULL AND total_amount IS NOT NULL"""

AUDIT_EVENT_DELIVERY = """WITH
sent AS (
  SELECT json_extract_string(v, '$.orderId') AS order_id, json_extract_string(v, '$.eventType') AS event_type, "timestamp" AS t
  FROM (SELECT "timestamp", CASE WHEN json_valid(value) THEN value END AS v FROM order_messages WHERE topic = 'order.events')
  WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.orderId') = 'VARCHAR' AND json_type(v, '$.eventType') = 'VARCHAR'
),
s AS (SELECT order_id, event_type, count(*) AS n, min(t) AS t FROM sent GROUP BY ALL),
l AS (SELECT order_id, event_type, count(*) AS n, min(created_at) AS t FROM orders_analytics GROUP BY ALL)
SELECT b.id, b.aggregate_id AS order_id, b.event_type, coalesce(s.n, 0) AS messages, timezone('UTC', s.t) AS first_sent,
  coalesce(l.n, 0) AS log_rows, timezone('UTC', l.t) AS first_loaded,
  CASE WHEN l.n > 0 THEN 'loaded' WHEN s.n > 0 THEN 'sent' WHEN b.processed THEN 'lost' ELSE 'pending' END AS state,
  CAST(floor((epoch_us(l.t) - epoch_us(b.created_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM outbox b
LEFT JOIN s ON s.order_id = b.aggregate_id AND s.event_type = b.event_type
LEFT JOIN l ON l.order_id = b.aggregate_id
  AND b.event_type = CASE l.event_type WHEN 'CREATED' THEN 'OrderCreated' WHEN 'DELETED' THEN 'OrderDeleted' END"""
