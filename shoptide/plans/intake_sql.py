"""Reference SQL (DuckDB dialect) for order intake.

An independent reading of the closed request schema with DuckDB's JSON
functions.  ``VALID_ORDER_REQUESTS`` gives (request_id, valid); the reason
texts are the job's own wording and are not restated here.
"""

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')"

_CHECKED = f"""
reqs AS (SELECT DISTINCT request_id, received_at, body FROM order_requests),
j AS (SELECT request_id, received_at, CASE WHEN json_valid(body) THEN body END AS b FROM reqs),
k AS (SELECT *, coalesce(json_type(b) = 'OBJECT', false) AS obj FROM j),
c AS (
  SELECT request_id, received_at, b, obj,
    CASE WHEN obj THEN len(list_filter(json_keys(b),
      lambda x: x NOT IN ('userId', 'totalAmount', 'shippingAddress', 'status', 'items'))) END AS extra,
    json_type(b, '$.userId') AS t_user, json_extract_string(b, '$.userId') AS user_id,
    json_type(b, '$.totalAmount') AS t_amount,
    TRY_CAST(json_extract_string(b, '$.totalAmount') AS DECIMAL(38,10)) AS amount,
    json_type(b, '$.shippingAddress') AS t_address, json_extract_string(b, '$.shippingAddress') AS address,
    json_type(b, '$.status') AS t_status, json_extract_string(b, '$.status') AS raw_status,
    json_type(b, '$.items') AS t_items,
    CASE WHEN json_type(b, '$.items') = 'ARRAY' THEN CAST(json_extract(b, '$.items') AS JSON[]) END AS items
  FROM k
),
v AS (
  SELECT *,
    obj AND extra = 0 AND t_user = 'VARCHAR' AND length(user_id) > 0
    AND t_amount IN {_NUM} AND amount > 0 AND amount < 99999999.995
    AND (t_address IS NULL OR t_address IN ('NULL', 'VARCHAR'))
    AND (t_status IS NULL OR t_status IN ('NULL', 'VARCHAR'))
    AND (t_items IS NULL OR t_items = 'NULL' OR (t_items = 'ARRAY' AND coalesce(list_bool_and(list_transform(items, lambda x:
      coalesce(json_type(x) = 'OBJECT'
        AND len(list_filter(json_keys(x), lambda y: y NOT IN ('productId', 'quantity', 'price'))) = 0
        AND json_type(x, '$.productId') = 'VARCHAR' AND length(json_extract_string(x, '$.productId')) > 0
        AND json_type(x, '$.quantity') IN {_NUM}
        AND TRY_CAST(json_extract_string(x, '$.quantity') AS DECIMAL(38,10)) > 0
        AND TRY_CAST(json_extract_string(x, '$.quantity') AS DECIMAL(38,10)) <= 2147483647
        AND TRY_CAST(json_extract_string(x, '$.quantity') AS DECIMAL(38,10))
            = floor(TRY_CAST(json_extract_string(x, '$.quantity') AS DECIMAL(38,10)))
        AND json_type(x, '$.price') IN {_NUM}
        AND TRY_CAST(json_extract_string(x, '$.price') AS DECIMAL(38,10)) > 0
        AND TRY_CAST(json_extract_string(x, '$.price') AS DECIMAL(38,10)) < 99999999.995, false))), true)))
    AS valid
  FROM c
)
"""

VALID_ORDER_REQUESTS = f"WITH {_CHECKED} SELECT request_id, coalesce(valid, false) AS valid FROM v"

NORMALIZE_ORDER_STATUS = f"""WITH {_CHECKED}
SELECT request_id, CASE WHEN t_status = 'VARCHAR' THEN raw_status END AS raw_status,
  CASE lower(CASE WHEN t_status = 'VARCHAR' THEN raw_status END)
    WHEN 'pending' THEN 'PENDING' WHEN 'processing' THEN 'PREPARING' WHEN 'completed' THEN 'DELIVERED'
    WHEN 'cancelled' THEN 'CANCELLED' WHEN 'payment_processing' THEN 'PAYMENT_PROCESSING'
    WHEN 'payment_confirmed' THEN 'PAYMENT_CONFIRMED' WHEN 'preparing' THEN 'PREPARING'
    WHEN 'shipped' THEN 'SHIPPED' WHEN 'delivered' THEN 'DELIVERED' WHEN 'refunded' THEN 'REFUNDED'
    ELSE 'PENDING' END AS status
FROM v WHERE valid"""

_ACCEPTED = """
accepted AS (
  SELECT v.* FROM v
  WHERE valid AND user_id IN (SELECT id FROM users)
    AND NOT EXISTS (
      SELECT 1 FROM (SELECT unnest(items) AS x) t
      WHERE json_extract_string(t.x, '$.productId') NOT IN (SELECT id FROM products))
),
ids AS (
  SELECT *, sha256('order:' || request_id) AS h FROM accepted
)
"""

CREATE_ORDERS = f"""WITH {_CHECKED}, {_ACCEPTED}
SELECT request_id,
  substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)
    AS order_id,
  user_id, CAST(round(amount, 2) AS DECIMAL(10,2)) AS total_amount,
  CASE lower(CASE WHEN t_status = 'VARCHAR' THEN raw_status END)
    WHEN 'pending' THEN 'PENDING' WHEN 'processing' THEN 'PREPARING' WHEN 'completed' THEN 'DELIVERED'
    WHEN 'cancelled' THEN 'CANCELLED' WHEN 'payment_processing' THEN 'PAYMENT_PROCESSING'
    WHEN 'payment_confirmed' THEN 'PAYMENT_CONFIRMED' WHEN 'preparing' THEN 'PREPARING'
    WHEN 'shipped' THEN 'SHIPPED' WHEN 'delivered' THEN 'DELIVERED' WHEN 'refunded' THEN 'REFUNDED'
    ELSE 'PENDING' END AS status,
  CASE WHEN t_address = 'VARCHAR' AND address <> '' THEN address ELSE 'Not provided' END AS shipping_address,
  timezone('UTC', received_at) AS created_at, CAST(NULL AS TIMESTAMP) AS deleted_at
FROM ids"""

EXPLODE_ORDER_ITEMS = f"""WITH {_CHECKED}, {_ACCEPTED},
lines AS (SELECT request_id, h, unnest(items) AS x, generate_subscripts(items, 1) - 1 AS position FROM ids)
SELECT request_id, CAST(position AS INTEGER) AS position,
  substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)
    AS order_id,
  json_extract_string(x, '$.productId') AS product_id,
  CAST(TRY_CAST(json_extract_string(x, '$.quantity') AS DECIMAL(38,10)) AS INTEGER) AS quantity,
  CAST(round(TRY_CAST(json_extract_string(x, '$.price') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS price
FROM lines"""

CREATED_OUTBOX_EVENTS = f"""WITH {_CHECKED}, {_ACCEPTED}
SELECT request_id, 'Order' AS aggregate_type, 'OrderCreated' AS event_type, false AS processed, 0 AS retry_count,
  timezone('UTC', received_at) AS created_at,
  substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)
    AS payload_order_id,
  user_id AS payload_user_id, CAST(round(amount, 2) AS DECIMAL(10,2)) AS payload_total_amount,
  CAST(coalesce(len(items), 0) AS INTEGER) AS payload_items_count,
  CASE lower(CASE WHEN t_status = 'VARCHAR' THEN raw_status END)
    WHEN 'pending' THEN 'PENDING' WHEN 'processing' THEN 'PREPARING' WHEN 'completed' THEN 'DELIVERED'
    WHEN 'cancelled' THEN 'CANCELLED' WHEN 'payment_processing' THEN 'PAYMENT_PROCESSING'
    WHEN 'payment_confirmed' THEN 'PAYMENT_CONFIRMED' WHEN 'preparing' THEN 'PREPARING'
    WHEN 'shipped' THEN 'SHIPPED' WHEN 'delivered' THEN 'DELIVERED' WHEN 'refunded' THEN 'REFUNDED'
    ELSE 'PENDING' END AS payload_status,
  strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS payload_created_at
FROM ids"""

RESERVE_STOCK = """
WITH lines AS (
  SELECT i.id AS item_id, i.order_id, i.product_id, i.quantity,
    coalesce(sum(i.quantity) OVER (PARTITION BY i.product_id ORDER BY o.created_at NULLS LAST, i.id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS asked
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
  WHERE i.quantity > 0 AND o.deleted_at IS NULL AND o.status IN ('PENDING', 'PAYMENT_PROCESSING', 'PAYMENT_CONFIRMED', 'PREPARING')),
stock AS (SELECT product_id, sum(quantity) AS stock FROM inventory GROUP BY 1),
shared AS (
  SELECT item_id, order_id, l.product_id, l.quantity, CAST(least(l.quantity, greatest(coalesce(stock, 0) - asked, 0)) AS INTEGER) AS reserved
  FROM lines l LEFT JOIN stock s ON s.product_id = l.product_id)
SELECT *, quantity - reserved FROM shared"""
