"""Reference SQL (DuckDB dialect) for the analytics queries.

Each constant states in plain SQL what the matching function of
``shoptide.plans.analytics`` or ``shoptide.plans.lookups`` returns, over the
tables registered as views under their own names.  Tests run both and
compare the results.  Times are converted to UTC wall-clock values, so
the SQL gives the same answer whatever the database session's time zone.
"""

# Current row of every order key, with the full tie-break order.
_LATEST = """
latest AS (
  SELECT * FROM orders_analytics
  QUALIFY row_number() OVER (
    PARTITION BY order_id, user_id, order_date
    ORDER BY version DESC, is_deleted DESC, created_at DESC,
      user_email DESC NULLS LAST, total_amount DESC NULLS LAST, items_count DESC NULLS LAST,
      status DESC NULLS LAST, payment_method DESC NULLS LAST, payment_status DESC NULLS LAST,
      event_type DESC NULLS LAST, deleted_at DESC NULLS LAST) = 1
),
active AS (SELECT * FROM latest WHERE is_deleted = 0),
net AS (SELECT * FROM active WHERE status IS NULL OR upper(status) NOT IN ('CANCELLED', 'REFUNDED')),
daily AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS order_date, count(*) AS order_count,
    CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
    CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value,
    count(DISTINCT user_id) AS unique_customers
  FROM net GROUP BY 1
),
hourly AS (
  SELECT date_trunc('hour', timezone('UTC', order_date)) AS order_hour, count(*) AS order_count,
    CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
    CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value
  FROM net GROUP BY 1
)
"""

_FACT_COLS = """order_id, user_id, user_email, timezone('UTC', order_date) AS order_date, total_amount,
  items_count, status, payment_method, payment_status, timezone('UTC', created_at) AS created_at,
  version, event_type, timezone('UTC', deleted_at) AS deleted_at, is_deleted"""

LATEST_VERSIONS = f"WITH {_LATEST} SELECT {_FACT_COLS} FROM latest"

ACTIVE_ORDERS = f"WITH {_LATEST} SELECT {_FACT_COLS} FROM active"

DAILY_SALES_NET = f"WITH {_LATEST} SELECT * FROM daily"

DAILY_SALES_LITERAL = f"""WITH {_LATEST}
SELECT CAST(timezone('UTC', order_date) AS DATE) AS order_date, count(*) AS order_count,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
  CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value,
  count(DISTINCT user_id) AS unique_customers
FROM active WHERE status IS NULL OR status NOT IN ('cancelled', 'refunded') GROUP BY 1"""

DAILY_SALES_CONFIRMED = f"""WITH {_LATEST}
SELECT CAST(timezone('UTC', order_date) AS DATE) AS order_date, count(*) AS order_count,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
  CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value,
  count(DISTINCT user_id) AS unique_customers
FROM active WHERE upper(status) IN ('PAYMENT_CONFIRMED', 'PREPARING', 'SHIPPED', 'DELIVERED') GROUP BY 1"""

HOURLY_SALES = f"WITH {_LATEST} SELECT * FROM hourly"

USER_DAILY_SALES = f"""WITH {_LATEST}
SELECT user_id, user_email, CAST(timezone('UTC', order_date) AS DATE) AS order_date, count(*) AS order_count,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_spent,
  CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM active GROUP BY 1, 2, 3"""

STATUS_DAILY = f"""WITH {_LATEST}
SELECT CAST(timezone('UTC', order_date) AS DATE) AS order_date, status, count(*) AS order_count,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount
FROM active GROUP BY 1, 2"""

OVERALL_STATS = f"""WITH {_LATEST}
SELECT count(*) AS total_orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
  CASE WHEN count(*) > 0 THEN CAST(sum(total_amount) AS DOUBLE) / count(*) END AS avg_order_value,
  count(DISTINCT user_id) AS unique_customers
FROM active"""

_HOUR = "TIMESTAMP '2024-03-31 11:30:00'"
_DAY = "TIMESTAMP '2024-03-30 12:30:00'"

RECENT_ORDER_COUNT = f"WITH {_LATEST} SELECT count(*) AS count FROM active WHERE timezone('UTC', order_date) >= {_HOUR}"

RECENT_ORDER_COUNT_RAW = f"SELECT count(*) AS count FROM orders_analytics WHERE timezone('UTC', order_date) >= {_HOUR}"

RECENT_REVENUE = f"""WITH {_LATEST}
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue FROM active
WHERE timezone('UTC', order_date) >= {_HOUR}"""

PENDING_ORDERS_24H = f"""WITH {_LATEST}
SELECT count(*) AS count FROM active WHERE status = 'PENDING' AND timezone('UTC', order_date) >= {_DAY}"""

SUCCESSFUL_ORDERS_1H = f"""WITH {_LATEST}
SELECT count(*) AS count FROM active
WHERE status IN ('PAYMENT_CONFIRMED', 'PREPARING', 'SHIPPED', 'DELIVERED') AND timezone('UTC', order_date) >= {_HOUR}"""

ORDERS_PER_MINUTE = f"""WITH {_LATEST}
SELECT date_trunc('minute', timezone('UTC', order_date)) AS time, count(*) AS orders FROM active
WHERE timezone('UTC', order_date) >= {_HOUR} GROUP BY 1"""

REVENUE_PER_MINUTE = f"""WITH {_LATEST}
SELECT date_trunc('minute', timezone('UTC', order_date)) AS time, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM active WHERE timezone('UTC', order_date) >= {_HOUR} GROUP BY 1"""

STATUS_BY_HOUR = f"""WITH {_LATEST}
SELECT date_trunc('hour', timezone('UTC', order_date)) AS time, status, count(*) AS count FROM active
WHERE timezone('UTC', order_date) >= {_DAY} GROUP BY 1, 2"""

PAYMENT_METHOD_COUNTS = f"""WITH {_LATEST}
SELECT payment_method, count(*) AS count FROM active WHERE timezone('UTC', order_date) >= {_DAY} GROUP BY 1"""

PAYMENT_STATUS_COUNTS = f"""WITH {_LATEST}
SELECT payment_status, count(*) AS count FROM active WHERE timezone('UTC', order_date) >= {_DAY} GROUP BY 1"""

PERIOD_REVENUE = f"""WITH {_LATEST}
SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(20,2)) AS revenue FROM daily WHERE order_date >= DATE '2024-03-01'"""

PERIOD_ORDERS = f"""WITH {_LATEST}
SELECT CAST(coalesce(sum(order_count), 0) AS BIGINT) AS orders FROM daily WHERE order_date >= DATE '2024-03-01'"""

TODAY_SALES = f"""WITH {_LATEST}
SELECT order_count, total_revenue, avg_order_value, unique_customers FROM daily WHERE order_date = DATE '2024-03-31'"""

MONTHLY_SALES = f"""WITH {_LATEST}
SELECT date_trunc('month', order_date)::DATE AS month, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue,
  CAST(sum(order_count) AS BIGINT) AS orders
FROM daily WHERE order_date >= DATE '2024-01-31' GROUP BY 1"""

HOUR_OF_DAY_TREND = f"""WITH {_LATEST}
SELECT CAST(hour(order_hour) AS INTEGER) AS hour, CAST(sum(order_count) AS BIGINT) AS orders,
  CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue
FROM hourly WHERE order_hour >= {_DAY} GROUP BY 1"""

TOP_CUSTOMERS = f"""WITH {_LATEST},
user_daily AS (
  SELECT user_id, user_email, CAST(timezone('UTC', order_date) AS DATE) AS order_date, count(*) AS order_count,
    sum(total_amount) AS total_spent, CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value
  FROM active GROUP BY 1, 2, 3)
SELECT user_email, CAST(sum(order_count) AS BIGINT) AS total_orders,
  CAST(sum(total_spent) AS DECIMAL(20,2)) AS total_spent, avg(avg_order_value) AS avg_order_value
FROM user_daily WHERE order_date >= DATE '2024-03-01'
GROUP BY 1 ORDER BY total_spent DESC, user_email ASC LIMIT 20"""

LOG_CENSUS = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE is_deleted = 0) AS flag0_rows,
  count(*) FILTER (WHERE is_deleted = 1) AS flag1_rows,
  count(*) FILTER (WHERE event_type = 'CREATED') AS created_rows,
  count(*) FILTER (WHERE event_type = 'DELETED') AS deleted_rows
FROM orders_analytics"""

VERSION_CENSUS = """
WITH per_order AS (
  SELECT order_id, bool_or(event_type = 'CREATED') AS c, bool_or(event_type = 'DELETED') AS d
  FROM orders_analytics GROUP BY 1)
SELECT CASE WHEN c AND d THEN 'both' WHEN c THEN 'created_only' ELSE 'deleted_only' END AS category,
  count(*) AS orders
FROM per_order WHERE c OR d GROUP BY 1"""

LOAD_FRESHNESS = """
SELECT count(*) AS row_count, timezone('UTC', max(created_at)) AS latest_load,
  CAST(epoch(TIMESTAMPTZ '2024-03-31 12:30:00+00') - epoch(max(created_at)) AS BIGINT) AS lag_seconds
FROM orders_analytics"""

DELETION_AUDIT = """
SELECT user_id, count(*) AS total_orders, count(*) FILTER (WHERE deleted_at IS NULL) AS active_orders,
  count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_orders
FROM shop_orders GROUP BY ROLLUP (user_id)"""

COUNT_ORDER_ITEMS = """
SELECT o.id AS order_id, CAST(count(i.order_id) AS BIGINT) AS items_count
FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.id GROUP BY o.id"""

ENRICH_USER_EMAIL = """
SELECT o.id AS order_id, o.user_id, coalesce(u.email, 'UNKNOWN') AS user_email
FROM shop_orders o LEFT JOIN users u ON u.id = o.user_id"""

CASCADE_ORDER_ITEMS = """
SELECT i.id, i.order_id, i.product_id, i.quantity, i.price, timezone('UTC', i.created_at) AS created_at
FROM order_items i WHERE i.order_id IN (SELECT id FROM shop_orders)"""

INVENTORY_AVAILABLE = "SELECT id, product_id, quantity, reserved, quantity - reserved AS available FROM inventory"

OUTBOX_BACKLOG = "SELECT processed, event_type, count(*) AS event_count FROM outbox GROUP BY 1, 2"

PRICE_CARTS = """
WITH merged AS (
  SELECT i.order_id, i.product_id, sum(i.quantity) AS qty, any_value(p.price) AS unit
  FROM order_items i JOIN products p ON p.id = i.product_id GROUP BY 1, 2),
carts AS (
  SELECT order_id, count(*) AS distinct_products, CAST(sum(qty) AS BIGINT) AS units,
    CAST(sum(unit * qty) AS DECIMAL(20,2)) AS subtotal
  FROM merged GROUP BY 1)
SELECT order_id, distinct_products, units, subtotal,
  CAST(CASE WHEN subtotal >= 50000 THEN 0 ELSE 3000 END AS DECIMAL(20,2)) AS shipping,
  CAST(subtotal + CASE WHEN subtotal >= 50000 THEN 0 ELSE 3000 END AS DECIMAL(20,2)) AS total
FROM carts"""

_ORDER_COLS = """id, user_id, total_amount, status, shipping_address, timezone('UTC', created_at) AS created_at,
  timezone('UTC', updated_at) AS updated_at, timezone('UTC', deleted_at) AS deleted_at"""

SCAN_SHOP_ORDERS = f"SELECT {_ORDER_COLS} FROM shop_orders"

GET_ORDERS = """
SELECT id, id AS order_id, user_id, total_amount, status, nullif(shipping_address, '') AS shipping_address,
  timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at,
  timezone('UTC', deleted_at) AS deleted_at
FROM shop_orders WHERE id IN (SELECT order_id FROM delete_requests)"""

USER_ORDERS = """
SELECT user_id, id AS order_id, timezone('UTC', created_at) AS created_at, status, total_amount,
  timezone('UTC', deleted_at) AS deleted_at,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id ASC) AS INTEGER) AS rank
FROM shop_orders"""

_PRODUCT_COLS = """id, name, description, price, category, image_url, is_active,
  timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at"""

LIST_PRODUCTS = f"SELECT {_PRODUCT_COLS} FROM products WHERE is_active AND deleted_at IS NULL"

GET_PRODUCTS = f"""SELECT {_PRODUCT_COLS} FROM products
WHERE deleted_at IS NULL AND id IN (SELECT product_id FROM order_items)"""

_USER_COLS = "id, email, name, phone, timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at"

LIST_USERS = f"SELECT {_USER_COLS} FROM users WHERE deleted_at IS NULL"

GET_USERS = f"SELECT {_USER_COLS} FROM users WHERE deleted_at IS NULL AND id IN (SELECT user_id FROM shop_orders)"

PENDING_OUTBOX = """
SELECT id, aggregate_id, event_type, timezone('UTC', created_at) AS created_at,
  CAST(row_number() OVER (ORDER BY created_at, id) AS INTEGER) AS rank
FROM outbox WHERE processed = false ORDER BY created_at, id LIMIT 100"""

STUCK_OUTBOX_EVENTS = """
SELECT id, event_type, retry_count, timezone('UTC', created_at) AS created_at FROM outbox
WHERE processed = false AND retry_count > 3 ORDER BY retry_count DESC, created_at, id LIMIT 10"""

REPLAY_OUTBOX = """
SELECT id, event_type, CASE WHEN event_type IN ('OrderCreated', 'OrderDeleted') THEN false ELSE processed END AS processed,
  timezone('UTC', processed_at) AS processed_at, retry_count
FROM outbox"""

PURGE_OUTBOX = """
SELECT id, timezone('UTC', processed_at) AS processed_at FROM outbox
WHERE processed = true AND processed_at < TIMESTAMPTZ '2024-03-24 12:30:00+00'
ORDER BY processed_at, id LIMIT 1000"""

OUTBOX_RELAY_CYCLES = """
WITH ranked AS (SELECT id, row_number() OVER (ORDER BY created_at, id) AS rnk FROM outbox WHERE processed = false)
SELECT id, CAST(ceil(rnk / 100.0) AS BIGINT) AS cycle, CAST(max(ceil(rnk / 100.0)) OVER () AS BIGINT) AS cycles_total
FROM ranked"""

ORDER_STATE = f"""WITH {_LATEST}
SELECT order_id, user_id, timezone('UTC', order_date) AS order_date, status, event_type, is_deleted, version,
  timezone('UTC', deleted_at) AS deleted_at
FROM latest WHERE order_id IN (SELECT order_id FROM delete_requests)"""

_EXPIRED = """
expired AS (
  SELECT order_id, user_id, order_date FROM latest
  WHERE is_deleted = 1 AND deleted_at IS NOT NULL AND deleted_at + INTERVAL 7 DAY <= TIMESTAMPTZ '2024-03-31 12:30:00+00')
"""

EXPIRE_TOMBSTONES = f"""WITH {_LATEST}, {_EXPIRED}
SELECT {_FACT_COLS} FROM orders_analytics l
WHERE NOT EXISTS (SELECT 1 FROM expired e
  WHERE e.order_id = l.order_id AND e.user_id = l.user_id AND e.order_date = l.order_date)"""

COMPACT_FACT_LOG = f"""WITH {_LATEST}, {_EXPIRED}
SELECT {_FACT_COLS} FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM expired e
  WHERE e.order_id = l.order_id AND e.user_id = l.user_id AND e.order_date = l.order_date)"""

MAINTAIN_FACT_LOG = f"""WITH {_LATEST}, merged AS (
  SELECT order_date, is_deleted, versions,
    coalesce(is_deleted = 1 AND deleted_at + INTERVAL 7 DAY <= TIMESTAMPTZ '2024-03-31 12:30:00+00', false) AS gone
  FROM latest JOIN (SELECT order_id, user_id, order_date, count(*) AS versions FROM orders_analytics GROUP BY ALL)
    USING (order_id, user_id, order_date))
SELECT CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE), CAST(sum(versions) AS BIGINT),
  CAST(coalesce(sum(versions) FILTER (gone), 0) AS BIGINT), CAST(coalesce(sum(versions - 1) FILTER (NOT gone), 0) AS BIGINT),
  count(*) FILTER (NOT gone), count(*) FILTER (NOT gone AND is_deleted = 0)
FROM merged GROUP BY 1"""

#: Distinct customers by joining every date with the days of its windows.
ACTIVE_CUSTOMERS_TREND = f"""WITH {_LATEST},
bought AS (SELECT DISTINCT CAST(timezone('UTC', order_date) AS DATE) AS day, user_id FROM net),
dates AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS order_date FROM bought)
SELECT order_date, count(DISTINCT user_id) FILTER (day = order_date), count(DISTINCT user_id) FILTER (day > order_date - 7),
  count(DISTINCT user_id)
FROM dates LEFT JOIN bought ON day <= order_date AND day > order_date - 30 GROUP BY 1"""

DIFFERING_ORDERS = f"""WITH {_LATEST},
source AS (SELECT id, user_id, total_amount, status FROM shop_orders WHERE deleted_at IS NULL),
log AS (SELECT order_id AS id, user_id, total_amount, status FROM active),
apart AS ((SELECT 'source' AS side, * FROM (FROM source EXCEPT ALL FROM log)) UNION ALL (SELECT 'log', * FROM (FROM log EXCEPT ALL FROM source)))
SELECT id, CASE WHEN count(DISTINCT side) = 2 THEN 'different' WHEN min(side) = 'source' THEN 'missing in the log' ELSE 'missing in the orders' END
FROM apart GROUP BY 1"""

DROP_LOG_MONTHS = f"""SELECT {_FACT_COLS} FROM orders_analytics
WHERE strftime(timezone('UTC', order_date), '%Y-%m') NOT IN ('2023-10', '2023-11')"""

LATEST_ROWS = f"""SELECT {_FACT_COLS} FROM orders_analytics
ORDER BY created_at DESC, version DESC, order_id ASC, is_deleted DESC LIMIT 10"""

DAILY_SALES_RANGE = f"""WITH {_LATEST}
SELECT * FROM daily WHERE order_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"""

HOURLY_SALES_LATEST = f"WITH {_LATEST} SELECT * FROM hourly ORDER BY order_hour DESC LIMIT 24"

STATUS_DISTRIBUTION = f"""WITH {_LATEST},
status_daily AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS order_date, status, count(*) AS order_count,
    CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount
  FROM active GROUP BY 1, 2)
SELECT * FROM status_daily WHERE order_date BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'"""

STATUS_TOTALS = f"""WITH {_LATEST}
SELECT status, count(*) AS count FROM active
WHERE CAST(timezone('UTC', order_date) AS DATE) >= DATE '2024-03-01' GROUP BY 1"""

REVENUE_TREND = f"WITH {_LATEST} SELECT order_date AS time, total_revenue AS revenue FROM daily WHERE order_date >= DATE '2024-03-01'"

ORDER_TREND = f"WITH {_LATEST} SELECT order_date AS time, order_count AS orders FROM daily WHERE order_date >= DATE '2024-03-01'"

HOURLY_REVENUE_24H = f"""WITH {_LATEST}
SELECT order_hour AS time, total_revenue AS revenue FROM hourly WHERE order_hour >= {_DAY}"""

PERIOD_AOV = f"""WITH {_LATEST}
SELECT avg(avg_order_value) AS aov, CAST(sum(total_revenue) AS DOUBLE) / sum(order_count) AS weighted_aov
FROM daily WHERE order_date >= DATE '2024-03-01'"""

PERIOD_CUSTOMERS = f"""WITH {_LATEST}
SELECT
  CAST(coalesce((SELECT sum(unique_customers) FROM daily WHERE order_date >= DATE '2024-03-01'), 0) AS BIGINT) AS customers,
  CAST((SELECT count(DISTINCT user_id) FROM net
        WHERE CAST(timezone('UTC', order_date) AS DATE) >= DATE '2024-03-01') AS BIGINT) AS distinct_customers"""

SERIES_SUMMARY = f"""WITH {_LATEST},
series AS (
  SELECT date_trunc('minute', timezone('UTC', order_date)) AS time, count(*) AS orders FROM active
  WHERE timezone('UTC', order_date) >= {_HOUR} GROUP BY 1)
SELECT arg_max(orders, time) AS last, avg(orders) AS mean, max(orders) AS max,
  CAST(coalesce(sum(orders), 0) AS BIGINT) AS total
FROM series"""

MERGE_PARTIAL_ROLLUPS = """
WITH parts AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS batch, CAST(timezone('UTC', order_date) AS DATE) AS order_date,
    count(*) AS order_count, sum(total_amount) AS total_revenue
  FROM orders_analytics
  WHERE is_deleted = 0 AND (status IS NULL OR status NOT IN ('cancelled', 'refunded'))
  GROUP BY 1, 2)
SELECT order_date, CAST(sum(order_count) AS BIGINT) AS order_count,
  CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue,
  CAST(sum(total_revenue) AS DOUBLE) / sum(order_count) AS avg_order_value
FROM parts GROUP BY 1"""

PRODUCT_SALES = f"""WITH {_LATEST}
SELECT i.id AS item_id, CAST(timezone('UTC', a.order_date) AS DATE) AS order_date, a.order_id, i.product_id,
  p.name AS product_name, i.quantity, i.price, CAST(i.price * i.quantity AS DECIMAL(20,2)) AS revenue
FROM order_items i JOIN active a ON a.order_id = i.order_id JOIN products p ON p.id = i.product_id"""

TOP_PRODUCTS = f"""WITH {_LATEST},
sales AS (
  SELECT CAST(timezone('UTC', a.order_date) AS DATE) AS order_date, p.name AS product_name, i.quantity,
    i.price * i.quantity AS revenue
  FROM order_items i JOIN active a ON a.order_id = i.order_id JOIN products p ON p.id = i.product_id)
SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_sold, CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue
FROM sales WHERE order_date >= DATE '2024-03-24'
GROUP BY 1 ORDER BY total_revenue DESC, product_name ASC LIMIT 10"""

ROLLUP_ROW_COUNTS = f"""WITH {_LATEST}
SELECT 'daily' AS rollup, count(*) AS row_count FROM daily
UNION ALL SELECT 'hourly', count(*) FROM hourly
UNION ALL SELECT 'user', count(*) FROM (SELECT DISTINCT user_id, user_email, CAST(timezone('UTC', order_date) AS DATE) FROM active)
UNION ALL SELECT 'status', count(*) FROM (SELECT DISTINCT CAST(timezone('UTC', order_date) AS DATE), status FROM active)"""

ROLLUP_TOTALS = f"""WITH {_LATEST}
SELECT 'daily' AS source, CAST(coalesce(sum(order_count), 0) AS BIGINT) AS orders,
  CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(20,2)) AS revenue FROM daily
UNION ALL SELECT 'hourly', CAST(coalesce(sum(order_count), 0) AS BIGINT),
  CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(20,2)) FROM hourly
UNION ALL SELECT 'user', count(*), CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) FROM active
UNION ALL SELECT 'status', count(*), CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) FROM active
UNION ALL SELECT 'active', count(*), CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) FROM active"""

RECONCILE_COUNTS = f"""WITH {_LATEST}
SELECT
  (SELECT count(DISTINCT id) FROM shop_orders) AS source_orders,
  (SELECT count(DISTINCT order_id) FROM orders_analytics) AS log_orders,
  (SELECT count(DISTINCT id) FROM shop_orders WHERE id NOT IN (SELECT order_id FROM orders_analytics)) AS missing_in_log,
  (SELECT count(DISTINCT order_id) FROM orders_analytics WHERE order_id NOT IN (SELECT id FROM shop_orders)) AS missing_in_source,
  (SELECT count(DISTINCT id) FROM shop_orders WHERE deleted_at IS NULL) AS source_active,
  (SELECT count(DISTINCT order_id) FROM active) AS log_active"""

SOFT_DELETE_ORDERS = """
WITH reqs AS (SELECT DISTINCT request_id, received_at, order_id, admin_id FROM delete_requests),
eligible AS (
  SELECT r.order_id, r.request_id FROM reqs r JOIN shop_orders o ON o.id = r.order_id
  WHERE r.admin_id IS NOT NULL AND r.admin_id <> '' AND o.deleted_at IS NULL),
accepted AS (SELECT DISTINCT order_id FROM eligible)
SELECT id, user_id, total_amount, status, shipping_address, timezone('UTC', created_at) AS created_at,
  CASE WHEN id IN (SELECT order_id FROM accepted) THEN TIMESTAMP '2024-03-31 12:30:00' ELSE timezone('UTC', updated_at) END AS updated_at,
  CASE WHEN id IN (SELECT order_id FROM accepted) THEN TIMESTAMP '2024-03-31 12:30:00' ELSE timezone('UTC', deleted_at) END AS deleted_at
FROM shop_orders"""

PROCESS_DELETE_REQUESTS = """
WITH reqs AS (SELECT DISTINCT request_id, received_at, order_id, admin_id FROM delete_requests),
judged AS (
  SELECT r.*, o.id IS NOT NULL AS known, o.deleted_at IS NOT NULL AS was_deleted,
    (r.admin_id IS NOT NULL AND r.admin_id <> '' AND o.id IS NOT NULL AND o.deleted_at IS NULL) AS eligible
  FROM reqs r LEFT JOIN shop_orders o ON o.id = r.order_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY NOT eligible, received_at, request_id) AS n FROM judged)
SELECT request_id, order_id,
  eligible AND n = 1 AS accepted,
  CASE WHEN admin_id IS NULL OR admin_id = '' THEN 'missing admin'
       WHEN NOT known THEN 'unknown order'
       WHEN was_deleted OR n > 1 THEN 'already deleted' END AS reason,
  CASE WHEN eligible AND n = 1 THEN TIMESTAMP '2024-03-31 12:30:00' END AS deleted_at
FROM ranked"""

# Text matched as the shop database compares it: case, accents and trailing
# spaces ignored.
_FOLD = "lower(strip_accents(rtrim({})))"

USERS_BY_EMAIL = f"""SELECT {_USER_COLS} FROM users
WHERE deleted_at IS NULL AND {_FOLD.format('email')} IN (SELECT {_FOLD.format('user_email')} FROM orders_analytics)"""

PRODUCTS_BY_CATEGORY = f"""SELECT id, name, price, category, is_active, timezone('UTC', created_at) AS created_at FROM products
WHERE is_active AND deleted_at IS NULL AND {_FOLD.format('category')} = 'home & kitchen'
ORDER BY {_FOLD.format('name')}, id"""

CONSTRAINT_VIOLATIONS = f"""
SELECT 'users' AS table_name, 'not_null' AS rule, c AS column_name, id AS row_id FROM users,
  (VALUES ('email'), ('password_hash'), ('name')) v(c)
  WHERE (c = 'email' AND email IS NULL) OR (c = 'password_hash' AND password_hash IS NULL) OR (c = 'name' AND name IS NULL)
UNION ALL SELECT 'products', 'not_null', c, id FROM products, (VALUES ('name'), ('price')) v(c)
  WHERE (c = 'name' AND name IS NULL) OR (c = 'price' AND price IS NULL)
UNION ALL SELECT 'inventory', 'not_null', c, id FROM inventory, (VALUES ('product_id'), ('quantity'), ('reserved')) v(c)
  WHERE (c = 'product_id' AND product_id IS NULL) OR (c = 'quantity' AND quantity IS NULL) OR (c = 'reserved' AND reserved IS NULL)
UNION ALL SELECT 'shop_orders', 'not_null', c, id FROM shop_orders,
  (VALUES ('user_id'), ('total_amount'), ('shipping_address')) v(c)
  WHERE (c = 'user_id' AND user_id IS NULL) OR (c = 'total_amount' AND total_amount IS NULL)
    OR (c = 'shipping_address' AND shipping_address IS NULL)
UNION ALL SELECT 'order_items', 'not_null', c, CAST(id AS VARCHAR) FROM order_items,
  (VALUES ('order_id'), ('product_id'), ('quantity'), ('price')) v(c)
  WHERE (c = 'order_id' AND order_id IS NULL) OR (c = 'product_id' AND product_id IS NULL)
    OR (c = 'quantity' AND quantity IS NULL) OR (c = 'price' AND price IS NULL)
UNION ALL SELECT 'payments', 'not_null', c, id FROM payments, (VALUES ('order_id'), ('amount'), ('method')) v(c)
  WHERE (c = 'order_id' AND order_id IS NULL) OR (c = 'amount' AND amount IS NULL) OR (c = 'method' AND method IS NULL)
UNION ALL SELECT 'outbox', 'not_null', c, CAST(id AS VARCHAR) FROM outbox,
  (VALUES ('aggregate_id'), ('aggregate_type'), ('event_type'), ('payload')) v(c)
  WHERE (c = 'aggregate_id' AND aggregate_id IS NULL) OR (c = 'aggregate_type' AND aggregate_type IS NULL)
    OR (c = 'event_type' AND event_type IS NULL) OR (c = 'payload' AND payload IS NULL)
UNION ALL SELECT 'users', 'primary_key', 'id', id FROM users WHERE id IN (SELECT id FROM users GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'products', 'primary_key', 'id', id FROM products
  WHERE id IN (SELECT id FROM products GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'inventory', 'primary_key', 'id', id FROM inventory
  WHERE id IN (SELECT id FROM inventory GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'shop_orders', 'primary_key', 'id', id FROM shop_orders
  WHERE id IN (SELECT id FROM shop_orders GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'order_items', 'primary_key', 'id', CAST(id AS VARCHAR) FROM order_items
  WHERE id IN (SELECT id FROM order_items GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'payments', 'primary_key', 'id', id FROM payments
  WHERE id IN (SELECT id FROM payments GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'outbox', 'primary_key', 'id', CAST(id AS VARCHAR) FROM outbox
  WHERE id IN (SELECT id FROM outbox GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'users', 'unique', 'email', id FROM users
  WHERE {_FOLD.format('email')} IN (SELECT {_FOLD.format('email')} FROM users WHERE email IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'inventory', 'unique', 'product_id', id FROM inventory
  WHERE product_id IN (SELECT product_id FROM inventory WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'shop_orders', 'enum', 'status', id FROM shop_orders WHERE status NOT IN
  ('PENDING', 'PAYMENT_PROCESSING', 'PAYMENT_CONFIRMED', 'PREPARING', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'REFUNDED')
UNION ALL SELECT 'payments', 'enum', 'status', id FROM payments
  WHERE status NOT IN ('PENDING', 'PROCESSING', 'COMPLETED', 'FAILED', 'REFUNDED')
UNION ALL SELECT 'payments', 'enum', 'method', id FROM payments
  WHERE method NOT IN ('CREDIT_CARD', 'DEBIT_CARD', 'BANK_TRANSFER', 'PAYPAL', 'CASH')
UNION ALL SELECT 'shop_orders', 'foreign_key', 'user_id', id FROM shop_orders s
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = s.user_id)
UNION ALL SELECT 'order_items', 'foreign_key', 'order_id', CAST(id AS VARCHAR) FROM order_items i
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = i.order_id)
UNION ALL SELECT 'payments', 'foreign_key', 'order_id', id FROM payments p
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = p.order_id)
UNION ALL SELECT 'order_items', 'foreign_key', 'product_id', CAST(id AS VARCHAR) FROM order_items i
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = i.product_id)
UNION ALL SELECT 'inventory', 'foreign_key', 'product_id', id FROM inventory i
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = i.product_id)
UNION ALL SELECT 'order_items', 'positive', 'quantity', CAST(id AS VARCHAR) FROM order_items WHERE quantity <= 0
"""

_ACCEPTED_DELETES = """
reqs AS (SELECT DISTINCT request_id, received_at, order_id, admin_id FROM delete_requests),
judged AS (
  SELECT r.*, (r.admin_id IS NOT NULL AND r.admin_id <> '' AND o.id IS NOT NULL AND o.deleted_at IS NULL) AS eligible
  FROM reqs r LEFT JOIN shop_orders o ON o.id = r.order_id),
accepted AS (
  SELECT * FROM judged WHERE eligible
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, request_id) = 1)
"""

DELETED_OUTBOX_EVENTS = f"""WITH {_ACCEPTED_DELETES}
SELECT order_id AS aggregate_id, 'Order' AS aggregate_type, 'OrderDeleted' AS event_type, false AS processed,
  TIMESTAMP '2024-03-31 12:30:00' AS created_at, admin_id AS deleted_by,
  '2024-03-31T12:30:00.000Z' AS deleted_at_text, CAST(1711888200000 AS BIGINT) AS version
FROM accepted"""

DELETE_USER_ORDERS = """
WITH busiest AS (
  SELECT user_id FROM shop_orders GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT b.user_id, count(o.id) AS total_orders,
  count(o.id) FILTER (WHERE o.deleted_at IS NOT NULL) AS already_deleted,
  count(o.id) FILTER (WHERE o.deleted_at IS NULL) AS deleted_now,
  CAST(0 AS BIGINT) AS failed, CAST(0 AS BIGINT) AS active_after
FROM busiest b LEFT JOIN shop_orders o ON o.user_id = b.user_id GROUP BY b.user_id"""

RECENT_ORDERS = f"""WITH {_LATEST}
SELECT order_id, user_email, timezone('UTC', order_date) AS order_date, total_amount, items_count, status,
  payment_method, payment_status
FROM active WHERE timezone('UTC', order_date) >= {_HOUR}
ORDER BY order_date DESC, order_id ASC, user_id ASC LIMIT 50"""

REBUILD_ROLLUPS = f"""WITH {_LATEST},
user_daily AS (
  SELECT user_id, user_email, CAST(timezone('UTC', order_date) AS DATE) AS d, count(*) AS order_count,
    CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(total_amount) AS DOUBLE) / count(*) AS aov
  FROM active GROUP BY 1, 2, 3),
status_daily AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS d, status, count(*) AS order_count,
    CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
  FROM active GROUP BY 1, 2)
SELECT 'daily' AS rollup, CAST(order_date AS TIMESTAMP) AS bucket, NULL AS user_id, NULL AS user_email, NULL AS status,
  order_count, total_revenue AS revenue, avg_order_value, unique_customers FROM daily
UNION ALL SELECT 'hourly', order_hour, NULL, NULL, NULL, order_count, total_revenue, avg_order_value, NULL FROM hourly
UNION ALL SELECT 'user', CAST(d AS TIMESTAMP), user_id, user_email, NULL, order_count, revenue, aov, NULL FROM user_daily
UNION ALL SELECT 'status', CAST(d AS TIMESTAMP), NULL, NULL, status, order_count, revenue, NULL, NULL FROM status_daily"""

TOP_PRODUCTS_BY_QUANTITY = f"""WITH {_LATEST},
sales AS (
  SELECT CAST(timezone('UTC', a.order_date) AS DATE) AS order_date, p.name AS product_name, i.quantity,
    i.price * i.quantity AS revenue
  FROM order_items i JOIN active a ON a.order_id = i.order_id JOIN products p ON p.id = i.product_id)
SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_sold, CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue
FROM sales WHERE order_date >= DATE '2024-03-24'
GROUP BY 1 ORDER BY total_sold DESC, total_revenue DESC, product_name ASC LIMIT 10"""

RECONCILE_PAYMENTS = """
WITH p AS (
  SELECT order_id, count(*) AS attempts, coalesce(sum(amount) FILTER (status = 'COMPLETED'), 0) AS paid,
    coalesce(sum(amount) FILTER (status = 'REFUNDED'), 0) AS refunded
  FROM payments GROUP BY 1
)
SELECT coalesce(o.id, p.order_id) AS order_id, o.status AS order_status, o.total_amount AS order_total,
  coalesce(attempts, 0) AS attempts, CAST(coalesce(paid, 0) AS DECIMAL(20,2)) AS paid,
  CAST(coalesce(refunded, 0) AS DECIMAL(20,2)) AS refunded, CAST(o.total_amount - coalesce(paid, 0) AS DECIMAL(20,2)) AS balance
FROM shop_orders o FULL JOIN p ON p.order_id = o.id"""

CUSTOMER_COHORTS = f"""WITH {_LATEST},
bought AS (SELECT user_id, CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS m, total_amount FROM net),
began AS (SELECT user_id, min(m) AS c FROM bought GROUP BY 1),
sizes AS (SELECT c, count(*) AS n FROM began GROUP BY 1)
SELECT c AS cohort_month, m AS order_month, date_diff('month', c, m) AS months_since, n AS cohort_size,
  count(DISTINCT user_id) AS customers, count(DISTINCT user_id) / n AS retention, count(*) AS order_count,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM bought JOIN began USING (user_id) JOIN sizes USING (c) GROUP BY c, m, n"""

RESTATE_CLOSED_MONTHS = f"""WITH {_LATEST},
loaded AS (SELECT *, date_trunc('month', timezone('UTC', order_date)) AS month FROM orders_analytics),
at_close AS (
  SELECT * FROM loaded WHERE timezone('UTC', created_at) < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (
    PARTITION BY order_id, user_id, order_date
    ORDER BY version DESC, is_deleted DESC, created_at DESC, user_email DESC NULLS LAST, total_amount DESC NULLS LAST,
      items_count DESC NULLS LAST, status DESC NULLS LAST) = 1),
closed AS (SELECT * FROM at_close WHERE is_deleted = 0 AND (status IS NULL OR upper(status) NOT IN ('CANCELLED', 'REFUNDED'))),
paired AS (
  SELECT CAST(date_trunc('month', timezone('UTC', coalesce(c.order_date, n.order_date))) AS DATE) AS order_month,
    c.order_id IS NOT NULL AS was, n.order_id IS NOT NULL AS is_now, c.total_amount AS closed_amount, n.total_amount AS amount
  FROM closed c FULL JOIN net n ON c.order_id = n.order_id AND c.user_id = n.user_id AND c.order_date = n.order_date)
SELECT order_month, count(*) FILTER (was), CAST(coalesce(sum(closed_amount), 0) AS DECIMAL(20,2)), count(*) FILTER (is_now AND NOT was),
  count(*) FILTER (was AND NOT is_now), count(*) FILTER (is_now), CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2))
FROM paired GROUP BY 1"""

CUSTOMER_SEGMENTS = f"""WITH {_LATEST},
customers AS (
  SELECT user_id, max(timezone('UTC', order_date)) AS last_order, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
  FROM net GROUP BY 1)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER (), 1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER (),
  1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ()
FROM customers"""

PRODUCTS_BOUGHT_TOGETHER = f"""WITH {_LATEST},
baskets AS (
  SELECT DISTINCT i.order_id, i.product_id FROM order_items i
  WHERE i.order_id IN (SELECT order_id FROM active) AND i.product_id IN (SELECT id FROM products)),
singles AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1)
SELECT a.product_id, b.product_id, count(*), any_value(x.n), any_value(y.n),
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (any_value(x.n) * any_value(y.n))
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN singles x ON x.product_id = a.product_id JOIN singles y ON y.product_id = b.product_id GROUP BY 1, 2"""
