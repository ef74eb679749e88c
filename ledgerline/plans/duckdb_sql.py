"""Independent DuckDB statements of what the Silver, Gold and report plans compute.

They restate each table's rules in plain SQL over the raw tables (registered
as views under their own names), so a test can check the Spark plans against
a second engine. Shared steps are common table expressions.
"""

from __future__ import annotations

WS = r"[ \t\r\n\f\v]"


def _norm(x: str) -> str:
    return f"lower(trim(regexp_replace({x}, '{WS}+', ' ', 'g')))"


def _map(x: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {_norm(x)} {whens} END"


def _maps():
    from ledgerline.functions.vocab import CATEGORY_MAP, CHANNEL_MAP, CITY_MAP, METHOD_MAP, STATUS_MAP

    return STATUS_MAP, CITY_MAP, CATEGORY_MAP, METHOD_MAP, CHANNEL_MAP


_STATUS, _CITY, _CATEGORY, _METHOD, _CHANNEL = _maps()

SILVER_CTES = f"""
silver_customers AS (
  SELECT customer_id, customer_name,
         lower(regexp_replace(email, '^{WS}+|{WS}+$', '', 'g')) AS email,
         {_map('city', _CITY)} AS city, signup_date, updated_at,
         suffix(lower(regexp_replace(email, '^{WS}+|{WS}+$', '', 'g')), '@qa.example.com') AS is_test
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
           customer_name ASC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST,
           signup_date ASC NULLS LAST) AS rn
    FROM raw_customers
    WHERE ingest_date = (SELECT max(ingest_date) FROM raw_customers) AND customer_id IS NOT NULL
  ) WHERE rn = 1
),
silver_products AS (
  SELECT product_id, trim(regexp_replace(product_name, '{WS}+', ' ', 'g')) AS product_name,
         {_map('category', _CATEGORY)} AS category, unit_price, updated_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST,
           product_name ASC NULLS LAST, category ASC NULLS LAST, unit_price ASC NULLS LAST) AS rn
    FROM raw_products
    WHERE ingest_date = (SELECT max(ingest_date) FROM raw_products) AND product_id IS NOT NULL
  ) WHERE rn = 1
),
silver_orders AS (
  SELECT order_id, customer_id,
         CASE WHEN order_date = DATE '1900-01-01' THEN CAST(created_at AT TIME ZONE 'UTC' AS DATE)
              ELSE order_date END AS order_date,
         {_map('status', _STATUS)} AS status, order_amount, created_at, updated_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
           ingest_date ASC NULLS LAST, customer_id ASC NULLS LAST, order_date ASC NULLS LAST,
           status ASC NULLS LAST, order_amount ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL
  ) WHERE rn = 1
),
silver_payments AS (
  SELECT payment_id, order_id, amount, {_map('method', _METHOD)} AS method, paid_at, updated_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC NULLS LAST,
           ingest_date ASC NULLS LAST, order_id ASC NULLS LAST, amount ASC NULLS LAST,
           method ASC NULLS LAST, paid_at ASC NULLS LAST) AS rn
    FROM raw_payments WHERE payment_id IS NOT NULL
  ) WHERE rn = 1
),
silver_order_items AS (
  SELECT order_item_id, order_id, product_id, quantity, CAST(item_price AS DECIMAL(12,2)) AS item_price, created_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ingest_date ASC NULLS LAST,
           order_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST,
           item_price ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
    FROM raw_order_items WHERE order_item_id IS NOT NULL
  ) WHERE rn = 1
),
silver_marketing_spend AS (
  SELECT DISTINCT * FROM (
    SELECT TRY_CAST(TRY_STRPTIME(spend_date, '%Y-%m-%d') AS DATE) AS spend_date, campaign,
           {_map('channel', _CHANNEL)} AS channel,
           TRY_CAST(NULLIF(replace(regexp_extract(clicks, '-?[0-9][0-9,]*', 0), ',', ''), '') AS BIGINT) AS clicks,
           TRY_CAST(NULLIF(replace(regexp_extract(spend_amount, '-?[0-9][0-9,]*(\\.[0-9]+)?', 0), ',', ''), '')
                    AS DECIMAL(12,2)) AS spend_amount,
           ingest_date
    FROM raw_marketing_spend
  ) WHERE spend_amount IS NOT NULL
),
stg_orders AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.status, o.order_amount
  FROM silver_orders o
  WHERE o.customer_id IN (SELECT customer_id FROM silver_customers WHERE is_test = false)
),
stg_payments AS (
  SELECT payment_id, order_id, amount, method, paid_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY paid_at ASC NULLS LAST, payment_id ASC NULLS LAST) AS rn
    FROM silver_payments
  ) WHERE rn = 1
),
stg_order_items AS (
  SELECT min(order_item_id) AS order_item_id, order_id, product_id, quantity, item_price, created_at
  FROM silver_order_items GROUP BY order_id, product_id, quantity, item_price, created_at
),
dim_customer AS (
  SELECT c.customer_id, c.customer_name, c.city, c.signup_date,
         CAST(date_trunc('month', c.signup_date) AS DATE) AS signup_cohort, f.first_order_date
  FROM silver_customers c
  LEFT JOIN (SELECT customer_id, min(order_date) AS first_order_date FROM stg_orders GROUP BY customer_id) f
    ON c.customer_id = f.customer_id
  WHERE c.is_test = false
),
fact_sales AS (
  SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, o.order_date, i.quantity, i.item_price,
         CAST(i.quantity AS DECIMAL(10,0)) * i.item_price AS gross_revenue, o.status
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
)
"""


def with_silver(select: str) -> str:
    return "WITH " + SILVER_CTES.strip() + "\n" + select


SILVER_CUSTOMERS_SQL = with_silver("SELECT * FROM silver_customers")
SILVER_PRODUCTS_SQL = with_silver("SELECT * FROM silver_products")
SILVER_ORDERS_SQL = with_silver("SELECT * FROM silver_orders")
SILVER_PAYMENTS_SQL = with_silver("SELECT * FROM silver_payments")
SILVER_ORDER_ITEMS_SQL = with_silver("SELECT * FROM silver_order_items")
SILVER_MARKETING_SPEND_SQL = with_silver("SELECT * FROM silver_marketing_spend")
STG_ORDERS_SQL = with_silver("SELECT * FROM stg_orders")
STG_PAYMENTS_SQL = with_silver("SELECT * FROM stg_payments")
STG_ORDER_ITEMS_SQL = with_silver("SELECT * FROM stg_order_items")
DIM_CUSTOMER_SQL = with_silver("SELECT * FROM dim_customer")
FACT_SALES_SQL = with_silver("SELECT * FROM fact_sales")

REVENUE_SUMMARY_SQL = with_silver("""
SELECT CAST(coalesce(sum(CASE WHEN status IS NOT NULL AND status <> 'Cancelled' THEN gross_revenue ELSE 0 END), 0) AS DECIMAL(33,2)) AS gross_revenue,
       CAST(coalesce(sum(CASE WHEN status = 'Returned' THEN gross_revenue ELSE 0 END), 0) AS DECIMAL(33,2)) AS returned_revenue,
       CAST(coalesce(sum(CASE WHEN status IS NOT NULL AND status <> 'Cancelled' THEN gross_revenue ELSE 0 END), 0)
          - coalesce(sum(CASE WHEN status = 'Returned' THEN gross_revenue ELSE 0 END), 0) AS DECIMAL(33,2)) AS net_revenue
FROM fact_sales
""")

REVENUE_BY_MONTH_SQL = with_silver("""
SELECT strftime(order_date, '%Y-%m') AS year_month,
       CAST(sum(CASE WHEN status IS NOT NULL AND status <> 'Cancelled' THEN gross_revenue ELSE 0 END) AS DECIMAL(33,2)) AS gross_revenue,
       CAST(sum(CASE WHEN status = 'Returned' THEN gross_revenue ELSE 0 END) AS DECIMAL(33,2)) AS returned_revenue,
       CAST(sum(CASE WHEN status IS NOT NULL AND status <> 'Cancelled' THEN gross_revenue ELSE 0 END)
          - sum(CASE WHEN status = 'Returned' THEN gross_revenue ELSE 0 END) AS DECIMAL(33,2)) AS net_revenue
FROM fact_sales GROUP BY 1
""")

ORDERS_BY_STATUS_SQL = with_silver("""
SELECT status, count(*) AS orders FROM stg_orders GROUP BY status ORDER BY orders DESC, status ASC NULLS LAST
""")

CUSTOMERS_BY_CITY_SQL = with_silver("""
SELECT city, count(*) AS customers FROM silver_customers WHERE is_test = false GROUP BY city
""")

MARKETING_SUMMARY_SQL = with_silver("""
SELECT channel, false AS is_total, count(*) AS rows, CAST(sum(spend_amount) AS DECIMAL(22,2)) AS spend_amount,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks
FROM silver_marketing_spend GROUP BY channel
UNION ALL
SELECT NULL, true, count(*), CAST(coalesce(sum(spend_amount), 0) AS DECIMAL(22,2)), CAST(coalesce(sum(clicks), 0) AS BIGINT)
FROM silver_marketing_spend
""")

REVENUE_BY_CITY_SQL = with_silver("""
SELECT c.city, CAST(sum(f.gross_revenue) AS DECIMAL(33,2)) AS gross_revenue,
       count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_id) AS customers
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE f.status IS NOT NULL AND f.status <> 'Cancelled'
GROUP BY c.city
""")

NEW_VS_RETURNING_SQL = with_silver("""
SELECT strftime(f.order_date, '%Y-%m') AS year_month,
       CASE WHEN date_trunc('month', f.order_date) = date_trunc('month', c.first_order_date) THEN 'new' ELSE 'returning' END AS segment,
       count(DISTINCT f.customer_id) AS customers, CAST(sum(f.gross_revenue) AS DECIMAL(33,2)) AS gross_revenue
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE f.status IS NOT NULL AND f.status <> 'Cancelled'
GROUP BY 1, 2
""")

COHORT_REVENUE_SQL = with_silver("""
SELECT c.signup_cohort, strftime(f.order_date, '%Y-%m') AS year_month,
       count(DISTINCT f.customer_id) AS customers, CAST(sum(f.gross_revenue) AS DECIMAL(33,2)) AS gross_revenue
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE f.status IS NOT NULL AND f.status <> 'Cancelled'
GROUP BY 1, 2
""")

PAYMENT_METHOD_MIX_SQL = with_silver("""
SELECT strftime(paid_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, method, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount
FROM stg_payments GROUP BY 1, 2
""")

RECONCILE_PAYMENTS_SQL = with_silver("""
, scope AS (SELECT order_id FROM stg_orders WHERE status IS NOT NULL AND status <> 'Cancelled')
SELECT CAST(p AS DECIMAL(33,2)) AS payments_total, CAST(g AS DECIMAL(33,2)) AS gross_revenue,
       CAST(p - g AS DECIMAL(34,2)) AS difference, (p - g) = 0 AS balanced
FROM (SELECT (SELECT coalesce(sum(amount), 0) FROM stg_payments WHERE order_id IN (SELECT order_id FROM scope)) AS p,
             (SELECT coalesce(sum(gross_revenue), 0) FROM fact_sales WHERE order_id IN (SELECT order_id FROM scope)) AS g)
""".replace("\n, scope", ", scope", 1))

CUSTOMER_VALUE_SQL = with_silver("""
, sold AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, sum(gross_revenue) AS g,
         sum(CASE WHEN status = 'Returned' THEN gross_revenue ELSE 0 END) AS r,
         min(order_date) AS first_sale_date, max(order_date) AS last_sale_date
  FROM fact_sales WHERE status IS NOT NULL AND status <> 'Cancelled' GROUP BY customer_id
)
SELECT c.customer_id, c.city, c.signup_cohort, coalesce(s.orders, 0) AS orders,
       CAST(coalesce(s.g, 0) AS DECIMAL(33,2)) AS gross_revenue, CAST(coalesce(s.r, 0) AS DECIMAL(33,2)) AS returned_revenue,
       CAST(coalesce(s.g, 0) - coalesce(s.r, 0) AS DECIMAL(33,2)) AS net_revenue, s.first_sale_date, s.last_sale_date
FROM dim_customer c LEFT JOIN sold s ON c.customer_id = s.customer_id
""".replace("\n, sold", ", sold", 1))

SUPPLIER_CTES = f"""
, parsed_prices AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(product_id, '^{WS}+|{WS}+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(product_id, '^{WS}+|{WS}+$', '', 'g') AS BIGINT) END AS product_id,
         supplier_name,
         TRY_CAST(NULLIF(replace(regexp_extract(supplier_cost, '-?[0-9][0-9,]*(\\.[0-9]+)?', 0), ',', ''), '')
                  AS DECIMAL(12,2)) AS supplier_cost,
         coalesce(TRY_CAST(TRY_STRPTIME(effective_date, '%Y-%m-%d') AS DATE),
                  TRY_CAST(TRY_STRPTIME(effective_date, '%d/%m/%Y') AS DATE),
                  TRY_CAST(TRY_STRPTIME(effective_date, '%d-%b-%Y') AS DATE)) AS effective_date,
         ingest_date
  FROM raw_supplier_prices
),
silver_supplier_prices AS (
  SELECT DISTINCT * FROM parsed_prices WHERE product_id IN (SELECT product_id FROM silver_products)
),
stg_supplier_prices AS (
  SELECT product_id, supplier_name, supplier_cost, effective_date FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY effective_date DESC NULLS LAST,
           supplier_name ASC NULLS LAST, supplier_cost ASC NULLS LAST, ingest_date ASC NULLS LAST) AS rn
    FROM silver_supplier_prices
  ) WHERE rn = 1
),
dim_product AS (
  SELECT p.product_id, p.product_name, p.category, p.unit_price, s.supplier_cost,
         p.unit_price - s.supplier_cost AS unit_margin
  FROM silver_products p LEFT JOIN stg_supplier_prices s ON p.product_id = s.product_id
)
"""


def with_products(select: str) -> str:
    return with_silver(SUPPLIER_CTES.strip() + "\n" + select)


SILVER_SUPPLIER_PRICES_SQL = with_products("SELECT * FROM silver_supplier_prices")
STG_SUPPLIER_PRICES_SQL = with_products("SELECT * FROM stg_supplier_prices")
DIM_PRODUCT_SQL = with_products("SELECT * FROM dim_product")

REVENUE_BY_CATEGORY_SQL = with_products("""
SELECT d.category,
       CAST(coalesce(sum(CASE WHEN f.status IS NOT NULL AND f.status <> 'Cancelled' THEN f.gross_revenue ELSE 0 END), 0) AS DECIMAL(33,2)) AS gross_revenue,
       CAST(coalesce(sum(CASE WHEN f.status = 'Returned' THEN f.gross_revenue ELSE 0 END), 0) AS DECIMAL(33,2)) AS returned_revenue,
       CAST(coalesce(sum(CASE WHEN f.status IS NOT NULL AND f.status <> 'Cancelled' THEN f.gross_revenue ELSE 0 END), 0)
          - coalesce(sum(CASE WHEN f.status = 'Returned' THEN f.gross_revenue ELSE 0 END), 0) AS DECIMAL(33,2)) AS net_revenue
FROM fact_sales f LEFT JOIN dim_product d ON f.product_id = d.product_id
GROUP BY d.category
""")

TOP_PRODUCTS_SQL = with_products("""
, totals AS (
  SELECT product_id, CAST(sum(gross_revenue) AS DECIMAL(33,2)) AS gross_revenue
  FROM fact_sales WHERE status IS NOT NULL AND status <> 'Cancelled' GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY t.gross_revenue DESC, t.product_id ASC) AS INTEGER) AS rank,
       t.product_id, d.product_name, d.category, t.gross_revenue
FROM totals t LEFT JOIN dim_product d ON t.product_id = d.product_id
ORDER BY t.gross_revenue DESC, t.product_id ASC
LIMIT 10
""".replace("\n, totals", ", totals", 1))

CATEGORY_MARGIN_SQL = with_products("""
SELECT d.category, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(CASE WHEN d.unit_margin IS NOT NULL THEN f.quantity ELSE 0 END), 0) AS BIGINT) AS units_with_cost,
       CAST(coalesce(sum(CASE WHEN d.unit_margin IS NOT NULL THEN f.quantity * d.unit_margin END), 0) AS DECIMAL(38,2)) AS margin
FROM fact_sales f LEFT JOIN dim_product d ON f.product_id = d.product_id
WHERE f.status IS NOT NULL AND f.status <> 'Cancelled'
GROUP BY d.category
""")

UNRECONCILED_ORDERS_SQL = with_silver("""
, per_order AS (SELECT order_id, sum(gross_revenue) AS g FROM fact_sales GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.status, p.amount AS payment,
       CAST(coalesce(s.g, 0) AS DECIMAL(33,2)) AS gross_revenue,
       CAST(p.amount - coalesce(s.g, 0) AS DECIMAL(34,2)) AS difference
FROM stg_orders o LEFT JOIN stg_payments p ON o.order_id = p.order_id LEFT JOIN per_order s ON o.order_id = s.order_id
WHERE o.status IS NOT NULL AND o.status <> 'Cancelled' AND (p.amount IS NULL OR p.amount <> coalesce(s.g, 0))
""".replace("\n, per_order", ", per_order", 1))

LAYER_COUNTS_SQL = with_silver("""
SELECT 'customers' AS entity, (SELECT count(*) FROM silver_customers) AS silver_rows, (SELECT count(*) FROM dim_customer) AS gold_rows
UNION ALL SELECT 'orders', (SELECT count(*) FROM silver_orders), (SELECT count(*) FROM stg_orders)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM silver_order_items), (SELECT count(*) FROM fact_sales)
UNION ALL SELECT 'payments', (SELECT count(*) FROM silver_payments), (SELECT count(*) FROM stg_payments)
""".replace("SELECT 'customers' AS entity", "SELECT *, silver_rows - gold_rows AS gap FROM (SELECT 'customers' AS entity", 1) + ")")

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'raw_orders' AS table_name, 'status' AS column_name, status AS value, count(*) AS rows FROM raw_orders
WHERE status IS NOT NULL AND status NOT IN ('Placed', 'Shipped', 'Delivered', 'Cancelled', 'Returned') GROUP BY status
UNION ALL SELECT 'raw_payments', 'method', method, count(*) FROM raw_payments
WHERE method IS NOT NULL AND method NOT IN ('COD', 'Credit Card', 'Debit Card', 'Net Banking', 'UPI', 'Wallet') GROUP BY method
UNION ALL SELECT 'raw_customers', 'city', city, count(*) FROM raw_customers
WHERE city IS NOT NULL AND city NOT IN ('Ahmedabad', 'Bengaluru', 'Chennai', 'Delhi', 'Hyderabad', 'Jaipur', 'Kolkata',
                                        'Mumbai', 'Pune', 'Surat') GROUP BY city
UNION ALL SELECT 'raw_products', 'category', category, count(*) FROM raw_products
WHERE category IS NOT NULL AND category NOT IN ('Beauty', 'Books', 'Electronics', 'Fashion', 'Home & Kitchen', 'Sports')
GROUP BY category
UNION ALL SELECT 'raw_marketing_spend', 'channel', channel, count(*) FROM raw_marketing_spend
WHERE channel IS NOT NULL AND channel NOT IN ('Email', 'Google Ads', 'Influencer', 'Meta Ads', 'SEO') GROUP BY channel
"""

CHECK_CONDITION_SQL = """
SELECT 'raw_products' AS table_name, 'unit_price >= 0' AS rule, count(*) FILTER (WHERE NOT (unit_price >= 0)) AS violations,
       count(*) FILTER (WHERE unit_price IS NULL) AS unknown FROM raw_products
UNION ALL SELECT 'raw_order_items', 'quantity > 0', count(*) FILTER (WHERE NOT (quantity > 0)), count(*) FILTER (WHERE quantity IS NULL) FROM raw_order_items
UNION ALL SELECT 'raw_order_items', 'item_price >= 0', count(*) FILTER (WHERE NOT (item_price >= 0)), count(*) FILTER (WHERE item_price IS NULL) FROM raw_order_items
UNION ALL SELECT 'raw_payments', 'amount >= 0', count(*) FILTER (WHERE NOT (amount >= 0)), count(*) FILTER (WHERE amount IS NULL) FROM raw_payments
UNION ALL SELECT 'raw_orders', 'updated_at >= created_at', count(*) FILTER (WHERE NOT (updated_at >= created_at)),
       count(*) FILTER (WHERE updated_at IS NULL OR created_at IS NULL) FROM raw_orders
"""

CHECK_UNIQUE_SQL = f"""
WITH newest AS (SELECT * FROM raw_customers WHERE ingest_date = (SELECT max(ingest_date) FROM raw_customers))
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS occurrences
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'raw_payments', 'payment_id', CAST(payment_id AS VARCHAR), count(*) FROM raw_payments
WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL SELECT 'raw_order_items', 'order_item_id', CAST(order_item_id AS VARCHAR), count(*) FROM raw_order_items
WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL SELECT 'raw_customers', 'customer_id', CAST(customer_id AS VARCHAR), count(*) FROM newest
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'raw_customers', 'email', e, count(*) FROM (
  SELECT lower(regexp_replace(email, '^{WS}+|{WS}+$', '', 'g')) AS e FROM newest) WHERE e IS NOT NULL GROUP BY e HAVING count(*) > 1
"""

COUNT_DEFECTS_SQL = f"""
SELECT 'qa_accounts' AS defect, count(*) AS rows FROM raw_customers
WHERE suffix(lower(regexp_replace(email, '^{WS}+|{WS}+$', '', 'g')), '@qa.example.com')
UNION ALL SELECT 'placeholder_order_dates', count(*) FROM raw_orders WHERE order_date = DATE '1900-01-01'
UNION ALL SELECT 'double_submit_lines', (SELECT count(*) FROM raw_order_items)
       - (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id, quantity, item_price, created_at FROM raw_order_items))
UNION ALL SELECT 'retried_orders', count(*) FROM (
  SELECT order_id FROM raw_payments GROUP BY order_id HAVING count(DISTINCT payment_id) > 1)
"""

PROFILE_DUPLICATES_SQL = """
SELECT 'raw_orders' AS table_name, 'order_id' AS key_columns, sum(n) AS total_rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys FROM (SELECT count(*) AS n FROM raw_orders GROUP BY order_id)
UNION ALL SELECT 'raw_order_items', 'order_item_id', sum(n), count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) AS n FROM raw_order_items GROUP BY order_item_id)
UNION ALL SELECT 'raw_order_items', 'order_id,product_id,quantity,item_price,created_at', sum(n), count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) AS n FROM raw_order_items GROUP BY order_id, product_id, quantity, item_price, created_at)
UNION ALL SELECT 'raw_payments', 'payment_id', sum(n), count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) AS n FROM raw_payments GROUP BY payment_id)
UNION ALL SELECT 'raw_payments', 'order_id', sum(n), count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) AS n FROM raw_payments GROUP BY order_id)
UNION ALL SELECT 'raw_customers', 'customer_id,ingest_date', sum(n), count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) AS n FROM raw_customers GROUP BY customer_id, ingest_date)
"""

VALUE_FREQUENCIES_SQL = """
SELECT 'raw_customers' AS table_name, 'city' AS column_name, city AS value, count(*) AS rows FROM raw_customers GROUP BY city
UNION ALL SELECT 'raw_products', 'category', category, count(*) FROM raw_products GROUP BY category
UNION ALL SELECT 'raw_orders', 'status', status, count(*) FROM raw_orders GROUP BY status
UNION ALL SELECT 'raw_payments', 'method', method, count(*) FROM raw_payments GROUP BY method
UNION ALL SELECT 'raw_marketing_spend', 'channel', channel, count(*) FROM raw_marketing_spend GROUP BY channel
"""

BATCH_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, ingest_date, count(*) AS rows FROM {t} GROUP BY ingest_date"
    for t in ("raw_customers", "raw_products", "raw_orders", "raw_order_items", "raw_payments",
              "raw_supplier_prices", "raw_marketing_spend", "raw_clickstream")
)

DISTINCT_VALUES_SQL = with_silver("""
SELECT DISTINCT 'silver_customers' AS table_name, 'city' AS column_name, city AS value FROM silver_customers
UNION ALL SELECT DISTINCT 'silver_products', 'category', category FROM silver_products
UNION ALL SELECT DISTINCT 'silver_orders', 'status', status FROM silver_orders
UNION ALL SELECT DISTINCT 'silver_payments', 'method', method FROM silver_payments
UNION ALL SELECT DISTINCT 'silver_marketing_spend', 'channel', channel FROM silver_marketing_spend
""")

EXTRACT_INCREMENTAL_SQL = """
SELECT DISTINCT order_id, customer_id, order_date, status, order_amount, created_at, updated_at FROM raw_orders
WHERE updated_at > TIMESTAMPTZ '2026-06-15 01:00:00+00'
"""

EXTRACT_FULL_SQL = """
SELECT customer_id, customer_name, email, city, signup_date, updated_at FROM raw_customers
WHERE ingest_date = (SELECT max(ingest_date) FROM raw_customers)
"""

_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})"


def _valid_json(expr: str) -> str:
    return f"CASE WHEN json_valid(value) THEN {expr} END"


def _json_text(field: str) -> str:
    return _valid_json(f"CASE WHEN json_type(value, '$.{field}') <> 'NULL' THEN json_extract_string(value, '$.{field}') END")


def _json_bigint(field: str) -> str:
    return _valid_json(f"CASE WHEN json_type(value, '$.{field}') IN ('BIGINT', 'UBIGINT') "
                       f"THEN TRY_CAST(json_extract(value, '$.{field}') AS BIGINT) END")


CLICKSTREAM_CTES = f"""
, lines AS (
  SELECT value, ingest_date,
         CASE WHEN regexp_full_match(value, '{WS}*') THEN 'blank'
              WHEN NOT json_valid(value) OR {_valid_json("json_type(value)")} <> 'OBJECT' THEN 'malformed'
              WHEN coalesce({_valid_json("json_type(value, '$.event_id')")}, 'NULL') = 'NULL' THEN 'no_event_id'
         END AS reason
  FROM raw_clickstream
),
web_events_quarantine AS (SELECT value, reason FROM lines WHERE reason IS NOT NULL),
parsed_events AS (
  SELECT value, ingest_date, {_json_text('event_id')} AS event_id, {_json_text('session_id')} AS session_id,
         {_json_bigint('customer_id')} AS customer_id,
         lower(trim(regexp_replace({_json_text('event_type')}, '{WS}+', ' ', 'g'))) AS event_type,
         {_json_text('event_ts')} AS ts_text,
         {_json_bigint('product_id')} AS product_id, {_json_bigint('order_id')} AS order_id,
         {_json_text('device')} AS device, {_json_text('user_agent')} AS user_agent, {_json_text('utm_source')} AS utm_source
  FROM lines WHERE reason IS NULL
),
typed_events AS (
  SELECT * EXCLUDE (ts_text),
         CASE WHEN regexp_full_match(ts_text, '[0-9]+') THEN
                CASE WHEN TRY_CAST(ts_text AS HUGEINT) <= 253402300799999 THEN epoch_ms(CAST(ts_text AS BIGINT)) END
              WHEN regexp_full_match(ts_text, '{_ISO}') THEN
                CAST(TRY_CAST(ts_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
         END AS event_ts
  FROM parsed_events
),
first_deliveries AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_date ASC NULLS LAST, event_ts ASC NULLS LAST,
                                 value ASC NULLS LAST) AS rn
    FROM typed_events
  ) WHERE rn = 1
),
with_sessions AS (
  SELECT * FROM first_deliveries WHERE session_id IS NOT NULL AND NOT regexp_full_match(session_id, '{WS}*')
),
silver_web_events AS (
  SELECT event_id, session_id, customer_id, event_type, event_ts, product_id, order_id, device, user_agent, utm_source
  FROM with_sessions
  WHERE session_id NOT IN (SELECT session_id FROM with_sessions
                           WHERE regexp_matches(user_agent, '(bot|crawler|spider|python-requests)', 'i'))
    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM silver_products))
),
session_rollup AS (
  SELECT session_id, min(event_ts) AS session_start, CAST(min(event_ts) AS DATE) AS session_date,
         max(customer_id) AS customer_id, max(device) AS device, max(utm_source) AS utm_source, count(*) AS events,
         max(CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END) AS reached_product_view,
         max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS reached_add_to_cart,
         max(CASE WHEN event_type = 'checkout' THEN 1 ELSE 0 END) AS reached_checkout,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS reached_purchase
  FROM silver_web_events GROUP BY session_id
)
"""


def with_clickstream(select: str) -> str:
    return with_silver(CLICKSTREAM_CTES.strip() + "\n" + select)


SILVER_WEB_EVENTS_SQL = with_clickstream("SELECT * FROM silver_web_events")
WEB_EVENTS_QUARANTINE_SQL = with_clickstream("SELECT * FROM web_events_quarantine")
FACT_WEB_SESSIONS_SQL = with_clickstream("""
SELECT session_id, session_start, session_date, customer_id, device, events, reached_product_view, reached_add_to_cart,
       reached_checkout, reached_purchase FROM session_rollup
""")
EVENTS_BY_TYPE_SQL = with_clickstream("SELECT event_type, count(*) AS events FROM silver_web_events GROUP BY event_type")
FUNNEL_BY_DAY_SQL = with_clickstream("""
SELECT session_date, count(*) AS sessions, sum(reached_product_view) AS product_view, sum(reached_add_to_cart) AS add_to_cart,
       sum(reached_checkout) AS checkout, sum(reached_purchase) AS purchase FROM session_rollup GROUP BY session_date
""")
FUNNEL_BY_DEVICE_SQL = with_clickstream("""
SELECT device, count(*) AS sessions, sum(reached_product_view) AS product_view, sum(reached_add_to_cart) AS add_to_cart,
       sum(reached_checkout) AS checkout, sum(reached_purchase) AS purchase,
       sum(reached_purchase) / count(*) AS purchase_rate FROM session_rollup GROUP BY device
""")
FUNNEL_BY_SOURCE_SQL = with_clickstream("""
SELECT utm_source, count(*) AS sessions, sum(reached_product_view) AS product_view, sum(reached_add_to_cart) AS add_to_cart,
       sum(reached_checkout) AS checkout, sum(reached_purchase) AS purchase,
       sum(reached_purchase) / count(*) AS purchase_rate FROM session_rollup GROUP BY utm_source
""")
CONVERSION_FUNNEL_SQL = with_clickstream("""
, totals AS (SELECT count(*) AS n, sum(reached_product_view) AS pv, sum(reached_add_to_cart) AS ac,
                    sum(reached_checkout) AS co, sum(reached_purchase) AS pu FROM session_rollup)
SELECT stage, step, sessions, CASE WHEN n > 0 THEN sessions / n END AS share_of_sessions FROM (
  SELECT 'sessions' AS stage, 0 AS step, n AS sessions, n FROM totals
  UNION ALL SELECT 'product_view', 1, pv, n FROM totals
  UNION ALL SELECT 'add_to_cart', 2, ac, n FROM totals
  UNION ALL SELECT 'checkout', 3, co, n FROM totals
  UNION ALL SELECT 'purchase', 4, pu, n FROM totals)
""".replace("\n, totals", ", totals", 1))
LATE_EVENT_PROFILE_SQL = with_clickstream("""
SELECT CAST(ingest_date - CAST(event_ts AS DATE) AS INTEGER) AS lag_days, count(*) AS events
FROM typed_events WHERE event_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1
""")

ORDER_VALUE_BY_MONTH_SQL = with_silver("""
SELECT strftime(order_date, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(gross_revenue) AS DECIMAL(33,2)) AS gross_revenue,
       CAST(sum(gross_revenue) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value
FROM fact_sales WHERE status IS NOT NULL AND status <> 'Cancelled' GROUP BY 1
""")

FULFILMENT_LEAD_TIMES_SQL = with_silver("""
, firsts AS (
  SELECT order_id, min(created_at) AS created_at,
         min(CASE WHEN {status} = 'Shipped' THEN updated_at END) AS shipped_at,
         min(CASE WHEN {status} = 'Delivered' THEN updated_at END) AS delivered_at
  FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT strftime(o.order_date, '%Y-%m') AS year_month, count(*) AS orders, count(f.shipped_at) AS shipped,
       count(f.delivered_at) AS delivered,
       avg((epoch_us(f.shipped_at) - epoch_us(f.created_at)) / 86400000000.0) AS avg_days_to_ship,
       avg((epoch_us(f.delivered_at) - epoch_us(f.created_at)) / 86400000000.0) AS avg_days_to_deliver
FROM firsts f JOIN stg_orders o ON f.order_id = o.order_id
GROUP BY 1
""".replace("{status}", _map("status", _STATUS)).replace("\n, firsts", ", firsts", 1))

REPEAT_PURCHASE_BY_COHORT_SQL = with_silver("""
, sold AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders
  FROM fact_sales WHERE status IS NOT NULL AND status <> 'Cancelled' GROUP BY customer_id
)
SELECT c.signup_cohort, count(*) AS customers,
       count(*) FILTER (WHERE coalesce(s.orders, 0) >= 1) AS buyers,
       count(*) FILTER (WHERE coalesce(s.orders, 0) >= 2) AS repeat_buyers,
       CASE WHEN count(*) FILTER (WHERE coalesce(s.orders, 0) >= 1) > 0
            THEN CAST(count(*) FILTER (WHERE coalesce(s.orders, 0) >= 2) AS DOUBLE)
                 / count(*) FILTER (WHERE coalesce(s.orders, 0) >= 1) END AS repeat_rate
FROM dim_customer c LEFT JOIN sold s ON c.customer_id = s.customer_id
GROUP BY c.signup_cohort
""".replace("\n, sold", ", sold", 1))
