"""Reference SQL (DuckDB dialect) stating what the order star jobs return."""

# Every order log line with its arrival position.
ORDER_LINES_CTE = """
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY log_file, line_no) AS arrival FROM order_log
)
"""


def _grown(dim: str, stored: str, k1: str, k2: str, id_col: str) -> str:
    return f""",
{dim}_new AS (
    SELECT {k1}, {k2}, min(arrival) AS f FROM lines l
    WHERE NOT EXISTS (SELECT 1 FROM {stored} d
                      WHERE d.{k1} IS NOT DISTINCT FROM l.{k1} AND d.{k2} IS NOT DISTINCT FROM l.{k2})
    GROUP BY {k1}, {k2}
),
{dim} AS (
    SELECT {id_col}, {k1}, {k2} FROM {stored}
    UNION ALL
    SELECT (SELECT coalesce(max({id_col}), 0) FROM {stored}) + row_number() OVER (ORDER BY f), {k1}, {k2}
    FROM {dim}_new
),
{dim}_lookup AS (SELECT {k1}, {k2}, min({id_col}) AS {id_col} FROM {dim} GROUP BY {k1}, {k2})
"""


GROWN_ORDER_DIMENSIONS_CTE = _grown("dim_customer", "customer_dim", "customer_name", "region", "customer_id") + _grown(
    "dim_product", "product_dim", "product_name", "category", "product_id"
)

DIM_CUSTOMER_UPDATE_SQL = ORDER_LINES_CTE + GROWN_ORDER_DIMENSIONS_CTE + """
SELECT customer_id, customer_name, region FROM dim_customer
"""

DIM_PRODUCT_UPDATE_SQL = ORDER_LINES_CTE + GROWN_ORDER_DIMENSIONS_CTE + """
SELECT product_id, product_name, category FROM dim_product
"""

# The first line of each order the stored fact lacks, with resolved ids.
_NEW_ORDERS = """,
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrival) AS k FROM lines
    ) WHERE k = 1
),
added AS (
    SELECT f.order_id, f.order_date, c.customer_id, p.product_id, f.amount
    FROM firsts f
    LEFT JOIN dim_customer_lookup c ON f.customer_name IS NOT DISTINCT FROM c.customer_name
                            AND f.region IS NOT DISTINCT FROM c.region
    LEFT JOIN dim_product_lookup p ON f.product_name IS NOT DISTINCT FROM p.product_name
                           AND f.category IS NOT DISTINCT FROM p.category
    WHERE NOT EXISTS (SELECT 1 FROM order_fact o WHERE o.order_id IS NOT DISTINCT FROM f.order_id)
),
fact AS (
    SELECT order_id, order_date, customer_id, product_id, amount FROM order_fact
    UNION ALL
    SELECT * FROM added
)
"""

FACT_ORDER_UPDATE_SQL = ORDER_LINES_CTE + GROWN_ORDER_DIMENSIONS_CTE + _NEW_ORDERS + "SELECT * FROM fact"

FACT_ORDER_DAILY_TOTALS_SQL = ORDER_LINES_CTE + GROWN_ORDER_DIMENSIONS_CTE + _NEW_ORDERS + """
SELECT order_date, count(*) AS orders, sum(amount) AS amount,
       count(*) FILTER (WHERE amount < 0) AS refunds
FROM fact GROUP BY order_date
"""

ORDER_STAR_INITIAL_LOAD_SQL = ORDER_LINES_CTE + """,
cust AS (SELECT customer_name, region, row_number() OVER (ORDER BY min(arrival)) AS customer_id
         FROM lines GROUP BY customer_name, region),
prod AS (SELECT product_name, category, row_number() OVER (ORDER BY min(arrival)) AS product_id
         FROM lines GROUP BY product_name, category),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrival) AS k FROM lines
    ) WHERE k = 1
)
SELECT f.order_id, f.order_date, c.customer_id, p.product_id, f.amount
FROM firsts f
LEFT JOIN cust c ON f.customer_name IS NOT DISTINCT FROM c.customer_name AND f.region IS NOT DISTINCT FROM c.region
LEFT JOIN prod p ON f.product_name IS NOT DISTINCT FROM p.product_name AND f.category IS NOT DISTINCT FROM p.category
"""

ORDER_STAR_VALIDATED_PUBLISH_SQL = """
SELECT * FROM (VALUES ('dim_customer', 'saved'), ('dim_product', 'saved'), ('fact_order', 'saved'))
AS t(table_name, status)
"""

ORDER_CORRECTION_REPORT_SQL = """
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY log_file, line_no) AS k
    FROM order_log WHERE order_id IS NOT NULL
),
per_order AS (
    SELECT order_id, count(*) AS lines,
           count(DISTINCT (order_date, customer_name, region, product_name, category, amount)) AS distinct_lines,
           max(amount) FILTER (WHERE k = 1) AS first_amount
    FROM lines GROUP BY order_id
)
SELECT p.order_id, p.lines, p.distinct_lines, o.order_id IS NOT NULL AS in_stored_fact,
       CASE WHEN o.order_id IS NOT NULL THEN o.amount ELSE p.first_amount END AS kept_amount
FROM per_order p LEFT JOIN order_fact o ON o.order_id = p.order_id
WHERE p.distinct_lines > 1 OR o.order_id IS NOT NULL
"""

CUSTOMER_REGION_MOVES_SQL = """
WITH pairs AS (
    SELECT customer_name, region, 1 AS from_log FROM order_log
    UNION ALL
    SELECT customer_name, region, 0 FROM customer_dim
)
SELECT customer_name, count(DISTINCT region) AS regions, bool_or(region IS NULL) AS null_region,
       sum(from_log) AS lines
FROM pairs WHERE customer_name IS NOT NULL
GROUP BY customer_name HAVING count(DISTINCT region) >= 2
"""

SALES_BY_REGION_CATEGORY_SQL = """
SELECT c.region, p.category, count(*) AS orders, sum(f.amount) AS amount, avg(f.amount) AS avg_amount
FROM order_fact f
LEFT JOIN customer_dim c ON f.customer_id = c.customer_id
LEFT JOIN product_dim p ON f.product_id = p.product_id
GROUP BY c.region, p.category
"""

TOP_CUSTOMERS_BY_AMOUNT_SQL = """
WITH totals AS (
    SELECT customer_id, sum(amount) AS total_amount, count(*) AS orders
    FROM order_fact WHERE customer_id IS NOT NULL GROUP BY customer_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_amount DESC NULLS LAST, customer_id) AS rank FROM totals
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.customer_id, c.customer_name, c.region, r.total_amount, r.orders
FROM ranked r LEFT JOIN customer_dim c ON r.customer_id = c.customer_id
WHERE r.rank <= 10
"""

ORDER_STAR_BACKFILL_SQL = ORDER_LINES_CTE + GROWN_ORDER_DIMENSIONS_CTE + _NEW_ORDERS + r"""
SELECT order_id, order_date, customer_id, product_id, amount, NULL AS receive_date FROM order_fact
UNION ALL
SELECT a.*, regexp_extract(f.log_file, '_(\d{8})', 1)
FROM added a JOIN firsts f ON a.order_id IS NOT DISTINCT FROM f.order_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH products AS (
    SELECT product_name, category, row_number() OVER (ORDER BY product_name NULLS FIRST, category NULLS FIRST) AS rank
    FROM (SELECT DISTINCT product_name, category FROM order_log WHERE order_id IS NOT NULL)
),
held AS (
    SELECT DISTINCT l.order_id, p.rank FROM order_log l
    JOIN products p ON l.product_name IS NOT DISTINCT FROM p.product_name AND l.category IS NOT DISTINCT FROM p.category
    WHERE l.order_id IS NOT NULL
),
uses AS (SELECT rank, count(*) AS orders FROM held GROUP BY rank),
pairs AS (
    SELECT x.rank AS a, y.rank AS b, count(*) AS orders FROM held x JOIN held y ON x.order_id = y.order_id AND x.rank < y.rank
    GROUP BY x.rank, y.rank
)
SELECT pa.product_name AS product_a, pa.category AS category_a, pb.product_name AS product_b, pb.category AS category_b,
       pairs.orders, ua.orders AS orders_a, ub.orders AS orders_b,
       pairs.orders * (SELECT count(DISTINCT order_id) FROM held) / (ua.orders * ub.orders)::DOUBLE AS lift
FROM pairs
JOIN products pa ON pa.rank = a JOIN products pb ON pb.rank = b
JOIN uses ua ON ua.rank = a JOIN uses ub ON ub.rank = b
"""

FACT_ORDER_LINE_BUILD_SQL = ORDER_LINES_CTE + GROWN_ORDER_DIMENSIONS_CTE + """,
named AS (
    SELECT order_id, log_file, order_date, customer_name, region, product_name, category, amount, min(line_no) AS line_no
    FROM lines WHERE order_id IS NOT NULL GROUP BY ALL
),
latest AS (
    SELECT * FROM named
    QUALIFY log_file = max(log_file) OVER (PARTITION BY order_id, product_name, category)
),
counted AS (
    SELECT *, sum(amount) OVER same AS total, count(*) OVER same AS n,
           row_number() OVER (PARTITION BY order_id, product_name, category ORDER BY line_no) AS k
    FROM latest WINDOW same AS (PARTITION BY order_id, product_name, category)
)
SELECT f.order_id, p.product_id, c.customer_id, f.order_date, f.total AS amount, f.n AS lines
FROM counted f
LEFT JOIN dim_customer_lookup c ON f.customer_name IS NOT DISTINCT FROM c.customer_name AND f.region IS NOT DISTINCT FROM c.region
LEFT JOIN dim_product_lookup p ON f.product_name IS NOT DISTINCT FROM p.product_name AND f.category IS NOT DISTINCT FROM p.category
WHERE f.k = 1
"""
